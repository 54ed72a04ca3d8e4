from panelcast.llm import licenses
from tests.llm.rows import WORDS, by_id, documents, lower, prose

MIT = licenses.PASSAGES["mit"][0]


def names(text):
    words = WORDS.findall(lower(text or ""))
    return sorted((label, k) for phrase, label in licenses.NAMES.items()
                  for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())


def test_names_stand_where_a_plain_search_finds_them(spark):
    texts = ["Under the MIT License, or the mit-license.", "GNU General Public License", "general public license", "CC BY 4.0, cc-by",
             "cc by" * 3, None, "", "Apache License Apache License", "license mit apache gnu cc", prose(1, 20_000) + " MIT license",
             "mit license " * 3000]
    got = licenses.scan_licenses(documents(spark, texts, "names score"))
    want = {i: (len(WORDS.findall(lower(t or ""))), names(t)) for i, t in enumerate(texts, 1)}
    assert {k: (n, sorted(map(tuple, found))) for k, (n, found) in by_id(got, "n_words", "names").items()} == want


def test_passages_need_their_phrases_and_most_words(spark):
    words = MIT.split()
    few = " ".join(w if k % 9 else "thing" for k, w in enumerate(words)).replace("deal thing the", "deal in the")
    texts = [f"{prose(1, 50)} {MIT} {prose(2, 50)}", MIT.lower().replace(",", "\n#"), MIT.replace("free of charge", "at no cost"),
             " ".join(sorted(words)), prose(3, 300), licenses.PASSAGES["isc"][0], few]
    got = by_id(licenses.scan_licenses(documents(spark, texts)), "labels", "score")
    assert got[1] == got[2] == (["mit"], 1.0)
    assert got[3] == got[4] == got[5] == ([], 0.0)
    assert got[6] == (["isc"], 1.0)
    assert got[7][1] < 1


def test_every_passage_is_found_in_itself(spark):
    texts = [passage for passage, _ in licenses.PASSAGES.values()] + [passage for _, passage, _ in licenses.WORDINGS]
    got = by_id(licenses.scan_licenses(documents(spark, texts)), "labels")
    assert all(label in got[i] for i, label in enumerate([*licenses.PASSAGES, *[x for x, _, _ in licenses.WORDINGS]], 1))


def test_other_wordings_and_a_missing_first_word(spark):
    isc = licenses.PASSAGES["isc"][0]
    older = isc.replace("and/or", "and")
    texts = [older, f"{prose(1, 30)} {older} {prose(2, 30)}", isc.split(" ", 1)[1], older.split(" ", 1)[1], MIT.split(" ", 1)[1]]
    got = by_id(licenses.scan_licenses(documents(spark, texts)), "labels")
    assert got == {1: ["isc"], 2: ["isc"], 3: ["isc"], 4: ["isc"], 5: []}


def test_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, ["a"]).limit(0)).count() == 0
