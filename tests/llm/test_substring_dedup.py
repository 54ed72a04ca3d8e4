from panelcast.llm.substring_dedup import drop_repeated_passages
from tests.llm.rows import BLANKS, DOCS, by_id, documents, prose


def expected(texts, window=50):
    words = {i: [w for w in BLANKS.split(t or "") if w] for i, t in enumerate(texts, 1)}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    out = {}
    for i, w in words.items():
        cut = {x for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for x in range(k, k + window)}
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in cut), len(w), len(cut))
    return out


def test_passages_against_a_dictionary(spark):
    shared, exact, short = prose("shared", 80), prose("fifty", 50), prose("49", 49)
    texts = [
        f"{prose(1, 30)} {shared} {prose(2, 30)}", f"{shared} {prose(3, 70)}", f"{prose(4, 10)}\n{exact}", f"{exact}\t{exact}",
        f"{short} {prose(5, 5)}", f"{short} {prose(6, 5)}", prose(7, 60), prose(7, 60), prose(7, 60).upper(), None, "", "a b",
        "same " * 200, "same " * 60, "same " * 49, f"{prose(8, 3000)} {shared} {prose(9, 3000)}", f"{prose(1, 30)} {shared}",
        f"{shared} {shared}", shared[:-1] + " "]
    got = by_id(drop_repeated_passages(documents(spark, texts, "owner passages halves")), "text", "n_words", "n_removed")
    assert got == expected(texts)


def test_any_window_length(spark):
    texts = [f"{prose(k, 9)} {prose('x', 12)} {prose(-k, k)}" for k in range(1, 8)]
    for window in (1, 2, 7, 13):
        got = by_id(drop_repeated_passages(documents(spark, texts), window), "text", "n_words", "n_removed")
        assert got == expected(texts, window), window


def test_repeated_rows_and_missing_ids_keep_their_passages(spark):
    text = prose(1, 70)
    docs = spark.createDataFrame([(1, text, "en", "s"), (1, text, "en", "s"), (None, text, "en", "s")], DOCS)
    assert [r.n_removed for r in drop_repeated_passages(docs).collect()] == [0, 0, 0]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
