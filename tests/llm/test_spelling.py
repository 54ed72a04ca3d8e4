import random
from collections import Counter

import pytest

from panelcast.llm.spelling import group_variants, near_words, words_of
from tests.llm.rows import documents, lower


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words, shortest=6, fewest=5, times=5):
    known = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= fewest}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    form = {w: min(x, key=lambda v: (-known[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if known[x] >= times * known[w]}
    out = {}
    for word, n in known.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(near[word]), known.get(form.get(word)))
    return out


def grouped(frame, **options):
    return {r["word"]: tuple(r)[1:] for r in group_variants(frame, **options).collect()}


def test_variants_against_all_comparisons(spark):
    rnd = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(5, 9)))
        for size in (rnd.choice([125, 130, 650]), 26, 5):
            words += [word] * size
            i = rnd.randrange(len(word))
            word = word[:i] + rnd.choice(["", "a", "ü", word[i] + "b"]) + word[i + 1:]
    frame = spark.createDataFrame([(w,) for w in words + [None] * 9], "word string")
    want = expected(words)
    assert grouped(frame) == want
    assert any(v[0] and v[0] != v[1] for v in want.values())


@pytest.mark.parametrize("symbols", [1, 2, 36])
def test_any_alphabet_finds_the_same_pairs(spark, symbols):
    words = ["colour", "color", "colours", "colonr", "xolour", "colouré", "olour", "coluor", "c", ""]
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.near) for r in near_words(vocabulary, symbols).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_ties_take_the_first_word(spark):
    words = ["letter"] * 5 + ["letteré"] * 25 + ["letterb"] * 25
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    assert grouped(frame)["letter"] == ("letterb", "letterb", 5, 2, 25)


def test_words_of_whole_texts(spark):
    texts = ["Größe ÉTÉ naïve-Test x2y", None, "", "漢字 123", "Word " * 70_000]
    got = Counter((r.doc_id, r.word) for r in words_of(documents(spark, texts, "word n")).collect())
    assert got == {(1, "größe"): 1, (1, lower("ÉTÉ")): 1, (1, "naïve"): 1, (1, "test"): 1, (1, "x"): 1, (1, "y"): 1,
                   (5, "word"): 70_000}
    assert grouped(words_of(documents(spark, texts).limit(0))) == {}
