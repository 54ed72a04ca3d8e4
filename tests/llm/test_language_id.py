import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import language_id
from tests.llm.rows import DOCS

# Made-up vocabularies: each language has its own syllables and shares some words.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "inho", "ões"]}


def text(rnd, lang, n=30):
    word = lambda: "".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(2, 4)))
    return " ".join(rnd.choice([word(), word(), "radio"]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(1)
    rows = [(i, text(rnd, lang), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 40)]
    odd = [(None, None, "aa", "s"), (900, "", "aa", "s"), (901, "radio", None, "s")]
    return spark.createDataFrame(rows + odd, DOCS).persist()


def test_held_out_texts(spark, labelled):
    model = language_id.train(labelled)
    assert model.languages == sorted(SYLLABLES)
    rnd = random.Random(2)
    rows = [(i, text(rnd, lang), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = spark.createDataFrame(rows, DOCS).select("lang", language_id.identify(F.col("text"), model, spark).alias("found"))
    got = found.select("lang", "found.*").toDF("want", "lang", "score").collect()
    assert all(r.want == r.lang and 0.5 < r.score <= 1 for r in got)


def test_unseen_words_fall_back_to_ngrams(spark, labelled):
    model = language_id.train(labelled)
    scorer = language_id._Scorer(model)
    word = "schungerschungerungungerschsch"
    assert word not in model.words
    assert [lang for lang, _ in scorer.best([word, word.upper()])] == ["bb", "bb"]


def test_texts_without_letters_are_undetermined(spark, labelled):
    model = language_id.train(labelled)
    texts = spark.createDataFrame([(None,), ("",), ("12 !? \n",), ("日本",), ("radio " * 100_000,)], "text string")
    got = [r.found for r in texts.select(language_id.identify(F.col("text"), model, spark).alias("found")).collect()]
    assert [x.lang for x in got[:3]] == ["und"] * 3 and [x.score for x in got[:3]] == [0, 0, 0]
    assert got[3].lang == "aa" and got[3].score == pytest.approx(1 / 3)
    assert got[4].lang in SYLLABLES


def test_nothing_to_learn_from(spark, labelled):
    model = language_id.train(labelled.limit(0))
    got = labelled.limit(1).select(language_id.identify(F.col("text"), model, spark).alias("found")).first()
    assert tuple(got.found) == ("und", 0.0)


def test_memory_for_unseen_words_is_bounded(monkeypatch, spark, labelled):
    model = language_id.train(labelled)
    monkeypatch.setattr(language_id._Scorer, "SPARE", 50)
    scorer = language_id._Scorer(model)
    rnd = random.Random(4)
    texts = [text(rnd, "cc") for _ in range(60)] + [" ".join(text(rnd, "aa") for _ in range(20))]
    for x in texts:
        (lang, score), (want, want_score) = scorer.best([x])[0], language_id._Scorer(model).best([x])[0]
        assert lang == want and score == pytest.approx(want_score)
        assert len(scorer.rows) <= len(scorer.table) <= scorer.known + 600


def test_copies_do_not_crowd_out_other_texts(spark):
    """Made-up texts: 'aa' is two texts with many copies each, 'bb' one such text among others."""
    rows = [("kalomi kalomi", "aa")] * 3000 + [("milo milo", "aa")] * 3000 + [("ungsch ungsch", "bb")] * 3000
    rows += [(f"erung erung {i}", "bb") for i in range(20)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), documents_per_language=100)
    assert set(model.words) == {"kalomi", "milo", "ungsch", "erung"}
    scores = dict(zip(model.words, model.word_scores[:, 1]))
    assert scores["erung"] > scores["ungsch"]


def test_small_languages_keep_their_words_beside_large_ones(spark):
    """Made-up texts: 'aa' has 400 words in many texts, 'bb' three words in two."""
    rnd = random.Random(5)
    large = ["".join(rnd.choice(SYLLABLES["aa"]) for _ in range(8)) for _ in range(400)]
    rows = [(" ".join(large) + f" {i}", "aa") for i in range(50)]
    rows += [("erung schung ungsch", "bb"), ("erung schung ungsch .", "bb")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), max_words=100)
    assert len(model.words) == 100 and {"erung", "schung", "ungsch"} < set(model.words)


def test_stray_labels_are_bounded(spark):
    """Made-up labels: two languages with several texts, fifty stray labels with one each."""
    rows = [(f"kalo milo {x}", "aa") for x in "abc"] + [(f"schung erung {x}", "bb") for x in "abc"]
    rows += [(f"stray {i}", f"label {i}") for i in range(50)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), max_languages=2)
    assert model.languages == ["aa", "bb"] and model.word_scores.shape[1] == 2
