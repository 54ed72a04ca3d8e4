import pytest

import corpus_pipeline
from tests.llm.rows import DOCS, prose


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A small documents table with copies, near copies, a benchmark text and unreadable rows."""
    root = str(tmp_path_factory.mktemp("landed"))
    english = "the quick brown fox and the lazy dog went over the old stone bridge in the morning "
    clean = [english * 3 + prose(k, 150) for k in range(12)]
    texts = [*clean, clean[0], clean[0].replace(" ", "\n", 5), clean[1] + " end", "1234 5678", None, clean[2] + " " + prose("item", 15)]
    rows = [(i, t, "en" if i % 2 else "xx", "s") for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t, _, _ in rows], DOCS).selectExpr("*", "1 AS items", "2 AS found")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", prose("item", 15))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, landed):
    docs = spark.read.parquet(f"{landed}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, landed)
        assert out.columns == docs.columns
        docs = out
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(1, 13))
    assert kept[0] == clean | {13, 14, 15, 18}
    assert kept[1] == clean | {15, 18}
    assert kept[2] >= clean and 15 not in kept[2]
    assert kept[3] == clean


def test_short_texts_of_shared_words_stay(spark, landed):
    """Made-up texts: the word 'version' is equally common in four languages, so none is likely."""
    rows = [(i, f"version {prose(lang, 30)}", lang, "s") for i, lang in enumerate(["aa", "bb", "cc", "dd"] * 5)]
    docs = spark.createDataFrame([*rows, (100, "Version", "aa", "s"), (101, "version 2.0", None, "s"), (102, "2.0", "aa", "s")], DOCS)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, landed).collect()}
    assert kept == {*range(20), 100, 101}


def test_whole_run_places_every_kept_document(spark, landed):
    assert {r.doc_id for r in corpus_pipeline.run(spark, landed).collect()} == set(range(1, 13))


def test_empty_table_runs_through(spark, landed, tmp_path):
    spark.read.parquet(f"{landed}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{landed}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
