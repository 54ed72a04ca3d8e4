"""The corpus jobs over the landed text tables; each takes (spark, root) and returns a DataFrame.

Every job runs its operator over the whole table and reduces texts, spans and files to counts
and checksums, so results stay small and can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (decontaminate, exact_dedup, language_id, licenses, line_dedup, packing,
                           quality_rules, simhash, substring_dedup, url_filter, whitening)
from panelcast.llm.common import written
from panelcast.session import run_folder
from panelcast.sources.tables import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies and the digest of its text."""
    index = exact_dedup.DigestIndex(spark, run_folder(spark, "digest_index"))
    return exact_dedup.find_copies(read_table(spark, root, "documents"), index)


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many went because other documents have them, and what stays."""
    kept = line_dedup.drop_common_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_id.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items these come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    return simhash.find_near_copies(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and texts in every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first").alias("first_word"), F.array_max("names.first").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"), joined(F.col("labels")).alias("labels"), "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary(PACKING_VOCABULARY))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many went as part of an earlier document's, and what stays."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page, by rule or by a model trained on what the rules decide."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    rule = url_filter.matching_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), url_filter.RULES)
    blocking = [r for r, verdict in url_filter.RULES.items() if verdict == url_filter.BLOCK]
    model = url_filter.train(pages.select("url", rule.isin(blocking).alias("blocked")))
    return url_filter.judge(pages, url_filter.RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that tell prose from junk in every document, and whether it passes the rules of its language and source."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    judged = quality_rules.judge(written(quality_rules.measure(docs).drop("text"), "quality_measures"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 directions that explain most, each with variance one.

    The directions are learnt from each different vector once.  Vectors that are NULL, hold no
    usable number somewhere or differ in length from most are left out.
    """
    named = written(read_table(spark, root, "embeddings").select(
        "vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") > 0), "whole_vectors")
    length = named.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    named = named.where(F.size("x") == (length["length"] if length else 0))
    model = whitening.fit(written(named.select("x").distinct(), "different_vectors"), "x")
    sums, n = F.array(*map(F.lit, model.sums)).cast("array<long>"), F.lit(model.n).cast("long")
    squares = F.transform(F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)), lambda d: F.try_multiply(d, d))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return named.select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        F.posexplode(F.arrays_zip(model.apply(F.col("x")).alias("whitened"), explained.alias("explained"))).alias("at", "part"),
    ).select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "part.whitened", "part.explained",
             F.lit(model.identity_error).alias("identity_error"))
