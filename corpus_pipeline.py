"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps with their columns as
they were; the last returns where each document's tokens lie.  Between stages the documents are
written as Parquet, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontaminate, exact_dedup, language_id, packing, simhash
from panelcast.llm.common import columns, free_name, written
from panelcast.llm.queries import PACKING_VOCABULARY, vocabulary
from panelcast.session import run_folder
from panelcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents for which a language can be named; those without letters go.

    The score plays no part: it is low for short texts whose words several languages share.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = free_name(docs, "found")
    return (docs.withColumn(found, language_id.identify(F.col("text"), model, spark))
            .where(F.col(f"{found}.lang") != language_id.UNDETERMINED).select(*columns(docs)))


def one_of_each_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per text: the smallest doc_id."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, run_folder(spark, "digest_index")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document per group of near copies: the smallest doc_id."""
    return simhash.drop_near_copies(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    names = {x: free_name(docs, f"own_{x}") for x in ("n_words", "n_hit", "items") if x in docs.columns}
    found = decontaminate.find_benchmark_text(docs.withColumnsRenamed(names), read_table(spark, root, "benchmark"))
    back = {v: k for k, v in names.items()}
    return found.where(F.col("n_hit") == 0).drop("n_words", "n_hit", "items").withColumnsRenamed(back).select(*columns(docs))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return packing.pack_documents(docs, vocabulary(PACKING_VOCABULARY))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_of_each_text),
    ("near deduplication", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
