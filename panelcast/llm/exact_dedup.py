"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 of the normalised text.  New
documents are reduced to one digest row per text, anti-joined with the index by sort-merge
join (the index side is neither shuffled nor broadcast) and the digests not seen before are
appended.  Texts never enter the index.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import columns, free_name, written


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


class DigestIndex:
    """The digests seen so far and the document that stays for each.

    ``path`` is a folder that all executors reach; an index that already lies there is
    continued, in this session or a later one.  ``buckets`` belongs to the stored layout, so it
    must be the same each time.  About one bucket per 100 million texts keeps tasks small.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{path}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows.repartition(self.buckets, "digest").select("digest", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def _register(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts that the index lacks; per text: digest, keep_id, group_size (rows here)."""
    groups = written(
        digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "exact_dedup_groups")
    fresh = groups.join(index.entries().select("digest").hint("merge"), "digest", "left_anti")
    index.append(written(fresh, "exact_dedup_fresh"))
    stored = index.entries().hint("merge")
    return written(groups.drop("keep_id").join(stored, "digest"), "exact_dedup_verdicts")


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after :func:`normalised`.  The text's smallest doc_id
    stays, or the document that the index holds from an earlier batch; ``group_size`` counts
    the rows of this batch.  Sending a batch again changes nothing.

    NULL and empty texts are equal.  A NULL doc_id stays only where no copy has an id.  Of rows
    that repeat both doc_id and text, one is kept.  Other columns of ``docs`` are not read, and
    an empty table gives an empty result.
    """
    digests = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
        "exact_dedup_digests")
    verdicts = _register(digests, index)
    repeat = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id"))
    return (
        digests.withColumn("repeat", repeat)
        .join(verdicts, "digest")
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, with all their columns.

    Texts are shuffled once, by digest and id, so a text with very many copies is spread out.
    """
    digest, doc_id = text_digest(F.col("text")), F.col("doc_id").cast("long")
    digests = docs.select(doc_id.alias("doc_id"), digest.alias("digest"))
    verdicts = _register(digests, index)

    def key(digest: Column, doc_id: Column) -> Column:
        return F.concat(digest, F.coalesce(doc_id.cast("string"), F.lit("-")).cast("binary"))

    name = free_name(docs, "copy_key")
    stay = verdicts.select(key(F.col("digest"), F.col("keep_id")).alias(name))
    keyed = docs.withColumn(name, key(digest, doc_id))
    return keyed.join(stay, name, "left_semi").dropDuplicates([name]).select(*columns(docs))
