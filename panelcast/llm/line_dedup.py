"""Removing lines that many documents share, with built-in functions only.

Lines are exploded, normalised and hashed; distinct documents are counted per hash; lines over
the threshold leave every document but one, and the rest is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import ascii_lower, columns, free_name, written

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(_BLANKS)))


def _key_hash(line: Column) -> Column:
    return F.unhex(F.md5(line_key(line)))


def _without(lines: Column, leaving: Column) -> Column:
    """``lines`` but for the places in ``leaving`` (from 0, ascending): what lies between them, joined."""
    def between(all_lines: Column) -> Column:
        after = lambda i: F.coalesce(F.get(leaving, i), F.lit(-1)) + 2
        parts = F.transform(leaving, lambda at, i: F.slice(all_lines, after(i - 1), at + 1 - after(i - 1)))
        return F.flatten(F.concat(parts, F.array(F.slice(all_lines, after(F.size(leaving) - 1), F.size(all_lines)))))

    return F.transform(F.array(lines), between)[0]  # so that the text is split once


def drop_common_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus n_lines and n_dropped.

    A line is shared when its key has at least ``min_length`` characters and occurs in at least
    ``min_documents`` documents; it then stays only in the largest doc_id that holds it, there
    as often as it occurs.  ``n_lines`` counts the lines before dropping.

    A NULL or empty text is one empty line and comes out empty.  Rows that repeat a doc_id are
    parts of one document.  A row without doc_id cannot be told from others, so it neither
    counts nor loses lines.  Columns named n_lines or n_dropped are replaced.
    """
    # Rows that share doc_id and text lose the same lines, so both together name a row.
    version = F.xxhash64(F.col("text"))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("holder"), "text", version.alias("version"))
        .select("holder", "version", F.posexplode(F.split(F.col("text"), "\n")).alias("at", "line"))
        .where(F.length(F.btrim("line", F.lit(_BLANKS))) >= min_length)
        .select("holder", "version", "at", _key_hash(F.col("line")).alias("key")))
    held = written(lines, "line_dedup_held")
    common = written(
        held.select("holder", "key").distinct()
        .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("holder").alias("stays_in"))
        .where(F.col("n") >= min_documents).select("key", "stays_in"),
        "line_dedup_common")
    holder, text_hash, leaving = (free_name(docs, name) for name in ("holder", "version", "leaving"))
    losses = (
        held.join(common, "key").where(F.col("holder") != F.col("stays_in"))
        .groupBy(F.col("holder").alias(holder), F.col("version").alias(text_hash))
        .agg(F.sort_array(F.collect_set("at")).alias(leaving)))

    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    others = columns(docs, "text", "n_lines", "n_dropped")
    rest = free_name(docs, "rest")
    return (
        docs.join(losses, (F.col("doc_id") == F.col(holder)) & (version == F.col(text_hash)), "left")
        .withColumn(rest, F.when(F.col(leaving).isNull(), lines).otherwise(_without(lines, F.col(leaving))))
        .select(*others, F.array_join(rest, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(rest)).cast("long").alias("n_dropped")))
