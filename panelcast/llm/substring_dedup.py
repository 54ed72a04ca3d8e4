"""Removing long passages that an earlier document already has, by level-wise doubling.

The first level looks at windows of half the passage length.  Of these it takes those with the
smallest hash among their neighbours, so equal passages yield equal ones.  Windows that occur
in one document alone end there; only around the others are windows of the full length built
and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import columns, free_name, utf8, written

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in order."""
    x = (a ^ (a >> np.uint64(32))) * _MIX + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def doubled(hashes: np.ndarray, size: int, target: int) -> np.ndarray:
    """Hashes of all windows of ``target`` words from those of ``size``, doubling as far as it goes."""
    while size < target:
        step = min(size, target - size)
        hashes = _mixed(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        size += step
    return hashes


def smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring hashes."""
    size = 1
    while size < span:
        step = min(size, span - size)
        hashes = np.minimum(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        size += step
    return hashes


def _levels(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per full window: the half-length window chosen in it, and its own hash."""
    half = (window + 1) // 2
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    halves = doubled(hashes, 1, half)
    return smallest(halves, window - half + 1), doubled(halves, half, window)


def _whole(words: list[bytes]) -> int:
    """A signed hash of the whole sequence of words."""
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def _choose(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Per document: a hash of all its words and the half-length windows chosen in it."""
    for batch in batches:
        whole, chosen = [], [np.empty(0, np.uint64)]
        for text in batch.column(1):
            words = text.as_py().split()
            whole.append(_whole(words))
            chosen.append(np.unique(_levels(words, window)[0]) if len(words) >= window else chosen[0])
        ends = np.cumsum(list(map(len, chosen)), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(whole, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(chosen).view(np.int64)))],
            ["doc_id", "whole", "chosen"])


def _extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The distinct full windows around each document's repeated half-length ones."""
    for batch in batches:
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for doc_id, text, repeated in zip(*batch.columns):
            words = text.as_py().split()
            if len(words) >= window:
                chosen, full = _levels(words, window)
                found.append(np.unique(full[np.isin(chosen, repeated.values.to_numpy().view(np.uint64))]))
                owners.append(np.full(len(found[-1]), doc_id.as_py(), np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], ["passage", "doc_id"])


def _cut(words: list[bytes], repeated: np.ndarray, window: int) -> list[bytes]:
    """``words`` without those inside a window in ``repeated``, or none if it has the whole text."""
    if len(words) < window:
        return words
    if np.isin(_whole(words), repeated):
        return []
    starts = np.isin(_levels(words, window)[1].view(np.int64), repeated)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[:len(starts)] += starts
    depth[window:window + len(starts)] -= starts
    return [w for w, inside in zip(words, np.cumsum(depth[:-1]).tolist()) if not inside]


def _remove(batches: Iterator[tuple[pa.Array, pa.Array]], window: int) -> Iterator[pa.Array]:
    for texts, repeated in batches:
        kept, before, after = [], [], []
        for text, passages in zip(texts, repeated):
            words = text.as_py().split()
            rest = _cut(words, passages.values.to_numpy(), window) if passages.is_valid else words
            kept.append(b" ".join(rest))
            before.append(len(words))
            after.append(len(rest))
        yield pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(before, pa.int64()), pa.array(np.subtract(before, after), pa.int64())],
            ["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without passages that a smaller doc_id has, plus n_words and n_removed.

    Words are separated by ASCII white space and compared as they are.  A word goes if it lies
    in a run of ``window`` words that also occurs in a document with a smaller doc_id.  All runs
    are judged on the texts as given.  What stays is joined by single spaces.

    Exact copies are settled by one hash per document, so large groups of them cost no more.
    NULL texts have no words and come out empty.  Rows that repeat a doc_id don't take passages
    from each other.  A row without doc_id neither gives nor loses any.  Columns named n_words
    or n_removed are replaced.  Windows are compared by 64-bit hashes.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    marked = written(
        texts.mapInArrow(lambda x: _choose(x, window), "doc_id long, whole long, chosen array<long>"),
        "passages_chosen")
    firsts = written(marked.groupBy("whole").agg(F.min("doc_id").alias("first_id")), "passages_firsts")
    fates = marked.select("doc_id", "whole").join(firsts, "whole")
    copies = fates.where(F.col("doc_id") != F.col("first_id")).select("doc_id", F.col("whole").alias("passage"))

    halves = written(
        marked.join(firsts.select("whole", F.col("first_id").alias("doc_id")), ["whole", "doc_id"], "left_semi")
        .select("doc_id", F.explode("chosen").alias("half")), "passages_halves")
    shared = written(
        halves.groupBy("half").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
        .where("a < b").select("half"), "passages_shared")
    candidates = halves.join(shared, "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))
    full = written(
        texts.join(candidates, "doc_id").select("doc_id", "text", "halves")
        .mapInArrow(lambda x: _extend(x, window), "passage long, doc_id long"), "passages_full")
    origins = written(
        full.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select("passage", "first_id"), "passages_origins")
    later = full.join(origins, "passage").where(F.col("doc_id") > F.col("first_id")).select("doc_id", "passage")

    owner, passages, rest = (free_name(docs, x) for x in ("owner", "passages", "rest"))
    repeated = later.union(copies).groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("passage").alias(passages))

    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        yield from _remove(batches, window)

    cut = F.arrow_udf(remove, "text binary, n_words long, n_removed long").asNondeterministic()
    return (
        docs.join(repeated, F.col("doc_id") == F.col(owner), "left")
        .withColumn(rest, cut(utf8(F.col("text")), F.col(passages)))
        .select(*columns(docs, "text", "n_words", "n_removed"), F.col(f"{rest}.text").cast("string").alias("text"),
                f"{rest}.n_words", f"{rest}.n_removed"))
