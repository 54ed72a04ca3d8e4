"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are the benchmark's word windows.  A table of word pairs says how far the search
may jump; only where the jump is zero are the patterns with that ending pair looked up, and a
direct comparison decides.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import alnum_words, columns, free_name, utf8, written


#: A word as in common.WORD_BYTES, and the memory that building and keeping the tables takes for each.
_WORD, WINDOW_BYTES = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+", 80


class Words:
    """The words of all items in one text, with a hash of every word pair.

    ``pairs`` has one entry a word: the pair that starts with it, or for an item's last word that
    word alone.
    """

    def __init__(self, texts: Iterator[bytes]):
        joined, lengths, pairs, counts = bytearray(), array("i"), array("q"), array("q")
        for text in texts:
            words = alnum_words(text)
            counts.append(len(words))
            if words:
                joined += b" ".join(words) + b" "
                lengths.extend(map(len, words))
                pairs.extend(map(hash, zip(words, words[1:])))
                pairs.append(hash((words[-1],)))
        self.text, self.counts = bytes(joined), np.array(counts)
        self.pairs = np.frombuffer(pairs, np.int64) if pairs else np.zeros(0, np.int64)
        starts = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(np.array(lengths) + 1, out=starts[1:])
        self.starts = memoryview(starts)

    def window(self, place: int, length: int) -> bytes:
        return self.text[self.starts[place]:self.starts[place + length] - 1]


class PatternSet:
    """Windows of one length, searched together.

    A window is the place of its first word, so the tables take about 40 bytes for each, however
    long its words.  Equal windows are stored once, with all items that have them.
    """

    def __init__(self, words: Words, length: int, places: np.ndarray, items: np.ndarray):
        self.words, self.length, self.block = words, length, min(2, length)
        last = length - self.block
        self.jump = min(last + 1, 255)

        self.shift_mask = (1 << (4 * len(places)).bit_length()) - 1
        shifts = np.full(self.shift_mask + 1, self.jump, np.uint8)
        for distance in range(last, -1, -1):
            shifts[words.pairs[places + (last - distance)] & self.shift_mask] = min(distance, self.jump)
        self.shifts = shifts.tobytes()

        self.bucket_mask = (1 << len(places).bit_length()) - 1
        bucket = self._bucket(words.pairs[places + last], words.pairs[places]).astype(np.int32)
        whole = np.zeros(len(places), np.int64)
        for k in range(last + 1):
            whole = whole * 1_000_003 + words.pairs[places + k]
        order = np.lexsort((items, whole, bucket))
        places, items, bucket, whole = places[order], items[order], bucket[order], whole[order]
        del order
        new = np.ones(len(places), bool)
        for i in np.flatnonzero((bucket[1:] == bucket[:-1]) & (whole[1:] == whole[:-1])).tolist():
            new[i + 1] = words.window(places[i], length) != words.window(places[i + 1], length)
        del whole
        kept = new.copy()
        kept[1:] |= items[1:] != items[:-1]
        self.places = memoryview(places[new])
        self.items = items[kept]
        self.owners = np.append(np.flatnonzero(new[kept]), len(self.items)).astype(np.int32)
        buckets = np.zeros(self.bucket_mask + 2, np.int32)
        np.cumsum(np.bincount(bucket[new], minlength=self.bucket_mask + 1), out=buckets[1:])
        self.buckets = memoryview(buckets)

    def _bucket(self, last, first):
        return (last + 3 * first) & self.bucket_mask

    def search(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Every occurrence: first word, word after the last, and the window's number."""
        last, length, shifts, mask = self.length - self.block, self.length, self.shifts, self.shift_mask
        start, stop = 0, len(text) - length
        while start <= stop:
            pair = hash(tuple(text[start + last:start + length]))
            shift = shifts[pair & mask]
            if shift == 0:
                bucket, words = self._bucket(pair, hash(tuple(text[start:start + self.block]))), None
                for k in range(self.buckets[bucket], self.buckets[bucket + 1]):
                    words = words or b" ".join(text[start:start + length])
                    if self.words.window(self.places[k], length) == words:
                        yield start, start + length, k
                        break
            start += shift or 1

    def items_with(self, window: int) -> list[int]:
        return self.items[self.owners[window]:self.owners[window + 1]].tolist()


def pattern_sets(texts: Iterator[bytes], window: int) -> list[PatternSet]:
    """The windows of all items; an item with fewer words is one pattern of its own length."""
    words = Words(texts)
    sizes, sets = np.minimum(words.counts, window), []
    first = np.cumsum(words.counts) - words.counts
    for length in np.unique(sizes[sizes > 0]).tolist():
        having = np.flatnonzero(sizes == length)
        windows = words.counts[having] - length + 1
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        places = (np.repeat(first[having], windows) + within).astype(np.int32)
        sets.append(PatternSet(words, length, places, np.repeat(having.astype(np.int32), windows)))
    return sets


@lru_cache(maxsize=1)
def _search_tables(items: Broadcast, window: int) -> list[PatternSet]:
    """Built once in a Python worker and kept from task to task."""
    return pattern_sets((text for _, text in items.value), window)


def _scan(docs: DataFrame, items: list[tuple[str | None, bytes]], window: int, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sets = _search_tables(shared, window)
        for texts in batches:
            out = []
            for text in texts:
                words, spans, found = alnum_words(text.as_py()), [], set()
                for patterns in sets:
                    windows = set()
                    for first, end, k in patterns.search(words):
                        windows.add(k)
                        if spans and spans[-1]["first"] <= first <= spans[-1]["end"]:
                            spans[-1]["end"] = max(end, spans[-1]["end"])
                        else:
                            spans.append({"first": first, "end": end})
                    found.update(*[{shared.value[i][0] for i in patterns.items_with(k)} for k in windows])
                out.append({"n_words": len(words), "spans": spans, "items": sorted(found - {None})})
            yield pa.array(out, kind)

    found = F.arrow_udf(search, "n_words long, spans array<struct<first: long, end: long>>, items array<string>")
    return docs.withColumn(name, found.asNondeterministic()(utf8(F.col("text"))))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        block_bytes: int = 500_000_000) -> DataFrame:
    """``docs`` plus n_words, n_hit and items: words, words inside benchmark windows, item ids.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII characters.  A
    window is ``window`` consecutive words of an item, or a shorter item as a whole.  ``items``
    is sorted, without repeats.

    The benchmark goes to the tasks in blocks whose search tables take about ``block_bytes`` of
    memory in each Python worker; a larger one is searched for in several passes over the
    documents, with the same result.

    NULL texts have no words; items with no words are never found.  Items with a NULL id count in
    n_hit like others, but have no id to list.  Repeated documents and items are treated each on
    its own.  Columns of ``docs`` named n_words, n_hit or items are replaced.
    """
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), utf8(F.col("text")).alias("text"))
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD))
    size = known.agg(F.sum(3 * F.octet_length("text") + WINDOW_BYTES * n_words)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    kept = columns(docs, "n_words", "n_hit", "items")
    names, result = [], docs
    for k in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        names.append(free_name(result, f"found_{k}"))
        result = _scan(result, [(r["item_id"], bytes(r["text"])) for r in part], window, names[-1])
        if blocks > 1:
            result = written(result, "benchmark_search")
    spans = F.array_sort(F.concat(*[F.col(f"{n}.spans") for n in names]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    items = F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names])))
    return result.select(*kept, F.col(f"{names[0]}.n_words").alias("n_words"), covered.alias("n_hit"),
                         items.alias("items"))
