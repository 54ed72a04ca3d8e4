"""SimHash near-duplicates found with a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on whole blocks of bits, so Spark deals them out by
the blocks on which they may agree.  Within a deal they are sorted by Gray rank, which puts
similar ones side by side.  Nodes over neighbours hold the bits that all of them share, upper
nodes the bits shared by their children.  A search adds up differing bits on its way down and
leaves a node, with all below it, as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import columns, free_name, utf8, written
from panelcast.llm.components import connected_components

_BITS = 64
_FANOUT = 8


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of ``text`` (UTF-8) as an unsigned number.

    Words are separated by ASCII white space, A-Z are lower-cased, and each run of ``shingle``
    words is hashed by XXH64, repeats included.  A bit is set if more than half the hashes have
    it.  A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(first[:n].tolist(), ends[-n:].tolist())], np.uint64)
    counts = np.zeros(_BITS, np.int64)
    for i in range(0, n, 65536):
        part = hashes[i:i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.Array], shingle: int) -> Iterator[pa.Array]:
    for texts in batches:
        values = np.fromiter((fingerprint(x.as_py(), shingle) for x in texts), np.uint64, len(texts))
        yield pa.array(values.view(np.int64))


def with_fingerprint(docs: DataFrame, name: str, shingle: int = 4) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long column ``name``."""
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _fingerprints(batches, shingle)

    return docs.withColumn(name, F.arrow_udf(apply, "long").asNondeterministic()(utf8(F.col("text"))))


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest with one tree per group over fingerprints sorted by group and Gray rank."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        order = np.lexsort((_gray_rank(codes), groups))
        self.codes, groups = codes[order], groups[order]
        full = np.full(len(codes), ~np.uint64(0))
        #: From the leaves up: shared bits, their values, first child and the end of the leaves below.
        self.levels = [(full, self.codes, np.arange(len(codes)), np.arange(1, len(codes) + 1))]
        while True:
            masks, values, _, ends = self.levels[-1]
            start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            size = np.diff(np.r_[start, len(groups)])
            if len(self.levels) > 1 and (size == 1).all():
                break
            child = np.flatnonzero((np.arange(len(groups)) - np.repeat(start, size)) % _FANOUT == 0)
            all_set, any_set = np.bitwise_and.reduceat(values, child), np.bitwise_or.reduceat(values, child)
            shared = np.bitwise_and.reduceat(masks, child) & ~(all_set ^ any_set)
            last = np.r_[child[1:], len(groups)] - 1
            self.levels.append((shared, all_set & shared, child, ends[last]))
            groups = groups[child]
        self.tree_of = np.repeat(np.arange(len(size)), np.diff(np.r_[0, self.levels[-1][3]]))

    def pairs(self, distance: int, at_once: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of one group that differ in at most ``distance`` bits."""
        trees = np.bincount(self.tree_of)
        work = np.cumsum(trees[self.tree_of])
        cuts = np.searchsorted(work, np.arange(0, work[-1] + at_once, at_once), side="right")
        for a, b in zip(cuts, np.r_[cuts[1:], len(work)]):
            if a < b:
                yield self._search(np.arange(a, b), distance)

    def _search(self, query: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        node = self.tree_of[query]
        masks, values, _, _ = self.levels[-1]
        differing = np.bitwise_count((self.codes[query] ^ values[node]) & masks[node]).astype(np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            masks, _, child, ends = self.levels[level]
            # Only partners after the query itself: each pair is found once.
            near = (differing <= distance) & (ends[node] > query + 1)
            query, node, differing = query[near], node[near], differing[near]
            first = child[node]
            n = np.r_[child[1:], len(self.levels[level - 1][0])][node] - first
            above = np.repeat(masks[node], n)
            node = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, differing = np.repeat(query, n), np.repeat(differing, n)
            masks, values, _, _ = self.levels[level - 1]
            rest = masks[node] & ~above
            differing = differing + np.bitwise_count((self.codes[query] ^ values[node]) & rest)
        near = (differing <= distance) & (node > query)
        return query[near], node[near]


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``a`` and ``b`` in ``root``, whose entries all point at a tree's root."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def spanning_links(groups: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links than fingerprints that connect, in each group, all that near pairs connect."""
    _, where, n = np.unique(groups, return_inverse=True, return_counts=True)
    several = n[where] > 1
    if not several.any():
        return codes[:0], codes[:0]
    index = GrayIndex(where[several], codes[several])
    root = np.arange(len(index.codes))
    for a, b in index.pairs(distance):
        root = _join_up(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return index.codes[linked], index.codes[root[linked]]


def _links(batches: Iterator[pa.RecordBatch], distance: int, at_once: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Search partitions sorted by group, some whole groups at a time."""
    def found(groups: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        a, b = spanning_links(groups, codes.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    groups, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) < at_once:
            continue
        groups = np.concatenate([groups, *[x.column(0).to_numpy() for x in waiting]])
        codes = np.concatenate([codes, *[x.column(1).to_numpy() for x in waiting]])
        waiting = []
        whole = int(np.searchsorted(groups, groups[-1]))
        if whole:
            yield found(groups[:whole], codes[:whole])
            groups, codes = groups[whole:].copy(), codes[whole:].copy()
    groups = np.concatenate([groups, *[x.column(0).to_numpy() for x in waiting]])
    codes = np.concatenate([codes, *[x.column(1).to_numpy() for x in waiting]])
    if len(groups):
        yield found(groups, codes)


def near_links(codes: DataFrame, distance: int = 4, max_group: int = 16_384) -> DataFrame:
    """Links (a, b) between the distinct values of ``code`` that connect all near ones.

    The 64 bits are cut into ``distance + 2`` blocks; near fingerprints agree on at least two of
    them, and meet in the group of that pair of blocks.  Groups larger than ``max_group`` are
    sliced, and every two slices meet in a task of their own, so no pair is lost.
    """
    blocks = distance + 2
    edges = [round(i * _BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [x - (1 << _BITS) if x >> (_BITS - 1) else x for x in pairs]
    dealt = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(x)) for x in signed])).alias("pair", "bits"))
    large = written(
        dealt.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_group),
        "simhash_large_groups")
    slices = F.ceil(F.coalesce(F.col("n"), F.lit(1)) * 2 / max_group)
    own = F.pmod(F.xxhash64("code"), F.col("slices"))
    meetings = (
        dealt.join(large, ["pair", "bits"], "left").withColumn("slices", slices).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .select(F.xxhash64("pair", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "code"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _links(batches, distance)

    return meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(search, "a long, b long").distinct()


def _classes(marked: DataFrame, distance: int) -> DataFrame:
    """Per distinct code of ``marked`` (doc_id, code): component, component_id and leads.

    ``component_id`` is the component's smallest doc_id; ``leads`` tells whether the code has it.
    """
    codes = written(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash_codes")
    found = written(connected_components(near_links(codes, distance)), "simhash_components")
    classed = written(
        codes.join(found.withColumnRenamed("node", "code"), "code", "left")
        .select("code", "first_id", F.coalesce("component", "code").alias("component")), "simhash_classes")
    least = written(classed.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash_least")
    leads = F.col("first_id").eqNullSafe(F.col("component_id")).alias("leads")
    return written(classed.join(least, "component").select("code", "component", "component_id", leads), "simhash_members")


def find_near_copies(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and linked
    documents share the smallest doc_id that links lead to.  NULL and empty texts have
    fingerprint zero and are linked like others.  Rows that repeat a doc_id stay rows of their
    own.  NULL ids get the smallest id of their component, or NULL if it has none.
    """
    marked = written(
        with_fingerprint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "code", shingle)
        .select("doc_id", "code"), "simhash_fingerprints")
    return marked.join(_classes(marked, distance), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, distance: int = 4, shingle: int = 4) -> DataFrame:
    """One row of ``docs`` per component: one with its smallest doc_id.

    If several rows have that id, or none of the component has any, the smallest fingerprint
    among them decides; of rows that share this too, any one stays.
    """
    code, first = free_name(docs, "code"), free_name(docs, "first_row")
    marked = written(with_fingerprint(docs, code, shingle), "simhash_marked")
    doc_id = F.col("doc_id").cast("long")
    classes = _classes(marked.select(doc_id.alias("doc_id"), F.col(code).alias("code")), distance)
    key = lambda code, doc_id: F.concat_ws(" ", code, F.coalesce(doc_id.cast("string"), F.lit("-")))
    chosen = classes.where("leads").groupBy("component").agg(F.min("code").alias("code"), F.min("component_id").alias("component_id"))
    stay = chosen.select(key(F.col("code"), F.col("component_id")).alias(first))
    return (marked.withColumn(first, key(F.col(code), doc_id)).join(stay, first, "left_semi")
            .dropDuplicates([first]).select(*columns(docs)))
