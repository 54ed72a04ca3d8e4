"""Packing tokenised documents into sequences of fixed length by bounded-space best-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_ids
from unicodedata import category, is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm.common import written


class WordEncoder:
    """Token ids of whole texts, with those of each word kept for the next time it occurs.

    The vocabularies meant here drop white space and encode runs of letters, single digits and
    runs of other characters apart from each other, in lower case.  So a new word is put
    together from parts that may be known already.  Words whose case, accents or unassigned
    characters change their parts are left to the tokenizer.  Ids are little-endian unsigned 32-bit numbers, equal to
    those of ``encode(text, add_special_tokens=False)``.
    """

    #: Special tokens, and separators that split() would drop: such a text is encoded in one go.
    _WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
    _PART = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str, remembered: int = 500_000):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            # Only printable ASCII stands for itself in the vocabulary; control characters do not.
            as_bytes = part if part.isascii() and part.isprintable() else self.bytes.pre_tokenize_str(part)[0][0]
            ids = [x.id for x in self.tokenizer.model.tokenize(as_bytes)]
            known = self.parts[part] = pack_ids(f"<{len(ids)}I", *ids)
        return known

    def _learn(self, new: set[str]) -> None:
        if len(self.words) + len(new) > self.remembered:
            self.words.clear()
        if len(self.parts) + len(new) > self.remembered:
            self.parts.clear()
        for word in new:
            if "'" in word or not word.isascii() and (
                    "\u0130" in word or "\u03a3" in word or not is_normalized("NFC", word) or "Cn" in map(category, word)):
                self.words[word] = self._plain(word)
            elif (low := word.lower()).isalpha():
                self.words[word] = self._part(low)
            elif low[:-1].isalpha() and low[-1] in ".,":
                self.words[word] = self._part(low[:-1]) + self._part(low[-1])
            else:
                self.words[word] = b"".join([self._part(x) for x in self._PART.findall(low)])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if any(mark in x for mark in self._WHOLE) else x.split() for x in texts]
        words = set().union(*[x for x in split if x])
        missing = words.difference(self.words)
        if missing:
            self._learn(missing if len(self.words) + len(missing) <= self.remembered else words)
        find = self.words.__getitem__
        return [self._plain(x) if w is None else b"".join(map(find, w)) for x, w in zip(texts, split)]


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, ids) with each document's tokens.

    A document is its text's ids and then ``end_id``; only one longer than ``size`` is cut, into
    pieces of ``size`` and a last one that may be shorter.  ``ids`` is binary, little-endian
    unsigned 32-bit.  ``tokenizer`` is a file that executors can read.  A NULL or empty text is
    ``end_id`` alone.  Rows that repeat a doc_id, or have none, are documents of their own.
    """
    width = 4 * size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in (x.slice(i, 256) for x in batches for i in range(0, x.num_rows, 256)):
            rows, texts = [], batch.column(1).fill_null("").to_pylist()
            for doc_id, ids in zip(batch.column(0), encoder.encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id.as_py(), k, at // 4, len(part) // 4, zlib.crc32(part), part))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


class OpenSequences:
    """At most ``limit`` partly filled sequences, found by their free space.

    Bit f of ``spaces`` is set while some open sequence has f tokens free, so the tightest fit
    for a piece is the lowest set bit at or above its length.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.spaces, self.by_space, self.open, self.made = 0, [[] for _ in range(size + 1)], 0, 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens and the offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            sequence, space, self.made = self.made, self.size, self.made + 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def pack(pieces: DataFrame, size: int = 4096, open_sequences: int = 1024, pieces_per_task: int = 100_000) -> DataFrame:
    """``pieces`` plus sequence_id and offset: where each piece lies in sequences of ``size``.

    ``pieces`` needs doc_id, piece and length (1 to ``size``).  Each task packs about
    ``pieces_per_task`` pieces in a fixed shuffled order, so a rerun after a lost executor gives
    the same sequences.  Pieces in one sequence follow each other without gaps.  Sequence ids
    are unique, not consecutive.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    schema = pieces.schema.simpleString()[len("struct<"):-1]
    length = pieces.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(size, open_sequences)
        for batch in batches:
            found = [sequences.place(n) for n in batch.column(length).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in found], pa.int64()), pa.array([o for _, o in found], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece", "length")
    return (pieces.repartition(tasks, order).sortWithinPartitions(order, *pieces.columns)
            .mapInArrow(place, f"{schema}, sequence_id: long, offset: long"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 4096) -> DataFrame:
    """Where every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Tokens are made once per task and dropped after their checksum is taken; only lengths are
    shuffled.  :func:`assemble` puts ids and places together.
    """
    pieces = written(tokenised_pieces(docs, tokenizer, end_id, size).drop("ids"), "packing_pieces")
    return pack(pieces, size)


def assemble(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, doc_ids and ids (binary), pieces joined in order.

    ``pieces`` comes from :func:`tokenised_pieces`, ``places`` from :func:`pack_documents`; both
    must hold each doc_id once.
    """
    parts = pieces.select("doc_id", "piece", "ids").join(places, ["doc_id", "piece"])
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return parts.groupBy("sequence_id").agg(held.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))
