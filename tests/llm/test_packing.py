import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import packing
from tests.llm.rows import DOCS, documents, prose

TEXTS = ["", None, "One, two... 3!", "don't <|endoftext|> STOP", "Ünïcödé Σίσυφος İstanbul 日本", "\x1c a\x1fb", "a\u058cb", "word " * 9000,
         "x" * 30_000, prose(1, 2000), *[prose(k, 40 * k) for k in range(1, 40)], "same", "same"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_and_places(spark, vocabulary):
    docs = documents(spark, TEXTS, "piece ids")
    places = packing.pack_documents(docs, vocabulary).toPandas()
    plain, want = Tokenizer.from_file(vocabulary), set()
    for i, text in enumerate(TEXTS, 1):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want |= {(i, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes())) for k in range(0, len(ids), 4096)}
    assert set(places[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    for _, rows in places.sort_values("offset").groupby("sequence_id"):
        assert [*rows.offset, rows.length.sum()] == [0, *rows.length.cumsum()] and rows.length.sum() <= 4096
    assert places.sequence_id.nunique() <= 1.1 * places.length.sum() / 4096 + 1


def test_assembled_sequences_hold_every_piece(spark, vocabulary):
    docs = documents(spark, TEXTS)
    pieces = packing.tokenised_pieces(docs, vocabulary)
    places = packing.pack_documents(docs, vocabulary)
    packed = {r.sequence_id: bytes(r.ids) for r in packing.assemble(pieces, places).collect()}
    for r in places.collect():
        assert zlib.crc32(packed[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]) == r.ids_crc32


def test_repeated_and_missing_ids_are_documents_of_their_own(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a", "en", "s"), (1, "a", "en", "s"), (None, "a", "en", "s")], DOCS)
    places = packing.pack_documents(docs, vocabulary).collect()
    assert sorted(r.offset for r in places) == [0, 2, 4]
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abAB19.,'!- \n\tßÉé́ΣσςİiñN日ﬁ½²\u200d\u0085\xa0\x1c<|>_#"), max_size=40))
def test_remembered_words_encode_like_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing._encoder(path)
    assert encoder.encode([text, text])[1] == encoder._plain(text)


def test_every_ascii_character_encodes_like_whole_texts(vocabulary):
    """Control characters too, alone and inside words."""
    encoder = packing.WordEncoder(vocabulary)
    texts = [form.format(chr(i)) for i in range(128) for form in ("{}", "ab{} cd", "a{0}{0}b", "1{}.", "é{}")]
    assert encoder.encode(texts) == [encoder._plain(x) for x in texts]


def test_best_fit_with_few_open_sequences():
    """The tightest open sequence takes a piece; with too many open, the fullest closes."""
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (5, 8, 9, 5)] == [(2, 0), (3, 0), (4, 0), (2, 5)]
    assert [bins.place(n) for n in (10, 1)] == [(5, 0), (4, 9)]
