import random

import numpy as np
import pytest
import xxhash

from panelcast.llm import simhash
from tests.llm.rows import BLANKS, DOCS, by_id, documents, lower, prose


def plain_fingerprint(text):
    words = [w for w in BLANKS.split(lower(text)) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(codes, distance=4):
    """Smallest id reachable over all pairs, by label spreading."""
    label = {i: i for i in codes}
    moved = True
    while moved:
        moved = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= distance and label[a] > label[b]:
                    label[a], moved = label[b], True
    return label


def test_fingerprint_matches_its_definition():
    for text in ["", " ", "one", "One two three", "a b c d", "Été   x y z q", "x " * 5000, prose(1, 400)]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_copies_against_all_pairs(spark):
    base = [prose(s, 300) for s in range(6)]
    texts = [*base, *[t + " end" for t in base[:3]], base[0].replace(" ", "\n"), base[0] + " end and more", None, "", "  ", "one"]
    got = by_id(simhash.find_near_copies(documents(spark, texts, "code component")), "fingerprint", "component_id")
    codes = {i: plain_fingerprint(t or "") for i, t in enumerate(texts, 1)}
    want = components(codes)
    assert got == {i: (f"{codes[i]:016x}", want[i]) for i in codes}


@pytest.mark.parametrize("max_group", [16_384, 16])
def test_links_find_every_near_pair(spark, max_group):
    """Chains of fingerprints at and just over the distance, with groups whole and sliced."""
    rnd = random.Random(5)
    codes = {0}
    for _ in range(40):
        code = rnd.getrandbits(64)
        for step in (0, 1, 4, 4, 5, 5):
            for bit in rnd.sample(range(64), step):
                code ^= 1 << bit
            codes.add(code)
    codes |= {1 << b for b in range(64)}
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = simhash.near_links(spark.createDataFrame(signed, "code long"), max_group=max_group).collect()
    label = {c: c for c in codes}
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                moved = True
    assert label == components({c: c for c in codes})


def test_gray_index_adds_up_differing_bits():
    rnd = np.random.default_rng(3)
    codes = np.unique(rnd.integers(0, 1 << 20, 3000).astype(np.uint64))
    index = simhash.GrayIndex(np.zeros(len(codes), np.int64), codes)
    found = {frozenset((int(index.codes[a]), int(index.codes[b]))) for x, y in index.pairs(3) for a, b in zip(x, y)}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    assert found == {frozenset((int(codes[i]), int(codes[j]))) for i, j in zip(*np.nonzero(near)) if i < j}


def test_one_row_per_group_stays(spark):
    text = prose(1, 200)
    rows = [(3, text, "en", "s"), (2, text, "en", "s"), (2, text, "en", "s"), (None, text, "en", "s"),
            (None, prose(2, 200), "en", "s"), (9, prose(3, 200), "en", "s")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS code")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 9]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_ids_near_copies_have(spark):
    """Near copies with different fingerprints, all without an id or all with the same one."""
    for k, doc_id in enumerate([None, 7]):
        base = prose(k, 300)
        texts = [base, base + " end", base + " end and more"]
        assert len({plain_fingerprint(t) for t in texts}) > 1
        docs = spark.createDataFrame([(doc_id, t, "en", "s") for t in texts], DOCS)
        assert simhash.find_near_copies(docs.selectExpr("monotonically_increasing_id() AS doc_id", "text")).select("component_id").distinct().count() == 1
        assert simhash.drop_near_copies(docs).count() == 1
