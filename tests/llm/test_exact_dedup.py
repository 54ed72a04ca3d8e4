import hashlib

from panelcast.llm.exact_dedup import DigestIndex, drop_copies, find_copies
from panelcast.session import run_folder
from tests.llm.rows import BLANKS, DOCS, by_id, documents


def fresh(spark):
    return DigestIndex(spark, run_folder(spark, "digest_index"), buckets=4)


def test_copies_against_a_dictionary(spark):
    texts = ["a b", "a \t\n b", None, "", "a  b ", "a b", "A b", " ", "x" * 300_000, "x" * 300_000, "a b"]
    got = by_id(find_copies(documents(spark, texts, "digest keep_id"), fresh(spark)),
                "keep_id", "group_size", "kept", "text_sha256")
    groups = {}
    for i, t in enumerate(texts, 1):
        groups.setdefault(BLANKS.sub(" ", t or ""), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert got == want


def test_index_remembers_earlier_batches(spark):
    path = run_folder(spark, "digest_index")
    first = documents(spark, ["old", "older"])
    assert drop_copies(first, DigestIndex(spark, path, buckets=4)).count() == 2
    later = spark.createDataFrame([(7, "old", "en", "s"), (8, "new", "en", "s"), (0, "new", "en", "s")], DOCS)
    got = by_id(find_copies(later, DigestIndex(spark, path, buckets=4)), "keep_id", "kept")
    assert got == {7: (1, False), 8: (0, False), 0: (0, True)}
    assert DigestIndex(spark, path, buckets=4).entries().count() == 3


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "en", "s"), (1, "a", "en", "s"), (None, "a", "en", "s"), (None, "b", "en", "s"), (None, "b", "en", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = find_copies(docs, fresh(spark)).where("kept").collect()
    assert sorted((r.doc_id is None, r.group_size) for r in kept) == [(False, 3), (True, 2)]
    assert sorted(r.text for r in drop_copies(docs, fresh(spark)).collect()) == ["a", "b"]


def test_empty_table_and_own_columns(spark):
    docs = documents(spark, ["a", "a"], "copy_key digest")
    kept = drop_copies(docs, fresh(spark))
    assert kept.columns == docs.columns and kept.collect() == docs.where("doc_id = 1").collect()
    assert find_copies(docs.limit(0), fresh(spark)).count() == 0
