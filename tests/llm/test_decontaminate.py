import random
import tracemalloc

from panelcast.llm.decontaminate import WINDOW_BYTES, find_benchmark_text, pattern_sets
from tests.llm.rows import WORDS, by_id, documents, lower, prose


def expected(texts, items, window=10):
    windows = {}
    for item, text in items:
        words = WORDS.findall(lower(text or ""))
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    out = {}
    for i, text in enumerate(texts, 1):
        words, hit, found = WORDS.findall(lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    found |= windows[tuple(words[k:k + size])] - {None}
                    hit |= set(range(k, k + size))
        out[i] = (len(words), len(hit), sorted(found))
    return out


ITEMS = [
    ("q1", prose("q1", 40)), ("q2", f"{prose('q1', 14)} {prose('q2', 14)}"), ("q3", "What is it?"), ("q4", "ten " * 12),
    ("q5", None), ("q6", " ?! "), ("q7", "Éclair"), (None, prose("none", 20)), ("q1", prose("q1", 40)), ("q8", "a b a b a b a b a b a b")]
TEXTS = [
    f"{prose(1, 30)} {prose('q1', 40)} {prose(2, 30)}", prose("q1", 9), prose("q1", 10).upper(), "so WHAT -- is... it", "ten " * 30,
    None, "", "!!", "un éclair", "un Éclair", prose("none", 20), "b a b a b a b a b a b a b", prose(3, 20_000) + " what is it",
    prose("q1", 14) + "\n" + prose("q2", 14)]


def test_windows_against_a_plain_search(spark):
    found = find_benchmark_text(documents(spark, TEXTS, "found_0 items"), documents_of(spark, ITEMS))
    assert by_id(found, "n_words", "n_hit", "items") == expected(TEXTS, ITEMS)
    assert "found_0" in found.columns


def documents_of(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


def test_a_large_benchmark_is_searched_in_blocks(spark):
    found = find_benchmark_text(documents(spark, TEXTS), documents_of(spark, ITEMS), block_bytes=8_000)
    assert by_id(found, "n_words", "n_hit", "items") == expected(TEXTS, ITEMS)


def test_few_words_give_many_partial_matches(spark):
    rnd = random.Random(9)
    text = lambda n: " ".join(rnd.choice("abc") for _ in range(n))
    texts, items = [text(300) for _ in range(20)], [(f"i{k}", text(rnd.randint(1, 9))) for k in range(40)]
    found = find_benchmark_text(documents(spark, texts), documents_of(spark, items), window=5)
    assert by_id(found, "n_words", "n_hit", "items") == expected(texts, items, 5)


def test_search_tables_stay_small():
    texts = [prose(k, 300).encode() for k in range(300)]
    tracemalloc.start()
    pattern_sets(iter(texts), 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < WINDOW_BYTES * 300 * 300 + 3 * sum(map(len, texts)) + 1_000_000


def test_windows_that_many_items_share(spark):
    shared = prose("shared", 12)
    items = [(f"i{k:04}", f"{shared} {prose(k, 3)}") for k in range(2000)]
    texts = [" ".join([shared] * 50), prose("shared", 11), "ten " * 5000]
    found = find_benchmark_text(documents(spark, texts), documents_of(spark, [*items, ("ten", "ten " * 3000)]))
    assert by_id(found, "n_words", "n_hit", "items") == {
        1: (600, 600, [i for i, _ in items]), 2: (11, 11, [i for i, _ in items]), 3: (5000, 5000, ["ten"])}


def test_items_without_an_id_count_as_hits(spark):
    found = find_benchmark_text(documents(spark, [prose("none", 20)]), documents_of(spark, [(None, prose("none", 20))])).first()
    assert (found.n_hit, found["items"]) == (20, [])


def test_empty_tables(spark):
    docs, items = documents(spark, ["what is it"]), documents_of(spark, ITEMS)
    assert find_benchmark_text(docs, items.limit(0)).first().n_hit == 0
    assert find_benchmark_text(docs.limit(0), items).count() == 0
