"""The corpus jobs over one small table, checksums included, against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from panelcast.llm import queries
from tests.llm.rows import BLANKS, WORDS, by_id, documents, lower, prose

BLANK = " \t\n\x0b\x0c\r"
PASSAGE, ITEM, SHORT_ITEM = prose("passage", 70), prose("item", 14), "Zwölf kleine Enten"
LINE = "Follow us for more: NEWS every day"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split(text):
    return [w for w in BLANKS.split(text or "") if w]


def made_up_texts():
    """Texts invented for the test: copies, shared lines and passages, benchmark text, names of licences, oddities."""
    rnd, texts = random.Random(8), [None, "", " \n\t", "one", " ", "a\x07b", PASSAGE, f"x {PASSAGE} y"]
    for i in range(40):
        parts = [prose(i, rnd.randint(5, 60)).capitalize()]
        parts += rnd.sample([LINE, f"  {LINE.lower()}\r", LINE.upper() + "\t", "short line", PASSAGE[rnd.randint(0, 40):], ITEM.upper(),
                             f"¡{SHORT_ITEM}!", "Under the MIT License, or CC-BY.", "GNU General Public  License\nApache license",
                             "again and again " * 12, "# | $ <b>"], rnd.randint(0, 4))
        rnd.shuffle(parts)
        texts.append("\n".join(parts))
    texts += [re.sub(" ", "  ", texts[9]), texts[9] + " ", texts[10], texts[11] + " more", texts[12].replace("a", "A"), f"{ITEM}, {SHORT_ITEM}"]
    return dict(enumerate(texts, 1))


TEXTS = made_up_texts()
BENCHMARK = [("q1", ITEM), ("q10", SHORT_ITEM), ("q2", prose("absent", 12)), ("q3", ""), ("q4", None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS.values()).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_document_copies(spark, root):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[BLANKS.sub(" ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), sha(text)) for text, g in groups.items() for i in g}
    assert by_id(queries.document_copies(spark, root), "keep_id", "group_size", "kept", "text_sha256") == want


def test_common_lines(spark, root):
    lines = {i: (text or "").split("\n") for i, text in TEXTS.items()}
    key, holders = lambda line: lower(line.strip(BLANK)), defaultdict(set)
    for i, found in lines.items():
        for line in found:
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or i == max(holders[key(line)])
    want = {}
    for i, found in lines.items():
        kept = [x for x in found if stays(i, x)]
        want[i] = (len(found), len(found) - len(kept), sha("\n".join(kept)))
    assert sum(w[1] for w in want.values()) > 10
    assert by_id(queries.common_lines(spark, root), "n_lines", "n_dropped", "kept_sha256") == want


def test_benchmark_leaks(spark, root):
    windows = defaultdict(set)
    for item, text in BENCHMARK:
        words = WORDS.findall(lower(text or ""))
        for at in range(max(len(words) - 9, min(1, len(words)))):
            windows[tuple(words[at:at + 10])].add(item)
    want = {}
    for i, text in TEXTS.items():
        words, hit, items = WORDS.findall(lower(text or "")), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= names
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert {w[2] for w in want.values()} == {0, 1, 2}
    assert by_id(queries.benchmark_leaks(spark, root), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_copies(spark, root):
    prints = {}
    for i, text in TEXTS.items():
        words = split(lower(text or ""))
        shingles = [" ".join(words[at:at + 4]) for at in range(max(len(words) - 3, min(1, len(words))))]
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    want = {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert by_id(queries.near_copies(spark, root), "fingerprint", "component_id") == want


def test_document_licenses(spark, root):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = {}
    for i, text in TEXTS.items():
        words = WORDS.findall(lower(text or ""))
        places = [(at, label) for name, label in names.items() for at in range(len(words))
                  if words[at:at + len(name.split())] == name.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                   ",".join(sorted({label for _, label in places})))
    assert {w[4] for w in want.values()} > {"", "apache,gpl", "cc-by,mit"}
    assert by_id(queries.document_licenses(spark, root), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_repeated_passages(spark, root):
    words, first = {i: split(text) for i, text in TEXTS.items()}, {}
    windows = lambda i: ((at, tuple(words[i][at:at + 50])) for at in range(len(words[i]) - 49))
    for i in sorted(words):
        for _, window in windows(i):
            first.setdefault(window, i)
    want = {}
    for i, own in words.items():
        gone = {at + k for at, window in windows(i) if first[window] < i for k in range(50)}
        want[i] = (len(own), len(gone), sha(" ".join(w for at, w in enumerate(own) if at not in gone)))
    assert any(w[1] for w in want.values())
    assert by_id(queries.repeated_passages(spark, root), "n_words", "n_removed", "kept_sha256") == want


def test_quality_counts(spark, root):
    want = {}
    for i, text in TEXTS.items():
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        seen = Counter(tuple(words[at:at + 8]) for at in range(len(words) - 7))
        repeated = {at + k for at in range(len(words) - 7) if seen[tuple(words[at:at + 8])] > 1 for k in range(8)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                   len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    got = queries.quality_verdicts(spark, root)
    assert by_id(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("base_failed AND kept").count() == 0
