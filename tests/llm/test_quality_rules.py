import re
from collections import defaultdict

import pytest

from panelcast.llm import quality_rules as rules
from tests.llm.rows import BLANKS, DOCS, by_id, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    lines = [x for x in text.split("\n") if WORD.search(x)]
    for line in lines:
        repeated += line in seen
        seen.add(line)
    starts, covered = defaultdict(list), set()
    for i in range(len(words) - 7):
        starts[tuple(words[i:i + 8])].append(i)
    for places in starts.values():
        if len(places) > 1:
            covered.update(i + k for i in places for k in range(8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), repeated, len(covered))


def test_measures_against_plain_counts(spark):
    passage = prose(1, 9)
    texts = [
        None, "", " \n\t ", "one", prose(2, 7), prose(3, 8), f"{passage} {passage}", f"{passage} x {passage} y {passage}",
        "a " * 30, "a b " * 12, "x\nx\n\nx \n x\nx", "# one | two <b>&amp;</b> $5 *%\n\n", "é ü ß 漢字 \x0b\x0c end",
        " x\nx\ny \ny", "\n".join([prose(4, 12)] * 3), prose(5, 60_000) + " " + prose(5, 40), "word\n" * 50_000]
    got = by_id(rules.measure(documents(spark, texts, "whole_text word_list n_words")), *rules.MEASURES)
    assert got == {i: counts(t) for i, t in enumerate(texts, 1)}


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up texts: in source 'code' every word has a symbol, in 'news' none but in one text."""
    plain = [prose(i, 40 + i % 9) for i in range(240)]
    marked = ["# " + BLANKS.sub(" # ", t) for t in plain]
    rows = [(i, t, "en", "news") for i, t in enumerate(plain)] + [(1000 + i, t, "en", "code") for i, t in enumerate(marked)]
    return rows + [(2000, marked[0], "en", "news"), (2001, marked[1], "en", "code"), (2002, "too short", "en", "news"),
                   (2003, f"{plain[0]} {plain[0]}", "en", "news"), (2004, None, None, None), (2005, plain[3], "xx", None)]


def test_limits_follow_the_source(spark, sources):
    measured = rules.measure(spark.createDataFrame(sources, DOCS)).drop("text")
    got = by_id(rules.judge(measured), "base_failed", "failed_rules", "kept")
    assert got[2000] == (False, ["symbols_per_word"], False)
    assert got[2001] == (False, [], True)
    assert got[2002][0] and got[2003][0] and got[2004] == (True, [], False)
    assert got[2005] == (False, [], True)
    assert all(got[i][2] for i in [*range(240), *range(1000, 1240)])


def test_small_groups_take_wider_limits(spark, sources):
    measured = rules.measure(spark.createDataFrame(sources, DOCS))
    limits = {(r.lang, r.source): r.asDict() for r in rules.group_limits(measured).collect()}
    own, alone = limits["en", "news"], limits["xx", None]
    assert own["high_symbols_per_word"] == pytest.approx(0.3)
    assert alone["high_symbols_per_word"] > 1
    few = rules.group_limits(measured.limit(5)).first()
    assert few["high_word_length"] is None
    assert rules.judge(measured.where("doc_id < 5")).where("kept").count() == 5


def test_empty_table_clashing_names_and_repeated_rows(spark):
    docs = documents(spark, [prose(1, 30)] * 2, "kept group_lang high_word_length base_failed")
    judged = rules.judge(rules.measure(docs.union(docs)))
    assert judged.count() == 4 and judged.where("kept").count() == 4
    assert {"group_lang", "high_word_length"} <= set(judged.columns) and len(set(judged.columns)) == len(judged.columns)
    assert rules.judge(rules.measure(docs.limit(0))).count() == 0


def test_runs_without_python(spark):
    plan = rules.judge(rules.measure(documents(spark, ["a", "b"])))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
