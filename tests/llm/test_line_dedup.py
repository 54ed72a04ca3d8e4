import time
from collections import defaultdict

from panelcast.llm.line_dedup import drop_common_lines
from tests.llm.rows import DOCS, by_id, documents, lower

BLANKS = " \t\n\x0b\x0c\r"


def expected(texts):
    held = defaultdict(set)
    key = lambda line: lower(line.strip(BLANKS))
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_against_a_dictionary(spark):
    menu = "Home | About | Contact | Imprint"
    texts = [
        f"{menu}\nfirst text", f"second text\n\t {menu.upper()} \r\n\nend", f"{menu}\n{menu}\nthird", f"{menu}",
        "short menu\nx", "short menu\ny", "short menu\nz", None, "", "\n\n", f"line of twenty chars\n{menu}",
        "line of twenty chars", "line of twenty chars\n", "Été à la mer, très loin\na",
        "été à la mer, très loin", "Été à la mer, très LOIN",
        "Été à la mer, très loin", "word " * 100_000]
    got = by_id(drop_common_lines(documents(spark, texts, "holder n_lines")), "text", "n_lines", "n_dropped")
    assert got == expected(texts)


def test_repeated_ids_are_one_document_and_missing_ids_stay(spark):
    line = "a line that many documents have"
    rows = [(1, line, "en", "s"), (1, line, "en", "s"), (None, line, "en", "s"), (2, line, "en", "s")]
    docs = spark.createDataFrame(rows, DOCS)
    assert [r.n_dropped for r in drop_common_lines(docs).collect()] == [0] * 4
    more = drop_common_lines(docs.union(spark.createDataFrame([(3, line, "en", "s")], DOCS)))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in more.collect()) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_very_many_shared_lines(spark):
    """Looking each line up in a list would take hours here."""
    text = "\n".join(f"shared line number {i}" for i in range(400_000))
    began = time.monotonic()
    got = by_id(drop_common_lines(documents(spark, [text + "\nown", text, text])), "text", "n_dropped")
    assert got[1] == ("own", 400_000) and got[2] == ("", 400_000) and got[3] == (text, 0)
    assert time.monotonic() - began < 120


def test_runs_without_python(spark):
    plan = drop_common_lines(documents(spark, ["a", "b"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
