"""Rows and plain-Python counterparts shared by the corpus tests.  All texts here are made up."""

import random
import re

BLANKS = re.compile(r"[\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}

DOCS = "doc_id long, text string, lang string, source string"


def lower(text):
    """A-Z alone, as the operators do it."""
    return text.translate(UPPER)


def prose(seed, n):
    """``n`` words that read like no other seed's."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 9))) for _ in range(n))


def documents(spark, texts, extra=""):
    """A documents table: ids from 1 in the order of ``texts``; ``extra`` adds a column with that name."""
    frame = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts, 1)], DOCS)
    for name in extra.split():
        frame = frame.selectExpr("*", f"'own' AS `{name}`")
    return frame


def by_id(frame, *names):
    return {r["doc_id"]: tuple(r[n] for n in names) if len(names) > 1 else r[names[0]] for r in frame.collect()}
