"""Grouping words with their spelling variants, by words over a small alphabet.

Letters are mapped to a few symbols.  All strings one edit away from a word are then few enough
to write out, and two words one edit apart always meet: what separates them separates their short
forms by one edit or none.  Words that meet are compared letter by letter.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import ascii_lower, written

_SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row for each run of Latin letters in the whole ``text``.

    Letters are A-Z, a-z and U+00C0 to U+00FF; A-Z alone are lower-cased.  NULL has no words.
    """
    split = F.split(ascii_lower(F.col("text").cast("string")), r"[^a-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(split).alias("word")).where("word != ''")


def _alphabet(words: DataFrame, symbols: int) -> dict[str, str]:
    """A symbol for each character, dealt so that all symbols are about equally common."""
    counts = (words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
              .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect())
    load = [(0, s) for s in _SYMBOLS[:symbols]]
    dealt = {}
    for row in counts:
        total, symbol = load[0]
        dealt[row["letter"]] = symbol
        heapq.heapreplace(load, (total + row["count"], symbol))
    return dealt


def _one_edit_away(short: Column, symbols: str) -> Column:
    """``short`` and every string over ``symbols`` one edit away from it, each once."""
    put = F.array(F.lit(""), *map(F.lit, symbols))
    head = lambda i: F.substring(short, F.lit(1), i)
    tail = lambda i: F.substring(short, i + 1, F.length(short))
    replaced = F.transform(F.sequence(F.lit(1), F.length(short)),
                           lambda i: F.transform(put, lambda s: F.concat(head(i - 1), s, tail(i))))
    inserted = F.transform(F.sequence(F.lit(0), F.length(short)),
                           lambda i: F.transform(put, lambda s: F.concat(head(i), s, tail(i))))
    return F.array_distinct(F.flatten(F.concat(replaced, inserted)))


def near_words(vocabulary: DataFrame, symbols: int | None = None) -> DataFrame:
    """Rows (word, near, near_n): every two words of ``vocabulary`` (word, n) one edit apart, both ways.

    An edit inserts, deletes or replaces one character.  ``symbols`` is the size of the small
    alphabet, at most 36.  By default it grows with the seventh root of the vocabulary, so that
    about as few words share a short form in a large vocabulary as in a small one.
    """
    if symbols is None:
        symbols = min(len(_SYMBOLS), 2 + int(vocabulary.count() ** (1 / 7)))
    dealt = _alphabet(vocabulary, symbols)
    used = "".join(sorted(set(dealt.values())))
    letters = "".join(dealt)
    short = F.translate("word", letters, "".join(dealt.values())) if letters else F.col("word")
    forms = vocabulary.select("word", "n", short.alias("short"))
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the few rows grow hundredfold
    sought = forms.repartition(tasks).select("word", F.explode(_one_edit_away(F.col("short"), used)).alias("short"))
    met = sought.join(forms.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "short"), "short")
    apart = F.levenshtein("word", "near", 1)
    return met.where((F.abs(F.length("word") - F.length("near")) <= 1) & (apart == 1)).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each chain of (word, form) ends; every round doubles the steps taken."""
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_links")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(
            links.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling_links")
    return links.select("word", "root")


def group_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """The likely proper form of every word: columns word, form, root, n, n_near and form_n.

    ``words`` has one row per occurrence, in the column ``word``.  Words of fewer than
    ``shortest`` characters or ``fewest`` occurrences (``n``) take no part; NULL is no word.

    ``n_near`` counts the words one edit away.  The commonest of them, and of equally common ones
    the first by code points, is the word's ``form`` if it occurs at least ``times`` times as
    often as the word itself; otherwise ``form`` and ``form_n`` are NULL.  ``root`` is the last of
    a word's form, that one's form and so on, or the word itself.  With ``times`` over 1, forms
    grow ever more common, so this ends.
    """
    vocabulary = written(
        words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= fewest), "spelling_vocabulary")
    best = (near_words(vocabulary).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n")))
    common = F.col("near_n") >= times * F.col("n")
    found = written(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")),
        "spelling_forms")
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
