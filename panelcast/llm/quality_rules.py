"""Quality rules for texts whose limits follow the texts themselves, with built-in functions only.

What counts as an odd word length or as too many symbols differs between languages and sources.
So every rule's limits come from quantile sketches of its measure, one for each language and
source; sketches of small groups give way to those merged over the language, then over all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import columns, free_name, written

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A text fails where ``over / under`` is far from the middle of its group.

    ``slack`` is the least distance of a limit from the median, for groups in which nearly all
    texts have the same value.
    """

    over: str
    under: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.col(self.over) / F.when(F.col(self.under) > 0, F.col(self.under))


RULES = {
    "word_length": Rule("word_chars", "n_words", slack=3.0, two_sided=True),
    "symbols_per_word": Rule("n_symbols", "n_words", slack=0.3),
    "repeated_lines": Rule("n_dup_lines", "n_lines", slack=0.3),
    "repeated_words": Rule("n_repeat_words", "n_words", slack=0.3),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""
    def windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - (_WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(word_hashes, i, _WINDOW)))

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = F.sort_array(F.transform(_let(ordered, repeats), lambda x: x["at"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda a, s: F.struct(
            (a["n"] + s + _WINDOW - F.greatest(s, a["end"])).alias("n"), (s + _WINDOW).alias("end")), lambda a: a["n"])

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) < _WINDOW, 0).otherwise(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` plus the counts that the rules use, taken from the whole ``text``.

    - n_words: runs of anything but ASCII white space; word_chars: their characters
    - n_symbols: characters of ``#*$%&|<>``
    - n_lines: lines with a word; n_dup_lines: those equal to an earlier line
    - n_repeat_words: words in windows of eight that occur twice or more, the first included

    A NULL text counts as empty and has zeros.  Columns with these names are replaced.
    """
    text, words = free_name(docs, "whole_text"), free_name(docs, "word_list")
    trimmed = F.btrim(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_BLANKS))
    nothing = F.array().cast("array<string>")
    split = docs.select(*columns(docs, *MEASURES), trimmed.alias(text)).withColumn(
        words, F.when(F.col(text) == "", nothing).otherwise(F.split(text, r"[\x20\x09-\x0D]+")))
    # Trimming took white space from the first and the last line, which must be compared as they were.
    lines = F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"),
                     lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    counts = free_name(docs, "line_counts")
    counted = split.withColumn(counts, line_counts)
    return counted.select(
        *columns(docs, *MEASURES),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.col(f"{counts}.n").cast("long").alias("n_lines"),
        (F.col(f"{counts}.n") - F.col(f"{counts}.different")).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(words)).cast("long").alias("n_repeat_words"))


def group_limits(measured: DataFrame, rules: dict[str, Rule] = RULES, least_documents: int = 100,
                 tail: float = 0.1, width: float = 4.0, sketch_size: int = 800) -> DataFrame:
    """The limits of every rule for each ``lang`` and ``source``: columns low_<rule> and high_<rule>.

    A limit lies ``width`` spreads from the median, at least the rule's slack; the spread is the
    distance from the median to the ``tail`` quantile on that side.  Groups of fewer than ``least_documents`` texts with words
    take the limits of their language, or those of the whole table if that is as small.  With
    fewer in the whole table, limits are NULL: too little is known to judge by.

    All texts count.  Sketches choose at random which values they keep, so limits can differ
    between runs by about one part in ``sketch_size`` of the ranks; the result is written once.
    """
    n, names = F.sum("n").alias("n"), list(rules)
    values = measured.select("lang", "source", *[r.value().alias(k) for k, r in rules.items()])
    groups = written(
        values.groupBy("lang", "source").agg(
            F.count(names[0]).alias("n"), *[F.kll_sketch_agg_double(k, sketch_size).alias(k) for k in names]),
        "quality_sketches")
    merged = [F.kll_merge_agg_double(k, sketch_size).alias(k) for k in names]

    def limits(level: DataFrame, *keys: str) -> DataFrame:
        out = []
        for name, rule in rules.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (tail, 0.5, 1 - tail))
            below = middle - F.greatest(width * (middle - low), F.lit(rule.slack))
            above = middle + F.greatest(width * (high - middle), F.lit(rule.slack))
            out += [(below if rule.two_sided else F.lit(None).cast("double")).alias(f"low_{name}"), above.alias(f"high_{name}")]
        return level.select(*keys, F.when(F.col("n") >= least_documents, F.struct(*out)).alias("limits"))

    whole = limits(groups.agg(n, *merged)).select("limits.*").first().asDict()
    language = limits(groups.groupBy("lang").agg(n, *merged), "lang").select(
        F.col("lang").alias("of_lang"), F.col("limits").alias("wider"))
    chosen = limits(groups, "lang", "source").join(language, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    return written(
        chosen.select("lang", "source", F.coalesce("limits", "wider").alias("limits")).select(
            "lang", "source", *[F.when(F.col("limits").isNull(), F.lit(v).cast("double"))
                                .otherwise(F.col(f"limits.{k}")).alias(k) for k, v in whole.items()]),
        "quality_limits")


def judge(measured: DataFrame, rules: dict[str, Rule] = RULES, fewest_words: int = 20,
          repeated_percent: int = 30, **limits) -> DataFrame:
    """``measured`` plus base_failed, failed_rules and kept.

    ``base_failed``: fewer than ``fewest_words`` words, or more than ``repeated_percent`` % of them
    in repeated windows.  ``failed_rules`` names the rules by whose limits for the row's ``lang``
    and ``source`` it fails; NULL is a group like others.  ``kept`` is true if nothing failed.

    ``measured`` is what ``measure`` returns; it is read twice, so write it first.  ``limits`` are
    the options of ``group_limits``.  Rows that repeat are judged each on their own.  Columns
    named base_failed, failed_rules or kept are replaced.
    """
    of_group = group_limits(measured, rules, **limits)
    names = {c: free_name(measured, f"group_{c}") for c in of_group.columns}
    limit = lambda name: F.col(names[name])
    base_failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    outside = [
        F.when((r.value() < limit(f"low_{k}")) | (r.value() > limit(f"high_{k}")), F.lit(k)) for k, r in rules.items()]
    judged = measured.join(
        of_group.withColumnsRenamed(names),
        F.col("lang").eqNullSafe(limit("lang")) & F.col("source").eqNullSafe(limit("source")), "left")
    return judged.select(
        *columns(measured, "base_failed", "failed_rules", "kept"), base_failed.alias("base_failed"),
        F.array_compact(F.array(*outside)).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
