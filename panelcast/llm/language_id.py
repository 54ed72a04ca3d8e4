"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training is scored by its log frequency in each language.  An unseen word is
scored by its longest n-grams that training knows; only if it has none of that length are
shorter ones tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies, one row per word or n-gram and one column per language.

    N-grams are taken from words with a space at both ends.
    """

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray
    longest_gram: int


def _scores(counts: DataFrame, term: str, languages: int, scale: Column, limit: int) -> tuple[list[str], np.ndarray]:
    """The ``limit`` terms with the highest share in any one language, and their smoothed log
    frequencies by language.  ``scale`` is the size of a row's language."""
    per = [F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(languages)]
    top = (counts.groupBy(term).agg(F.sum("n").alias("total"), F.max(F.col("n") / scale).alias("share"), *per)
           .where("total > 1").orderBy(F.desc("share"), F.desc("total"), term).limit(limit).drop("total", "share").toArrow())
    n = np.column_stack([top[f"n{i}"].to_numpy() for i in range(languages)]).astype(float) + 0.5
    return top[term].to_pylist(), np.log(n / n.sum(axis=0)).astype("float32")


def _by_language(values: dict) -> Column:
    """The value that belongs to a row's ``lang``; NULL for languages that have none."""
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[F.col("lang")]


def train(labelled: DataFrame, documents_per_language: int = 4000, max_words: int = 200_000,
          max_grams: int = 200_000, longest_gram: int = 5, max_languages: int = 300) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of ``labelled``.

    The fit reads a hash sample of about ``documents_per_language`` distinct texts per language,
    each once however many copies it has, so its size does not depend on the table's.  It keeps
    the words and n-grams that are most frequent within a language, so small languages keep theirs
    beside large ones.  Of more than ``max_languages`` labels, those with the most distinct texts
    are learned: a column of stray labels costs no more memory than a clean one.  Rows with
    a NULL or empty text or a NULL lang are skipped; with no rows left, the model knows no
    language and finds every text undetermined.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
             .orderBy(F.desc("n"), "lang").limit(max_languages).collect()}
    languages = sorted(sizes)
    if not languages:
        none = np.zeros((0, 0), "float32")
        return LanguageModel([], [], none, [], none, longest_gram)
    share = _by_language({lang: min(1.0, documents_per_language / size) for lang, size in sizes.items()})
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    words = (
        sample.select(_by_language({x: i for i, x in enumerate(languages)}).alias("lang"),
                      F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))).persist()
    running = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    scale = _by_language(running) if running else F.lit(1)
    word_rows, word_scores = _scores(words, "word", len(languages), scale, max_words)
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = F.flatten(F.array(*[
        F.when(F.length(padded) >= k, F.transform(
            F.sequence(F.lit(1), F.length(padded) - (k - 1)), lambda i, k=k: F.substring(padded, i, F.lit(k))))
        .otherwise(F.array().cast("array<string>")) for k in range(1, longest_gram + 1)]))
    gram_rows, gram_scores = _scores(
        words.select("lang", "n", F.explode(grams).alias("gram")).where("gram != ' '").groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "gram", len(languages), scale, max_grams)
    words.unpersist()
    return LanguageModel(languages, word_rows, word_scores, gram_rows, gram_scores, longest_gram)


class _Scorer:
    """Scores of words in one table; unseen words get a row of it when they first occur."""

    SPARE = 200_000

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, len(model.words)
        self.rows = dict(zip(model.words, range(self.known)))
        self.grams = dict(zip(model.grams, range(len(model.grams))))
        none = np.zeros((1, len(model.languages)), "float32")
        self.gram_scores = np.vstack([model.gram_scores, none])
        self.table = np.vstack([model.word_scores, np.repeat(none, self.SPARE, axis=0)])

    def _longest_grams(self, word: str) -> list[int]:
        """Rows of the longest known n-grams in ``word``; the last row, all zero, if there are none."""
        padded, get = f" {word} ", self.grams.get
        for k in range(min(self.model.longest_gram, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - k + 1) if (g := get(padded[i:i + k])) is not None]
            if found:
                return found
        return [len(self.grams)]

    def learn(self, words: set[str]) -> None:
        """Score the unseen of ``words``.  Earlier unseen ones go when the spare rows are full."""
        new = words.difference(self.rows)
        if len(self.rows) + len(new) > len(self.table):
            self.rows = dict(zip(self.model.words, range(self.known)))
            new = words.difference(self.rows)
            if self.known + len(new) > len(self.table):
                self.table = np.vstack([self.table[:self.known], np.zeros((len(new), self.table.shape[1]), "float32")])
        if new:
            found = [self._longest_grams(w) for w in new]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            sums = np.add.reduceat(self.gram_scores[list(chain.from_iterable(found))], np.cumsum(sizes) - sizes)
            first = len(self.rows)
            self.table[first:first + len(new)] = sums / sizes[:, None]
            self.rows.update(zip(new, range(first, first + len(new))))

    def best(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        split = [_WORD.findall(x.lower()) if x and self.model.languages else [] for x in texts]
        self.learn(set().union(*split))
        out, row = [], self.rows.__getitem__
        for words in split:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            rows = list(map(row, words))
            total = sum(self.table[rows[i:i + 65536]].sum(axis=0, dtype=float) for i in range(0, len(rows), 65536))
            odds = np.exp(total - total.max())
            out.append((self.model.languages[int(total.argmax())], float(1 / odds.sum())))
        return out


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """A struct (lang, score): the likeliest language and its probability from 0 to 1.

    A NULL text and one without letters give ``und`` with score 0.  A text with no known word or
    n-gram gets the first language with score 1 / languages.  The whole text is read.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            found = [x for i in range(0, len(texts), 128) for x in scorer.best(texts.slice(i, 128).to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)
