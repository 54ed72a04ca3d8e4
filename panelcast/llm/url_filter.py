"""Judging URLs: written rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import ascii_lower, columns, free_name, written

ALLOW, BLOCK = "allow", "block"

# Rules by host and start of the path: a rule holds for the host and all its subdomains.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

FEATURES = ["length", "host_length", "depth", "host_depth", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_rate", "suffix_count"]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text)
    return F.coalesce(F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda a, c: a - F.when(c == "", 0.0).otherwise(
            (p := (size - F.length(F.replace(text, c, F.lit("")))) / size) * F.log2(p))), F.lit(0.0))


def _suffix(host: Column) -> Column:
    """The last two labels of the host."""
    return F.substring_index(host, ".", -2)


@dataclass
class UrlModel:
    """``suffixes`` has the number of labelled URLs and the block rate of every host suffix.

    ``trees`` is None where the labels gave no choice; ``usual`` is then the verdict.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float
    usual: str


def lexical_features(pages: DataFrame, url: str, suffixes: DataFrame, blocked_share: float, name: str) -> DataFrame:
    """``pages`` with a struct ``name`` of the features of column ``url``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(text), path_of(text)
    suffix = free_name(pages, "suffix")
    known = suffixes.select(F.col("suffix").alias(suffix), F.struct("rate", "n").alias(f"{suffix}_stats"))
    rate, n = F.col(f"{suffix}_stats.rate"), F.col(f"{suffix}_stats.n")
    values = {
        "length": F.length(text), "host_length": F.length(host), "depth": F.size(F.split(path, "/")) - 1,
        "host_depth": F.size(F.split(host, "\\.")),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
        "hyphens": F.length(text) - F.length(F.replace(text, F.lit("-"), F.lit(""))), "entropy": _entropy(host),
        "parameters": F.when(text.contains("?"), F.size(F.split(F.regexp_extract(text, r"\?([^#]*)", 1), "&"))).otherwise(0),
        "suffix_rate": F.coalesce(rate, F.lit(blocked_share)), "suffix_count": F.log1p(F.coalesce(n, F.lit(0)))}
    return pages.join(known, _suffix(host) == F.col(suffix), "left").withColumn(
        name, F.struct(*[values[k].cast("double").alias(k) for k in FEATURES])).drop(suffix, f"{suffix}_stats")


def train(labelled: DataFrame, sample: int = 50_000, trees: int = 20, depth: int = 4) -> UrlModel:
    """Fit trees on ``url`` and ``blocked`` (boolean) of ``labelled``.

    Counts and block rates of host suffixes come from all labelled rows; the trees are fitted on
    a hash sample of about ``sample`` of them.  With no labels every URL is allowed; with one kind
    of label in the sample, or none, every URL gets the commoner label of all rows.  NULL labels
    are skipped.
    """
    known = labelled.where(F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("label"))
    counts = written(
        known.groupBy(_suffix(host_of(F.coalesce("url", F.lit("")))).alias("suffix"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked")), "url_filter_suffixes")
    n, blocked = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    rate = (blocked + 1) / (n + 2)
    suffixes = counts.select("suffix", "n", ((F.col("blocked") + 10 * rate) / (F.col("n") + 10)).alias("rate"))
    share = min(1.0, sample / max(n, 1))
    rows = written(
        known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)).coalesce(8), "url_filter_sample")
    if rows.select("label").distinct().count() < 2:
        return UrlModel(None, suffixes, rate, BLOCK if rate > 0.5 else ALLOW)
    featured = lexical_features(rows, "url", suffixes, rate, "f").select("label", "f.*")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    fit = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label").fit(
        vectors.select("label", "features"))
    return UrlModel(fit, suffixes, rate, ALLOW)


def judge(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """``pages`` plus host, path, rule, verdict and block_score, the model's probability.

    The longest fitting rule decides; URLs without one are blocked at a score over 0.5.  A NULL
    URL and one without ``://`` have an empty host and path, so no rule fits and the model
    decides.  Repeated rows are judged alike.  Columns of ``pages`` with these names are
    replaced.
    """
    made = ("host", "path", "rule", "verdict", "block_score")
    kept = pages.select(*columns(pages, *made))
    if model.trees is None:
        score = F.lit(1.0 if model.usual == BLOCK else 0.0)
        scored = kept
    else:
        features, vector, raw, chance, label = (free_name(pages, f"url_{x}") for x in ("features", "vector", "raw", "chance", "label"))
        flat = lexical_features(kept, "url", model.suffixes, model.blocked_share, features)
        names = [free_name(flat, f"url_{k}") for k in FEATURES]
        flat = flat.withColumns({n: F.col(f"{features}.{k}") for n, k in zip(names, FEATURES)})
        trees = model.trees.setFeaturesCol(vector).setRawPredictionCol(raw).setProbabilityCol(chance).setPredictionCol(label)
        scored = trees.transform(VectorAssembler(inputCols=names, outputCol=vector).transform(flat))
        score = vector_to_array(F.col(chance))[1]
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = matching_rule(host, path, rules)
    verdict = F.when(score > 0.5, BLOCK).otherwise(ALLOW)
    for text, decision in rules.items():
        verdict = F.when(rule == text, F.lit(decision)).otherwise(verdict)
    return scored.select(*columns(kept), host.alias("host"), path.alias("path"), rule.alias("rule"),
                         verdict.alias("verdict"), score.alias("block_score"))
