"""Connected components of a link table, with every step a join or grouping in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in ``links`` (a, b); component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then the label of that
    label, so labels travel ever farther per round.  Tables are written between rounds, which
    lets joins on a node with very many links be split.
    """
    both = written(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select("b", "a")).where("node != other").distinct(), "components_links")
    labels = written(
        both.groupBy("node").agg(F.min("other").alias("near"))
        .select("node", F.least("node", "near").alias("component"), F.lit(True).alias("moved")),
        "components_labels")
    while not labels.where("moved").isEmpty():
        held = labels.select(F.col("node").alias("other"), "component")
        near = both.join(held, "other").groupBy("node").agg(F.min("component").alias("near"))
        stepped = written(
            labels.join(near, "node").select(
                "node", F.col("component").alias("before"), F.least("component", "near").alias("component")),
            "components_step")
        target = stepped.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = written(
            stepped.join(target, "component").select(
                "node", F.col("next").alias("component"), (F.col("next") != F.col("before")).alias("moved")),
            "components_labels")
    return labels.select("node", "component")
