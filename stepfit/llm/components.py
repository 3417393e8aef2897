"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfit.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Gives every node of ``links`` (a, b) the smallest node that it is connected to.

    Returns (node, component).  Each round takes the smallest label among a node's
    neighbours and then the label of that label, so long chains shrink by doubling.
    Rounds are written to shared storage, and nothing but a count reaches the driver.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                  .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        step = keep(step.join(jump, "label", "left")
                    .select("node", "old", F.coalesce("further", "label").alias("component")), "components")
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
