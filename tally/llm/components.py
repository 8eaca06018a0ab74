"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has two integer columns, in either direction and with repeats. Each round a node takes the smallest
    label among its neighbours' and its own label's label, so that the rounds grow with the logarithm of
    the longest path. Rounds are written to the shared checkpoint folder.
    """
    left, right = links.columns
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    ends = materialize(ends.union(ends.select("other", "node")).distinct(), "links")
    labels = materialize(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = ends.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = labels.join(near, "node").join(above, "component", "left").select(
            "node", F.least("component", "near", "above").alias("component"), (F.least("near", "above") < F.col("component")).alias("moved")
        )
        moved = materialize(moved, "labels")
        labels = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return labels
