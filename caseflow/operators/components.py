"""Connected components of a stored set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

ROWS_PER_TASK = 200_000  # links, about, for each task that writes labels


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for each node of `links` (a, b): the label is the component's smallest node.

    In each round a node takes the smallest label around it and then that label's own label, so
    the number of rounds grows with the logarithm of a component's width. No links, no rows.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    tasks = links.count() // ROWS_PER_TASK + 1  # few links don't need a task for each shuffle partition in every round
    both = stored(both.coalesce(tasks))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = stored(least.select("node", F.least("node", "least").alias("label")).coalesce(tasks))
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearest = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        renewed = stored(nearest.join(jump, "near", "left").select("node", "old", F.least("near", "far").alias("label")).coalesce(tasks))
        labels = renewed.select("node", "label")
        if renewed.where("old <> label").isEmpty():
            return labels
