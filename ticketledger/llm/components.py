"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of the edges (``node``, ``other``).

    In each round a node takes the smallest label around it and then its label's label, so
    the distance that a label covers at least doubles.  Labels are reduced on each map task
    before they are shuffled, and every round is written down, which cuts the lineage.
    """
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = written(both.where("node != other").distinct(), "edges")
    labels = written(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("label")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label", F.lit(None).cast(labels.schema["label"].dataType).alias("own"))
        nearest = around.unionByName(labels.withColumn("own", F.col("label"))).groupBy("node").agg(F.min("label").alias("near"), F.min("own").alias("own"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        found = nearest.join(jump, "near", "left").select("node", F.least("near", "far").alias("label"), "own")
        found = written(found, "labels")
        labels = found.drop("own")
        if found.where("label != own").isEmpty():
            return labels.withColumnRenamed("label", "component")
