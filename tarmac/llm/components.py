"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.stages import checkpoint_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each vertex of ``edges`` (``src``, ``dst``: long) the smallest vertex it can reach.

    Every round takes the smallest label among a vertex's neighbours and then the label of
    that label, so chains shorten by half. Only counts come to the driver, and each round
    starts from written files. Vertices without an edge do not appear; NULL ends are ignored.
    Returns ``vertex``, ``component``.
    """
    both = edges.where("src <> dst")
    both = checkpoint_stage(both.union(both.select("dst", "src")).toDF("src", "dst").distinct(), "links")
    labels = checkpoint_stage(both.groupBy(F.col("src").alias("vertex"))
                              .agg(F.min("dst").alias("low"))
                              .select("vertex", F.least("vertex", "low").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("vertex").alias("dst"), "component"), "dst")
                .groupBy(F.col("src").alias("vertex")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "vertex")
                 .select("vertex", F.col("component").alias("old"), F.least("component", "near").alias("step")))
        jumped = (lower.join(labels.select(F.col("vertex").alias("step"), F.col("component").alias("jump")), "step")
                  .select("vertex", "old", F.least("step", "jump").alias("component")))
        state = checkpoint_stage(jumped, "labels")
        labels = state.select("vertex", "component")
        if state.where("component < old").isEmpty():
            return labels
