"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.select("a", "b") if not larger else links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    near = both.join(least.withColumnRenamed("a", "of"), F.col("a") == F.col("of"))
    if larger:
        return near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    to_least = near.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return to_least.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has integer columns ``a`` and ``b``.  Nodes are tied to ever
    smaller neighbours (large-star and small-star steps) until nothing changes,
    which takes about as many rounds as the logarithm of the longest path.
    """
    current = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = _stars(_stars(current, larger=True), larger=False).checkpoint()
    roots = current.select("b").distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
