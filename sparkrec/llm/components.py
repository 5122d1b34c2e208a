"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.storage import write_and_reload


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``a``, the least of itself and its neighbours ``b``."""
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, work_path: str) -> DataFrame:
    """``node`` and ``component`` (the least node it is connected with) for every node of ``links`` (``a``, ``b``).

    Repeats two steps until nothing changes: every node hands its greater, then its
    smaller neighbours over to the least of them. Chains shorten by a constant factor
    each time, and a node with very many neighbours only meets them in joins, which
    Spark can split. The links of each round are stored, so a lost executor costs one
    round at most.
    """
    links = write_and_reload(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{work_path}/links0")
    before, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = both.filter("b > a").join(_least_neighbour(both), F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        greater = greater.distinct()
        least = _least_neighbour(greater)
        smaller = greater.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        turn += 1
        links = smaller.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).filter("a <> b").distinct()
        links = write_and_reload(links, f"{work_path}/links{turn}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
