"""Connected components of a link table, by rounds of star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node, then its smaller
    ones, below its least neighbour, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Links stay in tables
    under the checkpoint folder, which also cuts the lineage.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, before = materialize(links.distinct(), "links"), None
    while (now := _digest(links)) != before:
        before = now
        links = materialize(_hang_smaller(_hang_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _digest(links: DataFrame):
    mixed = F.xxhash64("a", "b")
    return links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first()


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    hung = both.where("b > a").join(least, "a")
    return hung.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return hung.union(least.select("a", F.col("least").alias("b"))).distinct()
