"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node that isn't the smallest of its component.

    ``links`` has columns ``a`` and ``b`` of one type. Large-star and
    small-star steps alternate until nothing changes; each keeps components
    intact and brings nodes closer to the smallest one. A round shuffles the
    links by node; minima are formed before the shuffle and a node with very
    many links is split among tasks by the join.
    """
    a, b = F.col("a"), F.col("b")
    edges = staged(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = staged(large.where("a != b").distinct())
        smallest = staged(large.groupBy("a").agg(F.min("b").alias("m")))
        moved = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = staged(moved.union(smallest.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
