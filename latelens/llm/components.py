"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `root` for every node of the links (`a`, `b`); the root is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands the smallest node it sees to its
    larger neighbours, then to its smaller ones.  The number of passes grows with the logarithm of
    the longest chain.  Each pass is a join on one node column, whose large groups Spark can split,
    and is written to the checkpoint folder.
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = materialize(df.distinct())
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars, state = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        before = state
        stars, state = settled(small.where("a != b"))
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
