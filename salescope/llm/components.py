"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir

FILE_LINKS = 10_000


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; ``root`` is its smallest reachable node.

    Each round ties all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones, until only stars are left; long chains
    thus halve. Every round is written to the shared folder, which cuts the
    lineage and survives the loss of executors.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    both = lambda edges: edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    for turn in range(100):
        around = both(edges)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (around.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
            .select("edge.*").where("a <> b").distinct())
        path = f"{folder}/{turn}"
        if before:
            # Links hardly grow from round to round: few of them need no more than a few files.
            small = small.coalesce(before[0] // FILE_LINKS + 1)
        small.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the links did not settle into stars within 100 rounds")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
