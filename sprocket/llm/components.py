"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.settings import ensure_checkpoint_dir


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of finished steps.

    It does so once the driver's JVM has collected the objects that name them,
    which may otherwise happen long after the disks are full.
    """
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node reachable) for all linked nodes.

    `links` has two long columns, a and b. In each round every node hands its
    smallest neighbour to its larger ones, then to its smaller ones, until all
    components are stars around their smallest node. The number of rounds grows
    with the logarithm of the longest path.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        handed = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = handed.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        del both, least, handed
        release_finished(links.sparkSession)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
