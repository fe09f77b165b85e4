"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it can reach) of every node in links (``a``, ``b``).

    Every node points to its smallest neighbour, pointers are followed, and links between roots are
    what the next round works on; so rounds grow with the logarithm of the longest path.  Null ends
    and links from a node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        up = edges.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("up"))
        for _ in range(2):
            higher = up.select(F.col("root").alias("up"), F.col("up").alias("higher"))
            up = up.join(higher, "up", "left").select("root", F.coalesce("higher", "up").alias("up"))
        up = up.checkpoint()
        roots = roots.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root")).checkpoint()
        for end in ("a", "b"):
            edges = edges.join(up.withColumnRenamed("root", end), end, "left").withColumn(end, F.coalesce("up", end)).drop("up")
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return roots
