"""Connected groups over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import written


def connect(links: DataFrame) -> DataFrame:
    """Connected groups of links (a, b): every linked ``node`` but the roots, with its ``root``, the smallest node it reaches.

    Alternates two steps that keep the groups: nodes link to the smallest
    neighbour of each node they touch, first those above it, then those below.
    It ends when every link points at a root. Links of a node to itself are ignored.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = written(links.where("a <> b").select(pair(F.col("a"), F.col("b")).alias("p")).select("p.*").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p")).select("p.*")
        links = written(below.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
