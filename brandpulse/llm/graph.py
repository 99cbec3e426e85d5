"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for each id in ``a`` or ``b``, except the smallest ones.

    Each round moves links to smaller neighbours, first from every id's larger neighbours, then
    from its smaller ones, until every id has one link, to the smallest of its component. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
