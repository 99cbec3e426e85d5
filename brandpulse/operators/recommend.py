"""Creators that a brand could work with next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions.exact import mean
from brandpulse.operators.ranks import number_rows
from brandpulse.schema import NICHE_INDUSTRIES


def recommend_creators(kpi: DataFrame, t: dict[str, DataFrame], shortlist: int = 10) -> DataFrame:
    """For each brand, the most engaging creators of a fitting niche that it has not worked with.

    Creators are ranked once per industry. A brand's list is that ranking without the creators it knows, and
    how many of these stand before each free place tells where its entries are. So no brand is paired
    with all creators. Ties go to the lower ``creator_id``.
    """
    spark = kpi.sparkSession
    fit = spark.createDataFrame([(n, i) for n, industries in NICHE_INDUSTRIES.items() for i in industries], "niche string, industry string")
    rates = kpi.groupBy("creator_id", "niche").agg(mean(F.col("engagement_rate"), 2).alias("avg_engagement_rate")).where("avg_engagement_rate is not null")
    ranked = number_rows(rates.join(F.broadcast(fit), "niche").select("industry", (-F.col("avg_engagement_rate")).alias("below"), "creator_id", "avg_engagement_rate"),
                         ["industry", "below", "creator_id"], "number")
    tops = ranked.groupBy("industry").agg(F.min("number").alias("top"))  # a line per industry of the list above
    ranked = ranked.join(F.broadcast(tops), "industry").select("industry", (F.col("number") - F.col("top") + 1).alias("place"), "creator_id", "avg_engagement_rate")

    brands = t["brands"].where(F.col("industry").isin(*{i for v in NICHE_INDUSTRIES.values() for i in v})).select("brand_id", "industry")
    known = t["collaborations"].join(t["campaigns"].select("campaign_id", "brand_id"), "campaign_id").select("brand_id", "creator_id").distinct() \
        .join(brands, "brand_id").join(ranked, ["industry", "creator_id"]).select("brand_id", "place")
    numbered = number_rows(known, ["brand_id", "place"], "number")
    firsts = numbered.groupBy("brand_id").agg(F.min("number").alias("first"))
    free_before = F.col("place") - (F.col("number") - F.col("first") + 1)
    taken = numbered.join(firsts, "brand_id").groupBy("brand_id") \
        .agg(F.array(*[F.count_if(free_before < i) for i in range(1, shortlist + 1)]).alias("taken"))
    wanted = brands.join(taken, "brand_id", "left") \
        .select("brand_id", "industry", F.posexplode(F.coalesce("taken", F.array_repeat(F.lit(0).cast("bigint"), shortlist))).alias("i", "before")) \
        .select("brand_id", "industry", (F.col("i") + 1).alias("position"), (F.col("i") + 1 + F.col("before")).alias("place"))
    return wanted.join(ranked, ["industry", "place"]).select("brand_id", "position", "creator_id", "avg_engagement_rate")
