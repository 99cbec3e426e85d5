"""Campaigns against their plan, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions import ratio


def campaign_pacing(t: dict[str, DataFrame], targets: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and impressions so far against the elapsed share of each campaign's window.

    One row per campaign and day of its window. Payments and impressions are first added up per
    collaboration and day, then per campaign and day, those from before the start on its first day. Running
    totals go over the days on which something happened, and each holds until the next of them. Only then are the
    days between filled in, so that the calendar itself is never shuffled, sorted or summed up. Repeated payment
    rows count once. A gap below zero means behind the calendar. Percentages are NULL where budget, target or
    the length of the window is missing or not positive.
    """
    window = ["campaign_id", "start_date", "end_date", "budget", "target_impressions"]
    targets = targets.groupBy("campaign_id").agg(F.max("target_impressions").alias("target_impressions"))
    campaigns = t["campaigns"].where("start_date is not null and end_date is not null").join(targets, "campaign_id", "left").select(*window)
    none = F.lit(0).cast("decimal(20,2)").alias("paid"), F.lit(0).cast("bigint").alias("seen")
    paid = payments.distinct().groupBy("collaboration_id", F.col("paid_on").alias("day")).agg(F.sum("amount").cast("decimal(20,2)").alias("paid")) \
        .select("*", none[1])
    seen = t["performance_metrics"].where("is_verified").groupBy("collaboration_id", F.col("metric_date").alias("day")) \
        .agg(F.sum("impressions").alias("seen")).select("collaboration_id", "day", none[0], "seen")
    events = paid.unionByName(seen).join(t["collaborations"].select("collaboration_id", "campaign_id"), "collaboration_id") \
        .groupBy("campaign_id", "day").agg(F.sum("paid").alias("paid"), F.sum("seen").alias("seen"))
    first_days = campaigns.select("campaign_id", F.col("start_date").alias("day"), *none)
    days = first_days.unionByName(events).join(campaigns, "campaign_id").where("day <= end_date").withColumn("day", F.greatest("day", "start_date"))
    by_day = Window.partitionBy("campaign_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)

    def percent(part: Column, whole: Column, scale: int = 0) -> Column:
        return F.when(whole > 0, ratio(part, whole, num_scale=scale, den_scale=scale, factor=100))

    steps = days.select(*window, "day", F.lead("day").over(by_day).alias("next"),
                        F.sum("paid").over(so_far).cast("decimal(20,2)").alias("cumulative_payments"),
                        F.sum("seen").over(so_far).alias("cumulative_impressions")) \
        .where("next is null or next > day")  # of several rows of a day, the last has its total
    until = F.coalesce(F.date_sub("next", 1), "end_date")
    totals = steps.withColumn("day", F.explode(F.sequence("day", until))) \
        .withColumn("elapsed_pct", percent(F.datediff("day", "start_date"), F.datediff("end_date", "start_date"))) \
        .withColumn("spend_pct", percent(F.col("cumulative_payments"), F.col("budget"), 2)) \
        .withColumn("delivery_pct", percent(F.col("cumulative_impressions"), F.col("target_impressions")))
    gap = lambda share: (F.col(share) - F.col("elapsed_pct")).cast("decimal(18,2)")
    return totals.select("campaign_id", "day", "elapsed_pct", "cumulative_payments", "spend_pct", gap("spend_pct").alias("spend_gap"),
                         "cumulative_impressions", "delivery_pct", gap("delivery_pct").alias("delivery_gap"))
