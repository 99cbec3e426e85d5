"""Business rules of the campaign model applied to real tables.

Lead-quality scoring, payment allocation by weight, goal compatibility of
campaign and content types, and campaign policy (duration, overspend,
product ownership). Rule tables are small literals defined in
:mod:`brandpulse.schema`; they are the only broadcast sides here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions import ratio
from brandpulse.schema import GOAL_RULES, NICHE_INDUSTRIES


def _floor_div(a: Column, b: Column) -> Column:
    """Integer floor division for b > 0 (``div`` truncates toward zero)."""
    q = F.call_function("div", a, b)
    return F.when((a < 0) & (F.call_function("mod", a, b) != 0), q - 1).otherwise(q)


def score_lead_quality(t: dict[str, DataFrame], adjustment: int | Column = 0) -> DataFrame:
    """Rule-based lead-quality score of Lead Generation metric rows.

    ``min(100, match + engagement + adjustment)``: match is 30 when the
    brand's industry suits the creator's niche, engagement is
    ``min(50, floor(200 · interactions / impressions))`` (0 without positive
    impressions). The collaborations are scored first, so metric rows are
    joined once.
    """
    spark = t["performance_metrics"].sparkSession
    fit = spark.createDataFrame(
        [(n, i) for n, inds in NICHE_INDUSTRIES.items() for i in inds],
        "niche string, industry string").withColumn("_match", F.lit(30))
    campaigns = (t["campaigns"].filter(F.col("campaign_goal") == "Lead Generation").select("campaign_id", "brand_id")
                 .join(t["brands"].select("brand_id", "industry"), "brand_id"))
    collaborations = (t["collaborations"].select("collaboration_id", "campaign_id", "creator_id")
                      .join(campaigns, "campaign_id")
                      .join(t["creators"].select("creator_id", "niche"), "creator_id")
                      .join(F.broadcast(fit), ["niche", "industry"], "left")
                      .select("collaboration_id", "_match"))
    m = t["performance_metrics"].join(collaborations, "collaboration_id")
    inter = (F.coalesce(F.col("likes").cast("bigint"), F.lit(0))
             + F.coalesce(F.col("comments").cast("bigint"), F.lit(0))
             + F.coalesce(F.col("shares").cast("bigint"), F.lit(0)))
    imp = F.col("impressions").cast("bigint")
    engagement = F.when(imp > 0, F.least(F.lit(50).cast("bigint"),
                                         _floor_div(inter * 200, imp))).otherwise(0)
    adj = adjustment if isinstance(adjustment, Column) else F.lit(adjustment)
    score = F.least(F.lit(100).cast("bigint"),
                    F.coalesce(F.col("_match"), F.lit(0)) + engagement + adj)
    return m.select("collaboration_id", "platform_id", "metric_date",
                    score.cast("int").alias("rule_score"))


def allocate_payments(weighted: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Split each campaign's spend over its collaborations by weight.

    ``weighted`` has one row per (collaboration_id, campaign_id) with a
    ``weight`` and a ``share`` (fraction of the budget that is spent).
    allocated = budget · share · weight / (sum of the campaign's weights),
    exact, rounded to cents; leftover cents are not redistributed. The
    weight total is a grouped aggregate joined back, not a window, so a
    campaign with very many collaborations is never gathered in one task.
    """
    rows = weighted.join(campaigns.select("campaign_id", "budget"), "campaign_id")
    totals = rows.groupBy("campaign_id").agg(F.sum(F.col("weight").cast("bigint")).alias("_w"))
    num = (F.col("budget") * F.col("share").cast("decimal(7,4)")
           * F.col("weight").cast("bigint"))
    return (rows.join(totals, "campaign_id")
            .select("collaboration_id", "campaign_id",
                    ratio(num, F.col("_w"), num_scale=6, precision=12)
                    .alias("allocated_payment")))


def goal_rules(spark) -> DataFrame:
    """(goal, kind, value) permitted pairs, lower-cased for case-blind matching."""
    rows = [(g.lower(), kind, v.lower())
            for g, (types, contents) in GOAL_RULES.items()
            for kind, vals in (("campaign_type", types), ("content_type", contents))
            for v in vals]
    return spark.createDataFrame(rows, "_goal string, _kind string, _value string")


def check_goal_compatibility(campaigns: DataFrame, collaborations: DataFrame) -> DataFrame:
    """Campaign types and content types that the campaign's goal does not
    permit (case ignored, spaces significant; an unknown goal permits
    nothing)."""
    rules = F.broadcast(goal_rules(campaigns.sparkSession))

    def violations(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        allowed = rules.filter(F.col("_kind") == kind).select("_goal", "_value")
        return (df.filter(F.col(kind).isNotNull() & F.col("campaign_goal").isNotNull())
                .withColumn("_goal", F.lower("campaign_goal"))
                .withColumn("_value", F.lower(kind))
                .join(allowed, ["_goal", "_value"], "left_anti")
                .select(F.lit(kind).alias("rule"), F.col(id_col).alias("id"),
                        "campaign_goal", F.col(kind).alias("value")))

    camp = violations(campaigns, "campaign_type", "campaign_id")
    collabs = (collaborations.distinct()
               .join(campaigns.select("campaign_id", "campaign_goal"), "campaign_id"))
    return camp.unionByName(violations(collabs, "content_type", "collaboration_id"))


def check_campaign_policy(campaigns: DataFrame, collaborations: DataFrame,
                          products: DataFrame, max_spend_share: str = "0.85") -> DataFrame:
    """Campaigns whose duration breaks their type's limits (Brand Ambassador
    90–1095 days, others 14–90), whose payments exceed 85% of the budget, or
    whose product belongs to another brand. Campaigns without a type have no
    limits on their duration."""
    days = F.datediff("end_date", "start_date")
    ambassador = F.lower("campaign_type") == "brand ambassador"
    bad_days = F.when(ambassador, (days < 90) | (days > 1095)).when(~ambassador, (days < 14) | (days > 90))
    duration = (campaigns.filter(F.coalesce(bad_days, F.lit(False)))
                .select(F.lit("bad_duration").alias("rule"), "campaign_id"))
    spend = (collaborations.distinct().groupBy("campaign_id")
             .agg(F.sum("payment_amount").alias("_paid")))
    over = (campaigns.filter(F.col("budget").isNotNull()).join(spend, "campaign_id")
            .filter(F.col("_paid") > F.col("budget") * F.lit(max_spend_share).cast("decimal(3,2)"))
            .select(F.lit("overspent").alias("rule"), "campaign_id"))
    foreign = (campaigns.filter(F.col("product_id").isNotNull())
               .join(products.select("product_id", F.col("brand_id").alias("_owner")),
                     "product_id")
               .filter(~F.col("_owner").eqNullSafe(F.col("brand_id")))
               .select(F.lit("foreign_product").alias("rule"), "campaign_id"))
    return duration.unionByName(over).unionByName(foreign)
