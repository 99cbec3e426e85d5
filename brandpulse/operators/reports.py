"""Reports over the KPI table.

Each report is a grouped aggregate over the KPI rows: a pruned scan, a
partial aggregate per task, one shuffle of partial results, the final
aggregate, then a sort of the (small) result. Means are exact means of the
non-NULL row values rounded half away from zero (:func:`avg`); totals skip
NULLs. Group keys compare exactly, and a NULL key forms its own group.

The figures follow the KPI table's grain: budget and payment repeat on every
metric row, so row-weighted budget means and budget sums (``avg_budget``,
``total_budget_spent``) weigh a campaign by its number of metric rows, and
reports average per-row ratios rather than taking ratios of sums. Names act
as keys where a report groups by name, so namesakes merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions import mean, ratio, tiers
from brandpulse.schema import GOALS

_SCALE = {"impressions": 0, "lead_quality_score": 0}


def avg(c: str, alias: str | None = None) -> Column:
    """Exact 2-place mean of a KPI-table column (decimals carry 2 places)."""
    return mean(F.col(c), _SCALE.get(c, 2)).alias(alias or f"avg_{c}")


def total(c: str, alias: str | None = None) -> Column:
    return F.sum(c).cast("bigint").alias(alias or f"total_{c}")


def distinct(c: str, alias: str) -> Column:
    return F.countDistinct(c).alias(alias)


def er() -> Column:
    return avg("engagement_rate")


def ctr() -> Column:
    return avg("ctr")


def imp() -> Column:
    return total("impressions")


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def niche_effectiveness(kpi: DataFrame, min_creators: int = 3) -> DataFrame:
    """Niches ranked by engagement within industry and goal (>= 3 creators)."""
    return (kpi.groupBy("industry", "campaign_goal", "niche")
            .agg(distinct("creator_id", "creator_count"), er(), ctr(), imp())
            .filter(F.col("creator_count") >= min_creators)
            .orderBy(*_asc("industry", "campaign_goal"), _desc("avg_engagement_rate")))


def creator_versatility(kpi: DataFrame) -> DataFrame:
    """Creators (by name and niche) on more than one platform, with the range
    of their row engagement rates (``engagement_variance`` is max − min).

    The platform list is a ``collect_set`` per group, bounded by the number
    of platforms; its size doubles as the distinct platform count, so the
    aggregate needs no distinct-expansion.
    """
    names = F.collect_set("platform_name")
    return (kpi.groupBy("creator_name", "niche")
            .agg(F.size(names).cast("bigint").alias("platforms_active_on"), er(), ctr(),
                 (F.max("engagement_rate") - F.min("engagement_rate"))
                 .cast("decimal(18,2)").alias("engagement_variance"),
                 F.array_join(F.array_sort(names), ", ").alias("platforms"))
            .filter(F.col("platforms_active_on") > 1)
            .orderBy(_desc("engagement_variance"), _desc("avg_engagement_rate")))


def red_flag_scores(kpi: DataFrame, n: int = 20) -> DataFrame:
    """Top creator–campaign pairings by max budget use over mean engagement.

    Keeps groups with max utilisation > 20 and an unrounded mean engagement
    below 10, tested exactly as ``sum < 10 · count``.
    """
    keys = ["creator_name", "niche", "brand_name", "campaign_name", "payment_amount"]
    g = kpi.groupBy(*keys).agg(
        F.max("budget_utilisation_pct").alias("budget_utilisation_pct"),
        F.sum("engagement_rate").alias("_es"), F.count("engagement_rate").alias("_en"),
        ctr(), imp())
    g = g.filter((F.col("budget_utilisation_pct") > 20) & (F.col("_en") > 0)
                 & (F.col("_es") < F.col("_en") * 10))
    out = g.select(
        *keys[:4], "budget_utilisation_pct",
        ratio(F.col("_es"), F.col("_en"), num_scale=2).alias("avg_engagement_rate"),
        "avg_ctr", "total_impressions", "payment_amount",
        ratio(F.col("budget_utilisation_pct") * F.col("_en"), F.col("_es"),
              num_scale=2, den_scale=2).alias("red_flag_score"))
    return out.orderBy(_desc("red_flag_score"), *_asc(*keys)).limit(n)


def campaign_type_alignment(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("campaign_goal", "campaign_type")
            .agg(distinct("campaign_id", "campaign_count"), er(), ctr(), imp(),
                 avg("budget_utilisation_pct", "avg_budget_utilisation"))
            .orderBy(*_asc("campaign_goal"), _desc("avg_engagement_rate")))


def duration_performance(kpi: DataFrame) -> DataFrame:
    return (kpi.withColumn("duration_tier", tiers.duration_tier(F.col("campaign_duration_days")))
            .groupBy("duration_tier")
            .agg(distinct("campaign_id", "campaign_count"), er(), ctr(),
                 avg("impressions_per_day"), imp())
            .orderBy(*_asc("duration_tier")))


def budget_efficiency(kpi: DataFrame, n: int = 20) -> DataFrame:
    """Top campaigns by impressions per unit of budget.

    ``engagement_per_1000_dollars`` is 1000 × the unrounded mean engagement
    / budget, to four places; both ratios are NULL for a zero or NULL budget.
    """
    keys = ["campaign_name", "campaign_goal", "brand_name", "budget"]
    g = kpi.groupBy(*keys).agg(imp(), F.sum("engagement_rate").alias("_es"),
                               F.count("engagement_rate").alias("_en"))
    out = g.select(
        *keys, "total_impressions",
        ratio(F.col("_es"), F.col("_en"), num_scale=2).alias("avg_engagement_rate"),
        ratio(F.col("total_impressions"), F.col("budget"), den_scale=2)
        .alias("impressions_per_dollar"),
        ratio(F.col("_es"), F.col("_en") * F.col("budget"), 4, num_scale=2, den_scale=2,
              factor=1000).alias("engagement_per_1000_dollars"))
    return out.orderBy(_desc("impressions_per_dollar"), *_asc(*keys)).limit(n)


def industry_comparison(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("industry")
            .agg(distinct("brand_id", "brand_count"), distinct("campaign_id", "campaign_count"),
                 er(), ctr(), imp(), avg("budget", "avg_campaign_budget"))
            .orderBy(_desc("avg_engagement_rate")))


def company_portfolio(kpi: DataFrame) -> DataFrame:
    """Per company and brand; ``total_budget_spent`` sums budget over metric
    rows, so a campaign's budget counts once per row."""
    return (kpi.groupBy("company_name", "brand_name", "industry")
            .agg(distinct("campaign_id", "campaign_count"), er(), ctr(), imp(),
                 F.sum("budget").cast("decimal(22,2)").alias("total_budget_spent"))
            .orderBy(*_asc("company_name"), _desc("avg_engagement_rate")))


def budget_allocation(kpi: DataFrame) -> DataFrame:
    return (kpi.withColumn("budget_tier", tiers.budget_tier(F.col("budget")))
            .groupBy("industry", "budget_tier")
            .agg(distinct("campaign_id", "campaign_count"), avg("budget", "avg_budget"),
                 er(), ctr(), imp())
            .orderBy(*_asc("industry", "budget_tier")))


def platform_engagement(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("platform_name")
            .agg(distinct("collaboration_id", "total_collaborations"), er(), ctr(), imp(),
                 total("unique_reach"), avg("impressions_per_day"))
            .orderBy(_desc("avg_engagement_rate")))


def platform_niche_fit(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("platform_name", "niche")
            .agg(distinct("creator_id", "creator_count"), er(), ctr(), imp())
            .orderBy(*_asc("platform_name"), _desc("avg_engagement_rate")))


def platform_ctr(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("platform_name")
            .agg(ctr(), F.min("ctr").alias("min_ctr"), F.max("ctr").alias("max_ctr"),
                 distinct("collaboration_id", "total_collaborations"), total("clicks"), imp())
            .orderBy(_desc("avg_ctr")))


def platform_cpm(kpi: DataFrame) -> DataFrame:
    return (kpi.filter(F.col("cpm").isNotNull())
            .groupBy("platform_name", "campaign_goal")
            .agg(distinct("collaboration_id", "collaborations"), avg("cpm"),
                 F.min("cpm").alias("min_cpm"), F.max("cpm").alias("max_cpm"), imp())
            .orderBy(*_asc("avg_cpm")))


def lead_quality_by_niche(kpi: DataFrame) -> DataFrame:
    return (kpi.filter((F.col("campaign_goal") == "Lead Generation")
                       & F.col("lead_quality_score").isNotNull())
            .groupBy("niche", "industry")
            .agg(distinct("collaboration_id", "collaborations"),
                 avg("lead_quality_score", "avg_lead_quality"), avg("cpl"),
                 avg("lead_conversion_rate"), total("leads"))
            .orderBy(_desc("avg_lead_quality")))


def roas_distribution(kpi: DataFrame) -> DataFrame:
    return (kpi.filter(F.col("roas").isNotNull())
            .withColumn("roas_tier", tiers.roas_tier(F.col("roas")))
            .groupBy("roas_tier")
            .agg(F.count("*").alias("row_count"), avg("roas"),
                 F.min("roas").alias("min_roas"), F.max("roas").alias("max_roas"),
                 distinct("creator_name", "creators_in_tier"))
            .orderBy(*_asc("roas_tier")))


def cpl_benchmark(kpi: DataFrame) -> DataFrame:
    return (kpi.filter((F.col("campaign_goal") == "Lead Generation") & F.col("cpl").isNotNull())
            .groupBy("platform_name", "niche")
            .agg(distinct("collaboration_id", "collaborations"), avg("cpl"),
                 F.min("cpl").alias("min_cpl"), F.max("cpl").alias("max_cpl"),
                 avg("lead_quality_score", "avg_lead_quality"))
            .orderBy(*_asc("avg_cpl")))


def cpa_analysis(kpi: DataFrame) -> DataFrame:
    return (kpi.filter((F.col("campaign_goal") == "Conversion") & F.col("cpa").isNotNull())
            .groupBy("platform_name", "niche", "campaign_type")
            .agg(distinct("collaboration_id", "collaborations"), avg("cpa"),
                 F.min("cpa").alias("min_cpa"), F.max("cpa").alias("max_cpa"),
                 avg("roas"), avg("conversion_rate"))
            .orderBy(*_asc("avg_cpa")))


def campaign_phase_trend(kpi: DataFrame) -> DataFrame:
    phase = tiers.campaign_phase(F.col("metric_date"), F.col("start_date"),
                                 F.col("campaign_duration_days"))
    return (kpi.withColumn("campaign_phase", phase)
            .groupBy("campaign_goal", "campaign_phase")
            .agg(F.count("*").alias("metric_rows"), er(), ctr(), avg("impressions"))
            .orderBy(*_asc("campaign_goal", "campaign_phase")))


def weekday_performance(kpi: DataFrame) -> DataFrame:
    """By weekday: English name padded to 9 characters, Sunday numbered 0."""
    return (kpi.withColumn("day_of_week", F.rpad(F.date_format("metric_date", "EEEE"), 9, " "))
            .withColumn("day_number", (F.dayofweek("metric_date") - 1).cast("int"))
            .groupBy("day_of_week", "day_number")
            .agg(F.count("*").alias("metric_rows"), er(), ctr(), avg("impressions"))
            .orderBy("day_number"))


def yearly_performance(kpi: DataFrame) -> DataFrame:
    return (kpi.withColumn("year", F.year("metric_date").cast("int"))
            .groupBy("year")
            .agg(distinct("campaign_id", "campaigns_active"),
                 distinct("creator_id", "creators_active"), er(), ctr(), imp(),
                 avg("budget", "avg_campaign_budget"))
            .orderBy("year"))


def top_creators(kpi: DataFrame, n: int = 10) -> DataFrame:
    keys = ["creator_name", "niche", "platform_name"]
    return (kpi.groupBy(*keys).agg(er(), ctr())
            .orderBy(_desc("avg_engagement_rate"), *_asc(*keys)).limit(n))


def red_flag_creators(kpi: DataFrame, min_utilisation: float = 40,
                      max_engagement: float = 9.75) -> DataFrame:
    """Creator–campaign pairs over the rows with utilisation above and
    engagement below the thresholds."""
    rows = kpi.filter((F.col("budget_utilisation_pct") > min_utilisation)
                      & (F.col("engagement_rate") < max_engagement))
    return (rows.groupBy("creator_name", "campaign_name")
            .agg(avg("budget_utilisation_pct", "avg_budget_utilisation"), er())
            .orderBy(_desc("avg_budget_utilisation")))


PREVIEW_COLUMNS = ("campaign_goal", "creator_name", "platform_name", "brand_name",
                   "engagement_rate", "ctr", "cpm", "cpl", "cpa", "roas", "conversion_rate",
                   "lead_conversion_rate", "unique_reach_rate", "budget_utilisation_pct")


def kpi_preview(kpi: DataFrame, n: int = 2) -> DataFrame:
    """Up to ``n`` KPI rows for each of the five goals.

    A ``row_number() <= n`` filter over a goal window: the planner inserts a
    per-task group limit before the shuffle, so each task sends at most
    ``n`` rows per goal and no goal's rows meet in one task.
    """
    w = Window.partitionBy("campaign_goal").orderBy("collaboration_id", "platform_name",
                                                    "metric_date")
    return (kpi.filter(F.col("campaign_goal").isin(*GOALS))
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n)
            .select(*PREVIEW_COLUMNS))


def kpi_row_counts(kpi: DataFrame) -> DataFrame:
    """KPI rows overall (``is_total``) and per goal, a NULL goal included."""
    return (kpi.rollup("campaign_goal")
            .agg(F.count("*").alias("rows"), F.grouping("campaign_goal").alias("_g"))
            .select((F.col("_g") == 1).alias("is_total"), "campaign_goal", "rows")
            .orderBy(F.col("rows").desc()))


def _rate_sums() -> list:
    return [e for c in ("engagement_rate", "ctr")
            for e in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))]


def competitor_benchmark(kpi: DataFrame) -> DataFrame:
    """Each brand's engagement and click-through beside those of the other brands of its industry, per goal.

    The competitors' figures are the industry's sums without the brand's own, so brands are never paired.
    A competitor weighs by its rows. Brands without an industry have no competitors.
    """
    own = kpi.groupBy("brand_id", "campaign_goal").agg(
        F.min("brand_name").alias("brand_name"), F.min("industry").alias("industry"), *_rate_sums())
    sums = ["sum_engagement_rate", "n_engagement_rate", "sum_ctr", "n_ctr"]
    every = (own.filter(F.col("industry").isNotNull())
             .groupBy(F.col("industry").alias("_industry"), F.col("campaign_goal").alias("_goal"))
             .agg(F.count("*").alias("_brands"), *[F.sum(c).alias(f"all_{c}") for c in sums]))
    both = own.join(every, (F.col("industry") == F.col("_industry"))
                    & F.col("campaign_goal").eqNullSafe(F.col("_goal")), "left")

    def others(c: str):
        return F.col(f"all_{c}") - F.coalesce(F.col(c), F.lit(0))

    def pair(c: str, name: str) -> list:
        mine = ratio(F.col(f"sum_{c}"), F.col(f"n_{c}"), num_scale=2)
        theirs = ratio(others(f"sum_{c}"), others(f"n_{c}"), num_scale=2)
        return [mine.alias(f"avg_{c}"), theirs.alias(f"competitor_{c}"),
                (mine - theirs).cast("decimal(18,2)").alias(f"{name}_gap")]

    return both.select("brand_id", "campaign_goal", "brand_name", "industry",
                       F.coalesce(F.col("_brands") - 1, F.lit(0)).cast("bigint").alias("competitor_count"),
                       *pair("engagement_rate", "engagement"), *pair("ctr", "ctr"))


def product_performance(kpi: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Engagement, click-through, impressions and revenue of each product that a brand promotes.

    A brand's campaigns without a product form one row with a NULL product. KPI rows are added up per
    campaign before campaigns and products are joined.
    """
    per_campaign = kpi.groupBy("brand_id", "campaign_id").agg(
        *_rate_sums(), F.sum("impressions").alias("impressions"), F.sum("revenue_generated").alias("revenue"))
    rows = per_campaign.join(campaigns.select("campaign_id", "product_id"), "campaign_id")
    found = rows.groupBy("brand_id", "product_id").agg(
        F.count("*").alias("campaign_count"),
        *[ratio(F.sum(f"sum_{c}"), F.sum(f"n_{c}"), num_scale=2).alias(f"avg_{c}") for c in ("engagement_rate", "ctr")],
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"))
    return found.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "brand_id", "product_id", "product_name", "campaign_count", "avg_engagement_rate", "avg_ctr",
        "total_impressions", "total_revenue")
