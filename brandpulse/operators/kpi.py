"""The KPI fact table: one enriched row per eligible daily platform metric.

Join plan, chosen for a fact table far larger than every dimension:

1. Join companies to brands and these to campaigns, then enrich collaborations
   with the result and with creators, one shuffle for each. The eligibility rule on creators (name and niche present) is applied to the
   creators scan, so it filters before the joins.
2. Attach each collaboration's platform links (bridge + platform name).
   This yields one row per (collaboration_id, platform_id): the dimension.
3. Join the verified metric rows to that dimension on
   (collaboration_id, platform_id) — the only shuffle of the fact table.
   A composite key spreads a hot collaboration over its platforms, and
   adaptive execution splits any partition that is still oversized.

The bridge join filters: a metric for a platform the collaboration has no
link for drops out. No broadcast hint is given; the planner broadcasts a side
only when its measured size is under the threshold.

KPIs are exact and rounded half away from zero per row (see
:mod:`brandpulse.functions.exact`). Cost KPIs set the whole collaboration
payment against one day on one platform, and budget figures repeat on every
metric row; reports that sum or average them inherit that weighting.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.functions import ratio
from brandpulse.schema import SCHEMAS
from brandpulse.sources.tables import new_location

KPI_COLUMNS: tuple[str, ...] = (
    "collaboration_id", "creator_id", "campaign_id", "brand_id", "company_id",
    "creator_name", "niche", "follower_count", "platform_name", "brand_name", "industry",
    "company_name", "campaign_name", "campaign_type", "campaign_goal", "start_date",
    "end_date", "budget", "campaign_duration_days", "content_type", "payment_amount",
    "metric_date", "impressions", "unique_reach", "clicks", "likes", "shares", "comments",
    "leads", "conversions", "revenue_generated", "is_verified", "lead_quality_score",
    "engagement_rate", "ctr", "unique_reach_rate", "cpm", "cpl", "cpa", "roas",
    "conversion_rate", "lead_conversion_rate", "impressions_per_day",
    "budget_utilisation_pct",
)

KPI_NAMES: tuple[str, ...] = KPI_COLUMNS[33:]

_TYPES = {f.name: f.dataType for schema in SCHEMAS.values() for f in schema.fields} \
    | {"campaign_duration_days": T.IntegerType()} | dict.fromkeys(KPI_NAMES, T.DecimalType(18, 2))
KPI_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in KPI_COLUMNS])


def _r(num: Column, den: Column, **kw) -> Column:
    # Per-row operands are bounded by their column types, so bigint suffices.
    return ratio(num, den, 2, wide=False, **kw)


def kpi_expressions() -> dict[str, Column]:
    """The eleven KPI columns over an enriched metric row."""
    goal = F.col("campaign_goal")
    imp = F.col("impressions").cast("bigint")
    pay = F.col("payment_amount")
    clicks = F.col("clicks").cast("bigint")
    leads = F.col("leads").cast("bigint")
    conv = F.col("conversions").cast("bigint")
    awareness = goal.isin("Awareness", "Reach")
    lead_gen = goal == "Lead Generation"
    conversion = goal == "Conversion"
    interactions = (F.coalesce(F.col("likes").cast("bigint"), F.lit(0))
                    + F.coalesce(F.col("comments").cast("bigint"), F.lit(0))
                    + F.coalesce(F.col("shares").cast("bigint"), F.lit(0)))
    return {
        "engagement_rate": F.when(imp > 0, _r(interactions, imp, factor=100)),
        "ctr": F.when(imp > 0, _r(clicks, imp, factor=100)),
        "unique_reach_rate": F.when(awareness & (imp > 0),
                                    _r(F.col("unique_reach").cast("bigint"), imp, factor=100)),
        "cpm": F.when(awareness & (imp > 0), _r(pay, imp, num_scale=2, factor=1000)),
        "cpl": F.when(lead_gen & (leads > 0), _r(pay, leads, num_scale=2)),
        "cpa": F.when(conversion & (conv > 0), _r(pay, conv, num_scale=2)),
        "roas": F.when(conversion & (pay > 0) & F.col("revenue_generated").isNotNull(),
                       _r(F.col("revenue_generated"), pay, num_scale=2, den_scale=2)),
        "conversion_rate": F.when(conversion & (clicks > 0) & conv.isNotNull(),
                                  _r(conv, clicks, factor=100)),
        "lead_conversion_rate": F.when(lead_gen & (clicks > 0) & leads.isNotNull(),
                                       _r(leads, clicks, factor=100)),
        "impressions_per_day": F.when(F.col("campaign_duration_days") > 0,
                                      _r(imp, F.col("campaign_duration_days"))),
        "budget_utilisation_pct": F.when(F.col("budget") > 0,
                                         _r(pay, F.col("budget"), num_scale=2, den_scale=2,
                                            factor=100)),
    }


def collaboration_dimension(t: dict[str, DataFrame]) -> DataFrame:
    """Eligible collaborations with creator, campaign, brand and company."""
    creators = (t["creators"]
                .filter(F.col("creator_name").isNotNull() & F.col("niche").isNotNull())
                .select("creator_id", "creator_name", "niche", "follower_count"))
    companies = t["parent_companies"].select("company_id", "company_name")
    brands = t["brands"].select("brand_id", "brand_name", "company_id", "industry").join(companies, "company_id")
    campaigns = t["campaigns"].select(
        "campaign_id", "brand_id", "campaign_name", "campaign_type", "campaign_goal",
        "start_date", "end_date", "budget").join(brands, "brand_id")
    return (t["collaborations"]
            .select("collaboration_id", "campaign_id", "creator_id", "content_type",
                    "payment_amount")
            .join(creators, "creator_id")
            .join(campaigns, "campaign_id"))


def link_dimension(t: dict[str, DataFrame]) -> DataFrame:
    """(collaboration_id, platform_id, platform_name) for every platform link."""
    return (t["collaboration_platforms"].select("collaboration_id", "platform_id")
            .join(t["platforms"].select("platform_id", "platform_name"), "platform_id"))


def materialized_dimension(t: dict[str, DataFrame]) -> DataFrame:
    """What metric rows are joined to, stored, for jobs that join it more than once."""
    spark = t["collaborations"].sparkSession
    path = new_location(spark, "dimension")
    link_dimension(t).join(collaboration_dimension(t), "collaboration_id").write.parquet(path)
    return spark.read.parquet(path)


def in_file_order(kpi: DataFrame) -> DataFrame:
    """KPI rows as they are stored: partitioned by ``goal``, and in each file in the order that the join gave them.

    They are not sorted again. The join leaves the rows of a collaboration together, and to sort all 44
    columns takes several times the memory of everything before it. ``goal`` is a copy of the campaign's
    goal, because a partition cannot tell an empty name from none.
    """
    return kpi.withColumn("goal", F.coalesce("campaign_goal", F.lit("")))


LONGEST_METHOD = "spark.sql.codegen.hugeMethodLimit"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """While KPI rows are written, let Spark generate methods that the JVM compiles.

    The JVM only interprets methods of over 8000 bytes, and the 44 columns in one method have more.
    """
    return _setting(spark, LONGEST_METHOD, "8000")


def file_per_part(spark: SparkSession) -> AbstractContextManager[None]:
    """While a partitioned table is written, let each task keep a file open for every partition, up to 16.

    Otherwise it sorts its rows by partition first. With more partitions than that, it sorts the rows of the others.
    """
    return _setting(spark, OPEN_FILES, "16")


def kpi_summary(t: dict[str, DataFrame], dimension: DataFrame | None = None) -> DataFrame:
    """The 44-column KPI table from stored, cleaned tables.

    Keeps metric rows whose creator has a name and a niche and whose
    ``is_verified`` is true (a NULL flag drops out). ``dimension`` is the
    :func:`materialized_dimension` of the same tables, if there is one.
    """
    dim = dimension or link_dimension(t).join(collaboration_dimension(t), "collaboration_id")
    metrics = t["performance_metrics"].filter(F.col("is_verified"))
    rows = (metrics.join(dim, ["collaboration_id", "platform_id"])
            .withColumn("campaign_duration_days",
                        F.datediff("end_date", "start_date").cast("int")))
    return rows.select(*[F.col(c) for c in KPI_COLUMNS[:33]],
                       *[e.alias(n) for n, e in kpi_expressions().items()])
