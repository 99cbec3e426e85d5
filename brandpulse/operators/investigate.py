"""Load verification and duplicate investigation queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.functions import mean
from brandpulse.operators.kpi import kpi_expressions
from brandpulse.schema import TABLES


def table_row_counts(t: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for the ten tables, repeats included."""
    return reduce(lambda a, b: a.unionByName(b), [
        t[n].agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"),
                                                          "row_count")
        for n in TABLES])


def lineage_sample(t: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` metric rows joined to collaboration, campaign, brand,
    company, creator and platform, by metric key (no bridge join, no
    eligibility filter).

    The first ``n`` rows belong to the first ``n`` collaborations that have
    any, so only those collaborations' rows are joined.
    """
    metrics = t["performance_metrics"].select("collaboration_id", "platform_id", "metric_date", "impressions", "likes")
    first = (metrics.select("collaboration_id").distinct()
             .join(t["collaborations"].select("collaboration_id", "campaign_id", "creator_id"), "collaboration_id")
             .join(t["campaigns"].select("campaign_id", "brand_id", "campaign_name"), "campaign_id")
             .join(t["brands"].select("brand_id", "company_id", "brand_name"), "brand_id")
             .join(t["parent_companies"].select("company_id", "company_name"), "company_id")
             .join(t["creators"].select("creator_id", "creator_name"), "creator_id")
             .orderBy("collaboration_id").limit(n))
    rows = (metrics.join(F.broadcast(first), "collaboration_id")
            .join(t["platforms"].select("platform_id", "platform_name"), "platform_id"))
    order = ["collaboration_id", "platform_id", "metric_date", "impressions", "likes",
             "company_name", "brand_name", "campaign_name", "creator_name"]
    return (rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
            .select("company_name", "brand_name", "campaign_name", "creator_name",
                    "platform_name", "impressions", "likes"))


def duplicate_names(t: dict[str, DataFrame]) -> DataFrame:
    """Repeated creator and company names, brand names within a company and
    campaign names within a brand. NULL names group together per parent."""
    specs = [
        ("creator", "creators", None, "creator_name"),
        ("company", "parent_companies", None, "company_name"),
        ("brand", "brands", "company_id", "brand_name"),
        ("campaign", "campaigns", "brand_id", "campaign_name"),
    ]
    frames = []
    for entity, tbl, parent, name in specs:
        parent_col = F.col(parent) if parent else F.lit(None).cast("bigint")
        frames.append(t[tbl].select(parent_col.alias("parent_id"), F.col(name).alias("name"))
                      .groupBy("parent_id", "name").agg(F.count("*").alias("occurrences"))
                      .filter(F.col("occurrences") > 1)
                      .select(F.lit(entity).alias("entity"), "parent_id", "name", "occurrences"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_creator_rows(creators: DataFrame) -> DataFrame:
    """Creators rows whose non-NULL name occurs on two or more rows."""
    shared = (creators.filter(F.col("creator_name").isNotNull()).groupBy("creator_name")
              .count().filter(F.col("count") > 1).select("creator_name"))
    return (creators.join(shared, "creator_name", "left_semi")
            .select("creator_id", "creator_name", "niche", "follower_count", "post_count")
            .orderBy("creator_name", "creator_id"))


def lookup_rows(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (NULL never matches)."""
    return df.filter(F.col(column).isin(*values))


def child_counts(brands: DataFrame, collaborations: DataFrame) -> DataFrame:
    """Brands per company and collaborations per creator, for ids that occur."""
    def count(df: DataFrame, fk: str, parent: str) -> DataFrame:
        return (df.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("child_count"))
                .select(F.lit(parent).alias("parent_table"), F.col(fk).alias("parent_id"),
                        "child_count"))
    return count(brands, "company_id", "parent_companies").unionByName(
        count(collaborations, "creator_id", "creators"))


def creator_collaboration_counts(creators: DataFrame, collaborations: DataFrame) -> DataFrame:
    """Every creators row with its number of collaborations, zero included.

    Collaborations are counted per creator first (a partial aggregate), so a
    creator with very many collaborations reaches the join as one row.
    """
    counts = collaborations.groupBy("creator_id").agg(F.count("*").alias("collab_count"))
    return (creators.select("creator_id", "creator_name", "niche", "follower_count")
            .join(counts, "creator_id", "left")
            .withColumn("collab_count", F.coalesce("collab_count", F.lit(0)).cast("bigint"))
            .orderBy(F.col("creator_name").asc_nulls_last(), "creator_id"))


def _shared_names(entity: str, rows: DataFrame, id_col: str, name: str, identifier: str,
                  children: DataFrame) -> DataFrame:
    """Rows whose name another row has too, with the number of their ``children``."""
    rows = rows.select(F.col(id_col).alias("id"), F.col(name).alias("name"), F.col(identifier).alias("identifier"))
    shared = rows.filter("name is not null").groupBy("name").count().filter("count > 1").select("name")
    same = (rows.filter("name is not null and identifier is not null").groupBy("name", "identifier").count()
            .filter("count > 1").select("name", "identifier", F.lit(True).alias("_same")))
    counts = children.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("_children"))
    return (rows.join(shared, "name", "left_semi").join(same, ["name", "identifier"], "left").join(counts, "id", "left")
            .select(F.lit(entity).alias("entity"), "id", "name", "identifier",
                    F.coalesce("_same", F.lit(False)).alias("same_identifier"),
                    F.coalesce("_children", F.lit(0)).cast("bigint").alias("child_count")))


def duplicate_review(t: dict[str, DataFrame]) -> DataFrame:
    """Creators and companies that share a name, with what tells them apart and how many
    collaborations or brands hang on each, to decide which are true duplicates."""
    return _shared_names("creator", t["creators"], "creator_id", "creator_name", "creator_handle", t["collaborations"]) \
        .unionByName(_shared_names("company", t["parent_companies"], "company_id", "company_name",
                                   "registration_number", t["brands"]))


def creator_platform_mismatch(t: dict[str, DataFrame]) -> DataFrame:
    """Links of collaborations to platforms that their creator is not active on, with the metric
    rows behind them. Metric rows are added up only for these links."""
    link = ["collaboration_id", "platform_id"]
    links = (t["collaboration_platforms"].select(*link)
             .join(t["collaborations"].select("collaboration_id", "creator_id"), "collaboration_id")
             .join(t["creator_platforms"].select("creator_id", "platform_id"), ["creator_id", "platform_id"], "left_anti"))
    verified = F.col("is_verified")
    rate = F.when(verified, kpi_expressions()["engagement_rate"])
    found = t["performance_metrics"].join(links.select(*link), link, "left_semi").groupBy(*link).agg(
        F.count("*").alias("metric_rows"), F.count_if(verified).alias("verified_rows"),
        mean(rate, scale_in=2).alias("avg_engagement_rate"))
    return links.join(found, link, "left").select(
        *link, "creator_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("metric_rows", "verified_rows")],
        "avg_engagement_rate")
