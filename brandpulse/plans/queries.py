"""Every query as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the ten raw tables, one Parquet file or folder each
(``<table>.parquet``). Checks and investigations read the tables as given;
reports read the stored KPI table built from them (settled, cleaned,
joined), which is built once per input snapshot under the session's shared
checkpoint folder. Jobs that store tables write there too and return their
result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandpulse.operators import investigate, pacing, quality, recommend, reports, rules, validation
from brandpulse.plans.model import stored_clean_model, stored_dimensions, stored_kpi
from brandpulse.sources.tables import raw_tables, table_path


def _raw(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return raw_tables(spark, d)


# Constraint validation over the tables as given.
def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_required(_raw(spark, tables_dir))


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_keys(_raw(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_foreign_keys(_raw(spark, tables_dir))


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_row_constraints(_raw(spark, tables_dir))


# Quality checks over the tables as given.
def unexpected_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unexpected_nulls(_raw(spark, tables_dir))


def expected_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expected_nulls(_raw(spark, tables_dir))


def impute_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return quality.impute_payments(t["collaborations"], t["campaigns"])


def numeric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    t["collaborations"] = quality.impute_payments(t["collaborations"], t["campaigns"])
    return quality.numeric_ranges(t)


def metric_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.metric_restatements(_raw(spark, tables_dir)["performance_metrics"])


def cross_column_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_column_checks(_raw(spark, tables_dir)["performance_metrics"])


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return quality.date_ranges(t["campaigns"], t["performance_metrics"])


def metrics_outside_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return quality.metrics_outside_window(t["performance_metrics"], t["collaborations"],
                                          t["campaigns"])


def verification_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.verification_status(_raw(spark, tables_dir)["performance_metrics"])


def creator_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.creator_completeness(_raw(spark, tables_dir)["creators"])


def creators_without_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return quality.creators_without_platform(t["creators"], t["creator_platforms"])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_summary(_raw(spark, tables_dir))


# Load verification and investigation.
def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.table_row_counts(_raw(spark, tables_dir))


def lineage_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.lineage_sample(stored_clean_model(spark, tables_dir))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.duplicate_names(_raw(spark, tables_dir))


def duplicate_creator_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.duplicate_creator_rows(_raw(spark, tables_dir)["creators"])


def lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands of companies 1, 2 and 3."""
    return investigate.lookup_rows(_raw(spark, tables_dir)["brands"], "company_id", [1, 2, 3])


def child_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return investigate.child_counts(t["brands"], t["collaborations"])


def creator_collaboration_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return investigate.creator_collaboration_counts(t["creators"], t["collaborations"])


def duplicate_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.duplicate_review(_raw(spark, tables_dir))


def creator_platform_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investigate.creator_platform_mismatch(stored_clean_model(spark, tables_dir))


# Business rules.
def score_lead_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.score_lead_quality(stored_clean_model(spark, tables_dir))


def check_goal_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return rules.check_goal_compatibility(t["campaigns"], t["collaborations"])


def check_campaign_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _raw(spark, tables_dir)
    return rules.check_campaign_policy(t["campaigns"], t["collaborations"], t["products"])


def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(stored_kpi(spark, tables_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# Reports over the KPI table.
niche_effectiveness = _report(reports.niche_effectiveness)
creator_versatility = _report(reports.creator_versatility)
red_flag_scores = _report(reports.red_flag_scores)
campaign_type_alignment = _report(reports.campaign_type_alignment)
duration_performance = _report(reports.duration_performance)
budget_efficiency = _report(reports.budget_efficiency)
industry_comparison = _report(reports.industry_comparison)
company_portfolio = _report(reports.company_portfolio)
budget_allocation = _report(reports.budget_allocation)
platform_engagement = _report(reports.platform_engagement)
platform_niche_fit = _report(reports.platform_niche_fit)
platform_ctr = _report(reports.platform_ctr)
platform_cpm = _report(reports.platform_cpm)
lead_quality_by_niche = _report(reports.lead_quality_by_niche)
roas_distribution = _report(reports.roas_distribution)
cpl_benchmark = _report(reports.cpl_benchmark)
cpa_analysis = _report(reports.cpa_analysis)
campaign_phase_trend = _report(reports.campaign_phase_trend)
weekday_performance = _report(reports.weekday_performance)
yearly_performance = _report(reports.yearly_performance)
top_creators = _report(reports.top_creators)
red_flag_creators = _report(reports.red_flag_creators)
kpi_preview = _report(reports.kpi_preview)
kpi_row_counts = _report(reports.kpi_row_counts)

competitor_benchmark = _report(reports.competitor_benchmark)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = stored_dimensions(spark, tables_dir)
    return reports.product_performance(stored_kpi(spark, tables_dir), t["campaigns"], t["products"])


def recommend_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommend_creators(stored_kpi(spark, tables_dir), stored_dimensions(spark, tables_dir))


def campaign_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets, payments = (spark.read.parquet(table_path(tables_dir, n)) for n in ("campaign_targets", "payments"))
    return pacing.campaign_pacing(stored_clean_model(spark, tables_dir), targets, payments)
