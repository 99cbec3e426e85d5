"""Data-quality checks and the two repairs (payment imputation, title case).

Counting checks fold all of a table's rules into one aggregate, so each table
is scanned once per check group, and return long-format rows with zero counts
kept. Only :func:`impute_payments` and :func:`normalize_casing_tables` change
data; they return new DataFrames and never touch their inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions import key_string, mean, ratio, title_case
from brandpulse.schema import RAW_ONLY_COLUMNS

UNEXPECTED_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("creators", ("follower_count", "post_count")),
    ("brands", ("brand_name", "company_id", "industry")),
    ("parent_companies", ("company_name",)),
    ("campaigns", ("campaign_name", "campaign_type", "campaign_goal", "start_date",
                   "end_date", "budget")),
    ("collaborations", ("campaign_id", "creator_id", "content_type")),
    ("performance_metrics", ("impressions", "unique_reach", "clicks", "likes", "shares",
                             "comments", "is_verified")),
)

EXPECTED_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("creators", ("creator_name", "niche")),
    ("campaigns", ("product_id",)),
    ("performance_metrics", ("leads", "conversions", "revenue_generated",
                             "lead_quality_score")),
)

CASED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("creators", "niche"), ("brands", "industry"), ("platforms", "platform_name"),
    ("campaigns", "campaign_goal"), ("campaigns", "campaign_type"),
)


Rules = dict[str, list[tuple[str, Column]]]  # per table: what is counted, and where it holds


def _counts(table: str, df: DataFrame, rules: list[tuple[str, Column]],
            name_col: str, value_col: str, with_table: bool = True) -> DataFrame:
    """One aggregate pass computing ``count_if`` of each rule, unpivoted."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    long = agg.unpivot([], [name for name, _ in rules], name_col, value_col)
    if with_table:
        long = long.select(F.lit(table).alias("table_name"), name_col, value_col)
    return long.withColumn(value_col, F.col(value_col).cast("bigint"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _null_rules(spec) -> Rules:
    return {tbl: [(c, F.col(c).isNull()) for c in cols] for tbl, cols in spec}


def _null_counts(t: dict[str, DataFrame], spec) -> DataFrame:
    return _union([_counts(tbl, t[tbl], rules, "column_name", "null_count") for tbl, rules in _null_rules(spec).items()])


def unexpected_nulls(t: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the 22 columns that should always be filled."""
    return _null_counts(t, UNEXPECTED_NULL_COLUMNS)


def expected_nulls(t: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the seven columns where NULL has a business meaning:
    incomplete creators, brand-level campaigns, metrics not applicable to the
    campaign's goal."""
    return _null_counts(t, EXPECTED_NULL_COLUMNS)


def payment_tier(budget: Column) -> Column:
    """Budget tier used for imputation; NULL or missing budgets are large."""
    return (F.when(budget < 10000, "small").when(budget <= 50000, "medium")
            .otherwise("large"))


def impute_payments(collaborations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fill NULL payments with the exact 2-place mean known payment of the
    campaign's budget tier; a tier with no known payment leaves NULL.

    The tier means are one partial-then-final aggregate over at most three
    groups; that three-row result is the only broadcast side. Idempotent: a
    second run finds no NULL it can fill, and known payments never change.
    """
    cols = collaborations.columns
    budgets = campaigns.select("campaign_id", "budget")
    tiered = (collaborations.join(budgets, "campaign_id", "left")
              .withColumn("_tier", payment_tier(F.col("budget"))))
    fills = (tiered.groupBy("_tier")
             .agg(mean(F.col("payment_amount"), scale_in=2).cast("decimal(10,2)").alias("_fill")))
    return (tiered.join(F.broadcast(fills), "_tier", "left")
            .withColumn("payment_amount", F.coalesce("payment_amount", "_fill"))
            .select(*cols))


def metric_restatements(metrics: DataFrame) -> DataFrame:
    """Metric keys whose deliveries differ in more than their time of loading:
    how many there were, and how far the latest figures are from the first,
    which is the one that stays stored. Exact repeats count once."""
    key = ["collaboration_id", "platform_id", "metric_date"]
    rest = F.struct(*[c for c in metrics.columns if c not in (*key, "loaded_at")])
    arrival = F.unix_micros("loaded_at")
    found = (metrics.distinct().groupBy(*key)
             .agg(F.count("*").alias("deliveries"), F.min(rest).alias("least"), F.max(rest).alias("most"),
                  F.min(F.struct(arrival.alias("at"), rest.alias("row"))).row.alias("first"),
                  F.min(F.struct((-arrival).alias("at"), rest.alias("row"))).row.alias("latest"))
             .filter(~F.col("least").eqNullSafe(F.col("most"))))
    columns = [c for m in ("impressions", "clicks") for c in (
        F.col(f"first.{m}").alias(f"first_{m}"), F.col(f"latest.{m}").alias(f"latest_{m}"),
        (F.col(f"latest.{m}").cast("bigint") - F.col(f"first.{m}")).alias(f"{m}_change"))]
    return found.select(*key, "deliveries", *columns)


def _casing_rules() -> Rules:
    rules: Rules = {}
    for tbl, c in CASED_COLUMNS:
        rules.setdefault(tbl, []).append((c, F.col(c).isNotNull() & (F.col(c) != title_case(F.col(c)))))
    return rules


def normalize_casing(t: dict[str, DataFrame]) -> DataFrame:
    """Per label column, the rows whose non-NULL value differs from its title case."""
    return _union([_counts(tbl, t[tbl], rules, "column_name", "values_fixed") for tbl, rules in _casing_rules().items()])


def normalize_casing_tables(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with their label columns rewritten in title case."""
    out = dict(t)
    for tbl, col in CASED_COLUMNS:
        if tbl in out:
            out[tbl] = out[tbl].withColumn(col, title_case(F.col(col)))
    return out


def _numeric_rules() -> Rules:
    def not_positive(c):
        return (c, F.col(c) <= 0)

    def negative(c):
        return (c, F.col(c) < 0)

    score = F.col("lead_quality_score")
    return {
        "campaigns": [not_positive("budget")],
        "collaborations": [not_positive("payment_amount")],
        "performance_metrics": [not_positive("impressions")] + [negative(c) for c in (
            "unique_reach", "clicks", "likes", "shares", "comments", "leads", "conversions",
            "revenue_generated")] + [("lead_quality_score", (score < 0) | (score > 100))],
        "creators": [negative("follower_count"), negative("post_count")],
    }


def numeric_ranges(t: dict[str, DataFrame]) -> DataFrame:
    """Counts of out-of-range values for 14 measures (NULL is never bad).

    Pass collaborations after :func:`impute_payments`.
    """
    return _union([_counts(tbl, t[tbl], rules, "column_name", "violations") for tbl, rules in _numeric_rules().items()])


def _cross_column_rules() -> Rules:
    imp = F.col("impressions")
    return {"performance_metrics": [
        ("clicks_gt_impressions", F.col("clicks") > imp),
        ("reach_gt_impressions", F.col("unique_reach") > imp),
        ("likes_gt_impressions", F.col("likes") > imp)]}


def cross_column_checks(metrics: DataFrame) -> DataFrame:
    """Metric rows where clicks, reach or likes exceed impressions."""
    [(table, rules)] = _cross_column_rules().items()
    return _counts(table, metrics, rules, "rule", "violations", with_table=False)


DEFAULT_LO = dt.date(2022, 1, 1)
DEFAULT_HI = dt.date(2025, 12, 31)


def _date_rules(lo: dt.date = DEFAULT_LO, hi: dt.date = DEFAULT_HI) -> Rules:
    return {
        "campaigns": [("end_before_start", F.col("end_date") < F.col("start_date")),
                      ("start_before_lo", F.col("start_date") < F.lit(lo)),
                      ("end_after_hi", F.col("end_date") > F.lit(hi))],
        "performance_metrics": [("metric_before_lo", F.col("metric_date") < F.lit(lo)),
                                ("metric_after_hi", F.col("metric_date") > F.lit(hi))],
    }


def date_ranges(campaigns: DataFrame, metrics: DataFrame,
                lo: dt.date = DEFAULT_LO, hi: dt.date = DEFAULT_HI) -> DataFrame:
    """Reversed campaign dates and dates outside [lo, hi]; bounds are inside."""
    t = {"campaigns": campaigns, "performance_metrics": metrics}
    return _union([_counts(tbl, t[tbl], rules, "rule", "violations", with_table=False)
                   for tbl, rules in _date_rules(lo, hi).items()])


def metrics_outside_window(metrics: DataFrame, collaborations: DataFrame,
                           campaigns: DataFrame) -> DataFrame:
    """Metric rows dated before their campaign's start or after its end.

    Metrics are first reduced to (collaboration_id, metric_date, rows), a
    partial aggregate that collapses a hot collaboration's repeats map-side,
    so the join that follows moves one row per collaboration and day.
    """
    per_day = metrics.groupBy("collaboration_id", "metric_date").agg(F.count("*").alias("n"))
    windows = (collaborations.select("collaboration_id", "campaign_id").distinct()
               .join(campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id"))
    m = per_day.join(windows, "collaboration_id")
    return m.agg(
        F.coalesce(F.sum(F.when(F.col("metric_date") < F.col("start_date"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("before_start"),
        F.coalesce(F.sum(F.when(F.col("metric_date") > F.col("end_date"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("after_end"))


def verification_status(metrics: DataFrame) -> DataFrame:
    """Verified and unverified rows and the unverified share (0 when empty)."""
    v = F.count_if(F.col("is_verified"))
    u = F.count_if(~F.col("is_verified"))
    g = metrics.agg(v.alias("verified_rows"), u.alias("unverified_rows"))
    pct = F.coalesce(ratio(F.col("unverified_rows"), F.col("verified_rows") + F.col("unverified_rows"),
                           factor=100), F.lit(0).cast("decimal(18,2)"))
    return g.select("verified_rows", "unverified_rows", pct.alias("unverified_pct"))


def creator_completeness(creators: DataFrame) -> DataFrame:
    """Creators missing only a name, only a niche, or both."""
    name, niche = F.col("creator_name").isNull(), F.col("niche").isNull()
    return creators.agg(
        F.count_if(name & ~niche).alias("missing_name_only"),
        F.count_if(~name & niche).alias("missing_niche_only"),
        F.count_if(name & niche).alias("missing_both"))


def creators_without_platform(creators: DataFrame, creator_platforms: DataFrame) -> DataFrame:
    """Creators rows whose id appears in no bridge row."""
    lone = creators.select("creator_id").join(
        creator_platforms.select("creator_id"), "creator_id", "left_anti")
    return lone.agg(F.count("*").alias("creators_without_platform"))


DUPLICATE_KEY_CHECKS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("platforms", ("platform_name",)),
    ("creator_platforms", ("creator_id", "platform_id")),
    ("collaboration_platforms", ("collaboration_id", "platform_id")),
)


def duplicate_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Groups of two or more rows sharing a platform name or a bridge key."""
    frames = []
    for tbl, cols in DUPLICATE_KEY_CHECKS:
        nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        frames.append(t[tbl].filter(nn).groupBy(*cols).agg(F.count("*").alias("occurrences"))
                      .filter(F.col("occurrences") > 1)
                      .select(F.lit(tbl).alias("table_name"), key_string(*cols).alias("key"),
                              "occurrences"))
    return _union(frames)


def clean_table(name: str, df: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """One table repaired: payments imputed (collaborations, using
    ``t["campaigns"]``), label columns title-cased, raw-only columns dropped."""
    if name == "collaborations":
        df = impute_payments(df, t["campaigns"])
    for tbl, col in CASED_COLUMNS:
        if tbl == name:
            df = df.withColumn(col, title_case(F.col(col)))
    return df.drop(*RAW_ONLY_COLUMNS.get(name, ()))


def cleaned_tables(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Input tables with payments imputed, labels title-cased and raw-only
    columns dropped. No row is added or removed."""
    return {n: clean_table(n, df, t) for n, df in t.items()}


SUMMARY_COLUMNS = ("unexpected_nulls", "payments_imputed", "incomplete_creators",
                   "duplicate_groups", "range_issues", "date_issues", "text_fixes",
                   "unverified_rows", "rows_discarded")


def check_report(t: dict[str, DataFrame]) -> DataFrame:
    """Every check as ``(check, table_name, item, n)`` rows, the per-rule report
    that the cleaning summary totals. All of a table's counts come from one
    aggregate over it; only checks that compare rows or tables add to that."""
    name, niche = F.col("creator_name").isNull(), F.col("niche").isNull()
    numeric = _numeric_rules()
    payments = {"collaborations": numeric.pop("collaborations")}
    counted: list[tuple[str, Rules]] = [
        ("unexpected_nulls", _null_rules(UNEXPECTED_NULL_COLUMNS)),
        ("expected_nulls", _null_rules(EXPECTED_NULL_COLUMNS)),
        ("payments_imputed", {"collaborations": [("payment_amount", F.col("payment_amount").isNull())]}),
        ("incomplete_creators", {"creators": [
            ("missing_name_only", name & ~niche), ("missing_niche_only", ~name & niche), ("missing_both", name & niche)]}),
        ("range_issues", numeric), ("range_issues", _cross_column_rules()), ("date_issues", _date_rules()),
        ("text_fixes", _casing_rules()),
        ("unverified_rows", {"performance_metrics": [("is_verified", ~F.col("is_verified"))]}),
    ]

    def count_all(df: DataFrame, table: str, checks: list[tuple[str, Rules]]) -> DataFrame:
        rules = [(check, item, cond) for check, by_table in checks for item, cond in by_table.get(table, ())]
        totals = df.agg(*[F.count_if(cond).alias(f"n{i}") for i, (_, _, cond) in enumerate(rules)])
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(item).alias("item"),
                     F.col(f"n{i}").alias("n")) for i, (check, item, _) in enumerate(rules)])))

    def rows(check: str, table: str | Column, df: DataFrame, item: str | Column, n: str | Column) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(item).alias("item"),
                         F.lit(n).cast("bigint").alias("n"))

    tables = dict.fromkeys(tbl for _, by_table in counted for tbl in by_table)
    lone = creators_without_platform(t["creators"], t["creator_platforms"])
    window = metrics_outside_window(t["performance_metrics"], t["collaborations"], t["campaigns"])
    return _union([
        *[count_all(t[tbl], tbl, counted) for tbl in tables],
        count_all(impute_payments(t["collaborations"], t["campaigns"]), "collaborations", [("range_issues", payments)]),
        rows("incomplete_creators", "creators", lone, "creators_without_platform", F.col("creators_without_platform")),
        rows("duplicate_groups", F.col("table_name"), duplicate_keys(t), F.col("key"), 1),
        rows("date_issues", "performance_metrics", window.unpivot([], ["before_start", "after_end"], "item", "n"),
             F.col("item"), F.col("n")),
    ])


def summarize_checks(report: DataFrame) -> DataFrame:
    """Nine totals and the clean-or-not verdict from a :func:`check_report`."""
    def total(check: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("check") == check, F.col("n"))), F.lit(0)) \
            .cast("bigint").alias(check)

    g = report.agg(*[total(c) for c in SUMMARY_COLUMNS if c != "rows_discarded"])
    return g.select(
        *[c for c in SUMMARY_COLUMNS if c != "rows_discarded"],
        F.lit(0).cast("bigint").alias("rows_discarded"),
        ((F.col("unexpected_nulls") + F.col("duplicate_groups") + F.col("range_issues")
          + F.col("date_issues")) == 0).alias("is_clean"))


def cleaning_summary(t: dict[str, DataFrame]) -> DataFrame:
    """The one-row summary of all quality checks over the tables as given."""
    return summarize_checks(check_report(t))
