"""Settling raw tables into stored tables: the model's constraints enforced.

A raw row is rejected when it fails a NOT NULL, length or CHECK rule, or when
a non-NULL foreign key has no accepted parent row (so rejection cascades from
parents to children). Among the rows that remain, identical repeats are
stored once. Then:

* ``performance_metrics`` keeps, per (collaboration_id, platform_id,
  metric_date), the row with the earliest ``loaded_at``; remaining ties go to
  the row first in ascending order of the other columns, NULLs first. The
  first arrival wins, as an insert that skips existing keys would do.
* every other table rejects *all* differing rows that share a primary key or
  a declared unique value: with no way to tell which is right, none is kept.

Everything is expressed as grouped aggregates and joins. The winner of a
metric key is ``min(struct(loaded_at, …))``. Metric rows are dealt out once, by
collaboration and platform, and sorted there; a join on these two columns that
follows takes them as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandpulse.functions import key_string
from brandpulse.operators.validation import failed_rules, required_rules, row_rules, with_dangling
from brandpulse.schema import (FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLES,
                               UNIQUE_KEYS, stored_columns)

METRIC_KEY = PRIMARY_KEYS["performance_metrics"]


@dataclass
class Settled:
    """One table's outcome: accepted rows (stored columns) and rejected rows.

    ``rejected`` holds the raw columns plus ``rules`` (array of rule names) and
    ``key`` (the printed primary key).
    """
    accepted: DataFrame
    rejected: DataFrame


def _raw_cols(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def _tag_references(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Tag rows whose non-NULL reference has no accepted parent.

    The distinct referenced values are found first (a partial aggregate),
    anti-joined with the parent keys, and only the few dangling values are
    joined back, so a hot foreign key never drags its rows through a join
    with the whole parent table. Returns the frame and the failing predicate
    of each reference.
    """
    rules = []
    for i, fk in enumerate(f for f in FOREIGN_KEYS if f.child == table):
        flag = f"_dangling_{i}"
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        missing = (df.select(fk.column).filter(F.col(fk.column).isNotNull()).distinct()
                   .join(keys, fk.column, "left_anti").withColumn(flag, F.lit(True)))
        df = df.join(missing, fk.column, "left")
        rules.append((f"foreign_key:{fk.column}", F.col(flag).isNotNull()))
    return df, rules


def first_arrival(df: DataFrame, key: tuple[str, ...] = METRIC_KEY) -> DataFrame:
    """One row per ``key``: earliest ``loaded_at``, ties broken by the other
    columns in schema order, ascending with NULLs first.

    Rows are dealt out by the first two key columns before they are compared. Otherwise
    each task would sort all rows of its input file first, which takes more memory
    than tasks have, only to drop the few repeats that stand in one file.
    """
    others = [c for c in df.columns if c not in key and c != "loaded_at"]
    best = F.min(F.struct(F.col("loaded_at"), *[F.col(c) for c in others])).alias("_best")
    return (df.repartition(*key[:2]).groupBy(*key).agg(best)
            .select(*key, *[F.col(f"_best.{c}").alias(c) for c in ["loaded_at"] + others])
            .select(*df.columns))


def _unique_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose keys are unambiguous, distinct rows rejected for a key clash)."""
    pk = list(PRIMARY_KEYS[table])
    cols = df.columns
    uniques = UNIQUE_KEYS.get(table, ())
    if set(pk) == set(cols):
        return df.distinct(), df.limit(0)
    if not uniques:
        # Single shuffle: a key is clean when its smallest and largest rows agree.
        others = [c for c in cols if c not in pk]
        g = (df.groupBy(*pk)
             .agg(F.min(F.struct(*others)).alias("_lo"), F.max(F.struct(*others)).alias("_hi")))
        ok = g.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(*pk, "_lo.*").select(*cols)
        clash_keys = g.filter(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*pk)
        clashing = df.join(clash_keys, pk, "left_semi").distinct().select(*cols)
        return ok, clashing
    distinct = df.distinct()
    clash = None
    for key in [tuple(pk)] + list(uniques):
        k = list(key)
        nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k])
        dup = distinct.filter(nn).groupBy(*k).count().filter(F.col("count") > 1).select(*k)
        bad = distinct.join(dup, k, "left_semi")
        clash = bad if clash is None else clash.unionByName(bad)
    clash = clash.distinct()
    return distinct.exceptAll(clash), clash


def settle_table(table: str, raw: DataFrame, parents: dict[str, DataFrame],
                 check_references: bool = True) -> Settled:
    """Accept or reject the rows of one raw table given its accepted parents.

    ``check_references=False`` skips the foreign-key checks when the caller
    enforces references itself (the KPI build inner-joins every parent).
    ``rejected`` is lazy: it costs nothing unless a job writes it.
    """
    if table == "performance_metrics":
        return _settle_metrics(raw, parents, check_references)
    cols = _raw_cols(table)
    rules = required_rules(table) + row_rules(table)
    df = raw
    if check_references:
        df, fk_rules = _tag_references(table, df, parents)
        rules = rules + fk_rules
    tagged = df.withColumn("_rules", failed_rules(rules))
    passed = tagged.filter(F.size("_rules") == 0).select(*cols)
    pre_rejected = (tagged.filter(F.size("_rules") > 0)
                    .select(*cols, F.col("_rules").alias("rules")))
    accepted, losers = _unique_rows(passed, table)
    rejected = pre_rejected.unionByName(losers.withColumn("rules", F.array(F.lit("key_conflict"))))
    rejected = rejected.withColumn("key", key_string(*PRIMARY_KEYS[table]))
    return Settled(accepted.select(*stored_columns(table)), rejected)


def _settle_metrics(raw: DataFrame, parents: dict[str, DataFrame], check_references: bool) -> Settled:
    """Metrics: row rules, then first arrival per key, then references.

    References depend only on (collaboration_id, platform_id), by which the rows
    are dealt out. So they are looked up once for each such pair, and the metric
    rows meet the known pairs where they are, without being dealt out again.
    """
    rules = required_rules("performance_metrics") + row_rules("performance_metrics")
    accepted = first_arrival(raw.filter(F.size(failed_rules(rules)) == 0))
    if check_references:
        pair = list(METRIC_KEY[:2])
        known = (raw.select(*pair).distinct()
                 .join(parents["collaborations"].select("collaboration_id"), "collaboration_id", "left_semi")
                 .join(parents["platforms"].select("platform_id"), "platform_id", "left_semi"))
        accepted = accepted.join(known, pair, "left_semi")
    accepted = accepted.select(*stored_columns("performance_metrics"))
    return Settled(accepted, refused_metrics(judged_metrics(raw, parents)))


def judged_metrics(raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Raw metric rows with ``accepted``, and with the ``rules`` that refuse the others: broken row rules,
    else missing parents, else ``first_arrival``.

    Rows are dealt out once, by collaboration and platform, and put in order of arrival there. So the first of a key
    is the one to store, and identical repeats stand side by side; these count once, unless they are refused
    for another reason. Only the few pairs of a collaboration and a platform that lack a parent are joined.
    """
    cols = _raw_cols("performance_metrics")
    rules = required_rules("performance_metrics") + row_rules("performance_metrics")
    others = ["loaded_at"] + [c for c in cols if c not in METRIC_KEY and c != "loaded_at"]
    arrival = Window.partitionBy(*METRIC_KEY).orderBy("_broken", *others)
    pair = list(METRIC_KEY[:2])
    orphans = (with_dangling(raw.select(*pair).distinct(), "performance_metrics", parents)
               .where("_dangling is not null").withColumnRenamed("_dangling", "_orphan"))
    placed = (raw.withColumn("_broken", F.size(failed_rules(rules)) > 0).repartition(*pair)
              .select("*", F.row_number().over(arrival).alias("_place"), F.lag(F.struct(*others)).over(arrival).alias("_before"))
              .select(*cols, "_broken", "_place", F.struct(*others).eqNullSafe(F.col("_before")).alias("_repeat"))
              .join(orphans, pair, "left"))
    passed = ~F.col("_broken") & F.col("_orphan").isNull()
    return (placed.where(~(passed & F.col("_repeat")))
            .select(*cols, (passed & (F.col("_place") == 1)).alias("accepted"),
                    F.when(F.col("_broken"), failed_rules(rules)).when(~passed, F.col("_orphan"))
                    .when(F.col("_place") > 1, F.array(F.lit("first_arrival"))).alias("rules")))


def refused_metrics(judged: DataFrame) -> DataFrame:
    """The refused rows of :func:`judged_metrics`, with their rules and printed key."""
    return judged.where("not accepted").drop("accepted").withColumn("key", key_string(*METRIC_KEY))


def accepted_tables(raw: dict[str, DataFrame], check_metric_references: bool = True) -> dict[str, DataFrame]:
    """Lazily settled tables, parents first (no intermediate writes)."""
    out: dict[str, DataFrame] = {}
    for name in TABLES:
        check = check_metric_references or name != "performance_metrics"
        out[name] = settle_table(name, raw[name], out, check).accepted
    return out
