"""The model's declared constraints as validation jobs.

Parquet does not enforce NOT NULL, keys, references or CHECK constraints, so
each is expressed as a predicate and every violation is reported as a
``(table_name, rule, key)`` row, where ``key`` is the row's primary key
printed by :func:`brandpulse.functions.key_string`.

Each table is scanned once per job: all of a table's per-row rules are
evaluated together into an array of failed rule names that is then
exploded, so the cost is one narrow pass, not one pass per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.functions import key_string
from brandpulse.schema import (FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS,
                               TABLES, UNIQUE_KEYS)

def required_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, failing predicate) for NOT NULL columns, key columns and lengths."""
    rules: list[tuple[str, Column]] = []
    seen = set()
    for c in PRIMARY_KEYS[table] + NOT_NULL.get(table, ()):
        if c not in seen:
            seen.add(c)
            rules.append((f"not_null:{c}", F.col(c).isNull()))
    for c, n in MAX_LENGTHS.get(table, ()):
        rules.append((f"length:{c}", F.coalesce(F.length(c) > n, F.lit(False))))
    return rules


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, failing predicate) for per-row CHECK constraints; NULL passes."""
    def fails(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    if table == "campaigns":
        return [("check:end_after_start", fails(F.col("end_date") < F.col("start_date")))]
    if table == "performance_metrics":
        imp = F.col("impressions")
        score = F.col("lead_quality_score")
        return [
            ("check:reach_le_impressions", fails(F.col("unique_reach") > imp)),
            ("check:clicks_le_impressions", fails(F.col("clicks") > imp)),
            ("check:likes_le_impressions", fails(F.col("likes") > imp)),
            ("check:lead_score_range", fails((score < 0) | (score > 100))),
        ]
    return []


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row fails (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda r: r.isNotNull())


def _explode_rules(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame | None:
    if not rules:
        return None
    return (df.select(F.explode(failed_rules(rules)).alias("rule"),
                      key_string(*PRIMARY_KEYS[table]).alias("key"))
            .select(F.lit(table).alias("table_name"), "rule", "key"))


def _union(frames: list[DataFrame | None]) -> DataFrame:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required(t: dict[str, DataFrame]) -> DataFrame:
    """One row per row and failed NOT NULL or length rule."""
    return _union([_explode_rules(n, t[n], required_rules(n)) for n in TABLES])


def check_row_constraints(t: dict[str, DataFrame]) -> DataFrame:
    """One row per row and failed CHECK (dates, reach, clicks, likes, lead score)."""
    return _union([_explode_rules(n, t[n], row_rules(n))
                   for n in ("campaigns", "performance_metrics")])


def key_rules(table: str) -> list[tuple[str, tuple[str, ...]]]:
    rules = [("primary_key", PRIMARY_KEYS[table])]
    for cols in UNIQUE_KEYS.get(table, ()):
        rules.append(("unique:" + ",".join(cols), cols))
    return rules


def check_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Key values (primary or declared unique) that occur on two or more rows.

    A grouped count with map-side partial aggregation: only one row per
    distinct key value and map task crosses the shuffle.
    """
    out = []
    for n in TABLES:
        for rule, cols in key_rules(n):
            not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            out.append(t[n].filter(not_null).groupBy(*cols).count()
                       .filter(F.col("count") > 1)
                       .select(F.lit(n).alias("table_name"), F.lit(rule).alias("rule"),
                               key_string(*cols).alias("key")))
    return _union(out)


def with_dangling(child: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``child`` with ``_dangling``: the broken reference rules of each row, or NULL if none; NULL references pass.

    The distinct combinations of referenced values are checked, and only those with a missing parent
    are matched to the child rows, on all reference columns together. A single one of them, such as the
    platform, may have so few values that a few tasks would get the whole table.
    """
    keys = [fk for fk in FOREIGN_KEYS if fk.child == table]
    found, rules = child.select(*[fk.column for fk in keys]).distinct(), []
    for fk in keys:
        known = f"_known_{fk.column}"
        parent = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        found = found.join(parent.withColumn(known, F.lit(True)), fk.column, "left")
        rules.append((f"foreign_key:{fk.column}", F.col(fk.column).isNotNull() & F.col(known).isNull()))
    missing = (found.select(*[F.col(fk.column).alias(f"_{fk.column}") for fk in keys], failed_rules(rules).alias("_dangling"))
               .filter(F.size("_dangling") > 0))
    same = [F.col(fk.column).eqNullSafe(F.col(f"_{fk.column}")) for fk in keys]
    return child.join(missing, same, "left").select(*child.columns, "_dangling")


def dangling(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent key; NULL passes.

    The distinct child values are found first (map-side partial aggregation,
    so a value that repeats on millions of rows crosses the shuffle once per
    task), anti-joined with the parent keys, and only then are the child rows
    matched to the few dangling values. The full child table never takes part
    in a shuffle keyed by a possibly skewed foreign key, unless the dangling
    values are too many to broadcast, and then adaptive execution splits the
    skewed partitions.
    """
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(column))
    values = child.select(column).filter(F.col(column).isNotNull()).distinct()
    missing = values.join(parents, column, "left_anti")
    return child.join(missing, column, "left_semi")


def check_foreign_keys(t: dict[str, DataFrame]) -> DataFrame:
    """One row per child row and reference without a matching parent row."""
    out = []
    for fk in FOREIGN_KEYS:
        bad = dangling(t[fk.child], fk.column, t[fk.parent].select(fk.parent_column))
        out.append(bad.select(F.lit(fk.child).alias("table_name"),
                              F.lit(f"foreign_key:{fk.column}").alias("rule"),
                              key_string(*PRIMARY_KEYS[fk.child]).alias("key")))
    return _union(out)


def validate_constraints(t: dict[str, DataFrame]) -> DataFrame:
    """Every declared-constraint violation of the tables as given."""
    return (check_required(t).unionByName(check_keys(t))
            .unionByName(check_foreign_keys(t)).unionByName(check_row_constraints(t)))


def violating_rows(t: dict[str, DataFrame], table: str) -> DataFrame:
    """The rows of ``table`` that break any declared constraint, unchanged,
    with ``rules``: the sorted names of the rules each row breaks.

    Per-row rules are predicates; references and key clashes are left joins
    against the few dangling references and clashing keys (each found first by
    a partially aggregated distinct or count), so every row is tagged with
    its own violations without joining the full table to its parents.
    """
    from brandpulse.schema import SCHEMAS
    cols = [f.name for f in SCHEMAS[table].fields]
    df = t[table]
    rules = required_rules(table) + row_rules(table)
    references = [f"foreign_key:{fk.column}" for fk in FOREIGN_KEYS if fk.child == table]
    if references:
        df = with_dangling(df, table, t)
        rules += [(rule, F.array_contains("_dangling", rule)) for rule in references]
    for n, (rule, key) in enumerate(key_rules(table)):
        flag = f"_clash_{n}"
        k = list(key)
        nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k])
        clash = (t[table].filter(nn).groupBy(*k).count().filter(F.col("count") > 1)
                 .select(*k, F.lit(True).alias(flag)))
        df = df.join(clash, k, "left")
        rules.append((rule, F.col(flag).isNotNull()))
    tagged = df.withColumn("rules", F.array_sort(failed_rules(rules)))
    return tagged.filter(F.size("rules") > 0).select(*cols, "rules")


def violations_of_rows(table: str, rows: DataFrame) -> DataFrame:
    """The ``(table_name, rule, key)`` list from rows tagged by
    :func:`violating_rows`, without rescanning the table.

    Per-row rules give one line per row and rule; key rules give one line per
    distinct repeated value, as :func:`check_keys` does.
    """
    keyed = dict(key_rules(table))
    per_row = (rows.select(F.explode("rules").alias("rule"),
                           key_string(*PRIMARY_KEYS[table]).alias("key"))
               .filter(~F.col("rule").isin(*keyed)))
    frames = [per_row]
    for rule, cols in keyed.items():
        frames.append(rows.filter(F.array_contains("rules", rule))
                      .select(F.lit(rule).alias("rule"), key_string(*cols).alias("key")).distinct())
    return _union(frames).select(F.lit(table).alias("table_name"), "rule", "key")
