import csv
import datetime as dt
import glob
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from brandpulse.schema import SCHEMAS
from brandpulse.sources.csv_export import read_csv, write_csv
from brandpulse.sources.tables import raw_tables
from folders import data_dir
from tables import build


def test_csv_round_trip_with_awkward_text(spark, scratch):
    # Made-up names with commas, quotes, line breaks and edge spaces.
    rows = [(1, 'Smith, Jones & "Co"', dt.date(2001, 2, 3), "  pad  "),
            (2, "line\nbreak", None, None), (3, "", dt.date(1999, 12, 31), "é")]
    df = spark.createDataFrame(rows, SCHEMAS["parent_companies"])
    assert write_csv(df, f"{scratch}/c") == 3
    back = read_csv(spark, f"{scratch}/c", SCHEMAS["parent_companies"])
    want = Counter(rows[:2] + [(3, None, dt.date(1999, 12, 31), "é")])
    assert Counter(tuple(r) for r in back.collect()) == want
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/c/part-*")))
    assert b"\r\n" in raw and b'"Smith, Jones & ""Co"""' in raw


def test_csv_keeps_line_breaks_for_other_readers(spark, scratch):
    # Made-up names with every kind of line break.
    names = ["line\nbreak", "line\r\nbreak", "line\rbreak", 'a "b"\n', "plain"]
    df = spark.createDataFrame([(i, n, None, None) for i, n in enumerate(names)], SCHEMAS["parent_companies"])
    write_csv(df, f"{scratch}/c")
    write_csv(df.limit(0), f"{scratch}/empty")
    header = ["company_id", "company_name", "founding_date", "registration_number"]
    got = []
    for part in glob.glob(f"{scratch}/c/part-*"):
        with open(part, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        assert lines[:1] in ([], [header])  # a task without rows leaves an empty file
        got += lines[1:]
    assert sorted(got) == [[str(i), n, "", ""] for i, n in enumerate(names)]
    assert "".join(open(p).read() for p in glob.glob(f"{scratch}/empty/part-*")).strip() == ",".join(header)


def test_metric_csv_round_trip(spark, scratch):
    m = raw_tables(spark, data_dir("odd"), ("performance_metrics",))["performance_metrics"]
    n = write_csv(m, f"{scratch}/m")
    assert n == m.count()
    back = read_csv(spark, f"{scratch}/m", SCHEMAS["performance_metrics"])
    assert back.exceptAll(m).count() == 0 and m.exceptAll(back).count() == 0


def test_imputation_is_idempotent(spark):
    from brandpulse.operators.quality import impute_payments
    t = raw_tables(spark, data_dir("odd"), ("collaborations", "campaigns"))
    once = impute_payments(t["collaborations"], t["campaigns"])
    twice = impute_payments(once, t["campaigns"])
    assert once.exceptAll(twice).count() == 0 and once.count() == t["collaborations"].count()
    assert once.filter(F.col("payment_amount").isNull()).count() == 0
    assert Decimal("0") != once.agg(F.sum("payment_amount")).first()[0]


def test_quarantine_tags_each_row_with_its_own_rules(spark):
    from brandpulse.operators.validation import violating_rows
    from tables import D
    # Made-up campaigns: one reversed, one sharing its id with a clean row, one clean.
    rows = [(1, 1, None, "A", "Giveaway", "Engagement", D(2024, 5, 2), D(2024, 5, 1), None),
            (2, 1, None, "B", "Giveaway", "Engagement", D(2024, 5, 1), D(2024, 5, 9), None),
            (2, 1, None, "C", "Giveaway", "Engagement", D(2024, 5, 1), D(2024, 5, 2), None),
            (3, 1, None, "D", "Giveaway", "Engagement", D(2024, 5, 1), D(2024, 5, 9), None)]
    t = build(spark, campaigns=rows, brands=[(1, "Brand", 1, "Tech")])
    got = {r["campaign_name"]: r["rules"] for r in violating_rows(t, "campaigns").collect()}
    assert got == {"A": ["check:end_after_start"], "B": ["primary_key"], "C": ["primary_key"]}
