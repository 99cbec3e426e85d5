"""Rules and repairs on small tables made up for the tests, with expected values written out."""

import datetime as dt
from tables import build, metric, model, ts

from brandpulse.operators import quality, rules
from brandpulse.schema import SCHEMAS


def test_duration_limits_need_a_type(spark):
    day = dt.date(2024, 1, 1)
    campaign = lambda i, kind, days: (i, 1, None, "C", kind, "Reach", day, day + dt.timedelta(days), None)
    rows = [campaign(1, None, 500), campaign(2, "Sponsored Post", 91), campaign(3, "Sponsored Post", 90),
            campaign(4, "brand ambassador", 89), campaign(5, "Brand Ambassador", 1095)]
    t = build(spark, campaigns=rows)
    found = rules.check_campaign_policy(t["campaigns"], t["collaborations"], t["products"]).collect()
    assert sorted(tuple(r) for r in found) == [("bad_duration", 2), ("bad_duration", 4)]


def test_restated_metrics(spark):
    rows = [metric(1, 1, 5, impressions=100), metric(1, 1, 5, impressions=100), metric(1, 1, 5, impressions=130, clicks=None, loaded=ts(9)),
            metric(1, 1, 5, impressions=120, loaded=ts(8)), metric(1, 2, 5), metric(1, 2, 5, loaded=ts(9))]
    out = quality.metric_restatements(spark.createDataFrame(rows, SCHEMAS["performance_metrics"])).collect()
    assert [tuple(r) for r in out] == [(1, 1, dt.date(2024, 3, 5), 3, 100, 130, 30, 50, None, None)]
