"""Campaign pacing over small tables made up for the tests, with totals worked out by hand."""

from decimal import Decimal

from tables import D, build, metric, model

from brandpulse.operators.pacing import campaign_pacing


def test_totals_hold_until_the_next_event_and_the_calendar_is_filled_in_last(spark):
    t = build(spark, **model(metrics=[metric(1, 1, 5, impressions=100), metric(1, 2, 5, impressions=20), metric(1, 1, 9, impressions=3)]))
    targets = spark.createDataFrame([(1, 1000)], "campaign_id bigint, target_impressions bigint")
    # before the start, on it, twice the same row, and after the end
    paid = [(1, 1, D(2024, 2, 1), "10.00"), (2, 1, D(2024, 3, 1), "5.00"), (3, 1, D(2024, 3, 7), "1.50"), (3, 1, D(2024, 3, 7), "1.50"), (4, 1, D(2024, 4, 1), "99.00")]
    payments = spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in paid], "payment_id bigint, collaboration_id bigint, paid_on date, amount decimal(10,2)")
    found = campaign_pacing(t, targets, payments)
    rows = {r.day.day: (r.cumulative_payments, r.cumulative_impressions) for r in found.collect()}
    fifteen, more = Decimal("15.00"), Decimal("16.50")
    assert rows == {day: (more if day >= 7 else fifteen, 123 if day >= 9 else 120 if day >= 5 else 0) for day in range(1, 32)}
    assert found.count() == 31
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence") < plan.index("Window")
