from decimal import Decimal

from brandpulse.operators.kpi import KPI_COLUMNS, kpi_summary
from brandpulse.operators.loading import accepted_tables
from brandpulse.operators.quality import cleaned_tables
from tables import build, metric, model


def kpis(spark, **kw):
    return kpi_summary(cleaned_tables(accepted_tables(build(spark, **model(**kw))))).collect()


def test_awareness_row(spark):
    [r] = kpis(spark, metrics=[metric(1, 1, 5, impressions=1600, reach=1000, clicks=23, likes=100,
                                      shares=None, comments=15)])
    assert len(r) == len(KPI_COLUMNS)
    assert r["engagement_rate"] == Decimal("7.19")      # 100 * 115 / 1600
    assert r["ctr"] == Decimal("1.44")                  # 1.4375 rounds up
    assert r["unique_reach_rate"] == Decimal("62.50")
    assert r["cpm"] == Decimal("625.00")                # 1000 * 1000 / 1600
    assert r["cpl"] is None and r["roas"] is None
    assert r["campaign_duration_days"] == 30
    assert r["impressions_per_day"] == Decimal("53.33")
    assert r["budget_utilisation_pct"] == Decimal("5.00")


def test_conversion_and_lead_guards(spark):
    [c] = kpis(spark, goal="conversion", metrics=[metric(1, 1, 5, clicks=40, conversions=3,
                                                         revenue="2500.00")])
    assert c["campaign_goal"] == "Conversion"           # title-cased before the goal tests
    assert c["cpa"] == Decimal("333.33")
    assert c["roas"] == Decimal("2.50")
    assert c["conversion_rate"] == Decimal("7.50")
    assert c["cpm"] is None
    [lg] = kpis(spark, goal="Lead Generation", metrics=[metric(1, 1, 5, clicks=0, leads=0)])
    assert lg["cpl"] is None and lg["lead_conversion_rate"] is None


def test_zero_impressions_and_unverified(spark):
    rows = [metric(1, 1, 5, impressions=0, reach=0, clicks=0, likes=0, shares=0, comments=0),
            metric(1, 1, 6, verified=False), metric(1, 1, 7, verified=None)]
    [r] = kpis(spark, metrics=rows)
    assert r["engagement_rate"] is None and r["ctr"] is None and r["cpm"] is None


def test_bridge_join_filters_and_incomplete_creators_drop(spark):
    assert kpis(spark, metrics=[metric(1, 2, 5)]) == []
    assert kpis(spark, creators=[(1, None, "Beauty", 1, 1, None)]) == []


def test_imputed_payment_feeds_kpis(spark):
    # The only known payment in the medium tier is 3000.00; the NULL takes it.
    m = model(payment=None)
    m["collaborations"] = [(1, 1, 1, "Reel", None), (2, 1, 1, "Reel", Decimal("3000.00"))]
    [r] = kpi_summary(cleaned_tables(accepted_tables(build(spark, **m)))).collect()
    assert r["payment_amount"] == Decimal("3000.00")
