"""Brands, products, namesakes and platform links compared; expected rows worked out by hand."""

from decimal import Decimal

from brandpulse.operators import investigate, reports
from tables import build, metric, model

KPI = ("brand_id long, brand_name string, industry string, campaign_goal string, campaign_id long, "
       "engagement_rate decimal(18,2), ctr decimal(18,2), impressions int, revenue_generated decimal(12,2)")


def _kpi(spark):
    d = Decimal
    return spark.createDataFrame([
        (1, "A", "Beauty", None, 1, d("1.00"), d("2.00"), 10, d("5.00")),
        (1, "A", "Beauty", None, 2, d("2.01"), None, None, None),
        (2, "B", "Beauty", None, 3, d("4.00"), None, 20, None),
        (3, "C", "Beauty", None, 4, d("5.00"), d("1.00"), 30, None),
        (4, "D", None, None, 5, d("7.00"), d("7.00"), 40, None),
        (5, "E", "Beauty", "Reach", 6, None, None, None, None)], KPI)


def test_brands_against_their_competitors(spark):
    got = {r.brand_id: r for r in reports.competitor_benchmark(_kpi(spark)).collect()}
    d = Decimal
    assert got[1][4:] == (2, d("1.51"), d("4.50"), d("-2.99"), d("2.00"), d("1.00"), d("1.00"))
    assert got[2][4:] == (2, d("4.00"), d("2.67"), d("1.33"), None, d("1.50"), None)
    assert got[4][4:] == (0, d("7.00"), None, None, d("7.00"), None, None)
    assert got[5][4:] == (0, None, None, None, None, None, None)


def test_products_of_a_brand(spark):
    campaigns = spark.createDataFrame([(1, 9), (2, 9), (3, None), (4, None), (5, 8), (6, 9)], "campaign_id long, product_id long")
    products = spark.createDataFrame([(9, "Soap"), (8, "Soap")], "product_id long, product_name string")
    got = {(r[0], r[1]): r[2:] for r in reports.product_performance(_kpi(spark), campaigns, products).collect()}
    assert got[1, 9] == ("Soap", 2, Decimal("1.51"), Decimal("2.00"), 10, Decimal("5.00"))
    assert got[2, None] == (None, 1, Decimal("4.00"), None, 20, None)
    assert got[5, 9] == ("Soap", 1, None, None, None, None)
    assert len(got) == 5


def test_namesakes(spark):
    creators = [(i, name, "Beauty", 1, 1, handle) for i, name, handle in
                [(1, "Ann", "@a"), (2, "Ann", "@a"), (3, "Ann", None), (4, "ann", "@a"), (5, None, "@b"), (6, None, "@b")]]
    t = build(spark, creators=creators, collaborations=[(1, 1, 2, "Reel", None), (1, 1, 2, "Reel", None)])
    got = {tuple(r) for r in investigate.duplicate_review(t).collect()}
    assert got == {("creator", 1, "Ann", "@a", True, 0), ("creator", 2, "Ann", "@a", True, 2), ("creator", 3, "Ann", None, False, 0)}


def test_links_beyond_the_creators_platforms(spark):
    rows = [metric(1, 2, 5), metric(1, 2, 6, verified=False), metric(1, 1, 5)]
    t = build(spark, **model(metrics=rows, collaboration_platforms=[(1, 1), (1, 2)]))
    assert [tuple(r) for r in investigate.creator_platform_mismatch(t).collect()] == [(1, 2, 1, 2, 1, Decimal("11.50"))]
