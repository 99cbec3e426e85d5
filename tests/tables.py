"""Small hand-built tables in the model's raw schema, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from brandpulse.schema import SCHEMAS, TABLES


def build(spark, **rows):
    """The ten raw tables; tables not given are empty."""
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLES}


D = dt.date
TS = dt.datetime


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def metric(collab, platform, day, impressions=1000, reach=700, clicks=50, likes=100, shares=10,
           comments=5, leads=None, conversions=None, revenue=None, verified=True, score=None,
           loaded=None):
    return (collab, platform, D(2024, 3, day), impressions, reach, clicks, likes, shares, comments,
            leads, conversions, None if revenue is None else Decimal(revenue), verified, score,
            loaded or ts(day + 1))


def model(goal="Awareness", budget="20000.00", payment="1000.00", metrics=None, **extra):
    """One company, brand, creator, campaign and collaboration on platform 1."""
    base = dict(
        platforms=[(1, "Instagram"), (2, "TikTok")],
        parent_companies=[(1, "Acme", D(2001, 1, 1), "R-1")],
        brands=[(1, "Brand A", 1, "Beauty")],
        products=[(1, "Product A", 1)],
        creators=[(1, "Ann", "Beauty", 50000, 100, "@ann")],
        creator_platforms=[(1, 1)],
        campaigns=[(1, 1, 1, "Camp A", "Sponsored Post", goal, D(2024, 3, 1), D(2024, 3, 31),
                    None if budget is None else Decimal(budget))],
        collaborations=[(1, 1, 1, "Reel", None if payment is None else Decimal(payment))],
        collaboration_platforms=[(1, 1)],
        performance_metrics=metrics if metrics is not None else [metric(1, 1, 5)],
    )
    base.update(extra)
    return base
