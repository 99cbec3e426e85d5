from decimal import Decimal

import numpy as np
import pytest
from brandpulse.operators.ranks import exact_percentiles


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_interpolated_percentiles_match_brute_force(spark, n):
    rng = np.random.default_rng(n)
    vals = [float(round(x, 2)) for x in rng.gamma(2.0, 10.0, n)] + [None]
    vals += vals[: n // 3]  # repeated values
    df = spark.createDataFrame([(v, 1.0) for v in vals], "x double, y double")
    got = exact_percentiles(df, {"a": ("x", 25), "b": ("x", 75), "c": ("x", 90), "d": ("y", 90)}).first()
    assert got.d == 1
    got = [float(v) for v in got[:3]]
    clean = np.array([v for v in vals if v is not None])
    want = np.percentile(clean, [25, 75, 90], method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-9)
