"""Exact decimal ratios and means, rounded half away from zero.

Floating-point division followed by ``round`` gets ties wrong (100 * 23 / 160
is 14.375 exactly, but as a double it rounds to 14.37), and Spark's decimal
``avg`` rounds to six places before any later rounding. Every KPI and every
reported mean therefore goes through :func:`ratio`, which scales both sides to
integers and rounds with one integer division::

    round(n / d) = (2·n ± |d|) div 2·d, with the sign of n

All of it is native Catalyst arithmetic, so it stays inside whole-stage code
generation. ``wide=True`` uses ``decimal(38,0)`` integers, needed for sums over
very many rows; ``wide=False`` uses ``bigint`` when the operands are known to
be small (per-row KPIs), which is faster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_type(wide: bool) -> str:
    return "decimal(38,0)" if wide else "bigint"


def _int_lit(v: int, wide: bool) -> Column:
    return F.lit(Decimal(v)).cast("decimal(38,0)") if wide else F.lit(v).cast("bigint")


def unscaled(c: Column, scale: int, wide: bool = True) -> Column:
    """The integer ``c * 10**scale``; exact when ``c`` has at most ``scale`` places."""
    if scale == 0:
        return c.cast(_int_type(wide))
    return (c * F.lit(10 ** scale)).cast(_int_type(wide))


def ratio(num: Column, den: Column, scale: int = 2, *, num_scale: int = 0,
          den_scale: int = 0, factor: int = 1, precision: int = 18,
          wide: bool = True) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the number of decimal places the
    operands carry. NULL when either operand is NULL or ``den`` is zero.
    """
    n = unscaled(num, num_scale, wide)
    d = unscaled(den, den_scale, wide)
    k = den_scale - num_scale + scale
    n_mult = factor * 10 ** max(k, 0)
    if n_mult != 1:
        n = n * _int_lit(n_mult, wide)
    if k < 0:
        d = d * _int_lit(10 ** -k, wide)
    two = _int_lit(2, wide)
    # Each operand is named as seldom as possible: a report holds many ratios,
    # and code that grows too long is no longer compiled to machine code.
    signed = F.call_function("div", two * n + F.when(n < 0, -F.abs(d)).otherwise(F.abs(d)), two * d)
    # The quotient fits in a long; decimal(20,0) keeps the product with the
    # unit inside 38 digits, so Spark does not trim its scale to six places.
    value = signed.cast("decimal(20,0)")
    if scale:
        value = value * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def mean(c: Column, scale_in: int = 0, scale: int = 2, precision: int = 18) -> Column:
    """Exact mean of the non-NULL values of ``c`` (an aggregate), rounded.

    ``scale_in`` is the number of decimal places of ``c``. NULL for no values.
    """
    return ratio(F.sum(c), F.count(c), scale, num_scale=scale_in,
                 precision=precision)
