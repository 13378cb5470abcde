"""Exact decimal metrics shared by every report.

Every advertising ratio in this library is a ratio of sums (never an average of
row ratios), computed exactly and rounded half away from zero once, at the end.
Spark's own decimal division keeps a limited number of fraction digits before
rounding, so ``ratio`` works on unscaled integers instead and is exact for any
operands that fit in ``decimal(38, 6)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Operands are brought to this many fraction digits before integer division.
_OPERAND_SCALE = 6

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column) -> Column:
    """The exact integer ``c * 10**6`` as ``decimal(38,0)``."""
    scaled = c.cast(DecimalType(38, _OPERAND_SCALE)) * F.lit(10**_OPERAND_SCALE)
    return scaled.cast(DecimalType(38, 0))


def ratio(n: Column | str, d: Column | str, k: int) -> Column:
    """``n / d`` rounded half away from zero to ``k`` places, as ``decimal(38,k)``.

    Null when ``d`` is 0 or null, or when ``n`` is null. Both operands may be any
    exact numeric type (int, bigint or decimal with at most six fraction digits).
    """
    n, d = _col(n), _col(d)
    big_n, big_d = F.abs(_unscaled(n)), F.abs(_unscaled(d))
    two_d = big_d * F.lit(2)
    numerator = big_n * F.lit(2 * 10**k) + big_d
    # floor((2 * 10^k * |n| + |d|) / (2 * |d|)) is |n / d| * 10^k rounded half up
    quotient = F.call_function("div", numerator, two_d)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (quotient != 0), -quotient).otherwise(quotient)
    value = signed.cast(DecimalType(38, 0))
    if k > 0:
        value = value * F.lit(Decimal(1).scaleb(-k))
    return F.when(d != 0, value.cast(DecimalType(38, k)))


def pct(n: Column | str, d: Column | str, k: int) -> Column:
    """``100 * n / d`` rounded half away from zero to ``k`` places."""
    return ratio(_col(n) * F.lit(100), d, k)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date, as a date."""
    return F.trunc(_col(c), "month")


def money_sum(c: Column | str) -> Column:
    """Sum of a money column; nulls skipped, null when every value is null."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def round_whole(c: Column | str) -> Column:
    """Round a money sum half away from zero to whole units as ``decimal(20,0)``."""
    return F.round(_col(c), 0).cast(DecimalType(20, 0))


def exact_ratio_sql(n: str, d: str, k: int) -> str:
    """The same rounding as ``ratio``, written for an SQL engine with HUGEINT.

    Used by the reference SQL that tests compare the DataFrame reports with.
    """
    big_n = f"ABS(CAST(({n}) * 1000000 AS HUGEINT))"
    big_d = f"ABS(CAST(({d}) * 1000000 AS HUGEINT))"
    q = f"(({big_n} * {2 * 10**k} + {big_d}) // (2 * {big_d}))"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{q} ELSE {q} END)"
    if k > 0:
        scaled = f"CAST({signed} AS HUGEINT) * CAST({Decimal(1).scaleb(-k)} AS DECIMAL({k + 1},{k}))"
    else:
        scaled = signed
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({scaled} AS DECIMAL(38,{k})) END)"
