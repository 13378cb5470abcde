"""Exact ratio rounding against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.metrics import pct, ratio


def expected(n: Decimal, d: Decimal, k: int):
    if d == 0:
        return None
    exact = Decimal(n) / Decimal(d)
    return abs(exact).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


def _run(spark, pairs, k):
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")
    return [r[0] for r in df.select(ratio("n", "d", k)).collect()]


def test_half_cases_round_away_from_zero(spark):
    pairs = [(Decimal("201.00"), Decimal("200.00")), (Decimal("-201.00"), Decimal("200.00")),
             (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00")), (Decimal("1.00"), None),
             (Decimal("0.00"), Decimal("-3.00")), (Decimal("1.995"), Decimal("1"))]
    got = _run(spark, pairs, 2)
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, None, None, Decimal("0.00"), Decimal("2.00")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=50), st.sampled_from([0, 1, 2]))
def test_ratio_matches_decimal_arithmetic(spark, pairs, k):
    import decimal

    decimal.getcontext().prec = 60
    got = _run(spark, pairs, k)
    want = [expected(n, d, k) for n, d in pairs]
    assert got == want


def test_pct_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d", 1)).collect()]
    assert got == [Decimal("33.3"), Decimal("66.7"), None]
    assert df.select(pct(F.col("n"), F.col("d"), 1)).schema[0].dataType.simpleString() == "decimal(38,1)"
