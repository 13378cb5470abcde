"""Channels whose return is certain, against SQL and a plain jackknife of made-up campaigns."""

import math

import pytest

from adlens.operators.decisions import CHANNEL_PROFIT_CERTAINTY_SQL, channel_profit_certainty
from adlens.plans import reports
from tests.oracle import duck_rows

FACTS = [(1, 10, 30), (1, 10, 10), (2, 40, 90), (3, 25, 60), (4, 50, 20), (5, 0, 5), (6, 7, None), (7, 3, 1), (9, 1, 1)]
CHANNELS = [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "c"), (6, None), (7, None), (8, "d")]


def test_leaving_out_one_campaign_at_a_time(spark):
    perf = spark.createDataFrame(FACTS, "campaign_id long, spend int, revenue int").selectExpr(
        "campaign_id", "CAST(spend AS decimal(10,2)) AS spend", "CAST(revenue AS decimal(10,2)) AS revenue")
    got = {r.channel: r for r in channel_profit_certainty(perf, spark.createDataFrame(CHANNELS, "campaign_id long, channel string")).collect()}
    others = [150 / 65, 100 / 45, 130 / 60]
    mean = sum(others) / 3
    margin = 1.96 * math.sqrt(2 / 3 * sum((x - mean) ** 2 for x in others))
    assert (got["a"].campaigns, got["a"].verdict) == (3, "profitable")
    assert [got["a"].roas, got["a"].low, got["a"].high] == pytest.approx([190 / 85, 190 / 85 - margin, 190 / 85 + margin])
    assert tuple(got["b"])[1:] == (1, 0.4, None, None, "open")
    assert tuple(got["c"])[1:] == (1, None, None, None, "open")
    assert (got[None].campaigns, got[None].verdict) == (2, "losing") and len(got) == 4


def test_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        found = [tuple(r) for r in reports.channel_profit_certainty(spark, root).collect()]
        expected = duck_rows(CHANNEL_PROFIT_CERTAINTY_SQL, root)[1]
        assert [(r[0], r[1], r[5]) for r in found] == [(r[0], r[1], r[5]) for r in expected]
        for a, b in zip(found, expected):
            for x, y in zip(a[2:5], b[2:5]):
                assert x is y is None or x == pytest.approx(y, rel=1e-9)
