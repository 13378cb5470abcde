"""Versions of a stored table stay whole while it is compacted."""

import pytest

from adlens.plans.compaction import compact_stored_facts
from tests.oracle import duck_rows


def ids(df):
    return sorted(row[0] for row in df.select("review_id").collect())


def first_days(n):
    return [10 * i + k for i in range(n) for k in range(4)]


def test_facts_by_month_of_export(spark, odd):
    got = compact_stored_facts(spark, odd).collect()
    expected = duck_rows("""
        SELECT CAST(date_trunc('month', exported_at AT TIME ZONE 'UTC') AS DATE) AS month,
               sum(count(*)) OVER (ORDER BY month), sum(sum(spend)) OVER (ORDER BY month)
        FROM daily_performance GROUP BY month ORDER BY month""", odd)[1][-6:]
    assert [(r.delivered_month, r.rows, r.spend) for r in got] == expected
    assert all(r.files_after <= r.files_before for r in got)
