"""Complaint surges against SQL, exact fractions and a made-up bad batch."""

import datetime as dt
from math import comb

import pytest

from adlens.operators.complaint_surges import COMPLAINT_SURGES_SQL, chance_of_as_many, complaint_surges
from adlens.plans import reports
from tests.oracle import duck_rows


def test_chance_equals_counting_all_draws():
    for everything in range(1, 13):
        for all_hits in range(everything + 1):
            for drawn in range(1, everything + 1):
                for hits in range(max(0, drawn - everything + all_hits), min(drawn, all_hits) + 1):
                    ways = sum(comb(all_hits, i) * comb(everything - all_hits, drawn - i) for i in range(hits, min(drawn, all_hits) + 1))
                    assert chance_of_as_many(hits, drawn, all_hits, everything) == pytest.approx(ways / comb(everything, drawn), rel=1e-9)


def test_chance_of_large_counts():
    ways = sum(comb(300, i) * comb(2700, 600 - i) for i in range(80, 301))
    assert chance_of_as_many(80, 600, 300, 3000) == pytest.approx(ways / comb(3000, 600), rel=1e-9)
    assert 0.4 < chance_of_as_many(10**8, 10**9, 10**9, 10**10) < 0.6
    assert chance_of_as_many(10**9, 10**9, 10**9, 10**10) == 0


def _tables(spark, last_month=6):
    """Twenty labelled reviews a month with one complaint each; the made-up bad batch of May brings nine."""
    rows = []
    for product in ("Cream", None):
        for month in range(1, last_month + 1):
            for i in range(20):
                bad = i < (9 if (product, month) == ("Cream", 5) else 1)
                rows.append((len(rows), dt.date(2025, month, 1 + i), product, "negative" if bad else "positive", "quality" if i < 10 else "price"))
    reviews = spark.createDataFrame([r[:3] for r in rows + rows[:40]], "review_id long, date date, product string")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows + rows[90:]], "review_id long, sentiment string, topic string")
    return labels, reviews


def test_bad_batch_is_found_and_later_months_change_nothing(spark):
    found = [tuple(r) for r in complaint_surges(*_tables(spark)).collect()]
    ways = sum(comb(13, i) * comb(87, 20 - i) for i in range(9, 14))
    assert [r[:7] for r in found] == [(dt.date(2025, 5, 1), "Cream", "quality", 20, 9, 80, 4)]
    assert found[0][7] == pytest.approx(ways / comb(100, 20))
    assert [tuple(r) for r in complaint_surges(*_tables(spark, last_month=5)).collect()] == found


def test_no_reviews_give_no_rows(spark):
    labels, reviews = _tables(spark)
    assert complaint_surges(labels.limit(0), reviews).collect() == []


def test_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        got = {tuple(r)[:7]: r.chance for r in reports.complaint_surges(spark, root).collect()}
        expected = {r[:7]: r[7] for r in duck_rows(COMPLAINT_SURGES_SQL, root)[1]}
        assert got == pytest.approx(expected, rel=1e-6)
