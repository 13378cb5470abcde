"""Campaign decisions and label comparisons against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from adlens.operators import decisions, labelling, reviews
from adlens.sources.schemas import CAMPAIGNS, DAILY_PERFORMANCE, REVIEW_LABELS, REVIEWS


def d(s):
    return dt.date.fromisoformat(s)


def rows(df):
    return [tuple(r) for r in df.collect()]


def fact(day, campaign, spend, revenue, hour=6):
    revenue = None if revenue is None else D(revenue)
    return (d(day), campaign, 100, 10, D(spend), 1, revenue, dt.datetime(2026, 5, 1, hour))


@pytest.fixture(scope="module")
def campaigns(spark):
    return spark.createDataFrame(
        [
            (1, "search", "S", "Traffic", d("2026-01-11"), d("2026-02-19"), D("10")),
            (2, None, "N", "Traffic", d("2026-01-01"), d("2026-03-31"), D("1")),
            (3, "social", "M", "Traffic", d("2026-01-31"), None, D("5")),
        ],
        CAMPAIGNS,
    )


def test_late_stop_losses(spark, campaigns):
    perf = spark.createDataFrame(
        [
            fact("2026-01-01", 1, "10", "15"), fact("2026-01-02", 1, "10", "10"), fact("2026-01-03", 1, "4", "1"),
            fact("2026-01-03", 1, "3", None),
            fact("2026-01-01", 2, "5", "1"), fact("2026-01-02", 2, "5", "6"),
            fact("2026-01-01", 3, "5", "6"),
            fact("2026-01-01", 99, "5", "1"),
        ],
        DAILY_PERFORMANCE,
    )
    assert rows(decisions.late_stop_losses(perf, campaigns)) == [
        (1, "search", d("2026-01-01"), D("5.00"), D("-1.00"), D("6.00"), D("17.00")),
        (2, None, None, D("0.00"), D("-3.00"), D("3.00"), D("10.00")),
    ]


def test_budget_pacing_alerts(spark, campaigns):
    # Campaign 1 plans 400 over 40 days; 21 of them have passed at the end of January.
    perf = spark.createDataFrame(
        [fact("2026-01-10", 1, "999", "0"), fact("2026-01-11", 1, "200", "0"), fact("2026-01-12", 1, "50", "0"),
         fact("2026-02-28", 2, "59", "0")],
        DAILY_PERFORMANCE,
    )
    assert rows(decisions.budget_pacing_alerts(perf, campaigns)) == [
        (d("2026-01-31"), 1, D("400.00"), D("250.00"), D("476.19"), "over"),
        (d("2026-01-31"), 2, D("90.00"), D("0.00"), D("0.00"), "under"),
    ]
    exactly = spark.createDataFrame([fact("2026-01-11", 1, "231", "0"), fact("2026-01-31", 2, "31", "0")], DAILY_PERFORMANCE)
    assert rows(decisions.budget_pacing_alerts(exactly, campaigns)) == []


def test_restatement_impact(spark, campaigns):
    perf = spark.createDataFrame(
        [
            fact("2026-01-01", 1, "10", "20", 1), fact("2026-01-01", 1, "12", "30", 3), fact("2026-01-01", 1, "11", "90", 2),
            fact("2026-01-02", 1, "5", None, 1), fact("2026-01-02", 1, "5", None, 4),
            fact("2026-01-03", 1, "5", "1", 1), fact("2026-01-03", 1, "6", "2", 1), fact("2026-01-03", 1, "6", None, 1),
            fact("2026-02-01", 2, "0", "3", 1),
        ],
        DAILY_PERFORMANCE,
    )
    assert rows(decisions.restatement_impact(perf, campaigns)) == [
        (d("2026-01-01"), "search", 3, 1, D("21.00"), D("23.00"), D("22.00"), D("32.00"), D("1.05"), D("1.39")),
        (d("2026-02-01"), None, 1, 0, D("0.00"), D("0.00"), D("3.00"), D("3.00"), None, None),
    ]


def test_roas_change_drivers(spark, campaigns):
    # Return goes from 2.5 to 4: a quarter of the budget moves to the better channel, which also improves from 4 to 5.
    perf = spark.createDataFrame(
        [
            fact("2026-01-01", 1, "50", "50"), fact("2026-01-01", 2, "50", "200"),
            fact("2026-02-01", 1, "0", "7"),
            fact("2026-03-01", 1, "25", "25"), fact("2026-03-01", 2, "75", "375"), fact("2026-03-01", 3, "0", None),
        ],
        DAILY_PERFORMANCE,
    )
    found = rows(decisions.roas_change_drivers(perf, campaigns))
    assert found == [
        (d("2026-03-01"), "search", D("0.3750"), D("0.0000")),
        (d("2026-03-01"), "social", D("0.0000"), D("0.0000")),
        (d("2026-03-01"), None, D("0.3750"), D("0.7500")),
    ]
    assert sum(mix + own for *_, mix, own in found) == D("4.0") - D("2.5")


@pytest.fixture(scope="module")
def some_reviews(spark):
    table = [
        (1, d("2026-01-05"), "A", 5, "Late, LATE courier"), (2, d("2026-01-06"), "A", 1, "late again"),
        (3, d("2026-02-07"), "A", 4, "the price"), (4, d("2026-02-08"), "A", None, None), (1, d("2026-01-05"), "A", 5, "Late, LATE courier"),
    ]
    return spark.createDataFrame(table, REVIEWS)


def test_label_drift_by_model(spark, some_reviews):
    def reply(i, review, model, sentiment, hour):
        text = sentiment and f'{{"sentiment":"{sentiment}","topic":"price"}}'
        return i, review, model, 1, text or "no answer", dt.datetime(2026, 5, 1, hour)

    replies = spark.createDataFrame(
        [
            reply(1, 1, "m", None, 1), reply(2, 1, "m", "negative", 2), reply(3, 1, "m", "positive", 3),
            reply(4, 2, "m", "positive", 1), reply(5, 3, "m", "Positive", 1), reply(6, 4, "m", "mixed", 1),
            reply(7, 1, "n", "positive", 1), reply(8, 77, "n", "positive", 1),
        ],
        "reply_id long, review_id long, model string, attempt int, reply string, replied_at timestamp",
    )
    assert rows(labelling.label_drift_by_model(replies, some_reviews)) == [
        ("m", d("2026-01-01"), 2, D("50.00"), D("100.00")),
        ("m", d("2026-02-01"), 2, D("50.00"), D("0.00")),
        ("n", d("2026-01-01"), 1, D("100.00"), D("0.00")),
    ]


def test_complaint_terms(spark, some_reviews):
    labels = spark.createDataFrame(
        [(1, "negative", "shipping"), (1, "negative", "shipping"), (2, "negative", "shipping"), (3, "negative", "price"), (4, "negative", "price")],
        REVIEW_LABELS,
    )
    assert rows(reviews.complaint_terms(labels, some_reviews)) == [
        ("price", 1, "price", 1, D("100.00"), D("0.00")),
        ("price", 2, "the", 1, D("100.00"), D("0.00")),
        ("shipping", 1, "late", 2, D("100.00"), D("0.00")),
        ("shipping", 2, "again", 1, D("50.00"), D("0.00")),
        ("shipping", 3, "courier", 1, D("50.00"), D("0.00")),
    ]
