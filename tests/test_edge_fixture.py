"""Hand-checked results on a tiny fixture built in the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from adlens.operators import calendar, labelling, performance, reviews
from adlens.sources.schemas import CAMPAIGNS, DAILY_PERFORMANCE, REVIEW_LABELS, REVIEWS


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    ts = dt.datetime(2026, 5, 1, 6, 0)
    campaigns = spark.createDataFrame(
        [
            (1, "search", "S1", "Conversions", d("2026-01-30"), d("2026-02-01"), D("100")),
            (2, "search", "S2", "Traffic", d("2026-01-31"), d("2026-04-01"), D("50")),
            (3, "social", "M1", "Traffic", d("2026-02-01"), d("2026-02-28"), D("200")),
            (4, "video", "V1", "Awareness", d("2026-04-30"), d("2026-04-30"), D("40")),
            (5, "b2b", "B1", "Conversions", d("2026-03-01"), d("2026-03-02"), D("80")),
        ],
        CAMPAIGNS,
    )
    perf = spark.createDataFrame(
        [
            (d("2026-01-30"), 1, 1000, 40, D("100.00"), 3, D("150.50"), ts),
            (d("2026-01-31"), 1, 1000, 20, D("60.50"), 1, D("50.50"), ts),
            (d("2026-04-01"), 2, 2000, 21, D("39.50"), 0, D("0.00"), ts),
            (d("2026-02-28"), 3, 8000, 160, D("200.00"), 4, D("199.00"), ts),
            (d("2026-04-30"), 4, 5000, 80, D("40.00"), 0, D("0.00"), ts),
        ],
        DAILY_PERFORMANCE,
    )
    revs = spark.createDataFrame(
        [
            (1, d("2026-01-05"), "A", 5, "Fast courier, thanks"),
            (2, d("2026-01-06"), "A", 2, "The cost is awful"),
            (3, d("2026-01-07"), "A", 3, 'It is "fine"'),
            (4, d("2026-02-01"), "B", 1, "The helpdesk is awful"),
            (5, d("2026-02-02"), "B", 2, "The cost is awful"),
            (6, d("2026-02-03"), "B", 4, "Excellent build"),
        ],
        REVIEWS,
    )
    labels = spark.createDataFrame(
        [(1, "positive", "shipping"), (2, "negative", "price"), (3, "neutral", "other"), (5, "negative", "price")],
        REVIEW_LABELS,
    )
    return campaigns, perf, revs, labels


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_channel_roas(tables):
    c, p, _, _ = tables
    assert rows(performance.channel_roas(p, c)) == [
        ("search", D("200.00"), D("201.00"), D("1.01")),
        ("social", D("200.00"), D("199.00"), D("1.00")),
        ("video", D("40.00"), D("0.00"), D("0.00")),
    ]


def test_funnel_by_channel(tables):
    c, p, _, _ = tables
    assert rows(performance.funnel_by_channel(p, c)) == [
        ("search", D("2.03"), D("4.94"), D("2.47"), D("50.00")),
        ("social", D("2.00"), D("2.50"), D("1.25"), D("50.00")),
        ("video", D("1.60"), D("0.00"), D("0.50"), None),
    ]


def test_monthly_trend_and_month_over_month(tables):
    _, p, _, _ = tables
    assert rows(performance.monthly_trend(p)) == [
        (d("2026-01-01"), D("161"), D("201"), D("1.25"), 1),
        (d("2026-02-01"), D("200"), D("199"), D("1.00"), 1),
        (d("2026-04-01"), D("80"), D("0"), D("0.00"), 2),
    ]
    assert rows(performance.month_over_month(p)) == [
        (d("2026-01-01"), D("1.25"), None, None),
        (d("2026-02-01"), D("1.00"), D("1.25"), D("-0.25")),
        (d("2026-04-01"), D("0.00"), D("1.00"), D("-1.00")),
    ]


def test_roas_growth_and_breakeven(tables):
    c, p, _, _ = tables
    assert rows(performance.roas_growth(p)) == [(d("2026-01-01"), d("2026-04-01"), D("1.25"), D("0.00"), D("-100"))]
    assert rows(performance.roas_breakeven_feed(p, c)) == [
        ("search", D("1.01"), True), ("social", D("1.00"), True), ("video", D("0.00"), False)
    ]


def test_portfolio_summary(tables):
    c, p, r, _ = tables
    assert rows(performance.portfolio_summary(p, c, r)) == [
        (d("2026-01-30"), d("2026-04-30"), 5, 4, 5, 6, D("440.00"), D("400.00"), D("0.91"))
    ]


def test_review_reports(tables):
    _, _, r, lab = tables
    assert rows(reviews.product_reviews(r)) == [("B", 3, D("2.33"), 2, D("66.7")), ("A", 3, D("3.33"), 1, D("33.3"))]
    assert rows(reviews.complaint_topics(lab)) == [("price", 2, 0, 2), ("other", 0, 0, 1), ("shipping", 0, 1, 1)]
    assert rows(reviews.label_validation(lab, r)) == [
        ("positive", 1, D("5.00")), ("neutral", 1, D("3.00")), ("negative", 2, D("2.00"))
    ]
    assert rows(labelling.pending_reviews(r, lab).orderBy("review_id")) == [
        (4, "The helpdesk is awful"), (6, "Excellent build")
    ]


def test_campaign_days_counts(tables):
    c, _, _, _ = tables
    counts = rows(calendar.campaign_days(c).groupBy("campaign_id").count().orderBy("campaign_id"))
    assert counts == [(1, 3), (2, 61), (3, 28), (4, 1), (5, 2)]


def test_end_before_start_has_no_days(spark):
    c = spark.createDataFrame([(9, "x", "n", "o", d("2026-03-02"), d("2026-03-01"), None)], CAMPAIGNS)
    assert calendar.campaign_days(c).count() == 0


def test_duplicate_fact_row_counts_twice(tables):
    c, p, _, _ = tables
    doubled = p.unionByName(p.where("campaign_id = 4"))
    assert rows(performance.channel_roas(doubled, c))[-1] == ("video", D("80.00"), D("0.00"), D("0.00"))


def test_splitting_a_fact_row_changes_nothing(spark, tables):
    c, p, _, _ = tables
    from pyspark.sql import functions as F

    row = p.where("campaign_id = 3")
    half = row.select(
        "date", "campaign_id", (F.col("impressions") / 2).cast("int").alias("impressions"),
        (F.col("clicks") / 2).cast("int").alias("clicks"), (F.col("spend") / 2).cast("decimal(10,2)").alias("spend"),
        (F.col("conversions") / 2).cast("int").alias("conversions"),
        (F.col("revenue") / 2).cast("decimal(10,2)").alias("revenue"), "exported_at",
    )
    split = p.where("campaign_id <> 3").unionByName(half).unionByName(half)
    assert rows(performance.channel_roas(split, c)) == rows(performance.channel_roas(p, c))
    assert rows(performance.funnel_by_channel(split, c)) == rows(performance.funnel_by_channel(p, c))
