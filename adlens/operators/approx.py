"""Approximate reports for very large tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries. Both are merged map-side (partial aggregation), so a group holding
a third of all rows sends one small sketch per partition across the network,
not its rows. Relative standard error 1% keeps distinct estimates well inside
5%; quantile accuracy 10,000 keeps rank error near 0.01%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from adlens.functions.metrics import month_start
from adlens.functions.text import code_points
from adlens.operators.reviews import once_per_review

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_active_campaigns_by_month(perf: DataFrame) -> DataFrame:
    """Estimated distinct campaigns with facts per month (the month set is exact)."""
    return (
        perf.groupBy(month_start("date").alias("month"))
        .agg(F.approx_count_distinct("campaign_id", DISTINCT_RSD).alias("active_campaigns_est"))
        .orderBy("month")
    )


def approx_distinct_texts_by_product(reviews: DataFrame) -> DataFrame:
    """Exact reviews and estimated distinct review texts per product.

    The exact review count needs one row per review id; texts enter the sketch
    as 64-bit hashes computed before any exchange, so they are not shuffled.
    """
    per_review = once_per_review(reviews, "product", F.xxhash64("review_text").alias("h"), F.col("review_text").isNull().alias("no_text"))
    return (
        per_review.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.approx_count_distinct(F.when(~F.col("no_text"), F.col("h")), DISTINCT_RSD).alias("distinct_texts_est"),
        )
        .orderBy(F.col("product").asc_nulls_last())
    )


def spend_quantiles_by_channel(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per fact row, by channel."""
    joined = perf.select("campaign_id", "spend").join(campaigns.select("campaign_id", "channel"), "campaign_id")
    return (
        joined.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("spend", list(QUANTILES), QUANTILE_ACCURACY).alias("q"))
        .select("channel", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
        .orderBy(F.col("channel").asc_nulls_last())
    )


def review_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per product."""
    lengths = once_per_review(reviews, "product", code_points(F.col("review_text")).alias("chars")).where(
        F.col("chars").isNotNull()
    )
    return (
        lengths.groupBy("product")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("chars", list(QUANTILES), QUANTILE_ACCURACY).alias("q"))
        .select("product", "n", *[F.col("q")[i].cast(IntegerType()).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
        .orderBy(F.col("product").asc_nulls_last())
    )
