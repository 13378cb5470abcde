"""Products that suddenly draw more complaints on a topic than chance explains.

Each month of a product is compared with the product's own earlier months, so a
product that always draws many complaints raises no alarm. If nothing changed,
this month's complaints are a random draw from all complaints so far; how
unlikely such a draw is says how surely something did change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.metrics import month_start
from adlens.operators.reviews import once_per_review

CHANCE_LIMIT = 0.01  # a month is a surge if chance alone brings as many complaints less often than this


def chance_of_as_many(hits: int, drawn: int, all_hits: int, everything: int) -> float:
    """Probability that ``drawn`` of ``everything``, without replacement, hold ``hits`` or more of ``all_hits``.

    Each count's probability follows from its neighbour's, so no large factorials
    are needed. Counts far from the expected one are too unlikely for a double and
    are left out, which keeps the work near the square root of the counts.
    """
    others = everything - all_hits
    expected, reach = drawn * all_hits // everything, 20 * int(min(drawn, all_hits) ** 0.5) + 20
    first, last = max(0, drawn - others, expected - reach), min(drawn, all_hits, expected + reach)
    if hits > last:
        return 0.0
    count = np.arange(first, last, dtype=float)
    steps = np.log((all_hits - count) * (drawn - count)) - np.log((count + 1) * (others - drawn + count + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    return float(weights[max(0, hits - first):].sum() / weights.sum())


def _chances(hits: pd.Series, drawn: pd.Series, all_hits: pd.Series, everything: pd.Series) -> pd.Series:
    return pd.Series([chance_of_as_many(*map(int, row)) for row in zip(hits, drawn, all_hits, everything)], dtype=float)


def complaint_surges(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Months in which a product drew unusually many complaints on a topic, surest first.

    ``reviews`` counts the product's labelled reviews of the month on any topic,
    ``complaints`` those that are negative on this topic; both ``earlier_`` columns
    count the same over all its earlier months. ``chance`` is the probability of as
    many complaints if nothing had changed. A product's first month has nothing to
    compare with. Reviews without a product form one group; later months never
    change a month's rows.
    """
    monthly = (
        once_per_review(labels, "sentiment", "topic")
        .join(once_per_review(reviews, "product", month_start("date").alias("month")), "review_id")
        .groupBy("product", "topic", "month")
        .agg(F.count("*").alias("on_topic"), F.count_if(F.col("sentiment") == "negative").alias("complaints"))
        .withColumn("month_number", F.year("month") * 12 + F.month("month"))
    )
    # From here on there is one row per product, topic and month, however many reviews there are.
    before = (Window.unboundedPreceding, -1)
    of_product = Window.partitionBy("product").orderBy("month_number")
    counted = monthly.select(
        "month", "product", "topic",
        F.sum("on_topic").over(of_product.rangeBetween(0, 0)).alias("reviews"),
        "complaints",
        F.sum("on_topic").over(of_product.rangeBetween(*before)).alias("earlier_reviews"),
        F.coalesce(
            F.sum("complaints").over(Window.partitionBy("product", "topic").orderBy("month_number").rangeBetween(*before)), F.lit(0),
        ).alias("earlier_complaints"),
    )
    # A share of complaints no larger than before is reached by chance about every other time.
    more_than_before = F.col("complaints") * F.col("earlier_reviews").cast("decimal(19,0)") > (
        F.col("earlier_complaints") * F.col("reviews").cast("decimal(19,0)"))
    chance = F.pandas_udf(_chances, "double")(
        "complaints", "reviews", F.col("complaints") + F.col("earlier_complaints"), F.col("reviews") + F.col("earlier_reviews"))
    return (
        counted.where((F.col("earlier_reviews") > 0) & more_than_before)
        .withColumn("chance", chance)
        .where(F.col("chance") < CHANCE_LIMIT)
        .orderBy("chance", "month", F.col("product").asc_nulls_last(), F.col("topic").asc_nulls_last())
    )


COMPLAINT_SURGES_SQL = """
WITH joined AS (
  SELECT r.product, l.topic, l.sentiment, CAST(date_trunc('month', r.date) AS DATE) AS month
  FROM (SELECT DISTINCT review_id, sentiment, topic FROM review_labels) l
  JOIN (SELECT DISTINCT review_id, product, date FROM reviews) r USING (review_id)
), months AS (
  SELECT product, month, COUNT(*) AS reviews FROM joined GROUP BY ALL
), topics AS (
  SELECT product, topic, month, COUNT(*) AS complaints FROM joined WHERE sentiment = 'negative' GROUP BY ALL
), counted AS (
  SELECT t.month, t.product, t.topic, m.reviews, t.complaints,
         (SELECT COALESCE(SUM(e.reviews), 0) FROM months e
          WHERE e.product IS NOT DISTINCT FROM t.product AND e.month < t.month) AS earlier_reviews,
         (SELECT COALESCE(SUM(e.complaints), 0) FROM topics e
          WHERE e.product IS NOT DISTINCT FROM t.product AND e.topic = t.topic AND e.month < t.month) AS earlier_complaints
  FROM topics t JOIN months m ON m.product IS NOT DISTINCT FROM t.product AND m.month = t.month
), sums AS (
  SELECT *, complaints + earlier_complaints AS k, reviews + earlier_reviews AS n FROM counted WHERE earlier_reviews > 0
), ways AS (
  SELECT s.*, exp(lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1)
                  + lgamma(n - k + 1) - lgamma(reviews - i + 1) - lgamma(n - k - reviews + i + 1)
                  - lgamma(n + 1) + lgamma(reviews + 1) + lgamma(n - reviews + 1)) AS p
  FROM sums s, UNNEST(range(complaints, CAST(least(k, reviews) AS BIGINT) + 1)) AS u(i)
)
SELECT month, product, topic, reviews, complaints, CAST(earlier_reviews AS BIGINT) AS earlier_reviews,
       CAST(earlier_complaints AS BIGINT) AS earlier_complaints, SUM(p) AS chance
FROM ways GROUP BY ALL HAVING SUM(p) < 0.01
ORDER BY chance, month, product NULLS LAST, topic NULLS LAST
"""
