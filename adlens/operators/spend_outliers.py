"""Campaign days whose spend breaks the campaign's usual pattern for that weekday.

The usual spend and the usual distance from it are medians, which a few odd days
don't move. Amounts are compared in whole cents, so the limit is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_DAYS = 5  # of one weekday, to call anything usual
# A day is unusual beyond 3.5 deviations, where 0.6745 makes the median distance comparable to a standard deviation.
SCORE_SCALE, SCORE_LIMIT = 6745, 35000


def latest_spend(perf: DataFrame) -> DataFrame:
    """One row per campaign and day: the spend delivered last, the largest of those delivered together."""
    last = F.max(F.struct("exported_at", "spend")).alias("last")
    return perf.groupBy("campaign_id", "date").agg(last).select("campaign_id", "date", "last.exported_at", "last.spend")


def _money(cents: Column) -> Column:
    return F.round(cents.cast("decimal(20,2)") * F.lit(0.01).cast("decimal(3,2)"), 2).cast("decimal(38,2)")


def unusual_spend_days(days: DataFrame) -> DataFrame:
    """Days of ``latest_spend`` far from the median spend of their campaign and weekday.

    The medians include the day itself. A campaign and weekday with fewer than
    ``LEAST_DAYS`` days is left out.
    """
    group = Window.partitionBy("campaign_id", F.weekday("date"))
    cents = (F.col("spend") * 100).cast("long")
    rows = days.select("campaign_id", "date", "spend", cents.alias("cents"), F.count("*").over(group).alias("days"), F.median(cents).over(group).alias("usual"))
    rows = rows.withColumn("apart", F.abs(F.col("cents") - F.col("usual")))
    rows = rows.withColumn("deviation", F.median("apart").over(group))
    far = (F.col("days") >= LEAST_DAYS) & (SCORE_SCALE * F.col("apart") > SCORE_LIMIT * F.col("deviation"))
    return rows.where(far).select(
        "campaign_id", "date", "spend", _money(F.col("usual")).alias("usual_spend"), _money(F.col("deviation")).alias("usual_deviation"))


UNUSUAL_SPEND_DAYS_SQL = """
WITH days AS (
  SELECT campaign_id, date, arg_max(spend, (exported_at, spend)) AS spend FROM daily_performance GROUP BY campaign_id, date
), centred AS (
  SELECT *, CAST(spend * 100 AS BIGINT) AS cents, COUNT(*) OVER g AS n, median(CAST(spend * 100 AS BIGINT)) OVER g AS usual
  FROM days WINDOW g AS (PARTITION BY campaign_id, dayofweek(date))
), spread AS (
  SELECT *, median(abs(cents - usual)) OVER (PARTITION BY campaign_id, dayofweek(date)) AS deviation FROM centred
)
SELECT campaign_id, date, spend,
       CAST(round(CAST(usual AS DECIMAL(20,2)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(38,2)) AS usual_spend,
       CAST(round(CAST(deviation AS DECIMAL(20,2)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(38,2)) AS usual_deviation
FROM spread WHERE n >= 5 AND 6745 * abs(cents - usual) > 35000 * deviation
ORDER BY campaign_id, date
"""
