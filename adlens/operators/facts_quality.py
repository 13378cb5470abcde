"""Warning reports on delivered facts and campaign definitions.

These reports describe defects; they never remove or repair rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from adlens.functions.metrics import MONEY_SUM, exact_ratio_sql, month_start, pct
from adlens.functions.text import strip_ws

_MICROS_PER_DAY = 86_400_000_000

_MEASURES = ("impressions", "clicks", "spend", "conversions", "revenue")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.call_function("div", micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast(IntegerType()))


def facts_outside_window(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fact rows before their campaign's start, after its end, or of no campaign.

    A null end date means the campaign has no end.
    """
    windows = campaigns.select(
        "campaign_id", "start_date", "end_date", F.lit(True).alias("known")
    )
    reason = (
        F.when(F.col("known").isNull(), F.lit("orphan"))
        .when(F.col("date") < F.col("start_date"), F.lit("before_start"))
        .when(F.col("end_date").isNotNull() & (F.col("date") > F.col("end_date")), F.lit("after_end"))
    )
    return (
        perf.select("date", "campaign_id", "spend", "exported_at")
        .join(windows, "campaign_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("date", "campaign_id", "spend", "exported_at", "reason")
        .orderBy("campaign_id", "date", "exported_at")
    )


def repeated_fact_days(perf: DataFrame) -> DataFrame:
    """Campaign days delivered more than once: exact repeats versus restatements.

    One exchange on (campaign_id, date) serves all three aggregation levels
    (whole rows, figure versions, campaign days), since each level groups by a
    superset of those keys.
    """
    figures = ["campaign_id", "date", *_MEASURES]
    whole = (
        perf.repartition("campaign_id", "date")
        .groupBy(*figures, "exported_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    versions = whole.groupBy(*figures).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("whole_rows"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )
    return (
        versions.groupBy("campaign_id", "date")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum("whole_rows").alias("whole_rows"),
            F.min("first_export").alias("first_export"),
            F.max("last_export").alias("last_export"),
            (F.max("spend") - F.min("spend")).cast(DecimalType(11, 2)).alias("spend_spread"),
        )
        .where(F.col("rows") > 1)
        .select(
            "campaign_id", "date", "rows", "versions",
            (F.col("rows") - F.col("whole_rows")).alias("exact_repeats"),
            "first_export", "last_export", "spend_spread",
        )
        .orderBy("campaign_id", "date")
    )


def late_fact_report(perf: DataFrame, late_after_days: int = 2) -> DataFrame:
    """How much delivered data arrived late, per month of the measured day."""
    lateness = F.datediff(utc_date("exported_at"), F.col("date"))
    late = F.col("lateness") > late_after_days
    return (
        perf.select("date", "spend", lateness.alias("lateness"))
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.coalesce(F.sum(F.when(late, F.col("spend"))), F.lit(0)).cast(MONEY_SUM).alias("late_spend"),
            F.max("lateness").cast(IntegerType()).alias("max_lateness_days"),
        )
        .withColumn("late_pct", pct("late_rows", "rows", 2))
        .orderBy("month")
    )


def campaign_window_check(campaigns: DataFrame) -> DataFrame:
    """Campaigns whose window or budget cannot be used as given, one row per problem."""

    def padded(c: str) -> Column:
        return F.col(c) != strip_ws(F.col(c))

    problems = F.array(
        F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
        F.when(F.col("end_date").isNull(), F.lit("no_end_date")),
        F.when(F.col("daily_budget").isNull(), F.lit("no_budget")),
        F.when(F.col("channel").isNull(), F.lit("no_channel")),
        F.when(padded("channel") | padded("objective") | padded("campaign_name"), F.lit("padded_text")),
    )
    return (
        campaigns.select("campaign_id", "start_date", "end_date", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .select("campaign_id", "problem", "start_date", "end_date")
        .orderBy("campaign_id", "problem")
    )


# Reference SQL for the fact and campaign warnings.

FACTS_OUTSIDE_WINDOW_SQL = """
SELECT f.date, f.campaign_id, f.spend, f.exported_at,
       CASE WHEN c.campaign_id IS NULL THEN 'orphan'
            WHEN f.date < c.start_date THEN 'before_start'
            WHEN c.end_date IS NOT NULL AND f.date > c.end_date THEN 'after_end' END AS reason
FROM daily_performance f LEFT JOIN campaigns c ON f.campaign_id = c.campaign_id
WHERE c.campaign_id IS NULL OR f.date < c.start_date OR (c.end_date IS NOT NULL AND f.date > c.end_date)
ORDER BY f.campaign_id, f.date, f.exported_at
"""

REPEATED_FACT_DAYS_SQL = """
SELECT campaign_id, date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (impressions, clicks, spend, conversions, revenue)) AS BIGINT) AS versions,
       CAST(COUNT(*) - COUNT(DISTINCT (impressions, clicks, spend, conversions, revenue, exported_at)) AS BIGINT)
           AS exact_repeats,
       MIN(exported_at) AS first_export, MAX(exported_at) AS last_export,
       CAST(MAX(spend) - MIN(spend) AS DECIMAL(11,2)) AS spend_spread
FROM daily_performance GROUP BY campaign_id, date HAVING COUNT(*) > 1
ORDER BY campaign_id, date
"""

LATE_FACT_REPORT_SQL = f"""
WITH l AS (SELECT date, spend,
                  CAST(timezone('UTC', exported_at) AS DATE) - date AS lateness FROM daily_performance)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE lateness > 2) AS BIGINT) AS late_rows,
       CAST(COALESCE(SUM(spend) FILTER (WHERE lateness > 2), 0) AS DECIMAL(20,2)) AS late_spend,
       CAST(MAX(lateness) AS INTEGER) AS max_lateness_days,
       {exact_ratio_sql('100 * COUNT(*) FILTER (WHERE lateness > 2)', 'COUNT(*)', 2)} AS late_pct
FROM l GROUP BY 1 ORDER BY 1
"""

CAMPAIGN_WINDOW_CHECK_SQL = """
SELECT campaign_id, problem, start_date, end_date FROM (
  SELECT campaign_id, 'end_before_start' AS problem, start_date, end_date FROM campaigns WHERE end_date < start_date
  UNION ALL SELECT campaign_id, 'no_end_date', start_date, end_date FROM campaigns WHERE end_date IS NULL
  UNION ALL SELECT campaign_id, 'no_budget', start_date, end_date FROM campaigns WHERE daily_budget IS NULL
  UNION ALL SELECT campaign_id, 'no_channel', start_date, end_date FROM campaigns WHERE channel IS NULL
  UNION ALL SELECT campaign_id, 'padded_text', start_date, end_date FROM campaigns
    WHERE channel <> trim(channel, chr(32) || chr(9) || chr(13) || chr(10))
       OR objective <> trim(objective, chr(32) || chr(9) || chr(13) || chr(10))
       OR campaign_name <> trim(campaign_name, chr(32) || chr(9) || chr(13) || chr(10))
) x ORDER BY campaign_id, problem
"""


def latest_fact_rows(perf: DataFrame) -> DataFrame:
    """One row per campaign day: the latest delivery, so restatements replace earlier figures.

    Exact repeats collapse to one row. Among rows of the same day with the same
    ``exported_at`` the figures decide, so the choice is deterministic. This is
    an aggregation per campaign day (partial aggregation applies), not a window.
    """
    figures = ["impressions", "clicks", "spend", "conversions", "revenue"]
    latest = F.max_by(F.struct(*figures, "exported_at"), F.struct("exported_at", *figures))
    return (
        perf.groupBy("campaign_id", "date")
        .agg(latest.alias("r"))
        .select("date", "campaign_id", *[F.col(f"r.{c}").alias(c) for c in figures], F.col("r.exported_at").alias("exported_at"))
    )


LATEST_FACT_ROWS_SQL = """
SELECT date, campaign_id, impressions, clicks, spend, conversions, revenue, exported_at
FROM daily_performance
QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, date
                           ORDER BY exported_at DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
                                    spend DESC NULLS LAST, conversions DESC NULLS LAST, revenue DESC NULLS LAST) = 1
"""
