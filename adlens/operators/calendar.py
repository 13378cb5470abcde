"""Campaign calendars: planned days and budgets against delivered facts.

A campaign runs from ``start_date`` to ``end_date``, both inclusive. A campaign
without an end date, or whose end comes before its start, has no planned day.

Month-level reports expand each campaign into the months it touches (at most a
few dozen rows per campaign) rather than into days, and weight each month by
the number of its days inside the window, so their cost does not grow with
campaign length. Only the day-level reports expand into days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from adlens.functions.metrics import MONEY_SUM, exact_ratio_sql, month_start, ratio

_GAP = DecimalType(21, 2)


def _valid_window(campaigns: DataFrame) -> Column:
    return (
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )


def campaign_days(campaigns: DataFrame, *carry: str) -> DataFrame:
    """One row per campaign per active day, both ends included, with its daily budget."""
    return campaigns.where(_valid_window(campaigns)).select(
        "campaign_id",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
        "daily_budget",
        *carry,
    )


def campaign_months(campaigns: DataFrame) -> DataFrame:
    """One row per campaign and calendar month it is planned in, with its planned days there."""
    expanded = campaigns.where(_valid_window(campaigns)).select(
        "campaign_id",
        "start_date",
        "end_date",
        "daily_budget",
        F.explode(
            F.sequence(month_start("start_date"), month_start("end_date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    first = F.greatest(F.col("start_date"), F.col("month"))
    last = F.least(F.col("end_date"), F.last_day("month"))
    return expanded.select(
        "campaign_id", "month", "daily_budget", (F.datediff(last, first) + 1).alias("planned_days")
    )


def budget_pacing(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Actual spend against planned budget per campaign over its active days."""
    windows = campaigns.where(_valid_window(campaigns)).select(
        "campaign_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast(LongType()).alias("planned_days"),
        (F.col("daily_budget") * (F.datediff("end_date", "start_date") + 1)).cast(MONEY_SUM).alias("planned_budget"),
    )
    # Facts are summed per campaign day before meeting the calendar.
    per_day = perf.groupBy("campaign_id", "date").agg(F.sum("spend").alias("spend"))
    inside = (
        per_day.join(windows.select("campaign_id", "start_date", "end_date"), "campaign_id")
        .where(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .groupBy("campaign_id")
        .agg(F.sum("spend").cast(MONEY_SUM).alias("actual_spend"), F.count("date").alias("days_with_facts"))
    )
    return (
        windows.join(inside, "campaign_id", "left")
        .select(
            "campaign_id",
            "planned_days",
            "planned_budget",
            F.coalesce("actual_spend", F.lit(0).cast(MONEY_SUM)).alias("actual_spend"),
            F.coalesce("days_with_facts", F.lit(0).cast(LongType())).alias("days_with_facts"),
        )
        .withColumn("pacing_pct", ratio(F.col("actual_spend") * F.lit(100), F.col("planned_budget"), 1))
        .orderBy("campaign_id")
    )


def planned_vs_actual_spend(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Planned budget from the calendars against delivered spend, per month.

    Both sides are stacked and reduced by month in one aggregation, so a month
    present on only one side needs no outer join.
    """
    planned = campaign_months(campaigns).select(
        "month",
        (F.col("daily_budget") * F.col("planned_days")).alias("planned"),
        F.lit(None).cast("decimal(10,2)").alias("actual"),
    )
    actual = perf.select(
        month_start("date").alias("month"), F.lit(None).cast("decimal(21,2)").alias("planned"), F.col("spend").alias("actual")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        planned.unionByName(actual)
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("planned").cast(MONEY_SUM), zero).alias("planned"),
            F.coalesce(F.sum("actual").cast(MONEY_SUM), zero).alias("actual"),
        )
        .withColumn("gap", (F.col("actual") - F.col("planned")).cast(_GAP))
        .orderBy("month")
    )


def missing_campaign_days(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Planned campaign days with no delivered fact row."""
    planned = campaign_days(campaigns, "channel").drop("daily_budget")
    delivered = perf.select("campaign_id", "date")
    return (
        planned.join(delivered, ["campaign_id", "date"], "left_anti")
        .select("campaign_id", "date", "channel")
        .orderBy("campaign_id", "date")
    )


def planned_active_campaigns_by_month(campaigns: DataFrame, perf: DataFrame) -> DataFrame:
    """Campaigns scheduled in each month beside those that delivered facts.

    Planned and delivering (campaign, month) pairs are stacked and grouped per
    pair once; the month counts then come from flags, without joins.
    """
    planned = campaign_months(campaigns).select("campaign_id", "month", F.lit(True).alias("p"), F.lit(False).alias("d"))
    delivering = perf.select("campaign_id", month_start("date").alias("month"), F.lit(False).alias("p"), F.lit(True).alias("d"))
    pairs = planned.unionByName(delivering).groupBy("month", "campaign_id").agg(
        F.bool_or("p").alias("p"), F.bool_or("d").alias("d")
    )
    return (
        pairs.groupBy("month")
        .agg(
            F.count_if("p").alias("planned"),
            F.count_if("d").alias("delivering"),
            F.count_if(F.col("p") & ~F.col("d")).alias("scheduled_not_delivering"),
        )
        .orderBy("month")
    )


# Reference SQL for the calendar reports.

_DAYS_SQL = """
SELECT campaign_id, channel, daily_budget, CAST(d AS DATE) AS date
FROM campaigns, generate_series(start_date, end_date, INTERVAL 1 DAY) AS g(d)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
"""

CAMPAIGN_DAYS_SQL = f"""
SELECT campaign_id, date, daily_budget FROM ({_DAYS_SQL}) x ORDER BY campaign_id, date
"""

BUDGET_PACING_SQL = f"""
WITH w AS (SELECT campaign_id, start_date, end_date, daily_budget,
                  CAST(end_date - start_date + 1 AS BIGINT) AS planned_days
           FROM campaigns WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
a AS (SELECT w.campaign_id, SUM(f.spend) AS s, COUNT(DISTINCT f.date) AS n
      FROM w JOIN daily_performance f ON f.campaign_id = w.campaign_id
      AND f.date BETWEEN w.start_date AND w.end_date GROUP BY w.campaign_id),
b AS (SELECT w.campaign_id, w.planned_days, CAST(w.daily_budget * w.planned_days AS DECIMAL(20,2)) AS planned_budget,
             CAST(COALESCE(a.s, 0) AS DECIMAL(20,2)) AS actual_spend, CAST(COALESCE(a.n, 0) AS BIGINT) AS days_with_facts
      FROM w LEFT JOIN a ON a.campaign_id = w.campaign_id)
SELECT b.*, {exact_ratio_sql('100 * actual_spend', 'planned_budget', 1)} AS pacing_pct FROM b ORDER BY campaign_id
"""

PLANNED_VS_ACTUAL_SPEND_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(daily_budget) AS planned
           FROM ({_DAYS_SQL}) x GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(spend) AS actual FROM daily_performance GROUP BY 1)
SELECT COALESCE(p.month, a.month) AS month,
       CAST(COALESCE(p.planned, 0) AS DECIMAL(20,2)) AS planned,
       CAST(COALESCE(a.actual, 0) AS DECIMAL(20,2)) AS actual,
       CAST(COALESCE(a.actual, 0) - COALESCE(p.planned, 0) AS DECIMAL(21,2)) AS gap
FROM p FULL OUTER JOIN a ON p.month = a.month ORDER BY 1
"""

MISSING_CAMPAIGN_DAYS_SQL = f"""
SELECT d.campaign_id, d.date, d.channel FROM ({_DAYS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM daily_performance f WHERE f.campaign_id = d.campaign_id AND f.date = d.date)
ORDER BY d.campaign_id, d.date
"""

PLANNED_ACTIVE_CAMPAIGNS_BY_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, campaign_id FROM ({_DAYS_SQL}) x),
d AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, campaign_id FROM daily_performance),
m AS (SELECT month FROM p UNION SELECT month FROM d)
SELECT m.month,
       (SELECT COUNT(*) FROM p WHERE p.month = m.month) AS planned,
       (SELECT COUNT(*) FROM d WHERE d.month = m.month) AS delivering,
       (SELECT COUNT(*) FROM p WHERE p.month = m.month
          AND NOT EXISTS (SELECT 1 FROM d WHERE d.month = p.month AND d.campaign_id = p.campaign_id)) AS scheduled_not_delivering
FROM m ORDER BY m.month
"""
