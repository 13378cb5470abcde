"""Advertising performance reports: return on ad spend, funnel and trends.

All reports take the daily fact table (``perf``) and, where they need channel or
objective, the campaign dimension. Facts are first summed per campaign (and per
month where the report is monthly); only those per-campaign partial sums are
joined to the dimension. The join input therefore shrinks to one row per
campaign before any exchange on the campaign key, so a campaign holding a third
of all fact rows costs no more than any other, and partial aggregation runs
map-side on the raw rows.

Every fact row counts: repeated deliveries and restatements are summed as
delivered (the audit reports them; these reports do not repair them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from adlens.functions.metrics import MONEY_SUM, exact_ratio_sql, month_start, pct, ratio, round_whole

_SUMS = ("spend", "revenue", "clicks", "impressions", "conversions")


def _sum(c: str) -> Column:
    return F.sum(c)


def facts_by_campaign(perf: DataFrame, *keys: Column | str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Additive fact measures summed per ``campaign_id`` and ``keys``.

    Nulls are skipped column by column; a sum is null only when every value is.
    ``extra`` adds further additive aggregates (name to expression).
    """
    aggs = [_sum(c).alias(c) for c in _SUMS] + [F.count(F.lit(1)).alias("fact_rows")]
    aggs += [e.alias(n) for n, e in (extra or {}).items()]
    return perf.groupBy("campaign_id", *keys).agg(*aggs)


def _rollup_sums(extra: tuple[str, ...] = ()) -> list[Column]:
    """Re-aggregate per-campaign partial sums (money back to ``decimal(20,2)``)."""
    out = [
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("clicks").cast(LongType()).alias("clicks"),
        F.sum("impressions").cast(LongType()).alias("impressions"),
        F.sum("conversions").cast(LongType()).alias("conversions"),
        F.sum("fact_rows").cast(LongType()).alias("fact_rows"),
        F.count("campaign_id").alias("campaigns"),
    ]
    return out + [F.sum(c).alias(c) for c in extra]


def _with_campaign(parts: DataFrame, campaigns: DataFrame, *cols: str) -> DataFrame:
    """Inner join of per-campaign partial sums with campaign attributes."""
    return parts.join(campaigns.select("campaign_id", *cols), "campaign_id", "inner")


def _funnel_cols() -> list[Column]:
    return [
        pct("clicks", "impressions", 2).alias("ctr_pct"),
        pct("conversions", "clicks", 2).alias("cvr_pct"),
        ratio("spend", "clicks", 2).alias("cpc"),
        ratio("spend", "conversions", 2).alias("cac"),
    ]


def _by_channel(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    parts = facts_by_campaign(perf)
    return _with_campaign(parts, campaigns, "channel").groupBy("channel").agg(*_rollup_sums())


def channel_roas(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, revenue and return on ad spend per channel, best first."""
    return channel_roas_from_sums(_by_channel(perf, campaigns))


def channel_roas_from_sums(per_channel: DataFrame) -> DataFrame:
    """``channel_roas`` from per-channel ``spend`` and ``revenue`` sums."""
    return (
        per_channel
        .select(
            "channel",
            F.col("spend").alias("total_spend"),
            F.col("revenue").alias("total_revenue"),
            ratio("revenue", "spend", 2).alias("roas"),
        )
        .orderBy(F.col("roas").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


def funnel_by_channel(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Click-through, conversion, cost per click and per customer, cheapest customer first."""
    return (
        _by_channel(perf, campaigns)
        .select("channel", *_funnel_cols())
        .orderBy(F.col("cac").asc_nulls_last(), F.col("channel").asc_nulls_last())
    )


def channel_scorecard(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Funnel rates and ROAS per channel, with customer cost as a multiple of the cheapest.

    The smallest customer cost is taken over the per-channel rows, which are few.
    """
    per_channel = _by_channel(perf, campaigns).select(
        "channel", *_funnel_cols(), ratio("revenue", "spend", 2).alias("roas")
    )
    best = F.min("cac").over(Window.partitionBy())
    return per_channel.withColumn("cac_vs_best", ratio(F.col("cac"), best, 1)).orderBy(
        F.col("cac").asc_nulls_last(), F.col("channel").asc_nulls_last()
    )


def roas_breakeven_feed(perf: DataFrame, campaigns: DataFrame, threshold: int = 1) -> DataFrame:
    """Channel ROAS with a flag for channels at or above break-even (on the rounded value)."""
    return channel_roas(perf, campaigns).select(
        "channel", "roas", (F.col("roas") >= F.lit(threshold)).alias("profitable")
    )


def monthly_parts(perf: DataFrame) -> DataFrame:
    """Fact measures summed per campaign and month (the state a stream keeps)."""
    return facts_by_campaign(perf, month_start("date").alias("month"))


def _monthly(perf: DataFrame) -> DataFrame:
    """Monthly sums over all fact rows (no join), with distinct active campaigns."""
    return monthly_parts(perf).groupBy("month").agg(*_rollup_sums())


def monthly_trend(perf: DataFrame) -> DataFrame:
    """Monthly spend, revenue, ROAS and active campaigns, in date order."""
    return monthly_trend_from_parts(monthly_parts(perf))


def monthly_trend_from_parts(parts: DataFrame) -> DataFrame:
    """``monthly_trend`` from per-campaign monthly partial sums."""
    return (
        parts.groupBy("month").agg(*_rollup_sums())
        .select(
            "month",
            round_whole("spend").alias("spend"),
            round_whole("revenue").alias("revenue"),
            ratio("revenue", "spend", 2).alias("roas"),
            F.col("campaigns").alias("active_campaigns"),
        )
        .orderBy("month")
    )


def monthly_roas_feed(perf: DataFrame) -> DataFrame:
    """Monthly ROAS series in date order."""
    return _monthly(perf).select("month", ratio("revenue", "spend", 2).alias("roas")).orderBy("month")


def month_over_month(perf: DataFrame) -> DataFrame:
    """Monthly ROAS beside the previous month present and the difference.

    The window has no partition, but runs over one row per month.
    """
    prev = F.lag("roas").over(Window.orderBy("month"))
    return (
        monthly_roas_feed(perf)
        .withColumn("prev_roas", prev)
        .withColumn("change", (F.col("roas") - F.col("prev_roas")).cast(DecimalType(38, 2)))
        .orderBy("month")
    )


def roas_growth(perf: DataFrame) -> DataFrame:
    """Whole-percent change in monthly ROAS from the first month present to the last."""
    months = monthly_roas_feed(perf)
    ends = months.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min_by("roas", "month").alias("first_roas"),
        F.max_by("roas", "month").alias("last_roas"),
    )
    return ends.withColumn(
        "growth_pct", ratio(F.lit(100) * (F.col("last_roas") - F.col("first_roas")), F.col("first_roas"), 0)
    )


def cumulative_monthly_roas(perf: DataFrame) -> DataFrame:
    """Running spend, revenue and ROAS from the first month to each month."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _monthly(perf)
        .select(
            "month",
            F.sum("spend").over(running).cast(MONEY_SUM).alias("cum_spend"),
            F.sum("revenue").over(running).cast(MONEY_SUM).alias("cum_revenue"),
        )
        .withColumn("cum_roas", ratio("cum_revenue", "cum_spend", 2))
        .orderBy("month")
    )


def monthly_funnel(perf: DataFrame) -> DataFrame:
    """Portfolio funnel rates by month."""
    return _monthly(perf).select("month", *_funnel_cols()).orderBy("month")


def portfolio_summary(perf: DataFrame, campaigns: DataFrame, reviews: DataFrame) -> DataFrame:
    """One-row overview of the portfolio.

    The three tables are stacked and reduced in a single global aggregation, so
    each is scanned once and no join is needed to put the figures side by side.
    """
    f = perf.select(
        F.lit(0).alias("src"), "date", "spend", "revenue", F.lit(None).cast("string").alias("channel")
    )
    c = campaigns.select(
        F.lit(1).alias("src"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("decimal(10,2)").alias("spend"), F.lit(None).cast("decimal(10,2)").alias("revenue"),
        "channel",
    )
    r = reviews.select(
        F.lit(2).alias("src"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("decimal(10,2)").alias("spend"), F.lit(None).cast("decimal(10,2)").alias("revenue"),
        F.lit(None).cast("string").alias("channel"),
    )
    src = F.col("src")
    return (
        f.unionByName(c)
        .unionByName(r)
        .agg(
            F.min("date").alias("period_start"),
            F.max("date").alias("period_end"),
            F.count_if(src == 1).alias("campaigns"),
            F.count_distinct("channel").alias("channels"),
            F.count_if(src == 0).alias("fact_rows"),
            F.count_if(src == 2).alias("review_rows"),
            F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
            F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        )
        .withColumn("blended_roas", ratio("total_revenue", "total_spend", 2))
    )


def campaign_roas(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Lifetime totals and ROAS per campaign with facts, best first."""
    per_day = perf.groupBy("campaign_id", "date").agg(
        F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"), F.sum("conversions").alias("conversions")
    )
    per_campaign = per_day.groupBy("campaign_id").agg(
        F.count("date").alias("fact_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("conversions").cast(LongType()).alias("total_conversions"),
    )
    return (
        _with_campaign(per_campaign, campaigns, "campaign_name", "channel", "objective")
        .select(
            "campaign_id", "campaign_name", "channel", "objective", "fact_days", "first_date", "last_date",
            "total_spend", "total_revenue", "total_conversions",
            ratio("total_revenue", "total_spend", 2).alias("roas"),
            ratio("total_spend", "total_conversions", 2).alias("cac"),
        )
        .orderBy(F.col("roas").desc_nulls_last(), "campaign_id")
    )


def top_campaigns_per_channel(perf: DataFrame, campaigns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` campaigns with the highest ROAS in each channel (a top-k report).

    Ranked over one row per campaign, so each channel's window holds at most its
    campaign count, never its fact rows.
    """
    per_campaign = campaign_roas(perf, campaigns).where(F.col("roas").isNotNull())
    w = Window.partitionBy("channel").orderBy(
        F.col("roas").desc(), F.col("total_spend").desc(), F.col("campaign_id").asc()
    )
    return (
        per_campaign.withColumn("rank", F.row_number().over(w).cast(IntegerType()))
        .where(F.col("rank") <= k)
        .select("channel", "rank", "campaign_id", "campaign_name", "roas", "total_spend")
        .orderBy(F.col("channel").asc_nulls_last(), "rank")
    )


def objective_roas(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, revenue, ROAS and customer cost per campaign objective."""
    parts = facts_by_campaign(perf)
    return (
        _with_campaign(parts, campaigns, "objective")
        .groupBy("objective")
        .agg(*_rollup_sums())
        .select(
            "objective", "campaigns",
            F.col("spend").alias("total_spend"), F.col("revenue").alias("total_revenue"),
            ratio("revenue", "spend", 2).alias("roas"), ratio("spend", "conversions", 2).alias("cac"),
        )
        .orderBy(F.col("roas").desc_nulls_last(), F.col("objective").asc_nulls_last())
    )


def channel_month_roas(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """ROAS per channel and month, separating channel mix from channel performance."""
    parts = facts_by_campaign(perf, month_start("date").alias("month"))
    return (
        _with_campaign(parts, campaigns, "channel")
        .groupBy("channel", "month")
        .agg(*_rollup_sums())
        .select(
            "channel", "month", "spend", "revenue", ratio("revenue", "spend", 2).alias("roas"),
            F.col("campaigns").alias("active_campaigns"),
        )
        .orderBy("month", F.col("channel").asc_nulls_last())
    )


def channel_month_spend_share(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each channel's share of the month's spend.

    The month total is a window over the (channel, month) rows of one month.
    """
    parts = facts_by_campaign(perf, month_start("date").alias("month"))
    pairs = (
        _with_campaign(parts, campaigns, "channel")
        .groupBy("month", "channel")
        .agg(F.sum("spend").cast(MONEY_SUM).alias("spend"))
    )
    month_total = F.sum("spend").over(Window.partitionBy("month")).cast(MONEY_SUM)
    return (
        pairs.withColumn("month_spend", month_total)
        .withColumn("spend_share_pct", pct("spend", "month_spend", 2))
        .orderBy("month", F.col("spend").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


def channel_objective_funnel(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Funnel rates, customer cost and ROAS for every channel and objective pair."""
    parts = facts_by_campaign(perf)
    return (
        _with_campaign(parts, campaigns, "channel", "objective")
        .groupBy("channel", "objective")
        .agg(*_rollup_sums())
        .select("channel", "objective", *_funnel_cols(), ratio("revenue", "spend", 2).alias("roas"))
        .orderBy(F.col("channel").asc_nulls_last(), F.col("objective").asc_nulls_last())
    )


def zero_conversion_spend(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend on fact rows that produced no conversion, per channel."""
    zero = F.col("conversions") == 0
    parts = facts_by_campaign(
        perf,
        extra={
            "zero_rows": F.count_if(zero),
            "zero_spend": F.sum(F.when(zero, F.col("spend")).otherwise(F.lit(0).cast("decimal(10,2)"))),
        },
    )
    return (
        _with_campaign(parts, campaigns, "channel")
        .groupBy("channel")
        .agg(
            F.sum("zero_rows").cast(LongType()).alias("zero_rows"),
            F.sum("zero_spend").cast(MONEY_SUM).alias("zero_spend"),
            F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
        )
        .withColumn("zero_spend_pct", pct("zero_spend", "total_spend", 2))
        .orderBy(F.col("zero_spend").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


# Reference SQL for the reports above, over tables registered under their names.
# Tests run it on an independent SQL engine and compare the results row by row.

def _r(n: str, d: str, k: int = 2) -> str:
    return exact_ratio_sql(n, d, k)


_JOINED = "daily_performance f JOIN campaigns c ON f.campaign_id = c.campaign_id"

CHANNEL_ROAS_SQL = f"""
SELECT channel, CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend,
       CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas
FROM {_JOINED}
GROUP BY channel
ORDER BY roas DESC NULLS LAST, channel NULLS LAST
"""

FUNNEL_BY_CHANNEL_SQL = f"""
SELECT channel,
       {_r('100 * SUM(clicks)', 'SUM(impressions)')} AS ctr_pct,
       {_r('100 * SUM(conversions)', 'SUM(clicks)')} AS cvr_pct,
       {_r('SUM(spend)', 'SUM(clicks)')} AS cpc,
       {_r('SUM(spend)', 'SUM(conversions)')} AS cac
FROM {_JOINED}
GROUP BY channel
ORDER BY cac NULLS LAST, channel NULLS LAST
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(ROUND(SUM(spend), 0) AS DECIMAL(20,0)) AS spend,
       CAST(ROUND(SUM(revenue), 0) AS DECIMAL(20,0)) AS revenue,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas,
       CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS active_campaigns
FROM daily_performance
GROUP BY 1
ORDER BY 1
"""

MONTHLY_ROAS_FEED_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_r('SUM(revenue)', 'SUM(spend)')} AS roas
FROM daily_performance GROUP BY 1 ORDER BY 1
"""

MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({MONTHLY_ROAS_FEED_SQL.replace('ORDER BY 1', '')})
SELECT month, roas, LAG(roas) OVER (ORDER BY month) AS prev_roas,
       CAST(roas - LAG(roas) OVER (ORDER BY month) AS DECIMAL(38,2)) AS change
FROM m ORDER BY month
"""

PORTFOLIO_SUMMARY_SQL = f"""
SELECT (SELECT MIN(date) FROM daily_performance) AS period_start,
       (SELECT MAX(date) FROM daily_performance) AS period_end,
       (SELECT COUNT(*) FROM campaigns) AS campaigns,
       (SELECT COUNT(DISTINCT channel) FROM campaigns) AS channels,
       (SELECT COUNT(*) FROM daily_performance) AS fact_rows,
       (SELECT COUNT(*) FROM reviews) AS review_rows,
       t.total_spend, t.total_revenue,
       {_r('t.total_revenue', 't.total_spend')} AS blended_roas
FROM (SELECT CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend,
             CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue FROM daily_performance) t
"""

ROAS_BREAKEVEN_FEED_SQL = f"""
SELECT channel, roas, roas >= 1 AS profitable FROM ({CHANNEL_ROAS_SQL}) x
ORDER BY roas DESC NULLS LAST, channel NULLS LAST
"""

CHANNEL_SCORECARD_SQL = f"""
WITH s AS (
  SELECT channel,
         {_r('100 * SUM(clicks)', 'SUM(impressions)')} AS ctr_pct,
         {_r('100 * SUM(conversions)', 'SUM(clicks)')} AS cvr_pct,
         {_r('SUM(spend)', 'SUM(clicks)')} AS cpc,
         {_r('SUM(spend)', 'SUM(conversions)')} AS cac,
         {_r('SUM(revenue)', 'SUM(spend)')} AS roas
  FROM {_JOINED} GROUP BY channel)
SELECT s.*, {_r('cac', '(SELECT MIN(cac) FROM s)', 1)} AS cac_vs_best
FROM s ORDER BY cac NULLS LAST, channel NULLS LAST
"""

ROAS_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_ROAS_FEED_SQL.replace('ORDER BY 1', '')}),
e AS (SELECT MIN(month) AS first_month, MAX(month) AS last_month FROM m)
SELECT e.first_month, e.last_month, a.roas AS first_roas, b.roas AS last_roas,
       {_r('100 * (b.roas - a.roas)', 'a.roas', 0)} AS growth_pct
FROM e LEFT JOIN m a ON a.month = e.first_month LEFT JOIN m b ON b.month = e.last_month
"""

CUMULATIVE_MONTHLY_ROAS_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, SUM(spend) AS s, SUM(revenue) AS r
           FROM daily_performance GROUP BY 1),
c AS (SELECT month, CAST(SUM(s) OVER (ORDER BY month) AS DECIMAL(20,2)) AS cum_spend,
             CAST(SUM(r) OVER (ORDER BY month) AS DECIMAL(20,2)) AS cum_revenue FROM m)
SELECT month, cum_spend, cum_revenue, {_r('cum_revenue', 'cum_spend')} AS cum_roas FROM c ORDER BY month
"""

MONTHLY_FUNNEL_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       {_r('100 * SUM(clicks)', 'SUM(impressions)')} AS ctr_pct,
       {_r('100 * SUM(conversions)', 'SUM(clicks)')} AS cvr_pct,
       {_r('SUM(spend)', 'SUM(clicks)')} AS cpc,
       {_r('SUM(spend)', 'SUM(conversions)')} AS cac
FROM daily_performance GROUP BY 1 ORDER BY 1
"""

CAMPAIGN_ROAS_SQL = f"""
SELECT c.campaign_id, c.campaign_name, c.channel, c.objective,
       CAST(COUNT(DISTINCT f.date) AS BIGINT) AS fact_days, MIN(f.date) AS first_date, MAX(f.date) AS last_date,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(conversions) AS BIGINT) AS total_conversions,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas, {_r('SUM(spend)', 'SUM(conversions)')} AS cac
FROM {_JOINED}
GROUP BY c.campaign_id, c.campaign_name, c.channel, c.objective
ORDER BY roas DESC NULLS LAST, c.campaign_id
"""

TOP_CAMPAIGNS_PER_CHANNEL_SQL = f"""
SELECT channel, CAST(rnk AS INTEGER) AS rank, campaign_id, campaign_name, roas, total_spend FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY channel ORDER BY roas DESC, total_spend DESC, campaign_id) AS rnk
  FROM ({CAMPAIGN_ROAS_SQL}) x WHERE roas IS NOT NULL) y
WHERE rnk <= 3 ORDER BY channel NULLS LAST, rank
"""

OBJECTIVE_ROAS_SQL = f"""
SELECT objective, CAST(COUNT(DISTINCT f.campaign_id) AS BIGINT) AS campaigns,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas, {_r('SUM(spend)', 'SUM(conversions)')} AS cac
FROM {_JOINED} GROUP BY objective
ORDER BY roas DESC NULLS LAST, objective NULLS LAST
"""

CHANNEL_MONTH_ROAS_SQL = f"""
SELECT channel, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS spend, CAST(SUM(revenue) AS DECIMAL(20,2)) AS revenue,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas, CAST(COUNT(DISTINCT f.campaign_id) AS BIGINT) AS active_campaigns
FROM {_JOINED} GROUP BY 1, 2 ORDER BY 2, 1 NULLS LAST
"""

CHANNEL_MONTH_SPEND_SHARE_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
                  CAST(SUM(spend) AS DECIMAL(20,2)) AS spend FROM {_JOINED} GROUP BY 1, 2),
q AS (SELECT p.*, CAST(SUM(spend) OVER (PARTITION BY month) AS DECIMAL(20,2)) AS month_spend FROM p)
SELECT month, channel, spend, month_spend, {_r('100 * spend', 'month_spend')} AS spend_share_pct
FROM q ORDER BY month, spend DESC NULLS LAST, channel NULLS LAST
"""

CHANNEL_OBJECTIVE_FUNNEL_SQL = f"""
SELECT channel, objective,
       {_r('100 * SUM(clicks)', 'SUM(impressions)')} AS ctr_pct,
       {_r('100 * SUM(conversions)', 'SUM(clicks)')} AS cvr_pct,
       {_r('SUM(spend)', 'SUM(clicks)')} AS cpc,
       {_r('SUM(spend)', 'SUM(conversions)')} AS cac,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas
FROM {_JOINED} GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

ZERO_CONVERSION_SPEND_SQL = f"""
WITH z AS (
  SELECT channel, CAST(COUNT(*) FILTER (WHERE conversions = 0) AS BIGINT) AS zero_rows,
         CAST(COALESCE(SUM(spend) FILTER (WHERE conversions = 0), 0) AS DECIMAL(20,2)) AS zero_spend,
         CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend
  FROM {_JOINED} GROUP BY channel)
SELECT z.*, {_r('100 * zero_spend', 'total_spend')} AS zero_spend_pct
FROM z ORDER BY zero_spend DESC NULLS LAST, channel NULLS LAST
"""

CORRECTED_CHANNEL_ROAS_SQL = f"""
WITH latest AS (
  SELECT * FROM daily_performance
  QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, date
                             ORDER BY exported_at DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
                                      spend DESC NULLS LAST, conversions DESC NULLS LAST, revenue DESC NULLS LAST) = 1)
SELECT channel, CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spend,
       CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       {_r('SUM(revenue)', 'SUM(spend)')} AS roas
FROM latest f JOIN campaigns c ON f.campaign_id = c.campaign_id
GROUP BY channel
ORDER BY roas DESC NULLS LAST, channel NULLS LAST
"""

CORRECTED_MONTHLY_TREND_SQL = MONTHLY_TREND_SQL.replace(
    "FROM daily_performance",
    """FROM (SELECT * FROM daily_performance
      QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, date
                                 ORDER BY exported_at DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
                                          spend DESC NULLS LAST, conversions DESC NULLS LAST,
                                          revenue DESC NULLS LAST) = 1) latest""",
)
