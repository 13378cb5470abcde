"""Reports that say what to do about campaigns and how far to trust the figures.

As in ``performance``, facts are summed per campaign (and day or month) before
they meet the campaign dimension, so no exchange or window holds raw fact rows.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from adlens.functions.metrics import MONEY_SUM, month_start, ratio

_TOTAL = DecimalType(38, 2)
_NOTHING = Decimal("0.00")


def _money(c: Column | str) -> Column:
    """Sum of a money column, 0.00 where there is nothing to sum."""
    return F.coalesce(F.sum(c), F.lit(_NOTHING)).cast(MONEY_SUM)


def late_stop_losses(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The day each campaign should have been stopped, and what running on lost.

    A campaign's balance is its revenue less its spend so far. It should have
    stopped on the first day of its highest balance, or never have run if no
    balance is above zero. Campaigns that ended at their best are left out.
    """
    daily = perf.groupBy("campaign_id", "date").agg(_money("spend").alias("spend"), _money("revenue").alias("revenue"))
    so_far = Window.partitionBy("campaign_id").orderBy("date")
    running = daily.select(
        "campaign_id",
        "date",
        F.sum(F.col("revenue") - F.col("spend")).over(so_far).cast(_TOTAL).alias("balance"),
        F.sum("spend").over(so_far).cast(_TOTAL).alias("spent"),
    )
    best_day = F.max_by(F.struct("date", "balance", "spent"), F.struct("balance", -F.unix_date("date")))
    per_campaign = running.groupBy("campaign_id").agg(
        best_day.alias("best"),
        F.max_by("balance", "date").alias("final_balance"),
        F.max_by("spent", "date").alias("total_spend"),
    )
    ever_ahead = F.col("best.balance") > 0
    best_balance = F.when(ever_ahead, F.col("best.balance")).otherwise(_NOTHING).cast(_TOTAL)
    late_spend = F.col("total_spend") - F.when(ever_ahead, F.col("best.spent")).otherwise(_NOTHING)
    return (
        per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id")
        .select(
            "campaign_id",
            "channel",
            F.when(ever_ahead, F.col("best.date")).alias("best_stop_date"),
            best_balance.alias("best_balance"),
            "final_balance",
            (best_balance - F.col("final_balance")).cast(_TOTAL).alias("late_loss"),
            late_spend.cast(_TOTAL).alias("late_spend"),
        )
        .where("late_loss > 0")
        .orderBy(F.col("late_loss").desc(), "campaign_id")
    )


def budget_pacing_alerts(perf: DataFrame, campaigns: DataFrame, share_pct: int = 10) -> DataFrame:
    """Running campaigns that at a month's end head for over or under their planned budget.

    Spend since the start is extrapolated over all planned days. An alert is
    raised where that misses the planned budget by more than ``share_pct``
    percent. Campaigns without an end or a budget are not checked.
    """
    month = F.explode(F.sequence(month_start("start_date"), month_start("end_date"), F.expr("INTERVAL 1 MONTH")))
    running = campaigns.where("start_date <= end_date AND daily_budget > 0")
    checks = running.select("campaign_id", "start_date", "end_date", "daily_budget", month.alias("month"))
    # Days before the planned start don't count, so the start is needed before months are summed.
    daily = perf.groupBy("campaign_id", "date").agg(F.sum("spend").alias("spend"))
    spent = (
        daily.join(running.select("campaign_id", "start_date"), "campaign_id")
        .where("date >= start_date")
        .groupBy("campaign_id", month_start("date").alias("month"))
        .agg(F.sum("spend").alias("spend"))
    )
    so_far = Window.partitionBy("campaign_id").orderBy("month")
    planned_days = F.datediff("end_date", "start_date") + 1
    elapsed = F.datediff("as_of", "start_date") + 1
    paced = (
        checks.join(spent, ["campaign_id", "month"], "left")
        .withColumn("spend_to_date", _sum_so_far("spend", so_far))
        .withColumn("as_of", F.last_day("month"))
        .where((F.col("as_of") < F.col("end_date")) & (F.col("as_of") <= perf.select(F.max("date")).scalar()))
        .withColumn("planned_budget", (F.col("daily_budget") * planned_days).cast(MONEY_SUM))
        .withColumn("projected", F.col("spend_to_date") * planned_days)  # times the days elapsed
        .withColumn("planned", F.col("planned_budget") * elapsed)  # likewise
    )
    over = F.col("projected") * 100 > F.col("planned") * (100 + share_pct)
    under = F.col("projected") * 100 < F.col("planned") * (100 - share_pct)
    return (
        paced.where(over | under)
        .select(
            "as_of",
            "campaign_id",
            F.col("planned_budget").cast(_TOTAL).alias("planned_budget"),
            F.col("spend_to_date").cast(_TOTAL).alias("spend_to_date"),
            ratio(F.col("projected"), elapsed, 2).alias("projected_spend"),
            F.when(over, F.lit("over")).otherwise(F.lit("under")).alias("direction"),
        )
        .orderBy("as_of", "campaign_id")
    )


def _sum_so_far(c: str, window) -> Column:
    return F.coalesce(F.sum(c).over(window), F.lit(_NOTHING)).cast(MONEY_SUM)


def restatement_impact(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly channel figures as first delivered against as last restated.

    Of the deliveries of a campaign day the earliest and the latest count;
    among those exported at the same time the one with the largest spend, then
    revenue. Exact repeats therefore change nothing.
    """
    figures = F.struct("spend", "revenue")
    exported = F.unix_micros("exported_at")
    days = perf.groupBy("campaign_id", "date").agg(
        F.max_by(figures, F.struct(-exported, "spend", "revenue")).alias("first"),
        F.max_by(figures, F.struct(exported, "spend", "revenue")).alias("last"),
    )
    same = F.col("first.spend").eqNullSafe(F.col("last.spend")) & F.col("first.revenue").eqNullSafe(F.col("last.revenue"))
    sums = ("first_spend", "last_spend", "first_revenue", "last_revenue")
    per_campaign = days.groupBy("campaign_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("campaign_days"),
        F.count_if(~same).alias("restated_days"),
        *[_money(name.replace("_", ".")).alias(name) for name in sums],
    )
    return (
        per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id")
        .groupBy("month", "channel")
        .agg(
            F.sum("campaign_days").alias("campaign_days"),
            F.sum("restated_days").alias("restated_days"),
            *[_money(name).alias(name) for name in sums],
        )
        .withColumn("first_roas", ratio("first_revenue", "first_spend", 2))
        .withColumn("last_roas", ratio("last_revenue", "last_spend", 2))
        .orderBy("month", F.col("channel").asc_nulls_last())
    )


def change_drivers(spend: tuple, revenue: tuple, month_spend: tuple, month_revenue: tuple) -> tuple[Fraction, Fraction]:
    """(mix effect, performance effect) of a channel; each argument is (previous month, this month)."""
    s0, s1 = (Fraction(a) / Fraction(b) for a, b in zip(spend, month_spend))
    c0, c1 = (Fraction(a) / Fraction(b) for a, b in zip(revenue, month_spend))
    performance = s1 * (c1 / s1 - c0 / s0) if s0 and s1 else Fraction(0)
    before = Fraction(month_revenue[0]) / Fraction(month_spend[0])
    return c1 - c0 - before * (s1 - s0) - performance, performance


def _rounded(x: Fraction, places: int = 4) -> Decimal:
    """Half away from zero."""
    whole = int(abs(x) * 10**places + Fraction(1, 2))
    return Decimal(whole if x >= 0 else -whole).scaleb(-places)


@F.udf(StructType([StructField(name, DecimalType(38, 4)) for name in ("mix_effect", "performance_effect")]))
def _effects(spend, revenue, month_spend, month_revenue):
    return tuple(_rounded(x) for x in change_drivers(spend, revenue, month_spend, month_revenue))


def roas_change_drivers(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each month's change in return on ad spend, split by channel and cause.

    The mix effect comes from budget moving to channels better or worse than
    the average, the performance effect from the channel's own return. Summed
    over a month's channels they give the whole change. The products involved
    exceed Spark's decimals, so the last step works on exact fractions in
    Python, over one row per month and channel.
    """
    sums = [_money("spend").alias("spend"), _money("revenue").alias("revenue")]
    parts = perf.groupBy("campaign_id", month_start("date").alias("month")).agg(*sums)
    channels = parts.join(campaigns.select("campaign_id", "channel"), "campaign_id").groupBy("month", "channel").agg(*sums)
    in_order = Window.orderBy("month")
    months = (
        channels.groupBy("month")
        .agg(_money("spend").alias("month_spend"), _money("revenue").alias("month_revenue"))
        .where("month_spend <> 0")
        .select(
            "month",
            F.lead("month").over(in_order).alias("next_month"),
            F.array(F.lag("month_spend").over(in_order), F.col("month_spend")).alias("month_spend"),
            F.array(F.lag("month_revenue").over(in_order), F.col("month_revenue")).alias("month_revenue"),
        )
    )
    present = channels.join(months.select("month", "next_month"), "month")
    both = present.select("month", "channel", F.lit(1).alias("now"), "spend", "revenue").union(
        present.where("next_month IS NOT NULL").select("next_month", "channel", F.lit(0), "spend", "revenue"))

    def pair(name: str) -> Column:
        return F.array(*[_money(F.when(F.col("now") == now, F.col(name))) for now in (0, 1)]).alias(name)

    compared = both.groupBy("month", "channel").agg(pair("spend"), pair("revenue")).join(
        months.where("month_spend[0] IS NOT NULL").drop("next_month"), "month")
    effects = _effects("spend", "revenue", "month_spend", "month_revenue")
    return compared.select("month", "channel", effects.alias("effects")).select("month", "channel", "effects.*").orderBy(
        "month", F.col("channel").asc_nulls_last())


CHANNEL_PROFIT_CERTAINTY_SQL = """
WITH each AS (
    SELECT c.channel, p.campaign_id, coalesce(sum(p.spend), 0) AS spend, coalesce(sum(p.revenue), 0) AS revenue
    FROM daily_performance p JOIN campaigns c USING (campaign_id)
    GROUP BY ALL
), without AS (
    SELECT channel, sum(spend) OVER whole AS spend, sum(revenue) OVER whole AS revenue,
           (sum(revenue) OVER whole - revenue)::DOUBLE / nullif(sum(spend) OVER whole - spend, 0)::DOUBLE AS others
    FROM each WINDOW whole AS (PARTITION BY channel)
), spread AS (
    SELECT channel, count(*) AS campaigns, any_value(revenue)::DOUBLE / nullif(any_value(spend), 0)::DOUBLE AS roas,
           CASE WHEN count(*) > 1 AND count(others) = count(*)
                THEN 1.96::DOUBLE * sqrt((count(*) - 1) * var_pop(others)) END AS margin
    FROM without GROUP BY channel
)
SELECT channel, campaigns, roas, roas - margin AS low, roas + margin AS high,
       CASE WHEN roas - margin >= 1 THEN 'profitable' WHEN roas + margin < 1 THEN 'losing' ELSE 'open' END AS verdict
FROM spread ORDER BY roas DESC NULLS LAST, channel NULLS LAST
"""


def channel_profit_certainty(perf: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Which channels surely earn back their spend, and which hang on a few campaigns.

    The range around a channel's return comes from leaving out one campaign at a
    time (the jackknife): 1.96 standard errors to each side. A channel is open
    where the range holds break-even or cannot be told.
    """
    sums = perf.groupBy("campaign_id").agg(_money("spend").alias("spend"), _money("revenue").alias("revenue"))
    each = sums.join(campaigns.select("campaign_id", "channel"), "campaign_id").groupBy("channel", "campaign_id").agg(
        F.sum("spend").cast(_TOTAL).alias("spend"), F.sum("revenue").cast(_TOTAL).alias("revenue"))
    whole = each.groupBy(F.col("channel").alias("of")).agg(
        F.sum("spend").cast(_TOTAL).alias("all_spend"), F.sum("revenue").cast(_TOTAL).alias("all_revenue"))

    def quotient(revenue: Column, spend: Column) -> Column:
        return F.try_divide(revenue.cast("double"), spend.cast("double"))

    others = quotient(F.col("all_revenue") - F.col("revenue"), F.col("all_spend") - F.col("spend"))
    spread = each.join(whole, F.col("channel").eqNullSafe(F.col("of"))).withColumn("others", others).groupBy(
        "channel", "all_spend", "all_revenue").agg(
        F.count("*").alias("campaigns"), F.count("others").alias("known"), F.var_pop("others").alias("variance"))
    n = F.col("campaigns")
    margin = F.when((n > 1) & (F.col("known") == n), 1.96 * F.sqrt((n - 1) * F.col("variance")))
    roas = quotient(F.col("all_revenue"), F.col("all_spend"))
    verdict = F.when(roas - margin >= 1, "profitable").when(roas + margin < 1, "losing").otherwise("open")
    return spread.select(
        "channel", "campaigns", roas.alias("roas"), (roas - margin).alias("low"), (roas + margin).alias("high"),
        verdict.alias("verdict")).orderBy(F.desc_nulls_last("roas"), F.asc_nulls_last("channel"))
