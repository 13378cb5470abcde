"""Monthly and channel reports kept current by reading each delivery once.

A delivery is everything exported on one day. Its facts are summed per month and
campaign, and only these sums are kept: they add up to the reports of any set of
deliveries, in whatever order they came in. A refresh reads the facts of
deliveries that have no sums yet, and no others.

Beside the current reports, a history shows each month and each channel as it
stood after every delivery that touched it, so one can see how figures settle
while late and restated rows arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from adlens.functions.metrics import MONEY_SUM, money_sum, month_start, ratio, round_whole
from adlens.operators.facts_quality import utc_date
from adlens.sources.store import BatchTable, VersionedTable, new_work_dir
from adlens.sources.tables import Tables

SUMS = StructType([
    StructField("delivered_on", DateType()),
    StructField("month", DateType()),
    StructField("campaign_id", LongType()),
    StructField("fact_rows", LongType()),
    StructField("spend", MONEY_SUM),
    StructField("revenue", MONEY_SUM),
])


def delivery_sums(perf: DataFrame) -> DataFrame:
    """Facts summed per delivery, month and campaign."""
    delivered_on = utc_date("exported_at").alias("delivered_on")
    return perf.groupBy(delivered_on, month_start("date").alias("month"), "campaign_id").agg(
        F.count("*").alias("fact_rows"), money_sum("spend").alias("spend"), money_sum("revenue").alias("revenue"))


def _so_far(sums: DataFrame, key: str, *names: str) -> DataFrame:
    """Running totals of ``names`` for each value of ``key``, delivery by delivery."""
    upto = Window.partitionBy(key).orderBy("delivered_on")
    return sums.withColumns({name: F.sum(name).over(upto).cast(sums.schema[name].dataType) for name in names})


def monthly_history(sums: DataFrame) -> DataFrame:
    """Each month as it stood after every delivery with facts of it."""
    first = F.min("delivered_on").over(Window.partitionBy("month", "campaign_id"))
    new = (F.col("delivered_on") == first) & F.col("campaign_id").isNotNull()
    each = sums.withColumn("new", new).groupBy("month", "delivered_on").agg(
        F.sum("fact_rows").alias("new_rows"), money_sum("spend").alias("spend"), money_sum("revenue").alias("revenue"),
        F.count_if("new").alias("active_campaigns"))
    return _so_far(each, "month", "spend", "revenue", "active_campaigns").select(
        "delivered_on", "month", "new_rows", round_whole("spend").alias("spend"), round_whole("revenue").alias("revenue"),
        ratio("revenue", "spend", 2).alias("roas"), "active_campaigns")


def channel_history(sums: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each channel as it stood after every delivery with facts of it."""
    money = [money_sum(name).alias(name) for name in ("spend", "revenue")]
    each = sums.groupBy("campaign_id", "delivered_on").agg(*money)
    each = each.join(campaigns.select("campaign_id", "channel"), "campaign_id").groupBy("channel", "delivered_on").agg(*money)
    return _so_far(each, "channel", "spend", "revenue").select(
        "delivered_on", "channel", F.col("spend").alias("total_spend"), F.col("revenue").alias("total_revenue"),
        ratio("revenue", "spend", 2).alias("roas"))


def as_of(history: DataFrame, key: str, day: dt.date | None = None) -> DataFrame:
    """The report that a history holds for the end of ``day``, or the current one."""
    known = history if day is None else history.where(F.col("delivered_on") <= F.lit(day))
    values = [name for name in history.columns if name not in ("delivered_on", "new_rows", key)]
    last = known.groupBy(key).agg(F.max_by(F.struct(*values), "delivered_on").alias("last"))
    return last.select(key, *[f"last.{name}" for name in values])


class KeptReports:
    """The reports and their history in one folder: monthly_trend, channel_roas and both with ``_history``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self.spark = spark
        self.sums = BatchTable(spark, f"{self.folder}/_delivery_sums", SUMS)

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def refresh(self, perf: DataFrame, campaigns: DataFrame) -> int:
        """Take in the deliveries of ``perf`` that aren't counted yet; returns the rows of sums added.

        A delivery must come whole: later rows of a counted day are taken for a
        repeat. One refresh runs at a time; after one that stopped, the next
        brings the reports up to date.
        """
        counted = self.sums.read().select(F.col("delivered_on").alias("counted")).distinct()
        new = perf.join(counted, utc_date("exported_at").eqNullSafe(F.col("counted")), "left_anti")
        added = self.sums.append(delivery_sums(new))[1]
        histories = {
            "monthly_trend": ("month", monthly_history(self.sums.read())),
            "channel_roas": ("channel", channel_history(self.sums.read(), campaigns)),
        }
        for name, (key, history) in histories.items():
            self._table(f"{name}_history").replace(history)
            self._table(name).replace(as_of(self.read(f"{name}_history"), key))
        return added


def refresh_reports_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Every month after each delivery that touched it, from a table folder's facts."""
    t = Tables(spark, root)
    kept = KeptReports(spark, new_work_dir(spark, "kept-reports"))
    kept.refresh(t.perf, t.campaigns)
    return kept.read("monthly_trend_history").orderBy("month", "delivered_on")
