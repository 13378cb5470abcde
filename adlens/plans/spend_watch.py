"""Unusual spend days, brought up to date with each delivery.

Of every delivery only the spend per campaign and day is kept. An update judges
the campaigns that the delivery touches anew and leaves the others' days as they
are, so its work follows the delivery and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from adlens.operators.spend_outliers import latest_spend, unusual_spend_days as judge
from adlens.sources.schemas import MONEY
from adlens.sources.store import BatchTable, VersionedTable, new_work_dir
from adlens.sources.tables import Tables

DAYS = StructType([
    StructField("campaign_id", LongType()),
    StructField("date", DateType()),
    StructField("exported_at", TimestampType()),
    StructField("spend", MONEY),
])


class SpendWatch:
    """The unusual days of all deliveries taken in so far, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.days = BatchTable(spark, f"{folder.rstrip('/')}/days", DAYS)
        self.unusual = VersionedTable(spark, f"{folder.rstrip('/')}/unusual")

    def update(self, delivery: DataFrame, name: str) -> DataFrame:
        """Take in the facts of one delivery and return all unusual days.

        A delivery taken in twice under one ``name`` counts once; repeat an update that stopped.
        """
        self.days.append(latest_spend(delivery), name)
        touched = self.days.read([name]).select("campaign_id").distinct()
        found = judge(latest_spend(self.days.read().join(touched, "campaign_id", "left_semi")))
        if self.unusual.current_version() is not None:
            found = self.unusual.read().join(touched, "campaign_id", "left_anti").unionByName(found)
        self.unusual.replace(found)
        return self.unusual.read()


def unusual_spend_days(spark: SparkSession, root: str) -> DataFrame:
    """Unusual days among a table folder's facts."""
    watch = SpendWatch(spark, new_work_dir(spark, "spend-watch"))
    return watch.update(Tables(spark, root).perf, "all").orderBy("campaign_id", "date")
