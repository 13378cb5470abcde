"""The fact table at its declared grain: one row per campaign and day.

Deliveries bring days again, repeated or restated. Each delivery is committed
as it came, its bad rows apart in quarantine; the current table holds the latest
good row of every campaign day. As the latest of a set of rows doesn't depend on
their order, deliveries may come in any order, in pieces or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.plans.loading import append_delivery
from adlens.sources.schemas import DAILY_PERFORMANCE
from adlens.sources.store import BatchTable, VersionedTable, new_work_dir
from adlens.sources.tables import Tables

# What decides between two rows of a campaign day, first things first.
PRECEDENCE = ("exported_at", "spend", "revenue", "conversions", "clicks", "impressions")

DAILY_FACTS_SQL = """
SELECT date, campaign_id, impressions, clicks, spend, conversions, revenue, exported_at
FROM daily_performance
WHERE COLUMNS(*) IS NOT NULL AND campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, date
    ORDER BY exported_at DESC, spend DESC, revenue DESC, conversions DESC, clicks DESC, impressions DESC) = 1
ORDER BY campaign_id, date
"""


def latest_rows(perf: DataFrame) -> DataFrame:
    """The row of each campaign day that counts, by ``PRECEDENCE``."""
    last = perf.groupBy("campaign_id", "date").agg(F.max(F.struct(*PRECEDENCE)).alias("last"))
    return last.select("campaign_id", "date", "last.*").select(DAILY_PERFORMANCE.fieldNames())


class DailyFacts:
    """The current facts, all good rows delivered and the quarantine, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.delivered = BatchTable(spark, f"{self.folder}/delivered", DAILY_PERFORMANCE)
        self.quarantine = BatchTable(spark, f"{self.folder}/quarantine", DAILY_PERFORMANCE)
        self.current = VersionedTable(spark, f"{self.folder}/daily_performance")

    def merge(self, delivery: DataFrame, campaigns: DataFrame, name: str) -> DataFrame:
        """Take in one delivery, or several together, and return the current facts.

        Readers of ``current`` see all of it or nothing. The same ``name`` again
        adds nothing; so repeat a merge that stopped.
        """
        append_delivery(self.spark, delivery, campaigns, self.delivered.path, self.quarantine.path, name)
        self.current.replace(latest_rows(self.delivered.read()))
        return self.current.read()


def merge_daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """A table folder's facts, all its deliveries merged."""
    t = Tables(spark, root)
    facts = DailyFacts(spark, new_work_dir(spark, "daily-facts"))
    return facts.merge(t.perf, t.campaigns, "all").orderBy("campaign_id", "date")
