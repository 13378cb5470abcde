"""Keep advertising reports current while fact rows arrive as a stream.

Fact deliveries land as files; the stream reads them in arrival order. Late
rows are welcome: no watermark drops them, and each one updates the month (or
channel) it belongs to. The running sums live in Spark's checkpointed state
store, keyed by (month, campaign) or by campaign, so state grows with the
number of campaigns and months, never with the number of fact rows. Each
trigger publishes a complete snapshot of the report as a new version of a
``VersionedTable``; a restart from the checkpoint replays at most the last
batch, which republishes the same figures, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.metrics import MONEY_SUM
from adlens.operators.performance import channel_roas_from_sums, monthly_parts, monthly_trend_from_parts
from adlens.sources.schemas import DAILY_PERFORMANCE
from adlens.sources.store import VersionedTable


def read_fact_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact rows of the Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(DAILY_PERFORMANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(aggregated: DataFrame, publish, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_trend(
    spark: SparkSession, facts: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain ``monthly_trend`` over a fact stream, published to ``output``."""
    table = VersionedTable(spark, output)

    def publish(snapshot: DataFrame, epoch: int) -> None:
        table.replace(monthly_trend_from_parts(snapshot))

    return _start(monthly_parts(facts), publish, checkpoint, available_now, "monthly_trend")


def start_channel_roas(
    spark: SparkSession,
    facts: DataFrame,
    campaigns: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain ``channel_roas`` over a fact stream and the campaign table.

    The stream sums per campaign, in part before rows are shuffled, so a
    campaign with very many rows is no burden. Only those sums meet the
    campaign table, each time a report is published.
    """
    table = VersionedTable(spark, output)

    def sums() -> list[Column]:
        return [F.sum(c).cast(MONEY_SUM).alias(c) for c in ("spend", "revenue")]

    def publish(snapshot: DataFrame, epoch: int) -> None:
        per_channel = snapshot.join(campaigns.select("campaign_id", "channel"), "campaign_id").groupBy("channel").agg(*sums())
        table.replace(channel_roas_from_sums(per_channel))

    return _start(facts.groupBy("campaign_id").agg(*sums()), publish, checkpoint, available_now, "channel_roas")


def published(spark: SparkSession, output: str) -> DataFrame:
    """The latest published snapshot of a streamed report."""
    return VersionedTable(spark, output).read()
