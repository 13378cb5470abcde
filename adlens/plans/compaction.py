"""Upkeep of the stored fact table: few large files and only the latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.metrics import money_sum
from adlens.operators.facts_quality import utc_date
from adlens.sources.snapshots import SnapshotTable
from adlens.sources.store import new_work_dir
from adlens.sources.tables import Tables


def version_totals(table: SnapshotTable) -> DataFrame:
    """Rows and spend that readers of each version get, from one scan of all its parts."""
    versions = table.state().versions
    members = [(version, part) for version, parts in versions.items() for part in parts]
    sums = table.read_parts(sorted({part for _, part in members})).groupBy("part").agg(
        F.count("*").alias("rows"), money_sum("spend").alias("spend"))
    held = table.spark.createDataFrame(members, "version string, part string")
    return held.join(sums, "part", "left").groupBy("version").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("spend").cast("decimal(38,2)").alias("spend"))


def compact_facts(table: SnapshotTable, keep: int = 6) -> DataFrame:
    """Compact ``table``; one row per version left, with its files before and after."""
    before = table.files()
    table.compact(keep)
    counts = [(version, before[version], files) for version, files in table.files().items()]
    files = table.spark.createDataFrame(counts, "version string, files_before long, files_after long")
    return version_totals(table).join(files, "version")


def deliver_by_month(table: SnapshotTable, perf: DataFrame) -> None:
    """Store facts as one delivery for each month of export (UTC), oldest first."""
    month = F.trunc(utc_date("exported_at"), "month")
    staged = f"{new_work_dir(table.spark, 'deliveries')}/by_month"
    perf.withColumn("delivered_month", month).write.partitionBy("delivered_month").parquet(staged)
    deliveries = table.spark.read.parquet(staged)
    for (delivered,) in deliveries.select("delivered_month").distinct().orderBy("delivered_month").collect():
        table.append(deliveries.where(F.col("delivered_month") == F.lit(delivered)), str(delivered))


def compact_stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """A table folder's facts, stored month by month and compacted to the latest six versions."""
    perf = Tables(spark, root).perf
    table = SnapshotTable(spark, f"{new_work_dir(spark, 'snapshots')}/daily_performance", perf.schema)
    deliver_by_month(table, perf)
    return compact_facts(table).select(
        F.to_date("version").alias("delivered_month"), "rows", "spend", "files_before", "files_after").orderBy("delivered_month")
