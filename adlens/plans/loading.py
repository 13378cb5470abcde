"""Loading, auditing, storing and exporting the model tables.

* ``load_table``: read a delivered CSV into the declared schema (failing on a
  record that does not parse), audit it and store it: replace for dimensions
  and reviews, append for facts, which are never de-duplicated.
* ``create_tables``: store the four tables for SQL use, writing only tables
  with no error in the audit and registering each stored table by name.
* ``append_delivery``: append one fact delivery, quarantining rows that break
  an error rule.
* ``export_tables_csv``: write tables as headed CSV folders, counting rows.
* ``refresh_reports``: rebuild the dashboard feeds, replacing each atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import performance, reviews
from adlens.operators.constraints import ERROR, check_constraints
from adlens.sources.csv import read_csv, write_csv
from adlens.sources.schemas import DAILY_PERFORMANCE, MODEL_TABLES, SCHEMAS
from adlens.sources.store import BatchTable, VersionedTable, new_work_dir
from adlens.sources.store import read_stored as read_stored_rows
from adlens.sources.tables import Tables, conform, read_table

APPEND_ONLY = ("daily_performance",)


@dataclass
class Loaded:
    table: DataFrame
    audit: DataFrame
    rows: int


def store_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    df: DataFrame,
    whole: bool = False,
    delivery: str | None = None,
    check: Callable[[DataFrame], object] | None = None,
) -> int:
    """Store ``df`` as table ``name``: appended for facts unless it is the ``whole`` table, else replaced atomically.

    A ``delivery`` whose rows are in the table already is not stored again.
    ``check`` gets the written rows before readers see them; if it fails, they never do.
    """
    table = BatchTable(spark, f"{warehouse.rstrip('/')}/{name}", SCHEMAS[name])
    if name in APPEND_ONLY and not whole:
        return table.append(df, delivery, check)[1]
    if delivery is not None and table.has_batch(delivery):
        return 0
    builder = table.begin_generation()
    rows = builder.append(df, delivery)
    if check is not None:
        check(builder.read())
    builder.commit()
    return rows


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_table(spark, warehouse, name)


def load_table(
    spark: SparkSession, csv_path: str, name: str, warehouse: str, multi_line: bool = True, delivery: str | None = None
) -> Loaded:
    """Load a headed CSV delivery of table ``name`` into ``warehouse``.

    The audit covers the delivery, with references to campaigns checked once
    campaigns are stored, and is kept beside the table as ``_audit_<name>``. It
    reads the rows as written, so the CSV is parsed once, and ends before they
    become part of the table, so a stored ``delivery`` has been audited; one
    that is stored already is neither read nor stored again.
    """
    kept = VersionedTable(spark, f"{warehouse.rstrip('/')}/_audit_{name}")
    if delivery is not None and BatchTable(spark, f"{warehouse.rstrip('/')}/{name}", SCHEMAS[name]).has_batch(delivery):
        return Loaded(read_stored(spark, warehouse, name), kept.read(), 0)
    typed = read_csv(spark, csv_path, SCHEMAS[name], multi_line)

    def audit(written: DataFrame) -> None:
        frames = {name: written}
        if name == "daily_performance":
            campaigns = read_stored_rows(spark, f"{warehouse.rstrip('/')}/campaigns", SCHEMAS["campaigns"])
            if campaigns is not None:
                frames["campaigns"] = campaigns
        kept.replace(check_constraints(frames, [name]))

    rows = store_table(spark, warehouse, name, typed, delivery=delivery, check=audit)
    return Loaded(read_stored(spark, warehouse, name), kept.read(), rows)


def create_tables(spark: SparkSession, frames: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Store the four model tables that pass the error rules and register them by name.

    Returns (table_name, rows, errors, written). A table with errors is not
    written, and an earlier stored version of it stays as it was.
    """
    typed = {name: conform(frames[name], SCHEMAS[name]) for name in MODEL_TABLES}
    audit = check_constraints(typed)
    errors = {
        r["table_name"]: int(r["errors"])
        for r in audit.where(F.col("severity") == ERROR)
        .groupBy("table_name")
        .agg(F.sum("violations").alias("errors"))
        .collect()
    }
    results = []
    for name in MODEL_TABLES:
        n_errors = errors.get(name, 0)
        if n_errors == 0:
            rows = store_table(spark, warehouse, name, typed[name], whole=True)
            read_stored(spark, warehouse, name).createOrReplaceTempView(name)
        else:
            rows = typed[name].count()
        results.append((name, rows, n_errors, n_errors == 0))
    return spark.createDataFrame(results, "table_name string, rows bigint, errors bigint, written boolean")


def append_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    campaigns: DataFrame,
    fact_path: str,
    quarantine_path: str,
    delivery_id: str | None = None,
) -> DataFrame:
    """Append a fact delivery; rows with a null or an unknown campaign go to quarantine.

    Returns every delivered row with ``accepted``. The flagged delivery is
    written once, then split, so both tables come from the same evaluation. A
    retry with the same ``delivery_id`` adds only what the first try did not.
    """
    keys = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    keys = keys.withColumn("_known", F.lit(True))
    complete = F.lit(True)
    for f in DAILY_PERFORMANCE.fields:
        complete = complete & F.col(f.name).isNotNull()
    flagged = conform(delivery, DAILY_PERFORMANCE).join(keys, "campaign_id", "left").select(
        *[f.name for f in DAILY_PERFORMANCE.fields],
        (complete & F.col("_known").isNotNull()).alias("accepted"),
    )
    staging = new_work_dir(spark, "delivery")
    flagged.write.parquet(staging)
    staged = spark.read.parquet(staging)
    names = [f.name for f in DAILY_PERFORMANCE.fields]
    batch = delivery_id or uuid.uuid4().hex
    BatchTable(spark, quarantine_path, DAILY_PERFORMANCE).append(staged.where("NOT accepted").select(*names), batch)
    BatchTable(spark, fact_path, DAILY_PERFORMANCE).append(staged.where("accepted").select(*names), batch)
    return staged


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as a headed CSV folder ``<target>/<name>``; returns (table_name, rows)."""
    counts = [(name, write_csv(df, f"{target.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def refresh_reports(spark: SparkSession, t: Tables, warehouse: str) -> DataFrame:
    """Rebuild and store the three dashboard feeds; returns (feed, rows)."""
    feeds = {
        "roas_breakeven_feed": performance.roas_breakeven_feed(t.perf, t.campaigns),
        "monthly_roas_feed": performance.monthly_roas_feed(t.perf),
        "complaints_feed": reviews.complaints_feed(t.labels),
    }
    counts = [(name, VersionedTable(spark, f"{warehouse.rstrip('/')}/{name}").replace(df)) for name, df in feeds.items()]
    return spark.createDataFrame(counts, "feed string, rows bigint")


# Jobs over a table folder; each writes into a fresh folder under the shared
# checkpoint folder and leaves the source folder as it is.

def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return check_constraints({name: getattr(t, name) for name in MODEL_TABLES})


def create_tables_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return create_tables(spark, {name: getattr(t, name) for name in MODEL_TABLES}, new_work_dir(spark, "warehouse"))


def export_table_csv_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_tables_csv(spark, {name: getattr(t, name) for name in MODEL_TABLES}, new_work_dir(spark, "export"))


def report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_reports(spark, Tables(spark, root), new_work_dir(spark, "reports"))


def append_daily_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    work = new_work_dir(spark, "facts")
    return append_delivery(spark, t.perf, t.campaigns, f"{work}/daily_performance", f"{work}/quarantine")
