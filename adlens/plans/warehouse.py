"""A warehouse folder, from delivered files to reports, in steps that can be repeated.

1. ``load_files`` loads CSV files into stored tables.
2. ``start_labels`` stores the labels that exist; the labelling jobs add to them.
3. ``store_analyses`` computes the analyses from the stored tables.

``files_to_reports`` runs all three. A run may stop anywhere: what it has
committed is found and left alone by the next one, so running it again with the
same files loads and labels nothing twice and ends with the same tables. The
batches of a table are the record of its loads: each is named after the files
it came from and appears together with its rows.

``open_tables`` makes everything stored in the folder known by name, for SQL in
any later session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.constraints import ERROR
from adlens.plans import reports
from adlens.plans.loading import load_table, store_table
from adlens.sources.schemas import SCHEMAS
from adlens.sources.store import Fs, LabelStore, VersionedTable, read_stored

ANALYSES = ("channel_roas", "funnel_by_channel", "monthly_trend", "month_over_month", "product_reviews", "complaint_topics")
LABELS_AT_START = "at-start"


def load_files(spark: SparkSession, warehouse: str, files: dict[str, str], multi_line: bool = True) -> DataFrame:
    """Load CSV ``files`` (table name -> path) into ``warehouse``; returns (table_name, rows, errors).

    Facts are added to those stored; every other table is replaced. Files that
    the table holds already are left alone and count 0 rows. Campaigns come
    first, since the audit of the facts looks them up.
    """
    loaded = []
    for name in sorted(files, key=list(SCHEMAS).index):
        table = load_table(spark, files[name], name, warehouse, multi_line, Fs(spark).fingerprint(files[name]))
        errors = table.audit.where(F.col("severity") == ERROR).agg(F.sum("violations")).first()[0]
        loaded.append((name, table.rows, int(errors or 0)))
    return spark.createDataFrame(loaded, "table_name string, rows bigint, errors bigint")


def start_labels(spark: SparkSession, warehouse: str, labels: DataFrame | None = None) -> LabelStore:
    """The label table of ``warehouse``; started with ``labels``, if given, unless it exists."""
    store = LabelStore(spark, f"{warehouse.rstrip('/')}/review_labels")
    if store.generation() is None:
        first = labels if labels is not None else spark.createDataFrame([], SCHEMAS["review_labels"])
        store_table(spark, warehouse, "review_labels", first, whole=True, delivery=LABELS_AT_START)
    return store


def as_values(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per row and column: report, item (the first column), metric and value."""
    key, *metrics = report.columns
    each = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,2)").alias("value")) for m in metrics]
    return report.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("item"), F.inline(F.array(*each)))


def store_analyses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the six analyses from the stored tables and store each as ``report_<name>``; returns their values."""
    values = []
    for name in ANALYSES:
        table = VersionedTable(spark, f"{warehouse.rstrip('/')}/report_{name}")
        table.replace(getattr(reports, name)(spark, warehouse))
        values.append(as_values(name, table.read()))
    return reduce(DataFrame.unionByName, values)


def files_to_reports(
    spark: SparkSession,
    warehouse: str,
    files: dict[str, str],
    label: Callable[[DataFrame, LabelStore], object],
    labels: DataFrame | None = None,
) -> DataFrame:
    """Load ``files``, label the pending reviews, and store the analyses; returns their values.

    ``label(reviews, store)`` adds labels for reviews that have none.
    """
    load_files(spark, warehouse, files)
    store = start_labels(spark, warehouse, labels)
    label(read_stored(spark, f"{warehouse.rstrip('/')}/reviews", SCHEMAS["reviews"]), store)
    return store_analyses(spark, warehouse)


def open_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Register the current rows of every table and report stored in ``warehouse`` by name; returns the names."""
    found = []
    for name in sorted(Fs(spark).list_dirs(warehouse)):
        if name.startswith(("_", ".")):
            continue
        if name in SCHEMAS:
            table = read_stored(spark, f"{warehouse.rstrip('/')}/{name}", SCHEMAS[name])
        else:
            stored = VersionedTable(spark, f"{warehouse.rstrip('/')}/{name}")
            table = stored.read() if stored.current_version() else None
        if table is not None:
            table.createOrReplaceTempView(name)
            found.append(name)
    return found
