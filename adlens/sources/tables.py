"""Reading the model tables from a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files). Reads select and cast the
declared columns, so Catalyst prunes every other column at the scan and the
operators always see the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.sources.schemas import SCHEMAS
from adlens.sources.store import read_stored


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One model table of the folder ``root`` with its declared schema.

    A table that a load or labelling job stored under its plain name comes
    before a file of the same table.
    """
    stored = read_stored(spark, f"{root.rstrip('/')}/{name}", SCHEMAS[name])
    return stored if stored is not None else conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name])


class Tables:
    """Lazy accessors for the model tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def perf(self) -> DataFrame:
        return read_table(self.spark, self.root, "daily_performance")

    @property
    def labels(self) -> DataFrame:
        return read_table(self.spark, self.root, "review_labels")
