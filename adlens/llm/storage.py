"""Intermediate results in the shared work folder, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.sources.store import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
