"""Rows of a document table kept, dropped or repeated by decision tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, TIMES = "row copies: key", "row copies: times"


def row_key() -> Column:
    """64-bit key of a document row: equal for rows of equal doc_id and text."""
    return F.xxhash64("doc_id", "text")


def repeat_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` with every row as often as ``decisions`` (row_key, times) say; all columns stay.

    Rows of one key share its times, as evenly as whole numbers allow. Rows
    whose key has no decision, or 0 times, go.
    """
    joined = docs.withColumn(KEY, row_key()).join(
        decisions.select(F.col("row_key").alias(KEY), F.col("times").alias(TIMES)), KEY)
    same = Window.partitionBy(KEY)
    place, rows = F.row_number().over(same.orderBy(KEY)), F.count("*").over(same)
    times = F.floor(F.col(TIMES) / rows) + (place <= F.col(TIMES) % rows).cast("long")
    repeated = joined.withColumn(TIMES, times).where(F.col(TIMES) > 0)
    return repeated.withColumn(TIMES, F.explode(F.array_repeat(F.lit(1), F.col(TIMES).cast("int")))).select(docs.columns)
