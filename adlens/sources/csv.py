"""Headed UTF-8 CSV in one lossless dialect, for loading and exporting tables.

The dialect: comma separated, a header row, fields quoted when needed with
quotes doubled inside, embedded line breaks allowed inside quotes, ISO dates,
ISO timestamps with microseconds in UTC, ``\\N`` for null and ``""`` for an
empty string. Nothing is trimmed or re-cased, so writing a table and loading
it back returns the same multiset of rows.

Spark's defaults differ on several of these points (backslash escapes, trimmed
white space on write, empty strings read as null), so every option is set
explicitly. Multi-line records make a file unsplittable; loads of inputs known
to hold no line breaks inside fields can switch that off to split large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlens.sources.store import write_counted

NULL_TOKEN = "\\N"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **_COMMON,
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    **_COMMON,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Typed rows of a headed CSV file or folder; a record that does not fit the schema fails the read."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV folder; returns the rows written, counted during the write."""
    return write_counted(df, path, fmt="csv", **WRITE_OPTIONS)
