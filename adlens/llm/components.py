"""Connected components of a link table of any size.

Large and small stars in turn: each step hangs every item's neighbours on the
smallest item it can see, until all items of a component hang on its smallest.
Steps are joins and aggregates; their results are stored, so no step repeats
an earlier one when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.storage import stored


def _hang(pairs: DataFrame) -> DataFrame:
    """Each neighbour b of an item a, and a itself, linked to the smallest item that a sees."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return pairs.join(least, "a").select("a", "b", "root")


def _settled(pairs: DataFrame) -> bool:
    """Whether every item hangs on one root and no root hangs on another."""
    ends = pairs.select(F.col("a").alias("item"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        pairs.select(F.col("b").alias("item"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    each = ends.groupBy("item").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return each.where("hangs > 1 or hangs + holds > 1").isEmpty()


def roots(links: DataFrame) -> DataFrame:
    """Links (a, b) -> (item, root) for every linked item that isn't its component's smallest.

    Links may repeat, point either way or to the item itself. No links give no rows.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs = stored(pairs, "links")
    while not _settled(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        hung = _hang(large)
        small = hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = stored(small.union(hung.select("a", F.col("root").alias("b"))).distinct(), "links")
    return pairs.select(F.col("a").alias("item"), F.col("b").alias("root"))
