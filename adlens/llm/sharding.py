"""Documents dealt to shards of near equal size through fixed virtual slots.

Records are hashed into a fixed number of slots, and a stored map says which
shard holds each slot. Only the map knows the number of shards. To rebalance,
or to add a shard, a new version of the map moves as few slots as even sizes
need; all other records stay where they are.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.store import VersionedTable

SLOTS = 8192
OVERHEAD = 16  # bytes that a record takes besides its text


def records(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of every row of ``docs`` (doc_id, text).

    Wholly repeated rows are counted first and then numbered, so that they
    spread over the slots as well.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = docs.select("doc_id", (F.octet_length(data) + OVERHEAD).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    counted = sized.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    each = counted.select("doc_id", "size", "text_crc32", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return each.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "copy"), F.lit(SLOTS)).cast("int"))


def slot_sizes(found: DataFrame) -> pd.DataFrame:
    """Bytes and rows of every slot in use: at most ``SLOTS`` rows."""
    return found.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()


def balanced_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = 0.01) -> dict[int, int]:
    """Slot -> shard, even in bytes.

    ``current`` stays if no shard is off its share by more than ``slack``. Else
    its slots stay as far as their shards' shares go; the others move, largest
    first, each to the smallest shard.
    """
    share = sum(sizes.values()) / shards
    if current:
        now = [0] * shards
        for slot, shard in current.items():
            if shard < shards:
                now[shard] += sizes.get(slot, 0)
        if sum(now) == sum(sizes.values()) and all(abs(size - share) <= slack * share for size in now):
            return current
    held, placed, free = [0] * shards, {}, []
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards and held[shard] + sizes.get(slot, 0) <= share:
            placed[slot] = shard
            held[shard] += sizes.get(slot, 0)
        else:
            free.append(slot)
    order = [(size, shard) for shard, size in enumerate(held)]
    heapq.heapify(order)
    for slot in free:
        size, shard = heapq.heappop(order)
        placed[slot] = shard
        heapq.heappush(order, (size + sizes.get(slot, 0), shard))
    return placed


def rebalance(slot_map: VersionedTable, sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Store and return the next version of ``slot_map`` for so many shards."""
    known = slot_map.current_version() is not None
    current = {r["virtual_slot"]: r["shard"] for r in slot_map.read().collect()} if known else None  # SLOTS rows
    placed = balanced_map(sizes, shards, current)
    slot_map.replace(slot_map.spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int"))
    return placed


def assign_shards(docs: DataFrame, shards: int, slot_map: VersionedTable) -> DataFrame:
    """Shard of every row of ``docs``, after a rebalance of ``slot_map`` for their sizes.

    slot is the row's place in its shard, from 0 without gaps. A null text has
    no bytes, a null doc_id is an id like any other, repeated rows are placed
    one by one; no rows give no rows. Other columns are ignored.
    """
    found = records(docs)
    sizes = slot_sizes(found).sort_values("virtual_slot")
    placed = rebalance(slot_map, dict(zip(sizes["virtual_slot"].tolist(), sizes["bytes"].tolist())), shards)
    sizes["shard"] = sizes["virtual_slot"].map(placed)
    sizes["before"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    places = docs.sparkSession.createDataFrame(
        sizes[["virtual_slot", "shard", "before"]].astype(object).values.tolist(), "virtual_slot int, shard int, before long")
    order = "row_number() over (partition by virtual_slot order by doc_id, text_crc32, size, copy) - 1"
    return found.withColumn("place", F.expr(order)).join(F.broadcast(places), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
