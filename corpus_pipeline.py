"""From raw documents to a sharded training mix.

``run`` applies the stages in order. Each reads what the one before it wrote, so
a stage can be repeated on its own after a failure. A stage is a function of the
session, its input documents and the folder of the other tables; all but the
last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import decontamination, mixing, quality_rules, sharding, simhash
from adlens.llm.storage import stored
from adlens.sources.store import VersionedTable, new_work_dir
from adlens.sources.tables import table_path

SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    return quality_rules.good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their share of the words."""
    return mixing.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a shard."""
    return sharding.assign_shards(docs, SHARDS, VersionedTable(spark, new_work_dir(spark, "slot-map")))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document of the finished mix."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
