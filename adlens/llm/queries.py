"""The operations of this subpackage over a table folder, each with its production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    byte_pairs,
    centroids,
    decontamination,
    hard_negatives,
    language_model,
    mixing,
    page_text,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    simhash,
    toxicity,
    vectors,
)
from adlens.llm.storage import stored
from adlens.sources.store import VersionedTable, new_work_dir
from adlens.sources.tables import table_path

SHARDS = 40
TOXIC_FROM = 0.7
CLUSTERS, CLUSTER_ROUNDS, COMPONENTS = 8, 10, 64
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(folds: int):
    """Documents kept out of training: one part in ``folds``, decided by the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return language_model.score_texts(_table(spark, folder, "documents"), _held_out(5))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the 13-word passages that an earlier one has: counts and a digest."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of even size, under a new slot map."""
    slot_map = VersionedTable(spark, new_work_dir(spark, "slot-map"))
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARDS, slot_map)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item and the equal words."""
    leaks = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "equal_words")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near copies."""
    groups = simhash.group_near_copies(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labelled ones."""
    scored = toxicity.score_texts(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _held_out(3))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    counts = [secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as counts and digests.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-component vector's cluster of 8 after 10 rounds, from starts chosen by a hash of the id."""
    table, vector = _table(spark, folder, "embeddings"), F.col("embedding")
    kept = table.where(vectors.is_whole(vector) & (F.size(vector) == COMPONENTS)).select(
        "vec_id", vectors.scaled(vector, 1024).cast("array<int>").alias("vector"))
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = [row["vector"] for row in kept.orderBy(order, "vector").limit(CLUSTERS).collect()]
    found, last = centroids.cluster(kept, first, CLUSTER_ROUNDS)
    found = stored(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in last]
    about = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, among all vectors.

    Labels count as one higher where the id is divisible by 7 (9 as 0), which
    puts some rows beside others that they resemble under another label.
    """
    table, vector = _table(spark, folder, "embeddings"), F.col("embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.where(vectors.is_whole(vector)).select("vec_id", label.alias("label"), vectors.scaled(vector, 256).alias("vector"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)
