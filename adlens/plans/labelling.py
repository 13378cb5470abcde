"""Labelling jobs: label pending reviews with a chat model, safely re-runnable.

The pending set is computed once per run and written to the run's working
folder, one subfolder per chunk, so that a chunk reads its own rows only. A
text's hash decides its chunk; equal texts always fall in the same chunk. For
each chunk the run calls the model once per distinct text, writes the raw
replies (so they are produced once, and kept for audit), parses them, and
commits the storable labels as one batch of the label store. A crash loses at
most the chunks in flight (one, unless several run at once); a re-run recomputes the pending set from the stored
labels, so it repeats no committed work and makes no calls for labelled
reviews. Invalid replies are not stored and their reviews stay pending.

Model calls are at least once (a retried task repeats its calls); stored
labels are exactly once per review because a chunk commits atomically.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from adlens.functions.labels import is_storable, with_parsed_reply
from adlens.models.chat import ChatModel
from adlens.models.stub import KeywordModel
from adlens.operators import label_accuracy as accuracy
from adlens.operators import labelling as ops
from adlens.sources.store import LabelStore, new_work_dir, write_counted
from adlens.sources.tables import Tables

Model = Callable[[list[str]], list[str]]


def configured_model(spark: SparkSession) -> Model:
    """The chat model named by ``spark.adlens.model.endpoint`` and ``spark.adlens.model.name``.

    Both must be set: labels are kept for good, so no stand-in is chosen silently.
    """
    endpoint = spark.conf.get("spark.adlens.model.endpoint", None)
    name = spark.conf.get("spark.adlens.model.name", None)
    if not (endpoint and name):
        raise ValueError("set spark.adlens.model.endpoint and spark.adlens.model.name to the model server and model")
    return ChatModel(endpoint, name)


def trial_model(spark: SparkSession) -> Model:
    """For jobs whose labels are not kept: the configured model, or the keyword labeller if none is."""
    return configured_model(spark) if spark.conf.get("spark.adlens.model.endpoint", None) else KeywordModel()


@dataclass
class LabelRun:
    """What one labelling run did."""

    pending: int = 0
    sent_texts: int = 0
    labelled: int = 0
    rejected: int = 0
    without_text: int = 0
    chunks: int = 0
    chunks_done: int = 0
    batches: list[str] = field(default_factory=list)


def _write_chunks(keyed: DataFrame, chunks: int, wanted: int, path: str) -> DataFrame:
    """Store rows with a text under ``chunk=<n>`` folders by the hash of their text.

    Of the ``chunks`` only the first ``wanted`` are stored; other rows are dropped where they are read.
    """
    chunk = F.pmod(F.xxhash64("text_key"), F.lit(chunks)).cast("int")
    rows = keyed.withColumn("chunk", chunk)
    if wanted < chunks:
        rows = rows.where(F.col("chunk") < wanted)
    rows.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(path)
    return keyed.sparkSession.read.schema(rows.schema).parquet(path)


def _count_pending(staged: DataFrame) -> tuple[int, int, int]:
    """Pending reviews, those without text, and distinct texts."""
    counts = staged.groupBy("text_key").agg(F.count(F.lit(1)).alias("reviews")).agg(
        F.sum("reviews"), F.sum(F.when(F.col("text_key").isNull(), F.col("reviews"))), F.count("text_key")
    )
    reviews, without_text, texts = (int(n or 0) for n in counts.first())
    return reviews, without_text, texts


def run_labelling(
    spark: SparkSession,
    pending: DataFrame,
    commit: Callable[[DataFrame, str], int],
    model: Model,
    texts_per_chunk: int = 50_000,
    parallelism: int | None = None,
    max_chunks: int | None = None,
    work_dir: str | None = None,
    chunks_at_once: int = 1,
) -> LabelRun:
    """Label ``pending`` (rows as ``with_text_key`` gives them) chunk by chunk through ``commit``.

    Rows that are equal in id and text count once. ``commit(labels, batch_id)`` stores one chunk's labels atomically and
    returns the rows stored. ``max_chunks`` ends the run early (the rest stays
    pending for the next run). ``chunks_at_once`` chunks share the ``parallelism``
    model calls; if the run stops, all chunks under way are lost.
    """
    work = work_dir or new_work_dir(spark, "labelling")
    run_id = uuid.uuid4().hex[:12]
    calls = parallelism or ops.model_parallelism(spark)
    chunks_at_once = min(chunks_at_once, calls)
    # Texts are left behind here: only ids and keys are compared to find repeated rows.
    pending.select("review_id", "text_key").distinct().write.parquet(f"{work}/pending")
    staged = spark.read.parquet(f"{work}/pending")
    reviews, without_text, texts = _count_pending(staged)
    run = LabelRun(pending=reviews, without_text=without_text)
    if texts == 0:
        return run
    run.chunks = math.ceil(texts / texts_per_chunk)
    chunks = range(run.chunks if max_chunks is None else min(run.chunks, max_chunks))
    with_text = staged.where(F.col("text_key").isNotNull())
    staged_reviews = _write_chunks(with_text, run.chunks, len(chunks), f"{work}/reviews")
    staged_texts = _write_chunks(ops.distinct_texts(pending), run.chunks, len(chunks), f"{work}/texts")

    def label_chunk(c: int) -> tuple[int, int, int, str]:
        in_chunk = F.col("chunk") == c
        batch_id = f"{run_id}-{c:05d}"
        reply_dir = f"{work}/replies/run={run_id}/chunk={c}"
        answered = with_parsed_reply(ops.ask_model(staged_texts.where(in_chunk), model, max(1, calls // chunks_at_once)))
        sent = write_counted(answered, reply_dir)
        parsed = spark.read.schema(answered.schema).parquet(reply_dir).drop("reply")
        results = staged_reviews.where(in_chunk).select("review_id", "text_key").join(parsed, "text_key")
        rejects = Observation(f"rejected_{batch_id}")
        results = results.observe(rejects, F.count_if(~is_storable(F.col("status"))).alias("rejected"))
        stored = commit(results.where(is_storable(F.col("status"))).select("review_id", "sentiment", "topic"), batch_id)
        return sent, stored, int(rejects.get["rejected"]), batch_id

    with ThreadPoolExecutor(chunks_at_once) as pool:
        if chunks_at_once > 1:
            # Jobs of other threads keep this thread's job group, so that cancelling it ends them too.
            results = pool.map(inheritable_thread_target(label_chunk), chunks)
        else:
            # A chunk starts only when the one before is committed.
            results = map(label_chunk, chunks)
        for sent, stored, rejected, batch_id in results:
            run.sent_texts += sent
            run.labelled += stored
            run.rejected += rejected
            run.batches.append(batch_id)
            run.chunks_done += 1
    return run


def label_incrementally(
    spark: SparkSession,
    reviews: DataFrame,
    store: LabelStore,
    model: Model,
    **options,
) -> LabelRun:
    """Label every review without a stored label and append the labels to ``store``."""
    pending = ops.pending_with_key(reviews, store.read())

    def commit(labels: DataFrame, batch_id: str) -> int:
        return store.append(labels, batch_id)[1]

    return run_labelling(spark, pending, commit, model, **options)


def relabel_all(
    spark: SparkSession,
    reviews: DataFrame,
    store: LabelStore,
    model: Model,
    **options,
) -> LabelRun:
    """Rebuild the whole label table with ``model``.

    The new labels are written as a separate generation; readers keep seeing
    the old labels until the rebuild has committed every chunk and the new
    generation is published with one rename. A model that stops answering ends
    the run with an error before that, and the old labels stay. Reviews are
    only read. Since a stopped rebuild keeps nothing, several chunks run at once.
    """
    options = {"chunks_at_once": 4} | options
    pending = ops.with_text_key(reviews)
    builder = store.begin_generation()
    run = run_labelling(spark, pending, lambda labels, batch_id: builder.append(labels, batch_id), model, **options)
    if run.chunks_done == run.chunks:
        builder.commit()
    return run


def merge_replies(spark: SparkSession, replies: DataFrame, reviews: DataFrame, store: LabelStore) -> tuple[str, int]:
    """Insert labels from recorded replies into ``store``; never updates a stored label."""
    inserted = ops.merge_replies_into_labels(replies, store.read(), reviews)
    return store.append(inserted)


# Jobs over a table folder. Each starts a label store under the shared
# checkpoint folder from the folder's stored labels, leaving the folder as is.

def _fresh_store(spark: SparkSession, t: Tables) -> LabelStore:
    return LabelStore(spark, new_work_dir(spark, "labels")).create(t.labels)


def label_reviews_incremental(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = _fresh_store(spark, t)
    run = label_incrementally(spark, t.reviews, store, trial_model(spark))
    return store.read(run.batches).orderBy("review_id")


def relabel_all_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = _fresh_store(spark, t)
    relabel_all(spark, t.reviews, store, trial_model(spark))
    return store.read().orderBy("review_id")


def merge_replies_into_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = _fresh_store(spark, t)
    batch_id, _ = merge_replies(spark, t.model_replies, t.reviews, store)
    return store.read([batch_id]).orderBy("review_id")


def label_run_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.label_run_counts(t.reviews, t.labels, t.model_replies)


def pending_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.pending_reviews(t.reviews, t.labels).orderBy("review_id")


def pending_texts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.pending_texts(t.reviews, t.labels)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.build_prompts(ops.pending_reviews(t.reviews, t.labels)).orderBy("review_id")


def parse_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_labels(Tables(spark, root).model_replies).orderBy("reply_id")


def classify_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pending = ops.pending_reviews(t.reviews, t.labels)
    return ops.classify_reviews(pending, trial_model(spark)).orderBy("review_id")


def reply_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.reply_status_summary(Tables(spark, root).model_replies)


def label_accuracy_by_source(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accuracy.label_accuracy_by_source(t.reviews, t.labels, t.model_replies)
