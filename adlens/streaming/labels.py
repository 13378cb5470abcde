"""Label reviews and merge model replies as they arrive on a stream.

Both jobs run their batch logic once per micro-batch through ``foreachBatch``.
The label store is the only state: every micro-batch first drops reviews that
already have a stored label, and commits its labels atomically, so replaying a
micro-batch after a restart inserts nothing twice and does not relabel stored
reviews.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.labelling import merge_replies_into_labels
from adlens.plans.labelling import label_incrementally
from adlens.sources.schemas import MODEL_REPLIES, REVIEWS
from adlens.sources.store import LabelStore

Model = Callable[[list[str]], list[str]]


def read_review_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(REVIEWS).parquet(source)


def read_reply_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(MODEL_REPLIES).parquet(source)


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_review_labelling(
    spark: SparkSession,
    reviews: DataFrame,
    store: LabelStore,
    model: Model,
    checkpoint: str,
    available_now: bool = False,
    **options,
) -> StreamingQuery:
    """Label each arriving review that has no stored label (repeated rows add nothing).

    A micro-batch works on four chunks at a time, each committed on its own, so
    that a backlog isn't held up by the fixed cost of a chunk. A stop loses the
    chunks under way; pass ``chunks_at_once=1`` to risk one chunk's calls only.
    """
    options = {"chunks_at_once": 4} | options

    def handle(batch: DataFrame, epoch: int) -> None:
        label_incrementally(batch.sparkSession, batch, store, model, **options)

    return _start(reviews, handle, checkpoint, available_now, "review_labelling")


def start_reply_merge(
    spark: SparkSession,
    replies: DataFrame,
    reviews: DataFrame,
    store: LabelStore,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Insert a label from the first storable reply of each review still without one.

    Batches are named for the stream, whose id its checkpoint keeps, and the
    epoch: a replay finds its batch stored, another stream's batches differ.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        inserted = merge_replies_into_labels(batch, store.read(), reviews)
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        store.append(inserted, batch_id=f"replies-{stream}-{epoch:08d}")

    return _start(replies, handle, checkpoint, available_now, "reply_merge")
