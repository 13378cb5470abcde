"""Review labelling: the work queue, model calls and insert-only label merges.

Texts are keyed by their SHA-256 digest, computed where the review is read.
Only distinct texts travel to the model (many reviews repeat short texts), and
results return to reviews through the 32-byte key, so replies are joined
without the texts. Model calls run in ``mapInPandas`` over Arrow batches; the
number of partitions handed to it bounds how many calls run at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.labels import (
    STATUS_OFF_VOCABULARY,
    build_prompt,
    is_storable,
    with_parsed_reply,
)
from adlens.functions.metrics import month_start, pct
from adlens.operators.reviews import HIGH_RATING, LOW_RATING, once_per_review

Model = Callable[[list[str]], list[str]]

REPLY_COLUMNS = "text_key binary, reply string"


def text_key(text: Column | str = "review_text") -> Column:
    """Exact identity of a text (SHA-256 of its UTF-8 bytes)."""
    return F.unhex(F.sha2(F.col(text) if isinstance(text, str) else text, 256))


def with_text_key(reviews: DataFrame) -> DataFrame:
    """Each row's review_id, review_text and text_key (null without a text)."""
    return reviews.select("review_id", "review_text", text_key().alias("text_key"))


def pending_ids(reviews: DataFrame, labels: DataFrame, *cols: Column | str) -> DataFrame:
    """Ids of reviews with no stored label, once each, with ``cols``.

    Labelled reviews go first, so that only pending ones are compared with one
    another, and where the label ids are few, only pending ones are moved.
    """
    known = reviews.where(F.col("review_id").isNotNull())
    return once_per_review(known.join(labels.select("review_id"), "review_id", "left_anti"), *cols)


def pending_reviews(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct reviews with no stored label, with their text as stored, by id."""
    return pending_ids(reviews, labels, "review_text")


def pending_with_key(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of reviews with no stored label, as ``with_text_key`` gives them.

    Keys are made before the join, so that a caller that leaves out the text
    moves only ids and keys.
    """
    keyed = with_text_key(reviews.where(F.col("review_id").isNotNull()))
    return keyed.join(labels.select("review_id"), "review_id", "left_anti")


def pending_texts(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct pending texts with how many pending reviews share each."""
    return (
        pending_reviews(reviews, labels)
        .where(F.col("review_text").isNotNull())
        .groupBy("review_text")
        .agg(F.count(F.lit(1)).alias("reviews"), F.min("review_id").alias("first_review_id"))
        .withColumn("chars", F.length("review_text"))
        .orderBy(F.col("reviews").desc(), "first_review_id")
    )


def build_prompts(pending: DataFrame) -> DataFrame:
    """The labelling prompt for each pending review with text."""
    return pending.where(F.col("review_text").isNotNull()).select(
        "review_id", build_prompt(F.col("review_text")).alias("prompt")
    )


def parse_labels(replies: DataFrame) -> DataFrame:
    """Lower-cased sentiment and topic with a status for each raw model reply."""
    return with_parsed_reply(replies.select("reply_id", "review_id", "reply")).select(
        "reply_id", "review_id", "sentiment", "topic", "status"
    )


def _model_partition(model: Model, batch_size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prompts, replies = batch["prompt"].tolist(), []
            for start in range(0, len(prompts), batch_size):
                part = prompts[start : start + batch_size]
                answers = model(part)
                if len(answers) != len(part):
                    raise ValueError("the model returned a different number of replies than prompts")
                replies.extend(answers)
            yield pd.DataFrame({"text_key": batch["text_key"].to_numpy(), "reply": replies})

    return call


def model_parallelism(spark: SparkSession) -> int:
    """Concurrent model clients: ``spark.adlens.model.parallelism``, else one per core."""
    return int(spark.conf.get("spark.adlens.model.parallelism", None) or spark.sparkContext.defaultParallelism)


def ask_model(texts: DataFrame, model: Model, parallelism: int | None = None, batch_size: int = 64) -> DataFrame:
    """Raw model replies (text_key, reply) for distinct texts (text_key, review_text).

    ``parallelism`` partitions bound the concurrent model clients. The result
    is lazy: callers materialize it once (write or checkpoint) before reuse,
    since every action would otherwise call the model again.
    """
    # The texts are dealt out before the instruction is put around each.
    dealt = texts.select("text_key", "review_text").repartition(parallelism or model_parallelism(texts.sparkSession))
    prompts = dealt.select("text_key", build_prompt(F.col("review_text")).alias("prompt"))
    return prompts.mapInPandas(_model_partition(model, batch_size), REPLY_COLUMNS)


def distinct_texts(reviews: DataFrame) -> DataFrame:
    """One row per distinct text of ``reviews`` (text_key, review_text).

    Partial aggregation collapses repeated texts before the exchange, so a
    text shared by a large share of reviews moves once per partition. Keys are
    made after it: they hardly compress, and each text needs one only.
    """
    texts = reviews.where(F.col("review_text").isNotNull()).select("review_text").distinct()
    return texts.select(text_key().alias("text_key"), "review_text")


def classify_reviews(pending: DataFrame, model: Model, parallelism: int | None = None) -> DataFrame:
    """Sentiment, topic and status for each pending review with text.

    Each distinct text is sent once; the replies are checkpointed so that the
    model is called once however often the result is used.
    """
    keyed = with_text_key(pending.where(F.col("review_text").isNotNull()))
    replies = ask_model(distinct_texts(keyed), model, parallelism).checkpoint(eager=True)
    parsed = with_parsed_reply(replies).select("text_key", "sentiment", "topic", "status")
    return keyed.select("review_id", "text_key").join(parsed, "text_key").select(
        "review_id", "sentiment", "topic", "status"
    )


def _first_storable_reply(parsed: DataFrame) -> DataFrame:
    """Per review, the earliest storable reply (by replied_at, then reply_id)."""
    # Conditions inside the aggregate: a filter would be pushed down and parse every reply twice.
    storable = is_storable(F.col("status"))
    order = F.when(storable, F.struct("replied_at", "reply_id"))
    label = F.when(storable, F.struct("sentiment", "topic", "status"))
    return (
        parsed.groupBy("review_id")
        .agg(F.min_by(label, order).alias("first"))
        .where("first IS NOT NULL")
        .select("review_id", "first.sentiment", "first.topic", "first.status")
    )


def merge_replies_into_labels(replies: DataFrame, labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Labels to insert from recorded replies: one per review that has none yet.

    The earliest storable reply wins, since a stored label is never replaced.
    """
    parsed = with_parsed_reply(replies.select("reply_id", "review_id", "reply", "replied_at"))
    known = reviews.select("review_id").distinct()
    first = _first_storable_reply(parsed)
    return (
        first.join(known, "review_id", "left_semi")
        .join(labels.select("review_id"), "review_id", "left_anti")
        .select("review_id", "sentiment", "topic")
    )


def label_run_counts(reviews: DataFrame, labels: DataFrame, replies: DataFrame) -> DataFrame:
    """One-row report of a labelling run replayed from recorded replies."""
    parsed = with_parsed_reply(replies.select("reply_id", "review_id", "reply", "replied_at"))
    per_review = parsed.groupBy("review_id").agg(
        F.bool_or(is_storable(F.col("status"))).alias("has_label"),
        F.min_by(
            F.when(is_storable(F.col("status")), F.col("status")),
            F.when(is_storable(F.col("status")), F.struct("replied_at", "reply_id")),
        ).alias("first_status"),
    )
    pending = reviews.select("review_id").distinct().join(labels.select("review_id"), "review_id", "left_anti")
    joined = pending.join(per_review, "review_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("has_label")).alias("labelled"),
        F.count_if(~F.col("has_label")).alias("rejected"),
        F.count_if(F.col("first_status") == STATUS_OFF_VOCABULARY).alias("off_vocabulary"),
    )
    return counts.select(
        "pending", "labelled", "rejected",
        (F.col("pending") - F.col("labelled") - F.col("rejected")).alias("unanswered"),
        "off_vocabulary",
    )


def reply_status_summary(replies: DataFrame) -> DataFrame:
    """Replies and distinct reviews per model and parse status."""
    parsed = with_parsed_reply(replies.select("review_id", "model", "reply"))
    per_review = parsed.groupBy("model", "status", "review_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_review.groupBy("model", "status").agg(
        F.sum("n").alias("replies"), F.count(F.lit(1)).alias("reviews")
    )
    model_total = F.sum("replies").over(Window.partitionBy("model"))
    return counts.withColumn("share_pct", pct(F.col("replies"), model_total, 1)).orderBy(
        F.col("model").asc_nulls_last(), "status"
    )


def label_drift_by_model(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per model and month of the review: labels, and how many are positive or contradict the rating.

    A model's label for a review is its earliest reply that parses, so models
    are compared by what each would have stored alone.
    """
    parsed = with_parsed_reply(replies.select("reply_id", "review_id", "model", "reply", "replied_at"))
    # A condition inside the aggregate: a filter would be pushed down and parse every reply twice.
    storable = is_storable(F.col("status"))
    first = F.min_by(F.when(storable, F.col("sentiment")), F.when(storable, F.struct("replied_at", "reply_id")))
    labels = parsed.groupBy("review_id", "model").agg(first.alias("sentiment")).where("sentiment IS NOT NULL")
    positive = F.col("sentiment") == "positive"
    disagrees = (positive & (F.col("rating") <= LOW_RATING)) | (
        (F.col("sentiment") == "negative") & (F.col("rating") >= HIGH_RATING))
    return (
        labels.join(once_per_review(reviews, "rating", month_start("date").alias("month")), "review_id")
        .groupBy("model", "month")
        .agg(F.count(F.lit(1)).alias("labels"), F.count_if(positive).alias("positive"), F.count_if(disagrees).alias("disagreeing"))
        .select(
            "model", "month", "labels",
            pct("positive", "labels", 2).alias("positive_pct"),
            pct("disagreeing", "labels", 2).alias("disagreeing_pct"),
        )
        .orderBy("model", "month")
    )


# Reference SQL for the parts of labelling SQL can state.

PENDING_REVIEWS_SQL = """
SELECT DISTINCT r.review_id, r.review_text FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM review_labels l WHERE l.review_id = r.review_id)
ORDER BY r.review_id
"""

PENDING_TEXTS_SQL = """
SELECT review_text, CAST(COUNT(*) AS BIGINT) AS reviews, MIN(review_id) AS first_review_id,
       CAST(length(review_text) AS INTEGER) AS chars
FROM (SELECT DISTINCT r.review_id, r.review_text FROM reviews r
      WHERE NOT EXISTS (SELECT 1 FROM review_labels l WHERE l.review_id = r.review_id)) p
WHERE review_text IS NOT NULL
GROUP BY review_text ORDER BY reviews DESC, first_review_id
"""
