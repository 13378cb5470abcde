"""Labelling pending reviews with a model trained on the stored labels, and judging it.

Predictions are a table of their own: a stored label is never replaced, and a
predicted one never learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.labels import STATUS_OK, with_parsed_reply
from adlens.functions.metrics import pct
from adlens.models.trained import predict, train
from adlens.operators.labelling import pending_reviews
from adlens.operators.reviews import HIGH_RATING, LOW_RATING, once_per_review
from adlens.sources.store import ModelStore, VersionedTable, new_work_dir
from adlens.sources.tables import Tables


def prediction_quality(predicted: DataFrame, reviews: DataFrame, replies: DataFrame) -> DataFrame:
    """One row: how many predictions can be checked, and the share that is right.

    A sentiment is right if it agrees with a rating of 1, 2, 4 or 5, and a topic
    if it is that of the review's earliest valid model reply. Neither is used to
    learn or predict.
    """
    rating = F.col("rating")
    liked = F.when(rating.between(HIGH_RATING, 5), "positive").when(rating.between(1, LOW_RATING), "negative")
    parsed = with_parsed_reply(replies.select("reply_id", "review_id", "reply", "replied_at"))
    # A condition inside the aggregate: a filter would be pushed down and parse every reply twice.
    valid = F.col("status") == STATUS_OK
    first = F.min_by(F.when(valid, F.col("topic")), F.when(valid, F.struct("replied_at", "reply_id")))
    judged = (
        predicted.join(once_per_review(reviews, liked.alias("liked")), "review_id", "left")
        .join(parsed.groupBy("review_id").agg(first.alias("replied")), "review_id", "left")
        .agg(
            F.count("liked").alias("rated"), F.count_if(F.col("liked") == F.col("sentiment")).alias("right_sentiment"),
            F.count("replied").alias("replied"), F.count_if(F.col("replied") == F.col("topic")).alias("right_topic"))
    )
    return judged.select(
        "rated", pct("right_sentiment", "rated", 2).alias("right_sentiment_pct"),
        "replied", pct("right_topic", "replied", 2).alias("right_topic_pct"))


def label_from_stored(reviews: DataFrame, labels: DataFrame, models: ModelStore, retrain: bool = False) -> DataFrame:
    """Predicted labels of all pending reviews with text.

    The model is trained once and kept in ``models``; ``retrain`` learns anew
    from the labels stored since.
    """
    if retrain or models.current_version() is None:
        models.replace(train(reviews, labels))
    return predict(models.read(), pending_reviews(reviews, labels))


def predict_and_judge(spark: SparkSession, t: Tables, folder: str, retrain: bool = False) -> tuple[DataFrame, DataFrame]:
    """Store the predictions and their quality under ``folder``, beside the model; returns both."""
    predicted, quality = VersionedTable(spark, f"{folder}/predicted_labels"), VersionedTable(spark, f"{folder}/prediction_quality")
    predicted.replace(label_from_stored(t.reviews, t.labels, ModelStore(spark, f"{folder}/_label_model"), retrain))
    quality.replace(prediction_quality(predicted.read(), t.reviews, t.model_replies))
    return predicted.read(), quality.read()


def label_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted labels of a table folder's pending reviews."""
    return predict_and_judge(spark, Tables(spark, root), new_work_dir(spark, "trained-labels"))[0].orderBy("review_id")


def trained_label_quality(spark: SparkSession, root: str) -> DataFrame:
    """How many of those predictions agree with the ratings and with the chat model."""
    return predict_and_judge(spark, Tables(spark, root), new_work_dir(spark, "trained-labels"))[1]
