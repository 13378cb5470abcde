"""Sentiment and topic of reviews, learned from the labels already stored.

A chat model costs a call for every text. This one reads the words of a text
and predicts both labels inside Spark: naive Bayes over hashed words, which
learns in one pass over the labelled reviews. It sees the text alone, never the
rating, so ratings can judge it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.reviews import once_per_review
from adlens.sources.schemas import SENTIMENTS, TOPICS

BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
WORD_SLOTS = 1 << 16
LABELS = {"sentiment": SENTIMENTS, "topic": TOPICS}


def _classifier(label: str) -> NaiveBayes:
    return NaiveBayes(
        featuresCol="words", labelCol=f"{label}_number", predictionCol=f"{label}_predicted",
        rawPredictionCol=f"{label}_weights", probabilityCol=f"{label}_chances")


def _number(label: str) -> Column:
    """Place of a label in its vocabulary, from 0."""
    return (F.array_position(F.array(*map(F.lit, LABELS[label])), F.col(label)) - 1).cast("double")


def learnable(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Text, sentiment and topic of every review with text whose labels are both in the vocabulary, once each."""
    known = once_per_review(labels, "sentiment", "topic").where(F.col("sentiment").isin(*SENTIMENTS) & F.col("topic").isin(*TOPICS))
    texts = once_per_review(reviews.where("review_text IS NOT NULL"), "review_text")
    return known.join(texts, "review_id").select("review_text", "sentiment", "topic")


def train(reviews: DataFrame, labels: DataFrame) -> PipelineModel:
    """Learn from all labelled reviews; raises ValueError if there are none."""
    rows = learnable(reviews, labels).withColumns({f"{label}_number": _number(label) for label in LABELS})
    if rows.isEmpty():
        raise ValueError("no stored label can be learned from")
    words = [
        RegexTokenizer(inputCol="review_text", outputCol="word_list", pattern=BETWEEN_WORDS),
        HashingTF(inputCol="word_list", outputCol="words", numFeatures=WORD_SLOTS, binary=True),
    ]
    return Pipeline(stages=words + [_classifier(label) for label in LABELS]).fit(rows)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(review_id, sentiment, topic) for every row of ``reviews`` with text; equal texts get equal labels."""
    found = model.transform(reviews.where("review_text IS NOT NULL").select("review_id", "review_text"))
    name = lambda label: F.element_at(F.array(*map(F.lit, LABELS[label])), F.col(f"{label}_predicted").cast("int") + 1)
    return found.select("review_id", *[name(label).alias(label) for label in LABELS])
