"""Labels predicted by a model trained on stored ones: quality, laws and the kept model."""

import pytest
from pyspark.sql import functions as F

from adlens.models.trained import learnable, train
from adlens.operators.labelling import pending_reviews
from adlens.plans.trained_labels import label_from_stored, predict_and_judge
from adlens.sources.schemas import SENTIMENTS, TOPICS
from adlens.sources.store import ModelStore, new_work_dir
from adlens.sources.tables import Tables


@pytest.fixture(scope="module")
def judged(spark, sf001):
    t = Tables(spark, sf001)
    return t, *predict_and_judge(spark, t, new_work_dir(spark, "test-trained"))


def test_quality(judged):
    t, _, quality = judged
    row = quality.first()
    assert learnable(t.reviews, t.labels).count() >= 1000 and row.rated > 1000 and row.replied > 100
    assert row.right_sentiment_pct >= 80 and row.right_topic_pct >= 75


def test_every_pending_review_with_text_gets_one_label(judged):
    t, predicted, _ = judged
    pending = pending_reviews(t.reviews, t.labels).where("review_text IS NOT NULL")
    assert sorted(predicted.select("review_id").collect()) == sorted(pending.select("review_id").collect())
    assert predicted.where(~F.col("sentiment").isin(*SENTIMENTS) | ~F.col("topic").isin(*TOPICS)).isEmpty()
    texts = predicted.join(pending, "review_id").groupBy("review_text").agg(F.count_distinct("sentiment", "topic").alias("n"))
    assert texts.where("n > 1").isEmpty()


def test_kept_model_is_used_again(spark, odd):
    t, path = Tables(spark, odd), new_work_dir(spark, "test-model")
    first = label_from_stored(t.reviews, t.labels, ModelStore(spark, path)).collect()
    turned = t.labels.withColumn("sentiment", F.when(F.col("sentiment") == "positive", "negative").otherwise("positive"))
    assert sorted(label_from_stored(t.reviews, turned, ModelStore(spark, path)).collect()) == sorted(first)
    anew = label_from_stored(t.reviews, turned, ModelStore(spark, path), retrain=True).collect()
    assert sorted(anew) != sorted(first) and ModelStore(spark, path).current_version() == 2


def test_nothing_to_learn_from(spark, sf0001):
    t = Tables(spark, sf0001)
    with pytest.raises(ValueError, match="no stored label"):
        train(t.reviews, t.labels.where("sentiment = 'mixed'"))
