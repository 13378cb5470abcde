"""Declared schemas of the model tables.

The model has a campaign dimension, a daily fact table delivered by the ad
platforms, raw customer reviews, the stored review labels and the raw replies
of the labelling model. Every table is a flat ``StructType``; money is
``decimal(10,2)`` and never floating point.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

CAMPAIGNS = StructType(
    [
        StructField("campaign_id", LongType()),
        StructField("channel", StringType()),
        StructField("campaign_name", StringType()),
        StructField("objective", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("daily_budget", MONEY),
    ]
)

DAILY_PERFORMANCE = StructType(
    [
        StructField("date", DateType()),
        StructField("campaign_id", LongType()),
        StructField("impressions", IntegerType()),
        StructField("clicks", IntegerType()),
        StructField("spend", MONEY),
        StructField("conversions", IntegerType()),
        StructField("revenue", MONEY),
        StructField("exported_at", TimestampType()),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("date", DateType()),
        StructField("product", StringType()),
        StructField("rating", IntegerType()),
        StructField("review_text", StringType()),
    ]
)

REVIEW_LABELS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("sentiment", StringType()),
        StructField("topic", StringType()),
    ]
)

MODEL_REPLIES = StructType(
    [
        StructField("reply_id", LongType()),
        StructField("review_id", LongType()),
        StructField("attempt", IntegerType()),
        StructField("model", StringType()),
        StructField("reply", StringType()),
        StructField("replied_at", TimestampType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "campaigns": CAMPAIGNS,
    "daily_performance": DAILY_PERFORMANCE,
    "reviews": REVIEWS,
    "review_labels": REVIEW_LABELS,
    "model_replies": MODEL_REPLIES,
}

# The four tables of the reporting model, in dependency order.
MODEL_TABLES = ("campaigns", "daily_performance", "reviews", "review_labels")

# Declared primary keys and references between the model tables.
PRIMARY_KEYS = {
    "campaigns": "campaign_id",
    "reviews": "review_id",
    "review_labels": "review_id",
}
FOREIGN_KEYS = {
    ("daily_performance", "campaign_id"): ("campaigns", "campaign_id"),
    ("review_labels", "review_id"): ("reviews", "review_id"),
}

# Label vocabularies the labelling instruction asks the model to use.
SENTIMENTS = ("positive", "negative")
TOPICS = ("shipping", "quality", "price", "support", "other")
