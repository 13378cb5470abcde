"""The labelling instruction and the parsing of model replies.

A reply is accepted only when it is exactly one JSON object (white space
around it allowed) whose ``sentiment`` and ``topic`` keys both hold JSON
strings; keys are case-sensitive, a repeated key takes its last value and
extra keys are ignored. Spark's JSON functions accept trailing text after the
object and reject repeated keys, so replies are parsed with Python's ``json``
module inside an Arrow-batched pandas UDF. Lower-casing and the vocabulary
check run JVM-side.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adlens.sources.schemas import SENTIMENTS, TOPICS

# The fixed instruction around each review text. It names both vocabularies
# and asks for JSON only; it never shows the star rating.
PROMPT_PREFIX = (
    "Below is what a customer wrote about a skincare product. Decide what it is mainly about:\n"
    "- shipping: delivery, delays, lost or damaged parcels\n"
    "- quality: how the product works, feels or smells\n"
    "- price: cost, discounts, value for money\n"
    "- support: answers, refunds and returns\n"
    "- other: anything else\n"
    "Decide also whether the writer is positive or negative overall.\n"
    'Reply in JSON, without further words: {"topic": "<one word from the list>", "sentiment": "<positive or negative>"}\n'
    "The review starts after this line.\n"
)
PROMPT_SUFFIX = "\nThe review ended on the line above."

STATUS_OK = "ok"
STATUS_OFF_VOCABULARY = "off_vocabulary"
STATUS_INVALID = "invalid"


def build_prompt(text: Column) -> Column:
    """The instruction with the review text inserted verbatim."""
    return F.concat(F.lit(PROMPT_PREFIX), text, F.lit(PROMPT_SUFFIX))


def text_of_prompt(prompt: str) -> str:
    """The review text inside a prompt built by ``build_prompt``."""
    return prompt[len(PROMPT_PREFIX) : len(prompt) - len(PROMPT_SUFFIX)]


def _reject_constant(name: str) -> None:
    """NaN and the infinities are not JSON, though Python's parser takes them."""
    raise ValueError(f"{name} is not JSON")


def parse_reply_text(reply: str | None) -> tuple[str | None, str | None]:
    """(sentiment, topic) as given in a reply, or (None, None) if it is invalid."""
    if not isinstance(reply, str):
        return None, None
    try:
        obj = json.loads(reply, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, None
    if not isinstance(obj, dict):
        return None, None
    sentiment, topic = obj.get("sentiment"), obj.get("topic")
    if not (isinstance(sentiment, str) and isinstance(topic, str)):
        return None, None
    try:
        sentiment.encode("utf-8")
        topic.encode("utf-8")
    except UnicodeEncodeError:
        # Lone surrogate escapes cannot be stored as text.
        return None, None
    return sentiment, topic


_LABEL_PAIR = StructType([StructField("sentiment", StringType()), StructField("topic", StringType())])


@F.pandas_udf(_LABEL_PAIR)
def _parse_replies(replies: pd.Series) -> pd.DataFrame:
    pairs = [parse_reply_text(r) for r in replies]
    return pd.DataFrame(pairs, columns=["sentiment", "topic"], dtype=object)


def with_parsed_reply(df: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add lower-cased ``sentiment`` and ``topic`` and a ``status`` parsed from ``reply_col``.

    Status is ``ok`` when both values are in the vocabularies, ``off_vocabulary``
    when they are strings outside them (nothing is trimmed), else ``invalid``
    with null labels.
    """
    parsed = _parse_replies(F.col(reply_col))
    sentiment, topic = F.lower(parsed["sentiment"]), F.lower(parsed["topic"])
    out = df.withColumn("_parsed", F.struct(sentiment.alias("sentiment"), topic.alias("topic")))
    s, t = F.col("_parsed.sentiment"), F.col("_parsed.topic")
    status = (
        F.when(s.isNull(), F.lit(STATUS_INVALID))
        .when(s.isin(*SENTIMENTS) & t.isin(*TOPICS), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_OFF_VOCABULARY))
    )
    return out.withColumn("sentiment", s).withColumn("topic", t).withColumn("status", status).drop("_parsed")


def is_storable(status: Column) -> Column:
    """Replies whose labels are stored: ok and off-vocabulary ones."""
    return status != F.lit(STATUS_INVALID)
