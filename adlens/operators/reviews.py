"""Customer review and stored label reports.

Reviews and labels may be delivered more than once; rows with the same
``review_id`` are copies, so every report reduces each side to one row per
``review_id`` first. Each report projects the few small columns it needs (or
flags computed from the text) before that exchange, so long review texts are
not shuffled. Deduplicated sides are both hash partitioned on ``review_id``,
so joining labels with reviews adds no further exchange of either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from adlens.functions.metrics import exact_ratio_sql, month_start, pct, ratio
from adlens.functions.text import code_points, is_blank, is_padded
from adlens.sources.schemas import SENTIMENTS, TOPICS

LOW_RATING = 2  # a rating at or below this many stars is a low rating
HIGH_RATING = 4  # a rating at or above this many stars is a high rating
LONG_TEXT = 10_000  # texts longer than this many code points are long


def once_per_review(df: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per ``review_id`` with ``cols`` (rows sharing an id are whole copies).

    Hash partitioning on ``review_id`` followed by a distinct keeps a hash
    aggregate (no sort) and leaves the result partitioned by ``review_id``, so
    a later join of two such sides needs no further exchange.
    """
    return df.select("review_id", *cols).repartition("review_id").distinct()


def _avg_rating() -> Column:
    return ratio(F.sum("rating"), F.count("rating"), 2)


def _low(c: str = "rating") -> Column:
    return F.col(c) <= LOW_RATING


def _joined(labels: DataFrame, reviews: DataFrame, *review_cols: str) -> DataFrame:
    return once_per_review(labels, "sentiment", "topic").join(
        once_per_review(reviews, *review_cols), "review_id", "inner"
    )


def product_reviews(reviews: DataFrame) -> DataFrame:
    """Review count, average rating and low-rating share per product, worst first."""
    return (
        once_per_review(reviews, "product", "rating")
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            _avg_rating().alias("avg_rating"),
            F.count_if(_low()).alias("negative"),
        )
        .withColumn("negative_pct", pct("negative", "reviews", 1))
        .orderBy(F.col("avg_rating").asc_nulls_last(), F.col("product").asc_nulls_last())
    )


def complaint_topics(labels: DataFrame) -> DataFrame:
    """Complaints, praise and all mentions per labelled topic, most complaints first."""
    return (
        once_per_review(labels, "sentiment", "topic")
        .groupBy("topic")
        .agg(
            F.count_if(F.col("sentiment") == "negative").alias("complaints"),
            F.count_if(F.col("sentiment") == "positive").alias("praise"),
            F.count(F.lit(1)).alias("mentions"),
        )
        .orderBy(F.col("complaints").desc(), F.col("topic").asc_nulls_last())
    )


def complaints_feed(labels: DataFrame) -> DataFrame:
    """Negative labels per topic, most first; topics without complaints stay."""
    return complaint_topics(labels).select("topic", "complaints")


def label_validation(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and average star rating per stored sentiment label."""
    return (
        _joined(labels, reviews, "rating")
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("reviews"), _avg_rating().alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("sentiment").asc_nulls_last())
    )


def product_topic_complaints(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Complaints and praise per product and labelled topic."""
    return (
        _joined(labels, reviews, "product", "rating")
        .groupBy("product", "topic")
        .agg(
            F.count_if(F.col("sentiment") == "negative").alias("complaints"),
            F.count_if(F.col("sentiment") == "positive").alias("praise"),
            F.count(F.lit(1)).alias("mentions"),
            F.count_if(_low()).alias("low_rating"),
        )
        .orderBy(F.col("complaints").desc(), F.col("product").asc_nulls_last(), F.col("topic").asc_nulls_last())
    )


def product_month_ratings(reviews: DataFrame) -> DataFrame:
    """Monthly review volume, average rating and low-rating share per product."""
    return (
        once_per_review(reviews, "product", "rating", month_start("date").alias("month"))
        .groupBy("product", "month")
        .agg(F.count(F.lit(1)).alias("reviews"), _avg_rating().alias("avg_rating"), F.count_if(_low()).alias("low"))
        .select("product", "month", "reviews", "avg_rating", pct("low", "reviews", 1).alias("negative_pct"))
        .orderBy(F.col("product").asc_nulls_last(), "month")
    )


def rating_label_disagreement(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose stored sentiment contradicts their star rating."""
    s, r = F.col("sentiment"), F.col("rating")
    disagrees = ((s == "positive") & (r <= LOW_RATING)) | ((s == "negative") & (r >= HIGH_RATING))
    found = _joined(labels, reviews, "product", "rating").where(disagrees)
    # Texts are fetched only for the disagreeing reviews; when those are few,
    # adaptive execution broadcasts them and the texts are not shuffled.
    return (
        found.join(reviews.select("review_id", "review_text"), "review_id")
        .distinct()
        .select("review_id", "product", "rating", "sentiment", "topic", "review_text")
        .orderBy("review_id")
    )


def complaint_terms(labels: DataFrame, reviews: DataFrame, most: int = 20) -> DataFrame:
    """The words that set each complaint topic apart from the others, strongest first.

    A word's weight is the share of the topic's complaints that contain it less
    its share of all other complaints. Words are counted once per complaint,
    whatever their case. Only counts per word and topic are compared.
    """
    complaints = once_per_review(labels.where((F.col("sentiment") == "negative") & F.col("topic").isin(*TOPICS)), "topic")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    read = (
        reviews.where("review_text IS NOT NULL").select("review_id", "review_text")
        .join(complaints, "review_id")
        .select("review_id", "topic", words.alias("words"))
        .dropDuplicates(["review_id"])
    )
    everywhere = Window.partitionBy()
    totals = read.groupBy("topic").agg(F.count(F.lit(1)).alias("of_topic")).withColumn(
        "of_others", F.sum("of_topic").over(everywhere) - F.col("of_topic"))
    counts = read.select("topic", F.explode("words").alias("word")).groupBy("word", "topic").agg(F.count(F.lit(1)).alias("complaints"))
    others = F.sum("complaints").over(Window.partitionBy("word")) - F.col("complaints")
    # The difference of both shares, times both totals: whole numbers, so ties are exact.
    ahead = F.when(
        F.col("of_others") > 0,
        F.col("complaints").cast("decimal(19,0)") * F.col("of_others") - F.col("others").cast("decimal(19,0)") * F.col("of_topic"),
    ).otherwise(F.col("complaints"))
    best_first = Window.partitionBy("topic").orderBy(F.col("ahead").desc(), "word")
    return (
        counts.withColumn("others", others)
        .join(totals, "topic")
        .withColumn("ahead", ahead)
        .where("ahead > 0")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= most)
        .select(
            "topic", "rank", "word", "complaints",
            pct("complaints", "of_topic", 2).alias("topic_pct"),
            F.coalesce(pct("others", "of_others", 2), F.lit(0)).cast("decimal(38,2)").alias("elsewhere_pct"),
        )
        .orderBy("topic", "rank")
    )


def label_coverage(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled, pending and orphan label counts with vocabulary quality, as one row.

    Review ids and label rows are stacked and grouped per ``review_id`` once;
    the single summary row is then a global aggregate of per-id flags.
    """
    off_vocab = ~F.col("sentiment").isin(*SENTIMENTS) | ~F.col("topic").isin(*TOPICS)
    ids = reviews.select("review_id", F.lit(1).alias("r"), F.lit(0).alias("l"), F.lit(False).alias("off"))
    lab = labels.select("review_id", F.lit(0).alias("r"), F.lit(1).alias("l"), off_vocab.alias("off"))
    per_id = ids.unionByName(lab).groupBy("review_id").agg(
        (F.max("r") == 1).alias("in_reviews"), F.sum("l").alias("label_rows"), F.bool_or("off").alias("off")
    )
    labelled = F.col("in_reviews") & (F.col("label_rows") > 0)
    return per_id.agg(
        F.count_if("in_reviews").alias("reviews"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(~F.col("in_reviews")).alias("orphan_labels"),
        F.count_if(labelled & F.col("off")).alias("off_vocabulary"),
        (F.sum("label_rows") - F.count_if(F.col("label_rows") > 0)).alias("repeated_label_rows"),
    ).select(
        "reviews",
        "labelled",
        (F.col("reviews") - F.col("labelled")).alias("pending"),
        "orphan_labels",
        "off_vocabulary",
        F.coalesce("repeated_label_rows", F.lit(0)).cast("bigint").alias("repeated_label_rows"),
        pct("labelled", "reviews", 2).alias("coverage_pct"),
    )


def review_monthly_volume(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviews per month with their low-rating share and labelled negative share."""
    joined = once_per_review(reviews, "rating", month_start("date").alias("month")).join(
        once_per_review(labels, "sentiment"), "review_id", "left"
    )
    return (
        joined.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(_low()).alias("low_rating"),
            F.count("sentiment").alias("labelled"),
            F.count_if(F.col("sentiment") == "negative").alias("labelled_negative"),
        )
        .withColumn("low_rating_pct", pct("low_rating", "reviews", 1))
        .withColumn("negative_label_pct", pct("labelled_negative", "labelled", 1))
        .orderBy("month")
    )


def topic_month_complaints(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Complaints and mentions per labelled topic per month of the review."""
    joined = once_per_review(labels, "sentiment", "topic").join(
        once_per_review(reviews, month_start("date").alias("month")), "review_id"
    )
    return (
        joined.groupBy("month", "topic")
        .agg(
            F.count_if(F.col("sentiment") == "negative").alias("complaints"),
            F.count(F.lit(1)).alias("mentions"),
        )
        .orderBy("month", F.col("complaints").desc(), F.col("topic").asc_nulls_last())
    )


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per product and star rating, with the rating's share of the product.

    The product total is a window over the (product, rating) rows, a handful
    per product.
    """
    counts = once_per_review(reviews, "product", "rating").groupBy("product", "rating").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    product_total = F.sum("reviews").over(Window.partitionBy("product"))
    return counts.withColumn("share_pct", pct(F.col("reviews"), product_total, 1)).orderBy(
        F.col("product").asc_nulls_last(), F.col("rating").asc_nulls_last()
    )


def review_text_quality(reviews: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """Per product, reviews with unusable or unusual text.

    Text flags and lengths are computed before deduplication, so only they (not
    the texts) cross the exchange.
    """
    t = F.col("review_text")
    flags = once_per_review(
        reviews,
        "product",
        t.isNull().alias("null_text"),
        is_blank(t).alias("blank_text"),
        is_padded(t).alias("padded_text"),
        code_points(t).alias("chars"),
    )
    return (
        flags.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if("null_text").alias("null_text"),
            F.count_if("blank_text").alias("blank_text"),
            F.count_if("padded_text").alias("padded_text"),
            F.count_if(F.col("chars") > long_text).alias("long_text"),
            F.max("chars").cast(IntegerType()).alias("max_chars"),
        )
        .orderBy(F.col("product").asc_nulls_last())
    )


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered on more than one row, with the number of distinct versions.

    Whole rows are compared through a SHA-256 digest of the text computed before
    the exchange, so long texts are not shuffled.
    """
    rows = reviews.select(
        "review_id", "date", "product", "rating", F.sha2("review_text", 256).alias("text_digest")
    )
    whole = rows.repartition("review_id").groupBy("review_id", "date", "product", "rating", "text_digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        whole.groupBy("review_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.first("product").alias("product"),
            F.first("date").alias("date"),
        )
        .where(F.col("rows") > 1)
        .orderBy("review_id")
    )


# Reference SQL for the review reports.

def _r(n: str, d: str, k: int) -> str:
    return exact_ratio_sql(n, d, k)


_R1 = "(SELECT DISTINCT review_id, date, product, rating, review_text FROM reviews)"
_L1 = "(SELECT DISTINCT review_id, sentiment, topic FROM review_labels)"

PRODUCT_REVIEWS_SQL = f"""
SELECT product, CAST(COUNT(*) AS BIGINT) AS reviews, {_r('SUM(rating)', 'COUNT(rating)', 2)} AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE rating <= 2) AS BIGINT) AS negative,
       {_r('100 * COUNT(*) FILTER (WHERE rating <= 2)', 'COUNT(*)', 1)} AS negative_pct
FROM {_R1} r GROUP BY product ORDER BY avg_rating NULLS LAST, product NULLS LAST
"""

COMPLAINT_TOPICS_SQL = f"""
SELECT topic, CAST(COUNT(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS complaints,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS praise, CAST(COUNT(*) AS BIGINT) AS mentions
FROM {_L1} l GROUP BY topic ORDER BY complaints DESC, topic NULLS LAST
"""

COMPLAINTS_FEED_SQL = f"SELECT topic, complaints FROM ({COMPLAINT_TOPICS_SQL}) x ORDER BY complaints DESC, topic NULLS LAST"

LABEL_VALIDATION_SQL = f"""
SELECT l.sentiment, CAST(COUNT(*) AS BIGINT) AS reviews, {_r('SUM(r.rating)', 'COUNT(r.rating)', 2)} AS avg_rating
FROM {_L1} l JOIN {_R1} r ON l.review_id = r.review_id
GROUP BY l.sentiment ORDER BY avg_rating DESC NULLS LAST, sentiment NULLS LAST
"""

PRODUCT_TOPIC_COMPLAINTS_SQL = f"""
SELECT r.product, l.topic, CAST(COUNT(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS complaints,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS praise, CAST(COUNT(*) AS BIGINT) AS mentions,
       CAST(COUNT(*) FILTER (WHERE rating <= 2) AS BIGINT) AS low_rating
FROM {_L1} l JOIN {_R1} r ON l.review_id = r.review_id
GROUP BY 1, 2 ORDER BY complaints DESC, 1 NULLS LAST, 2 NULLS LAST
"""

PRODUCT_MONTH_RATINGS_SQL = f"""
SELECT product, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS reviews,
       {_r('SUM(rating)', 'COUNT(rating)', 2)} AS avg_rating,
       {_r('100 * COUNT(*) FILTER (WHERE rating <= 2)', 'COUNT(*)', 1)} AS negative_pct
FROM {_R1} r GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

RATING_LABEL_DISAGREEMENT_SQL = f"""
SELECT r.review_id, r.product, r.rating, l.sentiment, l.topic, r.review_text
FROM {_L1} l JOIN {_R1} r ON l.review_id = r.review_id
WHERE (l.sentiment = 'positive' AND r.rating <= 2) OR (l.sentiment = 'negative' AND r.rating >= 4)
ORDER BY r.review_id
"""

LABEL_COVERAGE_SQL = f"""
WITH ri AS (SELECT DISTINCT review_id FROM reviews),
li AS (SELECT review_id, bool_or(sentiment NOT IN ('positive', 'negative')
                                  OR topic NOT IN ('shipping', 'quality', 'price', 'support', 'other')) AS off
       FROM review_labels GROUP BY review_id),
c AS (SELECT (SELECT COUNT(*) FROM ri) AS reviews,
             (SELECT COUNT(*) FROM ri JOIN li USING (review_id)) AS labelled,
             (SELECT COUNT(*) FROM li WHERE review_id NOT IN (SELECT review_id FROM ri)) AS orphan_labels,
             (SELECT COUNT(*) FROM ri JOIN li USING (review_id) WHERE off) AS off_vocabulary,
             (SELECT COUNT(*) FROM review_labels) - (SELECT COUNT(*) FROM li) AS repeated_label_rows)
SELECT CAST(reviews AS BIGINT) AS reviews, CAST(labelled AS BIGINT) AS labelled,
       CAST(reviews - labelled AS BIGINT) AS pending, CAST(orphan_labels AS BIGINT) AS orphan_labels,
       CAST(off_vocabulary AS BIGINT) AS off_vocabulary, CAST(repeated_label_rows AS BIGINT) AS repeated_label_rows,
       {_r('100 * labelled', 'reviews', 2)} AS coverage_pct
FROM c
"""

REVIEW_MONTHLY_VOLUME_SQL = f"""
WITH j AS (SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, r.rating, l.sentiment
           FROM {_R1} r LEFT JOIN {_L1} l ON l.review_id = r.review_id),
a AS (SELECT month, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE rating <= 2) AS low_rating,
             COUNT(sentiment) AS labelled, COUNT(*) FILTER (WHERE sentiment = 'negative') AS labelled_negative
      FROM j GROUP BY month)
SELECT month, CAST(reviews AS BIGINT) AS reviews, CAST(low_rating AS BIGINT) AS low_rating,
       CAST(labelled AS BIGINT) AS labelled, CAST(labelled_negative AS BIGINT) AS labelled_negative,
       {_r('100 * low_rating', 'reviews', 1)} AS low_rating_pct,
       {_r('100 * labelled_negative', 'labelled', 1)} AS negative_label_pct
FROM a ORDER BY month
"""

TOPIC_MONTH_COMPLAINTS_SQL = f"""
SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, l.topic,
       CAST(COUNT(*) FILTER (WHERE l.sentiment = 'negative') AS BIGINT) AS complaints, CAST(COUNT(*) AS BIGINT) AS mentions
FROM {_L1} l JOIN {_R1} r ON l.review_id = r.review_id
GROUP BY 1, 2 ORDER BY 1, complaints DESC, 2 NULLS LAST
"""

RATING_HISTOGRAM_SQL = f"""
WITH c AS (SELECT product, rating, COUNT(*) AS reviews FROM {_R1} r GROUP BY 1, 2)
SELECT product, rating, CAST(reviews AS BIGINT) AS reviews,
       {_r('100 * reviews', 'SUM(reviews) OVER (PARTITION BY product)', 1)} AS share_pct
FROM c ORDER BY product NULLS LAST, rating NULLS LAST
"""

REVIEW_TEXT_QUALITY_SQL = """
WITH r AS (SELECT *, trim(review_text, chr(32) || chr(9) || chr(13) || chr(10)) AS s FROM
           (SELECT DISTINCT review_id, product, review_text FROM reviews) x)
SELECT product, CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(*) FILTER (WHERE review_text IS NULL) AS BIGINT) AS null_text,
       CAST(COUNT(*) FILTER (WHERE s = '') AS BIGINT) AS blank_text,
       CAST(COUNT(*) FILTER (WHERE s <> '' AND s <> review_text) AS BIGINT) AS padded_text,
       CAST(COUNT(*) FILTER (WHERE length(review_text) > 10000) AS BIGINT) AS long_text,
       CAST(MAX(length(review_text)) AS INTEGER) AS max_chars
FROM r GROUP BY product ORDER BY product NULLS LAST
"""

REPEATED_REVIEWS_SQL = """
SELECT review_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (date, product, rating, review_text)) AS BIGINT) AS versions,
       ANY_VALUE(product) AS product, ANY_VALUE(date) AS date
FROM reviews GROUP BY review_id HAVING COUNT(*) > 1 ORDER BY review_id
"""
