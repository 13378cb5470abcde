"""How often each source of review sentiment is right, although nobody knows the truth.

Stored labels, star ratings and every labelling model vote on the same reviews.
If sources err independently of each other, their agreements and disagreements
alone tell how good each one is. The estimate is the one under which all votes
together are likeliest: expectation maximisation in turn judges how probably
each review is positive, given what the sources are worth, and what they are
worth, given the reviews.

Reviews with the same votes are alike, so Spark counts the reviews of each
combination of votes, and the estimate runs over those counts. There are at most
3 ** sources combinations, however many reviews there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.labels import is_storable, with_parsed_reply
from adlens.operators.reviews import HIGH_RATING, LOW_RATING, once_per_review

STARTS = 24  # the likelihood can have several peaks; the highest one found counts
FIRST_STEPS, STEPS = 300, 20_000  # from every start, and from the best one
MOST_SOURCES = 12  # 3 ** 12 combinations of votes are what the estimate may hold at once

SCHEMA = "source string, model string, votes bigint, positive_accuracy double, negative_accuracy double"


def sentiment_votes(reviews: DataFrame, labels: DataFrame, replies: DataFrame) -> DataFrame:
    """(review_id, source, model, positive): one vote at most of each source on each review."""
    def votes(source: str, df: DataFrame, positive, negative, model=F.lit(None).cast("string")) -> DataFrame:
        vote = F.when(positive, True).when(negative, False)
        return df.select("review_id", F.lit(source).alias("source"), model.alias("model"), vote.alias("positive")).where("positive IS NOT NULL")

    sentiment, rating = F.col("sentiment"), F.col("rating")
    parsed = with_parsed_reply(replies.select("reply_id", "review_id", "model", "reply", "replied_at"))
    # A condition inside the aggregate: a filter would be pushed down and parse every reply twice.
    storable = is_storable(F.col("status"))
    first = F.min_by(F.when(storable, sentiment), F.when(storable, F.struct("replied_at", "reply_id")))
    replied = parsed.groupBy("review_id", "model").agg(first.alias("sentiment"))
    words = (sentiment == "positive", sentiment == "negative")
    given = votes("stored", once_per_review(labels, "sentiment"), *words).union(votes("model", replied, *words, F.col("model")))
    known = given.join(reviews.select("review_id").distinct(), "review_id", "left_semi")
    return known.union(votes("rating", once_per_review(reviews, "rating"), rating >= HIGH_RATING, rating <= LOW_RATING))


def _climb(said: np.ndarray, reviews: np.ndarray, chance: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Improve every start (chances to be right, share of positive reviews) until it rests; adds the log-likelihoods."""
    for _ in range(steps):
        with np.errstate(divide="ignore"):
            right, wrong = np.log(chance), np.log1p(-chance)
            prior = np.log(np.stack([share, 1 - share], axis=1))
        weigh = lambda what, say: np.where(say > 0, what[:, None], 0).sum(axis=2)
        likely = np.stack([
            weigh(right[..., 0], said[0]) + weigh(wrong[..., 0], said[1]),
            weigh(right[..., 1], said[1]) + weigh(wrong[..., 1], said[0]),
        ], axis=2) + prior[:, None]
        total = np.logaddexp(likely[..., 0], likely[..., 1])
        truth = np.exp(likely - total[..., None]) * reviews[:, None]
        share = truth[..., 0].sum(axis=1) / reviews.sum()
        held = np.einsum("ncz,vcs->nszv", truth, said)  # start, source, truth, what was said
        seen = held.sum(axis=3)
        new = np.stack([held[:, :, 0, 0], held[:, :, 1, 1]], axis=2) / np.where(seen > 0, seen, 1)
        new = np.clip(np.where(seen > 0, new, chance), 0, 1)
        moved, chance = abs(new - chance).max(), new
        if moved < 1e-12:
            break
    return chance, share, (total * reviews).sum(axis=1)


def likeliest(votes: np.ndarray, reviews: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Chances (source, truth) to be right that make the votes likeliest, truth 0 being positive, and the log-likelihood.

    ``votes`` has a row for each combination and a column for each source: 1
    positive, -1 negative, 0 none; ``reviews`` says how many reviews have it.
    """
    said = np.stack([votes == 1, votes == -1]).astype(float)  # what was said, combination, source
    chance = np.random.default_rng(seed).uniform(0.3, 0.95, (STARTS, votes.shape[1], 2))
    chance[0] = 0.8
    chance, share, level = _climb(said, reviews, chance, np.full(STARTS, 0.5), FIRST_STEPS)
    best = [int(np.argmax(level))]
    chance, _, level = _climb(said, reviews, chance[best], share[best], STEPS)
    return chance[0], float(level[0])


def label_accuracy_by_source(reviews: DataFrame, labels: DataFrame, replies: DataFrame) -> DataFrame:
    """Votes of each source, and its estimated chance to be right on truly positive and on truly negative reviews.

    Swapping positive and negative throughout explains the votes equally well;
    the ratings decide, which must be right more often than a coin. Raises
    ValueError for more than ``MOST_SOURCES`` sources. No votes give no rows.
    """
    spark = reviews.sparkSession
    ballots = sentiment_votes(reviews, labels, replies).groupBy("review_id").agg(
        F.sort_array(F.collect_list(F.struct("source", "model", "positive"))).alias("ballot"))
    counts = ballots.groupBy("ballot").count().limit(3 ** MOST_SOURCES).collect()
    sources = sorted({(vote.source, vote.model) for row in counts for vote in row["ballot"]}, key=lambda s: (s[0], s[1] or ""))
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"accuracy can be estimated for at most {MOST_SOURCES} sources")
    if not sources:
        return spark.createDataFrame([], SCHEMA)
    votes = np.zeros((len(counts), len(sources)), np.int64)
    for row, combination in enumerate(counts):
        for source, model, positive in combination["ballot"]:
            votes[row, sources.index((source, model))] = 1 if positive else -1
    reviews_of = np.array([row["count"] for row in counts], float)
    chance, _ = likeliest(votes, reviews_of)
    rating = sources.index(("rating", None)) if ("rating", None) in sources else 0
    if chance[rating].sum() < 1:
        chance = 1 - chance[:, ::-1]
    cast = (abs(votes) * reviews_of[:, None]).sum(axis=0)
    rows = [(*source, int(n), float(p), float(q)) for source, n, (p, q) in zip(sources, cast, chance)]
    return spark.createDataFrame(rows, SCHEMA)
