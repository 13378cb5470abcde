"""Set-based audit of the declared table rules.

The tables are plain files, so nothing enforces keys or NOT NULL on write.
The audit counts violations instead, one row per (table, rule, column), with
zero counts included: errors for not-null, primary and foreign keys; warnings
for the campaign-day grain, the rating range and the label vocabularies.
Nothing is repaired or dropped.

A table is read once: its rows are grouped by its key, with the counts of every
other rule carried along. A reference then looks up each key of the child once
in the parent's keys, so a key that holds a large share of the rows costs no more
than others.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.schemas import FOREIGN_KEYS, MODEL_TABLES, PRIMARY_KEYS, SCHEMAS, SENTIMENTS, TOPICS

ERROR = "error"
WARNING = "warning"

# Columns that should tell a table's rows apart, and the rule that says so.
ROW_KEYS = {name: ([key], "primary_key", ERROR) for name, key in PRIMARY_KEYS.items()}
ROW_KEYS["daily_performance"] = (["campaign_id", "date"], "unique_grain", WARNING)


def _row_checks(name: str) -> list[tuple[str, str, str, Column]]:
    """(rule, column, severity, what a violating row looks like) for the rules that concern single rows."""
    checks = [("not_null", f.name, ERROR, F.col(f.name).isNull()) for f in SCHEMAS[name].fields]
    if name == "reviews":
        checks.append(("rating_range", "rating", WARNING, ~F.col("rating").between(1, 5)))
    if name == "review_labels":
        checks.append(("sentiment_vocabulary", "sentiment", WARNING, ~F.col("sentiment").isin(*SENTIMENTS)))
        checks.append(("topic_vocabulary", "topic", WARNING, ~F.col("topic").isin(*TOPICS)))
    return checks


def _totals(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names]


def _violations(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per rule of the table ``name``."""
    key, key_rule, key_severity = ROW_KEYS[name]
    rules = _row_checks(name)
    counts = [f"c{i}" for i in range(len(rules))]
    rows = tables[name].groupBy(*key).agg(F.count("*").alias("rows"), *[F.count_if(rule[3]).alias(c) for c, rule in zip(counts, rules)])
    keyed = F.forall(F.array(*[F.col(k).isNull() for k in key]), lambda missing: ~missing)
    rows = rows.withColumn("repeats", F.when(keyed, F.col("rows") - 1))
    rules.append((key_rule, ",".join(key), key_severity, None))
    counts.append("repeats")
    for (child, column), (parent, parent_key) in FOREIGN_KEYS.items():
        if child == name and parent in tables:
            known = tables[parent].select(F.col(parent_key).alias(column)).distinct().withColumn("known", F.lit(1))
            if key != [column]:
                rows = rows.groupBy(column).agg(*_totals("rows", *counts))
            rows = rows.join(known, column, "left")
            rows = rows.withColumn("orphans", F.when(F.col(column).isNotNull() & F.col("known").isNull(), F.col("rows")))
            rules.append(("foreign_key", column, ERROR, None))
            counts.append("orphans")
    each = [
        F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                 F.lit(severity).alias("severity"), F.col(count).alias("violations"))
        for count, (rule, column, severity, _) in zip(counts, rules)
    ]
    return rows.agg(*_totals(*counts)).select(F.inline(F.array(*each)))


def check_constraints(tables: dict[str, DataFrame], audited: Collection[str] = MODEL_TABLES) -> DataFrame:
    """Violation counts of every declared rule over the given model tables.

    Rules that involve a table not given (such as a reference to it) are skipped.
    Tables that aren't ``audited`` only serve to look up references to them.
    """
    parts = [_violations(tables, name) for name in MODEL_TABLES if name in tables and name in audited]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "rule", "column_name")


# Reference SQL for the audit.

def _not_null_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}', 'not_null', '{f.name}', 'error', COUNT(*) FILTER (WHERE {f.name} IS NULL) FROM {table}"
        for f in SCHEMAS[table].fields
    )


CHECK_CONSTRAINTS_SQL = f"""
SELECT table_name, rule, column_name, severity, CAST(violations AS BIGINT) AS violations FROM (
  {_not_null_sql('campaigns')} UNION ALL {_not_null_sql('daily_performance')} UNION ALL
  {_not_null_sql('reviews')} UNION ALL {_not_null_sql('review_labels')} UNION ALL
  SELECT 'campaigns', 'primary_key', 'campaign_id', 'error',
         COUNT(campaign_id) - COUNT(DISTINCT campaign_id) FROM campaigns UNION ALL
  SELECT 'reviews', 'primary_key', 'review_id', 'error', COUNT(review_id) - COUNT(DISTINCT review_id) FROM reviews UNION ALL
  SELECT 'review_labels', 'primary_key', 'review_id', 'error',
         COUNT(review_id) - COUNT(DISTINCT review_id) FROM review_labels UNION ALL
  SELECT 'daily_performance', 'unique_grain', 'campaign_id,date', 'warning',
         COUNT(*) FILTER (WHERE campaign_id IS NOT NULL AND date IS NOT NULL)
         - COUNT(DISTINCT (campaign_id, date)) FILTER (WHERE campaign_id IS NOT NULL AND date IS NOT NULL)
  FROM daily_performance UNION ALL
  SELECT 'daily_performance', 'foreign_key', 'campaign_id', 'error', COUNT(*) FROM daily_performance f
  WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = f.campaign_id) UNION ALL
  SELECT 'review_labels', 'foreign_key', 'review_id', 'error', COUNT(*) FROM review_labels l
  WHERE review_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.review_id = l.review_id) UNION ALL
  SELECT 'reviews', 'rating_range', 'rating', 'warning', COUNT(*) FILTER (WHERE rating < 1 OR rating > 5) FROM reviews
  UNION ALL
  SELECT 'review_labels', 'sentiment_vocabulary', 'sentiment', 'warning',
         COUNT(*) FILTER (WHERE sentiment NOT IN ('positive', 'negative')) FROM review_labels UNION ALL
  SELECT 'review_labels', 'topic_vocabulary', 'topic', 'warning',
         COUNT(*) FILTER (WHERE topic NOT IN ('shipping', 'quality', 'price', 'support', 'other')) FROM review_labels
) x(table_name, rule, column_name, severity, violations)
ORDER BY table_name, rule, column_name
"""
