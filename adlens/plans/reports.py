"""Reports over a table folder.

Each function takes a ``SparkSession`` and the folder holding the model tables
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame. They
read only the tables the report needs; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import approx, calendar, complaint_surges as surges, decisions, facts_quality, forecasts, labelling, performance, reviews
from adlens.sources.tables import Tables


def channel_roas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.channel_roas(t.perf, t.campaigns)


def funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.funnel_by_channel(t.perf, t.campaigns)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return performance.monthly_trend(Tables(spark, root).perf)


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return performance.month_over_month(Tables(spark, root).perf)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.portfolio_summary(t.perf, t.campaigns, t.reviews)


def roas_breakeven_feed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.roas_breakeven_feed(t.perf, t.campaigns)


def monthly_roas_feed(spark: SparkSession, root: str) -> DataFrame:
    return performance.monthly_roas_feed(Tables(spark, root).perf)


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.channel_scorecard(t.perf, t.campaigns)


def roas_growth(spark: SparkSession, root: str) -> DataFrame:
    return performance.roas_growth(Tables(spark, root).perf)


def cumulative_monthly_roas(spark: SparkSession, root: str) -> DataFrame:
    return performance.cumulative_monthly_roas(Tables(spark, root).perf)


def monthly_funnel(spark: SparkSession, root: str) -> DataFrame:
    return performance.monthly_funnel(Tables(spark, root).perf)


def campaign_roas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.campaign_roas(t.perf, t.campaigns)


def top_campaigns_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.top_campaigns_per_channel(t.perf, t.campaigns)


def objective_roas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.objective_roas(t.perf, t.campaigns)


def channel_month_roas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.channel_month_roas(t.perf, t.campaigns)


def channel_month_spend_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.channel_month_spend_share(t.perf, t.campaigns)


def channel_objective_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.channel_objective_funnel(t.perf, t.campaigns)


def zero_conversion_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return performance.zero_conversion_spend(t.perf, t.campaigns)


def campaign_days(spark: SparkSession, root: str) -> DataFrame:
    return calendar.campaign_days(Tables(spark, root).campaigns).orderBy("campaign_id", "date")


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar.budget_pacing(t.campaigns, t.perf)


def planned_vs_actual_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar.planned_vs_actual_spend(t.campaigns, t.perf)


def missing_campaign_days(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar.missing_campaign_days(t.campaigns, t.perf)


def planned_active_campaigns_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return calendar.planned_active_campaigns_by_month(t.campaigns, t.perf)


def facts_outside_window(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return facts_quality.facts_outside_window(t.perf, t.campaigns)


def repeated_fact_days(spark: SparkSession, root: str) -> DataFrame:
    return facts_quality.repeated_fact_days(Tables(spark, root).perf)


def late_fact_report(spark: SparkSession, root: str) -> DataFrame:
    return facts_quality.late_fact_report(Tables(spark, root).perf)


def campaign_window_check(spark: SparkSession, root: str) -> DataFrame:
    return facts_quality.campaign_window_check(Tables(spark, root).campaigns)


def product_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.product_reviews(Tables(spark, root).reviews)


def complaint_topics(spark: SparkSession, root: str) -> DataFrame:
    return reviews.complaint_topics(Tables(spark, root).labels)


def complaints_feed(spark: SparkSession, root: str) -> DataFrame:
    return reviews.complaints_feed(Tables(spark, root).labels)


def label_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.label_validation(t.labels, t.reviews)


def product_topic_complaints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.product_topic_complaints(t.labels, t.reviews)


def product_month_ratings(spark: SparkSession, root: str) -> DataFrame:
    return reviews.product_month_ratings(Tables(spark, root).reviews)


def rating_label_disagreement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.rating_label_disagreement(t.labels, t.reviews)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.label_coverage(t.reviews, t.labels)


def review_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.review_monthly_volume(t.reviews, t.labels)


def topic_month_complaints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.topic_month_complaints(t.labels, t.reviews)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reviews.rating_histogram(Tables(spark, root).reviews)


def review_text_quality(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_text_quality(Tables(spark, root).reviews)


def repeated_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.repeated_reviews(Tables(spark, root).reviews)


def approx_active_campaigns_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_active_campaigns_by_month(Tables(spark, root).perf)


def approx_distinct_texts_by_product(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_texts_by_product(Tables(spark, root).reviews)


def spend_quantiles_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx.spend_quantiles_by_channel(t.perf, t.campaigns)


def review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.review_length_quantiles(Tables(spark, root).reviews)


def corrected_channel_roas(spark: SparkSession, root: str) -> DataFrame:
    """Channel ROAS over the latest delivery of each campaign day (restatements applied)."""
    t = Tables(spark, root)
    return performance.channel_roas(facts_quality.latest_fact_rows(t.perf), t.campaigns)


def corrected_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend over the latest delivery of each campaign day (restatements applied)."""
    return performance.monthly_trend(facts_quality.latest_fact_rows(Tables(spark, root).perf))


def late_stop_losses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decisions.late_stop_losses(t.perf, t.campaigns)


def budget_pacing_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decisions.budget_pacing_alerts(t.perf, t.campaigns)


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decisions.restatement_impact(t.perf, t.campaigns)


def roas_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decisions.roas_change_drivers(t.perf, t.campaigns)


def label_drift_by_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return labelling.label_drift_by_model(t.model_replies, t.reviews)


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reviews.complaint_terms(t.labels, t.reviews)


def roas_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasts.roas_level_shifts(t.perf, t.campaigns)


def budget_reallocation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasts.budget_reallocation(t.perf, t.campaigns)


def channel_profit_certainty(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decisions.channel_profit_certainty(t.perf, t.campaigns)


def complaint_surges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return surges.complaint_surges(t.labels, t.reviews)
