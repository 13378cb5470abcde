"""Every report with reference SQL, compared row by row with DuckDB on the same files."""

import pytest

from adlens.operators import calendar, constraints, facts_quality, labelling, performance, reviews
from adlens.plans import labelling as labelling_jobs
from adlens.plans import loading, reports
from tests.oracle import assert_same

CASES = {
    "channel_roas": performance.CHANNEL_ROAS_SQL,
    "funnel_by_channel": performance.FUNNEL_BY_CHANNEL_SQL,
    "monthly_trend": performance.MONTHLY_TREND_SQL,
    "monthly_roas_feed": performance.MONTHLY_ROAS_FEED_SQL,
    "month_over_month": performance.MONTH_OVER_MONTH_SQL,
    "portfolio_summary": performance.PORTFOLIO_SUMMARY_SQL,
    "roas_breakeven_feed": performance.ROAS_BREAKEVEN_FEED_SQL,
    "channel_scorecard": performance.CHANNEL_SCORECARD_SQL,
    "roas_growth": performance.ROAS_GROWTH_SQL,
    "cumulative_monthly_roas": performance.CUMULATIVE_MONTHLY_ROAS_SQL,
    "monthly_funnel": performance.MONTHLY_FUNNEL_SQL,
    "campaign_roas": performance.CAMPAIGN_ROAS_SQL,
    "top_campaigns_per_channel": performance.TOP_CAMPAIGNS_PER_CHANNEL_SQL,
    "objective_roas": performance.OBJECTIVE_ROAS_SQL,
    "channel_month_roas": performance.CHANNEL_MONTH_ROAS_SQL,
    "channel_month_spend_share": performance.CHANNEL_MONTH_SPEND_SHARE_SQL,
    "channel_objective_funnel": performance.CHANNEL_OBJECTIVE_FUNNEL_SQL,
    "zero_conversion_spend": performance.ZERO_CONVERSION_SPEND_SQL,
    "campaign_days": calendar.CAMPAIGN_DAYS_SQL,
    "budget_pacing": calendar.BUDGET_PACING_SQL,
    "planned_vs_actual_spend": calendar.PLANNED_VS_ACTUAL_SPEND_SQL,
    "missing_campaign_days": calendar.MISSING_CAMPAIGN_DAYS_SQL,
    "planned_active_campaigns_by_month": calendar.PLANNED_ACTIVE_CAMPAIGNS_BY_MONTH_SQL,
    "facts_outside_window": facts_quality.FACTS_OUTSIDE_WINDOW_SQL,
    "repeated_fact_days": facts_quality.REPEATED_FACT_DAYS_SQL,
    "late_fact_report": facts_quality.LATE_FACT_REPORT_SQL,
    "campaign_window_check": facts_quality.CAMPAIGN_WINDOW_CHECK_SQL,
    "product_reviews": reviews.PRODUCT_REVIEWS_SQL,
    "complaint_topics": reviews.COMPLAINT_TOPICS_SQL,
    "complaints_feed": reviews.COMPLAINTS_FEED_SQL,
    "label_validation": reviews.LABEL_VALIDATION_SQL,
    "product_topic_complaints": reviews.PRODUCT_TOPIC_COMPLAINTS_SQL,
    "product_month_ratings": reviews.PRODUCT_MONTH_RATINGS_SQL,
    "rating_label_disagreement": reviews.RATING_LABEL_DISAGREEMENT_SQL,
    "label_coverage": reviews.LABEL_COVERAGE_SQL,
    "review_monthly_volume": reviews.REVIEW_MONTHLY_VOLUME_SQL,
    "topic_month_complaints": reviews.TOPIC_MONTH_COMPLAINTS_SQL,
    "rating_histogram": reviews.RATING_HISTOGRAM_SQL,
    "review_text_quality": reviews.REVIEW_TEXT_QUALITY_SQL,
    "repeated_reviews": reviews.REPEATED_REVIEWS_SQL,
    "corrected_channel_roas": performance.CORRECTED_CHANNEL_ROAS_SQL,
    "corrected_monthly_trend": performance.CORRECTED_MONTHLY_TREND_SQL,
}

JOBS = {
    "pending_reviews": (labelling_jobs.pending_reviews, labelling.PENDING_REVIEWS_SQL),
    "pending_texts": (labelling_jobs.pending_texts, labelling.PENDING_TEXTS_SQL),
    "check_constraints": (loading.check_constraints_job, constraints.CHECK_CONSTRAINTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(getattr(reports, name)(spark, root), CASES[name], root)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = JOBS[name]
    assert_same(job(spark, root), sql, root)
