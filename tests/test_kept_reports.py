"""Reports kept current delivery by delivery equal the full reports, in any order and with repeats."""

import random

from pyspark.sql import functions as F

from adlens.operators import performance
from adlens.plans.kept_reports import KeptReports, as_of
from adlens.sources.store import new_work_dir
from adlens.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_deliveries_in_any_order(spark, odd):
    t = Tables(spark, odd)
    # Months of exports, cut at made-up days, stand for deliveries that come in one after the other.
    months = [r[0] for r in t.perf.select(F.trunc("exported_at", "quarter").alias("m")).distinct().collect()]
    random.Random(3).shuffle(months)
    kept = KeptReports(spark, new_work_dir(spark, "test-kept"))
    for month in [*months, months[0]]:
        kept.refresh(t.perf.where(F.trunc("exported_at", "quarter") == F.lit(month)), t.campaigns)
    once = KeptReports(spark, new_work_dir(spark, "test-kept"))
    assert once.refresh(t.perf, t.campaigns) and once.refresh(t.perf, t.campaigns) == 0
    for name in ("monthly_trend", "channel_roas", "monthly_trend_history", "channel_roas_history"):
        assert rows(kept.read(name)) == rows(once.read(name))
    assert rows(kept.read("monthly_trend")) == rows(performance.monthly_trend(t.perf))
    assert rows(kept.read("channel_roas")) == rows(performance.channel_roas(t.perf, t.campaigns))


def test_history_shows_what_was_known_on_a_day(spark, sf0001):
    t = Tables(spark, sf0001)
    kept = KeptReports(spark, new_work_dir(spark, "test-kept"))
    kept.refresh(t.perf, t.campaigns)
    days = [r[0] for r in t.perf.select(F.to_date("exported_at").alias("d")).distinct().orderBy("d").collect()]
    for day in (days[0], days[len(days) // 2]):
        known = t.perf.where(F.to_date("exported_at") <= F.lit(day))
        assert rows(as_of(kept.read("monthly_trend_history"), "month", day)) == rows(performance.monthly_trend(known))
        assert rows(as_of(kept.read("channel_roas_history"), "channel", day)) == rows(performance.channel_roas(known, t.campaigns))


def test_no_facts(spark, odd):
    t = Tables(spark, odd)
    kept = KeptReports(spark, new_work_dir(spark, "test-kept"))
    assert kept.refresh(t.perf.limit(0), t.campaigns) == 0 and kept.read("monthly_trend").isEmpty()
