"""The fact table keeps one row per campaign and day, however its deliveries come."""

from pyspark.sql import functions as F

from adlens.plans.daily_facts import DAILY_FACTS_SQL, DailyFacts, merge_daily_deliveries
from adlens.sources.store import new_work_dir
from adlens.sources.tables import Tables
from tests.oracle import assert_same


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_matches_sql(spark, odd, sf001):
    for root in (odd, sf001):
        assert_same(merge_daily_deliveries(spark, root), DAILY_FACTS_SQL, root)


def test_order_pieces_and_repeats_change_nothing(spark, odd):
    t = Tables(spark, odd)
    once = DailyFacts(spark, new_work_dir(spark, "test-facts"))
    expected = rows(once.merge(t.perf, t.campaigns, "all"))
    pieces = DailyFacts(spark, new_work_dir(spark, "test-facts"))
    piece = F.coalesce(F.month("exported_at") % 3, F.lit(0))
    for n in (2, 0, 1, 2):
        got = pieces.merge(t.perf.where(piece == n), t.campaigns, f"piece {n}")
    assert rows(got) == expected
    assert rows(pieces.quarantine.read()) == rows(once.quarantine.read()) != []
    assert rows(pieces.merge(t.perf, t.campaigns, "all again")) == expected
