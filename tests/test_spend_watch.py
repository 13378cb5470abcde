"""Unusual spend days against reference SQL, planted outliers, and delivery by delivery."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adlens.operators.spend_outliers import UNUSUAL_SPEND_DAYS_SQL
from adlens.plans.spend_watch import SpendWatch, unusual_spend_days
from adlens.sources.schemas import DAILY_PERFORMANCE
from adlens.sources.store import new_work_dir
from adlens.sources.tables import Tables
from tests.oracle import assert_same


def test_equals_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(unusual_spend_days(spark, root), UNUSUAL_SPEND_DAYS_SQL, root)


def test_planted_outage_and_its_correction(spark):
    day = lambda i: dt.date(2026, 1, 5) + dt.timedelta(i)
    fact = lambda i, spend, hour=0: (day(i), 7, 1, 1, Decimal(str(spend)), 1, Decimal(1), dt.datetime(2026, 6, 1, hour))
    usual = [fact(i, 100 + i % 7 * 50 + i % 3) for i in range(70)]
    usual[30] = fact(30, 0)  # an outage, made up for the test
    watch = SpendWatch(spark, new_work_dir(spark, "test-watch"))
    found = watch.update(spark.createDataFrame(usual, DAILY_PERFORMANCE), "first").collect()
    assert [(r.date, r.spend) for r in found] == [(day(30), 0)]
    assert watch.update(spark.createDataFrame([fact(30, 201, 1)], DAILY_PERFORMANCE), "correction").isEmpty()


def test_deliveries_in_any_order(spark, odd):
    t = Tables(spark, odd)
    watch = SpendWatch(spark, new_work_dir(spark, "test-watch"))
    for part in (2, 0, 1, 0):
        watch.update(t.perf.where(F.dayofyear("exported_at") % 3 == part), f"part-{part}")
    found = sorted(watch.unusual.read().collect())
    assert found and found == sorted(unusual_spend_days(spark, odd).collect())
