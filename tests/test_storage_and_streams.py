"""CSV round trips, audited table creation, fact appends, feeds, streams and approximations."""

import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.operators.constraints import check_constraints
from adlens.plans import loading, reports
from adlens.sources.csv import read_csv, write_csv
from adlens.sources.schemas import MODEL_TABLES, REVIEWS, SCHEMAS
from adlens.models.stub import KeywordModel
from adlens.operators.labelling import merge_replies_into_labels
from adlens.sources.store import BatchTable, LabelStore, VersionedTable, new_work_dir
from adlens.streaming.labels import read_reply_stream, read_review_stream, start_reply_merge, start_review_labelling
from adlens.sources.tables import Tables, read_table
from adlens.streaming import facts as fact_streams


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["campaigns", "daily_performance", "reviews", "review_labels"])
def test_csv_round_trip_is_lossless(spark, odd, name):
    table = read_table(spark, odd, name)
    path = new_work_dir(spark, "test-csv")
    assert write_csv(table, path) == table.count()
    assert same_multiset(read_csv(spark, path, SCHEMAS[name]), table)


def test_csv_edge_values(spark):
    # Values made up for the test: quotes, separators, line breaks, padding, empty text and non-ASCII.
    rows = [(1, None, 'say "hi", ok', None, None), (2, None, "line\r\nbreak", None, None),
            (3, None, "  padded\t", None, None), (4, None, "", None, None), (5, None, "Cà phê 😀", None, None),
            (6, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["reviews"])
    path = new_work_dir(spark, "test-csv")
    write_csv(df, path)
    assert same_multiset(read_csv(spark, path, SCHEMAS["reviews"]), df)


def test_bad_record_fails_the_load(spark, tmp_path):
    bad = tmp_path / "campaigns.csv"
    bad.write_text("campaign_id,channel,campaign_name,objective,start_date,end_date,daily_budget\r\n"
                   "x,Search,n,o,2026-01-01,2026-01-02,10\r\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv(spark, str(bad), SCHEMAS["campaigns"]).collect()


def test_audit_counts_injected_violations(spark, sf0001):
    t = Tables(spark, sf0001)
    campaigns = t.campaigns
    extra = campaigns.limit(1).withColumn("channel", F.lit(None).cast("string"))
    facts = t.perf.unionByName(t.perf.limit(1).withColumn("campaign_id", F.lit(-7).cast("long")))
    frames = {"campaigns": campaigns.unionByName(extra), "daily_performance": facts,
              "reviews": t.reviews, "review_labels": t.labels}
    base = {(r.table_name, r.rule, r.column_name): r.violations
            for r in check_constraints({n: getattr(t, n) for n in MODEL_TABLES}).collect()}
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in check_constraints(frames).collect()}
    assert got[("campaigns", "primary_key", "campaign_id")] == base[("campaigns", "primary_key", "campaign_id")] + 1
    assert got[("campaigns", "not_null", "channel")] == base[("campaigns", "not_null", "channel")] + 1
    assert got[("daily_performance", "foreign_key", "campaign_id")] == base[("daily_performance", "foreign_key", "campaign_id")] + 1


def test_create_tables_writes_only_clean_tables(spark, sf0001):
    t = Tables(spark, sf0001)
    clean_campaigns = t.campaigns.where("channel IS NOT NULL AND objective IS NOT NULL AND end_date IS NOT NULL "
                                        "AND daily_budget IS NOT NULL")
    frames = {"campaigns": clean_campaigns, "daily_performance": t.perf, "reviews": t.reviews, "review_labels": t.labels}
    warehouse = new_work_dir(spark, "test-warehouse")
    result = {r.table_name: r for r in loading.create_tables(spark, frames, warehouse).collect()}
    assert result["campaigns"].written and result["campaigns"].errors == 0
    assert spark.table("campaigns").count() == clean_campaigns.count()
    assert not result["daily_performance"].written
    assert VersionedTable(spark, f"{warehouse}/reviews").current_version() is None


def test_append_delivery_keeps_every_row(spark, odd):
    t = Tables(spark, odd)
    work = new_work_dir(spark, "test-facts")
    out = loading.append_delivery(spark, t.perf, t.campaigns, f"{work}/facts", f"{work}/quarantine")
    facts = BatchTable(spark, f"{work}/facts", SCHEMAS["daily_performance"]).read()
    quarantine = BatchTable(spark, f"{work}/quarantine", SCHEMAS["daily_performance"]).read()
    assert same_multiset(facts.unionByName(quarantine), t.perf)
    assert out.where("accepted").count() == facts.count()
    known = t.campaigns.select("campaign_id")
    complete = " AND ".join(f"{f.name} IS NOT NULL" for f in SCHEMAS["daily_performance"].fields)
    assert quarantine.where(complete).join(known, "campaign_id", "left_semi").count() == 0
    assert facts.where(" OR ".join(f"{f.name} IS NULL" for f in SCHEMAS["daily_performance"].fields)).count() == 0


def test_report_refresh_is_repeatable(spark, sf0001):
    warehouse = new_work_dir(spark, "test-reports")
    t = Tables(spark, sf0001)
    first = loading.refresh_reports(spark, t, warehouse).collect()
    snapshot = VersionedTable(spark, f"{warehouse}/monthly_roas_feed").read().collect()
    second = loading.refresh_reports(spark, t, warehouse).collect()
    assert first == second
    assert sorted(snapshot) == sorted(VersionedTable(spark, f"{warehouse}/monthly_roas_feed").read().collect())


def test_fact_stream_survives_restart(spark, sf001):
    perf = read_table(spark, sf001, "daily_performance")
    work = new_work_dir(spark, "test-stream")
    cut = perf.select(F.percentile_approx(F.unix_micros("exported_at"), 0.5).alias("c")).first().c
    for part in (perf.where(F.unix_micros("exported_at") <= cut), perf.where(F.unix_micros("exported_at") > cut)):
        part.write.mode("append").parquet(f"{work}/source")
        q = fact_streams.start_monthly_trend(
            spark, fact_streams.read_fact_stream(spark, f"{work}/source"), f"{work}/out", f"{work}/cp", available_now=True
        )
        q.awaitTermination()
    streamed = fact_streams.published(spark, f"{work}/out").orderBy("month").collect()
    assert streamed == reports.monthly_trend(spark, sf001).collect()


def test_approximate_distinct_within_bounds(spark, sf001):
    est = reports.approx_active_campaigns_by_month(spark, sf001).toPandas()
    exact = reports.monthly_trend(spark, sf001).toPandas()
    assert list(est.month) == list(exact.month)
    for e, x in zip(est.active_campaigns_est, exact.active_campaigns):
        assert abs(e - x) <= max(0.05 * x, 0.5)


def test_spend_quantiles_rank_error(spark, sf001):
    q = reports.spend_quantiles_by_channel(spark, sf001).toPandas()
    facts = pd.read_parquet(f"{sf001}/daily_performance.parquet").merge(
        pd.read_parquet(f"{sf001}/campaigns.parquet")[["campaign_id", "channel"]], on="campaign_id")
    for _, row in q.iterrows():
        spend = facts[facts.channel.eq(row.channel) if row.channel is not None else facts.channel.isna()].spend
        spend = spend.astype(float)
        assert len(spend) == row.n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (spend < float(v)).sum() <= (p + 0.01) * row.n
            assert (spend <= float(v)).sum() >= (p - 0.01) * row.n


def test_second_writer_takes_the_next_version(spark):
    path = new_work_dir(spark, "test-writers")
    first, second = VersionedTable(spark, path), VersionedTable(spark, path)
    first.replace(spark.range(3))
    second.current_version = lambda: None  # what a writer saw before the first one finished
    second.replace(spark.range(5))
    assert first.read().count() == 5
    assert spark.read.parquet(f"{path}/v=1").count() == 3


def test_tables_created_twice_are_the_same(spark, sf0001):
    t = Tables(spark, sf0001)
    campaigns = t.campaigns.where("channel IS NOT NULL AND objective IS NOT NULL AND end_date IS NOT NULL AND daily_budget IS NOT NULL")
    facts = t.perf.dropna().join(campaigns.select("campaign_id"), "campaign_id", "left_semi").dropDuplicates(["campaign_id", "date"])
    warehouse = new_work_dir(spark, "test-warehouse")
    counts = []
    for _ in range(2):
        loading.store_table(spark, warehouse, "daily_performance", facts, whole=True)
        counts.append(loading.read_stored(spark, warehouse, "daily_performance").count())
    assert counts == [facts.count()] * 2


def test_retried_delivery_adds_nothing(spark, odd):
    t, work = Tables(spark, odd), new_work_dir(spark, "test-retry")
    for _ in range(2):
        loading.append_delivery(spark, t.perf, t.campaigns, f"{work}/facts", f"{work}/quarantine", "delivery-1")
    stored = [BatchTable(spark, f"{work}/{x}", SCHEMAS["daily_performance"]).read().count() for x in ("facts", "quarantine")]
    assert sum(stored) == t.perf.count()


def test_reply_stream_with_a_new_checkpoint_still_inserts(spark, sf0001):
    t, work = Tables(spark, sf0001), new_work_dir(spark, "test-replies")
    store = LabelStore(spark, f"{work}/labels").create(t.labels)
    early, late = t.model_replies.where("reply_id % 2 = 0"), t.model_replies.where("reply_id % 2 = 1")
    for name, part in (("a", early), ("b", late)):
        part.write.parquet(f"{work}/{name}")
        before, due = store.read().count(), merge_replies_into_labels(part, store.read(), t.reviews).count()
        query = start_reply_merge(spark, read_reply_stream(spark, f"{work}/{name}"), t.reviews, store, f"{work}/checkpoint-{name}", True)
        query.awaitTermination()
        assert due and store.read().count() == before + due


class MeetingStore(LabelStore):
    """Commits a batch only when another one is about to be committed too."""

    meeting = threading.Barrier(2, timeout=120)

    def append(self, labels, batch_id=None):
        self.meeting.wait()
        return super().append(labels, batch_id)


def test_streamed_reviews_are_labelled_several_chunks_at_once(spark, tmp_path):
    # Reviews are made up for the test.
    reviews = spark.range(400).selectExpr(
        "id AS review_id", "DATE'2026-01-01' AS date", "'Balm' AS product", "3 AS rating", "concat('late ', id % 200) AS review_text")
    source = str(tmp_path / "source")
    reviews.select(*[F.col(f.name).cast(f.dataType) for f in REVIEWS.fields]).write.parquet(source)
    store = MeetingStore(spark, str(tmp_path / "labels")).create()
    query = start_review_labelling(
        spark, read_review_stream(spark, source), store, KeywordModel(), str(tmp_path / "checkpoint"), available_now=True, texts_per_chunk=50)
    query.awaitTermination()
    assert len(store.batches()) == 4
    assert sorted(r.review_id for r in store.read().collect()) == list(range(400))
