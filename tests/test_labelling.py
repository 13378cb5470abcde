"""Reply parsing, prompts, the label store and the labelling jobs' laws."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.functions.labels import PROMPT_PREFIX, PROMPT_SUFFIX, parse_reply_text
from adlens.models.chat import ChatModel, NoAnswer
from adlens.models.stub import KeywordModel
from adlens.operators import labelling as ops
from adlens.plans import labelling as jobs
from adlens.sources.store import LabelStore, new_work_dir
from adlens.sources.tables import Tables, read_table

# Model replies below are made up for the test.
REPLY_CASES = [
    ('{"sentiment":"Positive","topic":"PRICE","x":1}', "positive", "price", "ok"),
    ('{"sentiment":"neutral","topic":"scent"}', "neutral", "scent", "off_vocabulary"),
    ('{"sentiment":"negative ","topic":"price"}', "negative ", "price", "off_vocabulary"),
    ('{"sentiment":"negative"}', None, None, "invalid"),
    ('{"sentiment":5,"topic":["price"]}', None, None, "invalid"),
    ("not json", None, None, "invalid"),
    ("", None, None, "invalid"),
    ('{"sentiment":"a","topic":"b"} trailing', None, None, "invalid"),
    ('```json\n{"sentiment":"positive","topic":"price"}\n```', None, None, "invalid"),
    ('{"sentiment":"negative","sentiment":"positive","topic":"other"}', "positive", "other", "ok"),
    ('  {"sentiment":"positive","topic":"other"}\n', "positive", "other", "ok"),
    ('{"Sentiment":"positive","topic":"other"}', None, None, "invalid"),
    ('{"sentiment":null,"topic":"other"}', None, None, "invalid"),
    ('[{"sentiment":"positive","topic":"other"}]', None, None, "invalid"),
    ('{"sentiment": "positive", "topic": "price"', None, None, "invalid"),
]


def test_parse_reply_cases(spark):
    df = spark.createDataFrame(
        [(i, 100 + i, r) for i, (r, *_) in enumerate(REPLY_CASES)], "reply_id long, review_id long, reply string"
    )
    got = {r.reply_id: (r.sentiment, r.topic, r.status) for r in ops.parse_labels(df).collect()}
    for i, (_, s, t, status) in enumerate(REPLY_CASES):
        assert got[i] == (s, t, status), REPLY_CASES[i]


def _brute_force(reply):
    try:
        obj = json.loads(reply)
    except Exception:
        return None, None, "invalid"
    if not isinstance(obj, dict) or not isinstance(obj.get("sentiment"), str) or not isinstance(obj.get("topic"), str):
        return None, None, "invalid"
    s, t = obj["sentiment"].lower(), obj["topic"].lower()
    ok = s in ("positive", "negative") and t in ("shipping", "quality", "price", "support", "other")
    return s, t, "ok" if ok else "off_vocabulary"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_labels_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.reply_id: (r.sentiment, r.topic, r.status) for r in jobs.parse_labels(spark, root).collect()}
    replies = pd.read_parquet(f"{root}/model_replies.parquet")
    for reply_id, reply in zip(replies.reply_id, replies.reply):
        assert got[reply_id] == _brute_force(reply), reply


def test_build_prompts_laws(spark, sf0001):
    prompts = jobs.build_prompts(spark, sf0001).toPandas()
    texts = read_table(spark, sf0001, "reviews").dropDuplicates(["review_id"]).toPandas().set_index("review_id")
    overhead = {len(p) - len(texts.loc[i, "review_text"]) for i, p in zip(prompts.review_id, prompts.prompt)}
    assert overhead == {len(PROMPT_PREFIX) + len(PROMPT_SUFFIX)}
    for i, p in zip(prompts.review_id, prompts.prompt):
        assert texts.loc[i, "review_text"] in p
    assert "rating" not in PROMPT_PREFIX + PROMPT_SUFFIX


def test_merge_and_run_counts_agree(spark, sf001):
    counts = jobs.label_run_counts(spark, sf001).first()
    merged = jobs.merge_replies_into_labels(spark, sf001)
    assert merged.count() == counts.labelled
    assert merged.select("review_id").distinct().count() == counts.labelled
    assert counts.pending == counts.labelled + counts.rejected + counts.unanswered


def test_merge_twice_inserts_nothing(spark, sf001):
    store = LabelStore(spark, new_work_dir(spark, "test-labels")).create(read_table(spark, sf001, "review_labels"))
    replies, reviews = read_table(spark, sf001, "model_replies"), read_table(spark, sf001, "reviews")
    _, first = jobs.merge_replies(spark, replies, reviews, store)
    _, second = jobs.merge_replies(spark, replies, reviews, store)
    assert first > 0 and second == 0


class CountingModel(KeywordModel):
    """Keyword labels, recording every prompt it is asked about in a shared file."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, prompts):
        with open(self.log_path, "a", encoding="utf-8") as log:
            for p in prompts:
                log.write(json.dumps(p) + "\n")
        return super().__call__(prompts)


def test_incremental_labelling_laws(spark, sf001, tmp_path):
    store = LabelStore(spark, new_work_dir(spark, "test-labels")).create(read_table(spark, sf001, "review_labels"))
    reviews = read_table(spark, sf001, "reviews")
    log = tmp_path / "calls.jsonl"
    run = jobs.label_incrementally(spark, reviews, store, CountingModel(str(log)), texts_per_chunk=700)
    calls = [json.loads(x) for x in log.read_text().splitlines()]
    assert len(calls) == len(set(calls)) == run.sent_texts
    added = store.read([b for b in store.batches() if b != "initial"])
    assert added.count() == added.select("review_id").distinct().count() == run.labelled
    pending_with_text = ops.pending_reviews(reviews, read_table(spark, sf001, "review_labels")).where(
        F.col("review_text").isNotNull()
    )
    assert run.labelled + run.rejected == pending_with_text.count()
    log.write_text("")
    again = jobs.label_incrementally(spark, reviews, store, CountingModel(str(log)))
    assert again.labelled == 0
    assert log.read_text() == "" or again.rejected > 0


def test_resumed_run_equals_uninterrupted(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    initial = read_table(spark, sf001, "review_labels")

    class Broken:
        def __call__(self, prompts):
            raise RuntimeError("model server lost")

    resumed = LabelStore(spark, new_work_dir(spark, "test-labels")).create(initial)
    jobs.label_incrementally(spark, reviews, resumed, KeywordModel(), texts_per_chunk=500, max_chunks=2)
    with pytest.raises(Exception):
        jobs.label_incrementally(spark, reviews, resumed, Broken(), texts_per_chunk=500)
    jobs.label_incrementally(spark, reviews, resumed, KeywordModel(), texts_per_chunk=500)
    whole = LabelStore(spark, new_work_dir(spark, "test-labels")).create(initial)
    jobs.label_incrementally(spark, reviews, whole, KeywordModel())
    a, b = resumed.read(), whole.read()
    assert a.count() == a.select("review_id").distinct().count() + (initial.count() - initial.distinct().count())
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_pending_rows_are_stored_by_chunk(spark, tmp_path):
    # Reviews are made up for the test.
    rows = [(i, f"text {i % 300}") for i in range(600)] + [(1, "text 1"), (600, None)]
    pending = ops.with_text_key(spark.createDataFrame(rows, "review_id long, review_text string"))
    run = jobs.run_labelling(spark, pending, lambda labels, batch_id: labels.count(), KeywordModel(), texts_per_chunk=60, work_dir=str(tmp_path / "work"))
    assert (run.pending, run.without_text, run.sent_texts, run.labelled, run.chunks_done) == (601, 1, 300, 600, 5)
    for part in ("reviews", "texts"):
        assert len(list((tmp_path / "work" / part).glob("chunk=*"))) == 5


def test_run_that_ends_early_stores_only_its_own_chunks(spark, tmp_path):
    # Reviews are made up for the test.
    reviews = spark.createDataFrame([(i, f"text {i % 300}") for i in range(600)], "review_id long, review_text string")
    work = tmp_path / "work"
    run = jobs.run_labelling(
        spark, ops.with_text_key(reviews), lambda labels, batch_id: labels.count(), KeywordModel(), texts_per_chunk=60, max_chunks=2, work_dir=str(work))
    assert (run.pending, run.chunks, run.chunks_done) == (600, 5, 2)
    assert 0 < run.sent_texts < 300 and run.labelled == 2 * run.sent_texts
    for part in ("reviews", "texts"):
        assert sorted(p.name for p in (work / part).glob("chunk=*")) == ["chunk=0", "chunk=1"]


def test_chunks_at_once_label_like_one_by_one(spark, tmp_path):
    # Reviews are made up for the test.
    texts = ["Late parcel", "Great price", "relevant", "my_late", "smells bad", ""]
    reviews = spark.createDataFrame([(i, f"{texts[i % 6]} {i % 40}") for i in range(200)], "review_id long, review_text string")
    found = []
    for at_once in (1, 3):
        store = LabelStore(spark, new_work_dir(spark, "test-labels")).create()
        run = jobs.relabel_all(spark, reviews, store, KeywordModel(), texts_per_chunk=35, chunks_at_once=at_once)
        assert run.labelled == 200 and run.chunks_done == run.chunks > 3
        found.append(sorted(map(tuple, store.read().collect())))
    assert found[0] == found[1]


def test_relabel_swaps_only_when_complete(spark, sf0001):
    initial = read_table(spark, sf0001, "review_labels")
    store = LabelStore(spark, new_work_dir(spark, "test-labels")).create(initial)
    before = sorted(map(tuple, store.read().collect()))
    builder = store.begin_generation()
    builder.append(initial.limit(3))
    assert sorted(map(tuple, store.read().collect())) == before
    builder.commit()
    assert store.read().count() == 3
    reviews = read_table(spark, sf0001, "reviews")
    jobs.relabel_all(spark, reviews, store, KeywordModel())
    new = store.read()
    ids = reviews.where("review_text IS NOT NULL").select("review_id").distinct()
    assert new.count() == new.select("review_id").distinct().count() == ids.count()


def test_classify_reviews_equal_texts_equal_rows(spark, sf001):
    out = jobs.classify_reviews(spark, sf001).toPandas()
    texts = read_table(spark, sf001, "reviews").dropDuplicates(["review_id"]).toPandas().set_index("review_id")
    out["text"] = texts.loc[out.review_id, "review_text"].to_numpy()
    assert (out.groupby("text")[["sentiment", "topic", "status"]].nunique() <= 1).all().all()
    assert set(out.status) <= {"ok", "off_vocabulary", "invalid"}
    assert ((out.status == "invalid") == out.sentiment.isna()).all()


def test_chat_model_with_fake_transport():
    sent = []

    def transport(url, body, timeout):
        sent.append((url, json.loads(body)))
        return json.dumps({"message": {"content": '{"sentiment": "positive", "topic": "other"}'}}).encode()

    model = ChatModel("http://model-host:11434", "some-model", transport=transport)
    assert model(["p1", "p2"]) == ['{"sentiment": "positive", "topic": "other"}'] * 2
    url, body = sent[0]
    assert url == "http://model-host:11434/api/chat"
    assert body["format"] == "json" and body["options"]["temperature"] == 0
    assert body["messages"] == [{"role": "user", "content": "p1"}]


def refuse(url, body, timeout):
    raise OSError("connection refused")


def test_silent_model_raises():
    model = ChatModel("http://model-host:11434", "some-model", retries=2, backoff=0, transport=refuse)
    with pytest.raises(NoAnswer):
        model(["p"])


def test_silent_model_leaves_stored_labels(spark, sf0001):
    initial = read_table(spark, sf0001, "review_labels")
    reviews = read_table(spark, sf0001, "reviews")
    silent = ChatModel("http://model-host:11434", "some-model", retries=0, backoff=0, transport=refuse)
    store = LabelStore(spark, new_work_dir(spark, "test-labels")).create(initial)
    for job in (jobs.relabel_all, jobs.label_incrementally):
        with pytest.raises(Exception, match="no answer"):
            job(spark, reviews, store, silent)
        assert store.read().count() == initial.count()


def test_constants_outside_json_are_rejected():
    for value in ("NaN", "Infinity", "-Infinity"):
        assert parse_reply_text('{"sentiment":"positive","topic":"price","x":%s}' % value) == (None, None)


def test_merge_parses_each_reply_once(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = ops.merge_replies_into_labels(t.model_replies, t.labels, t.reviews)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_reply_status_summary_by_hand(spark):
    # Model replies are made up for the test.
    good, odd_topic = '{"sentiment":"positive","topic":"price"}', '{"sentiment":"positive","topic":"scent"}'
    replies = [(1, "a", good), (1, "a", good), (2, "a", odd_topic), (3, "b", "no"), (3, "b", '{"sentiment":NaN}'), (4, "b", good)]
    df = spark.createDataFrame(replies, "review_id long, model string, reply string")
    got = [(r.model, r.status, r.replies, r.reviews, float(r.share_pct)) for r in ops.reply_status_summary(df).collect()]
    assert got == [("a", "off_vocabulary", 1, 1, 33.3), ("a", "ok", 2, 1, 66.7), ("b", "invalid", 2, 1, 66.7), ("b", "ok", 1, 1, 33.3)]


def test_pending_reviews_are_found_in_one_reading(spark):
    # Made up for the test: a review without an id, copies that differ, and missing and empty texts.
    rows = [(None, "late"), (1, "late"), (2, "late"), (2, "late"), (3, "late"), (3, "broken"), (4, None), (5, "")]
    reviews = spark.createDataFrame(rows, "review_id bigint, review_text string")
    labels = spark.createDataFrame([(1,), (1,), (None,)], "review_id bigint")
    pending, texts = ops.pending_reviews(reviews, labels), ops.pending_texts(reviews, labels)
    assert set(map(tuple, pending.collect())) == {(2, "late"), (3, "late"), (3, "broken"), (4, None), (5, "")}
    assert pending.count() == 5
    assert list(map(tuple, texts.collect())) == [("late", 2, 2, 4), ("broken", 1, 3, 6), ("", 1, 5, 0)]
    assert ops.pending_reviews(reviews.limit(0), labels).count() == 0
    plan = texts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("LogicalRDD") == 2, plan
