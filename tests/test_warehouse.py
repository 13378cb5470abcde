"""From files to reports: repeated and interrupted runs, the commands, and tables by name."""

import pytest

from adlens.__main__ import main
from adlens.models.stub import KeywordModel
from adlens.operators.labelling import merge_replies_into_labels
from adlens.operators.reviews import complaint_topics
from adlens.plans import labelling, reports, warehouse
from adlens.sources.csv import write_csv
from adlens.sources.store import Fs, new_work_dir
from adlens.sources.tables import Tables, read_table

FILES = ("campaigns", "daily_performance", "reviews")


@pytest.fixture(scope="module")
def files(spark, odd):
    work = new_work_dir(spark, "test-files")
    paths = {name: f"{work}/{name}" for name in FILES}
    for name, path in paths.items():
        write_csv(read_table(spark, odd, name), path)
    return paths


def run(spark, odd, files, folder):
    t = Tables(spark, odd)
    merge = lambda reviews, store: labelling.merge_replies(spark, t.model_replies, reviews, store)
    return sorted(warehouse.files_to_reports(spark, folder, files, merge, t.labels).collect(), key=repr)


@pytest.fixture(scope="module")
def whole(spark, odd, files):
    folder = new_work_dir(spark, "test-warehouse")
    return folder, run(spark, odd, files, folder)


def test_values_are_those_of_the_reports(spark, odd, whole):
    t = Tables(spark, odd)
    t_labels = t.labels.unionByName(merge_replies_into_labels(t.model_replies, t.labels, t.reviews))
    expected = []
    for name in warehouse.ANALYSES:
        report = complaint_topics(t_labels) if name == "complaint_topics" else getattr(reports, name)(spark, odd)
        for row in report.collect():
            item = None if row[0] is None else str(row[0])
            expected += [(name, item, metric, row[metric]) for metric in report.columns[1:]]
    key = lambda r: (r[0], str(r[1]), r[2])
    assert sorted(map(tuple, whole[1]), key=key) == sorted(expected, key=key)


def test_second_run_changes_nothing(spark, odd, files, whole):
    folder, first = whole
    counts = {name: read_table(spark, folder, name).count() for name in (*FILES, "review_labels")}
    assert run(spark, odd, files, folder) == first
    assert counts == {name: read_table(spark, folder, name).count() for name in (*FILES, "review_labels")}
    assert {r["rows"] for r in warehouse.load_files(spark, folder, files).collect()} == {0}


@pytest.mark.parametrize("commits", [1, 3, 5, 7])
def test_stopped_run_can_be_repeated(spark, odd, files, whole, monkeypatch, commits):
    folder, publish, done = new_work_dir(spark, "test-warehouse"), Fs.publish, []

    def stop_after(self, src, dst):
        if len(done) == commits:
            raise KeyboardInterrupt
        done.append(dst)
        return publish(self, src, dst)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Fs, "publish", stop_after)
        run(spark, odd, files, folder)
    assert run(spark, odd, files, folder) == whole[1]


def test_commands(spark, files, capsys, monkeypatch):
    folder = new_work_dir(spark, "test-commands")
    options = [part for name, path in files.items() for part in (f"--{name.replace('_', '-')}", path)]
    monkeypatch.setattr("adlens.__main__.configured_model", lambda spark: KeywordModel())
    main(["load", folder, *options])
    main(["label", folder])
    main(["report", folder])
    main(["channel_roas", folder])
    for name in ("reviews", "report_channel_roas"):
        spark.catalog.dropTempView(name)
    capsys.readouterr()
    main(["sql", folder, "SELECT count(DISTINCT review_id) = (SELECT count(*) FROM review_labels) AS same FROM reviews WHERE review_text IS NOT NULL"])
    main(["sql", folder, "SELECT roas FROM report_channel_roas"])
    out = capsys.readouterr().out
    assert "true" in out and "roas" in out
