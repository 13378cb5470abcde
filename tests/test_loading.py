"""Loading CSV deliveries: what the audit reads, and deliveries that can't be loaded."""

import datetime as dt
from decimal import Decimal

import pytest

from adlens.plans import loading
from adlens.sources.csv import write_csv
from adlens.sources.schemas import SCHEMAS
from adlens.sources.store import new_work_dir, read_stored

DAY = dt.date(2024, 5, 1)
# Made up for the test: nulls, repeated keys and rows, and texts that CSV readers tend to damage.
ROWS = {
    "reviews": [
        (1, DAY, "lamp", 5, ' two\nlines, "quoted" '), (1, DAY, "lamp", 5, ' two\nlines, "quoted" '),
        (2, DAY, None, 9, ""), (None, None, "lamp", None, None),
    ],
    "daily_performance": [
        (DAY, 7, 10, 1, Decimal("1.50"), 0, None, None), (DAY, 7, 10, 1, Decimal("1.50"), 0, None, None),
        (None, None, None, None, None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", ROWS)
def test_delivery_is_parsed_once_and_audited_before_it_is_seen(spark, monkeypatch, name):
    work, audited = new_work_dir(spark, "test-load"), []
    rows = spark.createDataFrame(ROWS[name], SCHEMAS[name])
    write_csv(rows, f"{work}/delivery")

    def check(frames, names):
        audited.extend(frames[name].inputFiles())
        assert read_stored(spark, f"{work}/warehouse/{name}", SCHEMAS[name]) is None
        return loading_check(frames, names)

    loading_check = loading.check_constraints
    monkeypatch.setattr(loading, "check_constraints", check)
    loaded = loading.load_table(spark, f"{work}/delivery", name, f"{work}/warehouse")
    assert audited and all(path.endswith(".parquet") for path in audited)
    assert loaded.rows == len(ROWS[name])
    assert sorted(loaded.table.collect(), key=repr) == sorted(rows.collect(), key=repr)
    assert sorted(loaded.audit.collect()) == sorted(loading_check({name: rows}).collect())


@pytest.mark.parametrize("name", ROWS)
def test_delivery_that_fails_leaves_neither_table_nor_audit(spark, monkeypatch, name):
    work = new_work_dir(spark, "test-load")
    write_csv(spark.createDataFrame([("no date", "x")], "date string, other string"), f"{work}/damaged")
    write_csv(spark.createDataFrame(ROWS[name], SCHEMAS[name]), f"{work}/delivery")
    with pytest.raises(Exception):
        loading.load_table(spark, f"{work}/damaged", name, f"{work}/warehouse")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(loading, "check_constraints", lambda *given: (_ for _ in ()).throw(KeyboardInterrupt))
        loading.load_table(spark, f"{work}/delivery", name, f"{work}/warehouse")
    for table in (name, f"_audit_{name}"):
        assert read_stored(spark, f"{work}/warehouse/{table}", SCHEMAS[name]) is None


def test_loading_facts_does_not_audit_campaigns_again(spark, monkeypatch):
    # Made up for the test: a repeated and a missing campaign id, which the facts' audit must not count.
    campaigns = [(7, None, "spring", None, DAY, None, None)] * 2 + [(None, None, "autumn", None, DAY, None, None)]
    facts = [(DAY, 7, 1, 1, Decimal(1), 0, None, None), (DAY, 8, 1, 1, Decimal(1), 0, None, None)]
    work, plans, check = new_work_dir(spark, "test-load"), [], loading.check_constraints

    def planned(*given):
        plans.append((audit := check(*given))._jdf.queryExecution().optimizedPlan().toString())
        return audit

    monkeypatch.setattr(loading, "check_constraints", planned)
    for name, rows in (("campaigns", campaigns), ("daily_performance", facts)):
        write_csv(spark.createDataFrame(rows, SCHEMAS[name]), f"{work}/{name}")
        loaded = loading.load_table(spark, f"{work}/{name}", name, f"{work}/warehouse")
    violations = {(r.table_name, r.rule, r.column_name): r.violations for r in loaded.audit.collect()}
    assert {table for table, *_ in violations} == {"daily_performance"}
    assert {rule: n for (_, rule, _), n in violations.items() if rule != "not_null"} == {"foreign_key": 1, "unique_grain": 0}
    assert plans[1].count("Relation ") == 2, plans[1]
