"""Incremental refresh against a full rebuild, and the report against the fact."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier import schemas as S
from atelier.plans.mart import Mart
from atelier.plans.report import customer_report
from atelier.plans.store import TableStore, new_run_dir
from atelier.plans.warehouse import QUARANTINE
from atelier.sources import Sources

CUTOFFS = [
    datetime(2023, 6, 30, 23, 59, 59, tzinfo=timezone.utc),
    datetime(2024, 6, 30, 23, 59, 59, tzinfo=timezone.utc),
    datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
]


def test_incremental_equals_rebuild_and_report(spark, tiny_dir):
    wh, mart = jobs.refreshed_mart(spark, tiny_dir, CUTOFFS, "incremental-test")
    rebuilt = Mart(TableStore(spark, new_run_dir(spark, "rebuilt-test")))
    rebuilt.rebuild(wh)
    assert jobs.mart_differences(mart.mart(), rebuilt.mart()).count() == 0
    report = customer_report(wh.fact(), wh.products(), wh.customers())
    assert jobs.mart_differences(mart.mart(), report).count() == 0
    ids = mart.mart().select("id")
    assert ids.count() == ids.distinct().count()
    assert mart.log().count() == len(CUTOFFS)
    recon = jobs.reconcile(mart.mart(), jobs.lines_of(wh)).collect()
    assert all(r["mart_spent"] == r["fact_spent"] and r["mart_orders"] == r["fact_orders"] for r in recon)


def test_rebuild_log_holds_the_newest_load_time(spark, tiny_dir):
    wh = jobs.warehouse_by_batch(spark, tiny_dir, CUTOFFS[:2], "rebuild-log")
    mart = Mart(wh.store)
    mart.rebuild(wh)
    assert [r["load_dttm"].replace(tzinfo=None) for r in mart.log().collect()] == [CUTOFFS[1].replace(tzinfo=None)]
    comments = {f.name: f.metadata.get("comment") for f in mart.mart().schema.fields}
    assert all(comments[c] for c in S.MART_COLUMNS)


def test_reload_of_the_same_batch_changes_nothing(spark, tiny_dir):
    rows = {r["table_name"]: r for r in jobs.reload_idempotent(spark, tiny_dir).collect()}
    assert set(rows) == {"d_craftsman", "d_product", "d_customer", "f_order"}
    for r in rows.values():
        assert r["rows_before"] == r["rows_after"] and r["restamped"] == 0 and r["changed_ids"] == 0


def test_repeated_load_leaves_rejects_and_report_alone(spark, tiny_dir):
    wh = jobs.new_warehouse(spark, "repeated-load")
    states = []
    for _ in range(2):
        wh.load(Sources(spark, tiny_dir), load_ts=CUTOFFS[2])
        states.append([sorted(map(str, df.collect())) for df in (wh.store.read("quarantine", QUARANTINE), wh.load_report())])
    assert states[0] == states[1] and states[0][0]


def test_refused_rebuild_keeps_the_old_mart(spark, tiny_dir):
    wh = jobs.warehouse_by_batch(spark, tiny_dir, CUTOFFS[:1], "refused-rebuild")
    mart = Mart(wh.store)
    mart.rebuild(wh)
    rows, log = mart.mart().count(), mart.log().collect()
    customers = wh.customers()
    wh.store.write("d_customer", customers.withColumn("customer_birthday", F.lit(None).cast("date")), customers.schema)
    with pytest.raises(Exception, match="customer_birthday"):
        mart.rebuild(wh)
    assert rows > 0 and mart.mart().count() == rows and mart.log().collect() == log


def test_delta_columns(spark, tiny_dir):
    delta = jobs.extract_delta(spark, tiny_dir)
    assert len(set(delta.columns)) == len(delta.columns) == 12
    assert delta.columns[-2:] == ["product_type", "report_period"] and delta.count() > 0


def test_rerun_after_stop_converges(spark, tiny_dir):
    stopped = jobs.rerun_after_stop(spark, tiny_dir)
    clean = jobs.refresh_mart(spark, tiny_dir, [jobs.END_2023, jobs.END_2025])
    assert jobs.mart_differences(stopped, clean).count() == 0


def test_surrogate_keys_are_gap_free_and_stable(spark, tiny_dir):
    keys = jobs.assign_surrogate_keys(spark, tiny_dir)
    ids = sorted(r["customer_id"] for r in keys.collect())
    assert ids == list(range(1, len(ids) + 1))
    first = keys.where("first_load").orderBy("customer_name", "customer_email").collect()
    assert [r["customer_id"] for r in first] == list(range(1, len(first) + 1))


def test_report_plan_has_no_python_or_cartesian_steps(spark, tiny_dir):
    wh = jobs.loaded_warehouse(spark, tiny_dir)
    plan = customer_report(wh.fact(), wh.products(), wh.customers())._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
