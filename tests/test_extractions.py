"""Orders at several cutoffs from one reading of the extraction logs, and loads limited to what moved between them."""

import time

from pyspark.sql import functions as F

from atelier import jobs
from atelier.plans.mart import Mart
from atelier.plans.store import Draft, TableStore, micros, new_run_dir
from atelier.plans.warehouse import DIMENSIONS, Warehouse
from atelier.sources import Extractions, Sources, stage_orders


def test_extractions_give_the_orders_of_any_cutoff(spark, tiny_dir):
    sources = Sources(spark, tiny_dir)
    extractions = Extractions(sources, jobs.END_2025)
    for cutoff in (jobs.END_2023, jobs.MID_2024, jobs.END_2025):
        staged = stage_orders(sources, cutoff)
        kept = extractions.at(cutoff).distinct()
        assert staged.exceptAll(kept).isEmpty() and kept.exceptAll(staged).isEmpty()


def test_load_of_what_moved_equals_a_whole_load(spark, tiny_dir):
    sources, cutoffs = Sources(spark, tiny_dir), [jobs.END_2023, jobs.MID_2024, jobs.END_2025]
    moved, whole = jobs.new_warehouse(spark, "moved"), jobs.new_warehouse(spark, "whole")
    jobs.load_each(moved, Extractions(sources, jobs.END_2025), cutoffs)
    for cutoff in cutoffs:
        whole.load(sources, load_ts=cutoff, cutoff=cutoff)
    for read in [lambda wh, d=d: wh.dimension(d) for d in DIMENSIONS] + [lambda wh: wh.fact(), lambda wh: wh.quarantine()]:
        assert sorted(map(str, read(moved).collect())) == sorted(map(str, read(whole).collect()))
    columns = ["load_dttm", "table_name", "inserted", "updated", "removed", "rejected"]
    assert sorted(moved.load_report().select(*columns).collect()) == sorted(whole.load_report().select(*columns).collect())
    # the last load looked at fewer facts than the warehouse has
    looked_at = moved.load_report().where((F.col("load_dttm") == F.lit(jobs.END_2025)) & (F.col("table_name") == "f_order")).first().kept
    assert 0 < looked_at < moved.fact().count()


def test_next_load_is_worked_out_while_the_last_one_is_used(spark, tiny_dir):
    cutoffs = [jobs.END_2023, jobs.MID_2024, jobs.END_2025]
    wh, seen = jobs.new_warehouse(spark, "ahead"), []

    def use(cutoff):
        deadline = time.monotonic() + 120
        while len(wh.store._names("f_order")) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        loads = wh.store.manifest()["loads"]
        seen.append((len(wh.store._names("f_order")), len(loads), max(r["at"] for r in loads)))

    jobs.load_each(wh, Extractions(Sources(spark, tiny_dir), jobs.END_2025), cutoffs, use)
    # the second load's facts are there, but not current yet
    assert seen[0][0] >= 2
    assert [s[1:] for s in seen] == [(4 * n, micros(cutoff)) for n, cutoff in enumerate(cutoffs, 1)]
    wh.store.drop_history()
    assert not [n for n in wh.store._names("_work") if n]


def test_report_is_recomputed_before_its_load_is_current(spark, tiny_dir):
    wh = jobs.new_warehouse(spark, "early")
    mart = Mart(wh.store)
    mart.recreate()
    refresh = mart.refreshes()
    deliveries = jobs.deliveries_at(spark, tiny_dir, [jobs.END_2023, jobs.END_2025])
    for cutoff in deliveries.cutoffs:
        before = wh.store.version()
        draft = Warehouse(Draft(wh.store))
        draft.load_delivery(deliveries, cutoff)
        update = refresh(Warehouse(Draft(draft.store)))
        assert wh.store.version() == before
        wh.store.publish_all(draft.store.taken())
        update()
        assert mart.watermark() == cutoff
    rebuilt = Mart(TableStore(spark, new_run_dir(spark, "rebuilt")))
    rebuilt.rebuild(wh)
    assert rebuilt.mart().count() == mart.mart().count() > 0
    assert jobs.mart_differences(mart.mart(), rebuilt.mart()).isEmpty()
