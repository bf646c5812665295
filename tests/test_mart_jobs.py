"""The single steps of an incremental refresh, as jobs of their own."""

from datetime import timezone

from pyspark.sql import functions as F

from atelier import jobs
from atelier import schemas as S
from atelier.plans.mart import delta_rows
from atelier.plans.report import customer_report


def keys(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_changed_customers_and_their_report_rows(spark, tiny_dir):
    wh = jobs.warehouse_by_batch(spark, tiny_dir, [jobs.END_2023, jobs.END_2025], "expected")
    delta = delta_rows(wh.fact(), wh.customers(), wh.products(), jobs.END_2023).select("customer_id").distinct()
    touched = keys(delta, "customer_id")
    assert keys(jobs.changed_customers(spark, tiny_dir), "customer_id") == touched != set()

    report = customer_report(wh.fact(), wh.products(), wh.customers()).join(delta, "customer_id", "left_semi")
    new, updated = jobs.mart_insert_new(spark, tiny_dir), jobs.mart_update_existing(spark, tiny_dir)
    first = jobs.warehouse_by_batch(spark, tiny_dir, [jobs.END_2023], "first")
    had = keys(customer_report(first.fact(), first.products(), first.customers()), *S.REPORT_KEY)
    assert keys(new, *S.REPORT_KEY) == keys(report, *S.REPORT_KEY) - had
    assert keys(updated, *S.REPORT_KEY) == keys(report, *S.REPORT_KEY) & had
    assert keys(updated, "id")
    assert jobs.mart_differences(new.unionByName(updated.select(*S.REPORT_COLUMNS)), report).count() == 0


def test_watermarks(spark, tiny_dir):
    moments = lambda df: sorted(r[0].replace(tzinfo=timezone.utc) for r in df.collect())
    assert moments(jobs.read_watermark(spark, tiny_dir)) == [jobs.MID_2024]
    assert moments(jobs.advance_watermark(spark, tiny_dir)) == [jobs.END_2023, jobs.END_2025]


def test_dimensions_after_two_loads(spark, tiny_dir):
    final = jobs.load_warehouse(spark, tiny_dir)
    for job, key, attributes in [
        (jobs.upsert_craftsman_dim, S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS),
        (jobs.upsert_customer_dim, S.CUSTOMER_KEY, S.CUSTOMER_ATTRS),
    ]:
        merged = job(spark, tiny_dir)
        # every person still ordering has the attributes that a load from empty gives
        assert keys(final.select(*key, *attributes).distinct(), *key, *attributes) <= keys(merged, *key, *attributes)
        assert keys(merged, merged.columns[0]) == {(i,) for i in range(1, merged.count() + 1)}


def test_original_refresh_multiplies_known_customers(spark, tiny_dir):
    mart = jobs.refresh_mart_literal(spark, tiny_dir)
    assert keys(mart, "id")
    repeated = mart.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_distinct("report_period").alias("periods"))
    assert repeated.where("n > 1 AND periods = 1").count() > 0


def test_new_source_adds_rows_of_every_table(spark, tiny_dir):
    added = jobs.add_source_to_warehouse(spark, tiny_dir)
    assert {r.table_name for r in added.where("action = 'insert'").collect()} >= {"d_customer", "f_order"}
    assert added.count() == added.distinct().count()
