"""A two-batch case small enough to check by hand.

Seven made-up orders of one system.  Batch 2 restates order 3 (now done)
and adds order 7.  Expected values follow the report's rules: sums and fees
rounded half-up once, the interpolated median over completed orders, the top
category per month and the top craftsman over all months with ties to the
smallest value, and status counts on the current status.
"""

from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.plans.mart import Mart
from atelier.plans.report import customer_report
from atelier.plans.store import TableStore, new_run_dir
from atelier.plans.warehouse import Warehouse
from atelier.sources import Sources
from atelier.sources.tables import TABLE_COLUMNS

T1 = datetime(2024, 3, 1, 10, tzinfo=timezone.utc)
T2 = datetime(2024, 3, 2, 10, tzinfo=timezone.utc)

# order, customer, craftsman, type, price, created, completed, status, extracted
ORDERS = [
    (1, 1, 10, "toys", "100.00", date(2024, 1, 5), date(2024, 1, 8), "done", T1),
    (2, 1, 10, "toys", "50.05", date(2024, 1, 10), date(2024, 1, 14), "done", T1),
    (3, 1, 11, "decor", "30.00", date(2024, 1, 20), None, "in-progress", T1),
    (4, 1, 11, "decor", "20.00", date(2024, 2, 2), None, "created", T1),
    (5, 2, 12, "toys", "10.00", date(2024, 1, 31), None, "delivery", T1),
    (6, 2, 13, "decor", "10.01", date(2024, 1, 31), None, None, T1),
    (3, 1, 11, "decor", "30.00", date(2024, 1, 20), date(2024, 1, 30), "done", T2),
    (7, 1, 11, "decor", "40.00", date(2024, 3, 1), None, "in progress", T2),
]


def wide_rows(spark):
    rows = []
    for order, customer, craftsman, kind, price, created, completed, status, extracted in ORDERS:
        rows.append(
            (
                order, created, completed, status,
                craftsman, f"craftsman {craftsman}", "Workshop Lane 1", date(1980, 1, 1), f"m{craftsman}@example.test",
                order, f"item {order}", f"handmade item {order}", kind, D(price),
                customer, f"customer {customer}", "Main St 1", date(1990, 1, 1), f"c{customer}@example.test",
                extracted,
            )
        )
    return spark.createDataFrame(rows, S.EXTRACTED_ORDER_ROW)


def empty(spark, name):
    from pyspark.sql import types as T

    fields = [T.StructField(c, S.EXPECTED_TYPES[c]) for c in TABLE_COLUMNS[name]]
    return spark.createDataFrame([], T.StructType(fields))


@pytest.fixture()
def sources(spark):
    frames = {n: empty(spark, n) for n in S.SOURCE_TABLES}
    frames["wide_orders"] = wide_rows(spark)
    return Sources(spark, None, frames)


def natural(mart_df, wh):
    """Mart rows keyed by customer name and period, craftsman by name."""
    crafts = wh.craftsmen().select(F.col("craftsman_id").alias("top_craftsman_id"), "craftsman_name")
    rows = mart_df.join(crafts, "top_craftsman_id").collect()
    out = {}
    for r in rows:
        out[(r["customer_name"], r["report_period"])] = (
            r["total_spent"], r["platform_earnings"], r["count_order"], r["avg_order_price"],
            r["median_time_order_completed"], r["top_product_category"], r["craftsman_name"],
            (r["count_order_created"], r["count_order_in_progress"], r["count_order_delivery"],
             r["count_order_done"], r["count_order_not_done"]),
        )
    return out


AFTER_1 = {
    ("customer 1", "2024-01"): (D("180.05"), D("18.01"), 3, D("60.02"), D("3.5"), "toys", "craftsman 10", (0, 1, 0, 2, 1)),
    ("customer 1", "2024-02"): (D("20.00"), D("2.00"), 1, D("20.00"), None, "decor", "craftsman 10", (1, 0, 0, 0, 1)),
    ("customer 2", "2024-01"): (D("20.01"), D("2.00"), 2, D("10.01"), None, "decor", "craftsman 12", (0, 0, 1, 0, 1)),
}
AFTER_2 = {
    ("customer 1", "2024-01"): (D("180.05"), D("18.01"), 3, D("60.02"), D("4.0"), "toys", "craftsman 11", (0, 0, 0, 3, 0)),
    ("customer 1", "2024-02"): (D("20.00"), D("2.00"), 1, D("20.00"), None, "decor", "craftsman 11", (1, 0, 0, 0, 1)),
    ("customer 1", "2024-03"): (D("40.00"), D("4.00"), 1, D("40.00"), None, "decor", "craftsman 11", (0, 1, 0, 0, 1)),
    ("customer 2", "2024-01"): (D("20.01"), D("2.00"), 2, D("10.01"), None, "decor", "craftsman 12", (0, 0, 1, 0, 1)),
}


def test_two_batches_refresh_the_mart(spark, sources):
    wh = Warehouse(TableStore(spark, new_run_dir(spark, "golden")))
    mart = Mart(wh.store)
    mart.recreate()

    wh.load(sources, load_ts=T1, cutoff=T1)
    first = mart.refresh(wh)
    assert natural(mart.mart(), wh) == AFTER_1
    assert first.inserted == 3
    ids_after_1 = {(r["customer_id"], r["report_period"]): r["id"] for r in mart.mart().collect()}

    wh.load(sources, load_ts=T2, cutoff=T2)
    second = mart.refresh(wh)
    assert natural(mart.mart(), wh) == AFTER_2
    assert second.inserted == 1
    ids_after_2 = {(r["customer_id"], r["report_period"]): r["id"] for r in mart.mart().collect()}
    for key, value in ids_after_1.items():
        assert ids_after_2[key] == value
    assert len(set(ids_after_2.values())) == len(ids_after_2)

    log = [r["load_dttm"] for r in mart.log().orderBy("id").collect()]
    assert len(log) == 2

    # nothing new: mart and log stay as they are
    third = mart.refresh(wh)
    assert third.new_watermark is None
    assert mart.log().count() == 2


def test_statuses_are_folded_before_the_merge(spark, sources):
    wh = Warehouse(TableStore(spark, new_run_dir(spark, "golden-status")))
    wh.load(sources, load_ts=T2, cutoff=T2)
    statuses = {r["order_status"] for r in wh.fact().collect()}
    assert "in-progress" not in statuses and "in progress" not in statuses
    assert "in_progress" in statuses


def test_all_ties_multiply_rows(spark, sources):
    wh = Warehouse(TableStore(spark, new_run_dir(spark, "golden-ties")))
    wh.load(sources, load_ts=T1, cutoff=T1)
    assert customer_report(wh.fact(), wh.products(), wh.customers()).count() == 3
    assert customer_report(wh.fact(), wh.products(), wh.customers(), ties="all").count() == 8


def test_reloading_a_batch_changes_nothing(spark, sources):
    wh = Warehouse(TableStore(spark, new_run_dir(spark, "golden-reload")))
    wh.load(sources, load_ts=T2, cutoff=T2)
    before = sorted(tuple(r) for r in wh.fact().collect())
    result = wh.load(sources, load_ts=datetime(2024, 3, 3, tzinfo=timezone.utc), cutoff=T2)
    after = sorted(tuple(r) for r in wh.fact().collect())
    assert before == after
    assert all(t["inserted"] == 0 and t["updated"] == 0 for t in result.tables.values())
