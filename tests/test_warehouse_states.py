"""What loads leave in the store: files of untouched months, histories, bookings, undone loads and erased data."""

import glob
import os
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier.sources import Sources, stage_orders

FIRST, SECOND, THIRD = (datetime(y, 12, 31, 23, 59, 59, tzinfo=timezone.utc) for y in (2023, 2024, 2025))


def rows(df):
    return sorted(map(str, df.collect()))


def test_load_writes_only_months_with_a_changed_row(spark, tiny_dir):
    wh = jobs.new_warehouse(spark, "months")
    staged = stage_orders(Sources(spark, tiny_dir))
    wh.merge_staged(staged, FIRST)
    before = {p["value"]: p["folder"] for p in wh.store.parts("f_order")}
    # made-up restatement: the orders of one month are finished on another day
    restated = F.when(F.date_format("order_created_date", "yyyy-MM") == "2023-05", F.lit(date(2024, 2, 1)))
    changed = staged.withColumn("order_completion_date", F.coalesce(restated, "order_completion_date"))
    wh.merge_staged(changed, SECOND)
    after = {p["value"]: p["folder"] for p in wh.store.parts("f_order")}
    assert {m for m in after if after[m] != before[m]} == {"2023-05"} and len(after) > 20
    since = wh.fact(since=FIRST)
    assert {r[0] for r in since.select("order_month").distinct().collect()} == {"2023-05"}
    assert wh.fact().count() == sum(p["rows"] for p in wh.store.parts("f_order"))


def test_return_to_an_earlier_load(spark, tiny_dir):
    wh, mart = jobs.refreshed_mart(spark, tiny_dir, [FIRST, SECOND], "return")
    state = lambda: [rows(df) for df in (wh.fact(), wh.craftsmen(), wh.products(), wh.customers(), wh.quarantine(), mart.mart(), mart.log())]
    second = state()
    wh.load(Sources(spark, tiny_dir), load_ts=THIRD, cutoff=THIRD)
    mart.refresh(wh)
    third = state()
    wh.return_to(SECOND)
    assert state() == second != third
    version = wh.store.version()
    wh.return_to(SECOND)
    assert wh.store.version() == version
    wh.load(Sources(spark, tiny_dir), load_ts=THIRD, cutoff=THIRD)
    assert state()[:5] == third[:5]
    with pytest.raises(ValueError, match="no state"):
        wh.return_to(FIRST + timedelta(days=1))


def stored_values(root):
    """Every text and date in any file of a store."""
    out = set()
    for path in glob.glob(f"{root.removeprefix('file:')}/**/*.parquet", recursive=True):
        for column in pq.ParquetFile(path).read().columns:
            out |= set(map(str, column.unique().to_pylist()))
    return out
