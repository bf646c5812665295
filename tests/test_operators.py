"""Generic operators: surrogate keys, snapshots, merges, constraints."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from atelier.operators.resolve import resolve_candidates
from atelier.operators.surrogate import number_rows
from atelier.operators.upsert import upsert
from atelier.plans.store import TableStore, new_run_dir

TS1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
TS2 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def test_number_rows_equals_row_number_over_key(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5003).cast("string").alias("k"), "id")
    numbered = number_rows(df, ["k"], "sid", start=100)
    expected = df.withColumn("sid", F.row_number().over(Window.orderBy("k")) + 100)
    got = {r["k"]: r["sid"] for r in numbered.collect()}
    want = {r["k"]: r["sid"] for r in expected.collect()}
    assert got == want


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert number_rows(df, ["k"], "sid").count() == 0


def test_incomplete_snapshot_is_invisible(spark):
    store = TableStore(spark, new_run_dir(spark, "store"))
    schema = T.StructType([T.StructField("x", T.LongType())])
    store.write("t", spark.range(3).select(F.col("id").alias("x")), schema)
    # a later write that stopped before committing: files but no _SUCCESS marker
    broken = os.path.join(store.root.replace("file:", ""), "t", "v=000002")
    spark.range(10).select(F.col("id").alias("x")).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert store.read("t", schema).count() == 3
    # the next write goes past the broken folder and becomes current
    store.write("t", spark.range(5).select(F.col("id").alias("x")), schema)
    assert store.read("t", schema).count() == 5


def test_upsert_updates_inserts_keeps_and_stamps_only_changes(spark):
    schema = "id long, k string, a string, load_dttm timestamp"
    target = spark.createDataFrame(
        [(1, "a", "x", TS1), (2, "b", "y", TS1), (3, "c", "z", TS1)], schema
    )
    # made-up batch: 'a' unchanged, 'b' becomes NULL, 'd' is new; 'c' is absent
    batch = spark.createDataFrame([("a", "x"), ("b", None), ("d", "w")], "k string, a string")
    out = {r["k"]: r for r in upsert(target, batch, ["k"], ["a"], TS2, id_col="id").collect()}
    assert out["a"]["a"] == "x" and out["a"]["load_dttm"].replace(tzinfo=None) == TS1.replace(tzinfo=None)
    assert out["b"]["a"] is None and out["b"]["id"] == 2
    assert out["c"]["a"] == "z" and out["c"]["id"] == 3
    assert out["d"]["id"] == 4
    restamped = {k for k, r in out.items() if r["load_dttm"].replace(tzinfo=None) == TS2.replace(tzinfo=None)}
    assert restamped == {"b", "d"}


def test_resolve_keeps_greatest_tuple_with_nulls_lowest(spark):
    rows = spark.createDataFrame(
        [("k", None, 5), ("k", "b", 1), ("k", "b", None), ("k", "a", 9), ("j", None, None)],
        "key string, a string, b int",
    )
    got = {r["key"]: (r["a"], r["b"], r["_candidates"]) for r in resolve_candidates(rows, ["key"], ["a", "b"]).collect()}
    assert got == {"k": ("b", 1, 4), "j": (None, None, 1)}
