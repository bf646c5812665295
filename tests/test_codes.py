"""Codes in place of natural keys: same ids as by the keys themselves, and keys where codes can't be told apart."""

import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier import schemas as S
from atelier.operators import codes
from atelier.plans import warehouse
from atelier.sources import Sources, split_rejects, stage_orders

IDS = [*S.FACT_ID_KEY, *S.FACT_ATTRS]


def rows(df):
    return sorted(map(str, df.collect()))


def same_code(key):
    return F.lit(7).cast("long")


def test_ids_are_found_by_codes_unless_two_keys_share_one(spark, tiny_dir, monkeypatch):
    wh = jobs.loaded_warehouse(spark, tiny_dir, "codes")
    orders = split_rejects(stage_orders(Sources(spark, tiny_dir)))[0]
    expected = rows(warehouse.lookup_ids(orders, wh.craftsmen(), wh.products(), wh.customers()).select(*IDS))
    monkeypatch.setattr(warehouse, "FEW_KEYS", 0)
    by_code = wh.with_ids(orders).select(*IDS)
    assert "_craftsman" in by_code._jdf.queryExecution().analyzed().toString()
    assert rows(by_code) == expected
    monkeypatch.setattr(codes, "code", same_code)
    by_key = wh.with_ids(orders).select(*IDS)
    assert "_craftsman" not in by_key._jdf.queryExecution().analyzed().toString()
    assert rows(by_key) == expected


@pytest.mark.parametrize("clash", [False, True])
def test_deliveries_carry_names_only_if_codes_clash(spark, tiny_dir, monkeypatch, clash):
    if clash:
        monkeypatch.setattr(codes, "code", same_code)
    found = jobs.deliveries_at(spark, tiny_dir, [jobs.END_2023, jobs.END_2025])
    assert ("product_description" in found.batch("f_order", jobs.END_2025).columns) == clash
    wh = jobs.new_warehouse(spark, "coded")
    for cutoff in found.cutoffs:
        wh.load_delivery(found, cutoff)
    whole = jobs.new_warehouse(spark, "whole")
    for cutoff in found.cutoffs:
        whole.load(Sources(spark, tiny_dir), load_ts=cutoff, cutoff=cutoff)
    assert rows(wh.fact()) == rows(whole.fact())


def test_null_in_a_key_has_no_code(spark):
    people = spark.createDataFrame([("Ann", None), ("Ann", "a@example.org")], "customer_name string, customer_email string")
    assert [r[0] is None for r in people.select(codes.code(S.CUSTOMER_KEY)).collect()] == [True, False]
