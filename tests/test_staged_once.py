"""Jobs that need staged orders next to their warehouse stage them once and load what they have."""

import pytest

from atelier import jobs
from atelier.plans.store import TableStore
from atelier.sources import staging


@pytest.mark.parametrize("job", [jobs.lookup_surrogate_keys, jobs.trace_orders])
def test_each_order_table_is_reduced_once(spark, tiny_dir, monkeypatch, job):
    calls, latest = [], staging.latest_rows
    monkeypatch.setattr(staging, "latest_rows", lambda orders: calls.append(1) or latest(orders))
    assert job(spark, tiny_dir).count()
    assert len(calls) == 4


def test_written_orders_are_not_written_again(spark, tiny_dir, monkeypatch):
    copies, fix = [], TableStore.fix

    def counted(store, df):
        copies.extend([1] if {"order_month", "craftsman_email"} <= set(df.columns) else [])
        return fix(store, df)

    monkeypatch.setattr(TableStore, "fix", counted)
    assert {(r["restamped"], r["changed_ids"]) for r in jobs.reload_idempotent(spark, tiny_dir).collect()} == {(0, 0)}
    # the rejects of both loads, and nothing else
    assert len(copies) == 2
