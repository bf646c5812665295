"""Onboarding a new source system into a warehouse loaded from the others.

The warehouse is first loaded from every system except the new one, then
all systems are merged together with a later load time.  Because matched rows
are restamped only when a value changed, the rows stamped with the second
load time are exactly what the new system added or changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import key_text
from atelier.operators.upsert import max_id
from atelier.plans.warehouse import DIMENSIONS, FACT_TABLE, Warehouse
from atelier.sources import Sources, union_all


def onboard_source(
    wh: Warehouse, sources: Sources, new_system: str, first_ts: datetime, second_ts: datetime
) -> DataFrame:
    """(table_name, key_text, action) for each row the new system inserted or changed."""
    others = [n for n in S.ORDER_TABLES if n != new_system]
    wh.load(sources, load_ts=first_ts, systems=others)
    before = {d.table: max_id(wh.dimension(d), d.id_col) for d in DIMENSIONS}
    before[FACT_TABLE] = max_id(wh.fact(), "order_id")
    wh.load(sources, load_ts=second_ts)

    stamp = F.lit(second_ts).cast("timestamp")

    def changes(df: DataFrame, table: str, id_col: str, key: list[str]) -> DataFrame:
        action = F.when(F.col(id_col) > F.lit(before[table]), F.lit("insert")).otherwise(F.lit("update"))
        return df.where(F.col("load_dttm") == stamp).select(
            F.lit(table).alias("table_name"), key_text(*key).alias("key_text"), action.alias("action")
        )

    parts = [changes(wh.dimension(d), d.table, d.id_col, d.key) for d in DIMENSIONS]
    fact = wh.natural_fact().select("order_id", "load_dttm", *S.FACT_NATURAL_KEY)
    parts.append(changes(fact, FACT_TABLE, "order_id", S.FACT_NATURAL_KEY))
    return union_all(parts)
