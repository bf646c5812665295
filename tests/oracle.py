"""Comparing a Spark result with a DuckDB query over the same source tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from atelier.schemas import SOURCE_TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(source_dir: str, sql: str) -> list[dict]:
    """Rows of ``sql`` over the source tables, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(norm(r[c]) for c in columns) for r in records]


def compare(spark_df, oracle: list[dict], columns: list[str] | None = None) -> tuple[list, list]:
    """(rows only in Spark, rows only in the oracle) as normalised tuples, as multisets."""
    columns = columns or spark_df.columns
    cs = Counter(rows_of([r.asDict() for r in spark_df.collect()], columns))
    co = Counter(rows_of(oracle, columns))
    return sorted((cs - co).elements(), key=str), sorted((co - cs).elements(), key=str)
