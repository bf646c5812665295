"""Histories that the warehouse overwrites, read from the order tables' extraction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import normalize_status, utc_date
from atelier.sources import Sources, latest_rows, union_all


def runs(rows: DataFrame, group: list[str], time: str, value: str) -> DataFrame:
    """The first row of each run of equal values (NULLs equal), with ``_next``, when the next run begins.

    ``rows`` has each group's times once.
    """
    order = Window.partitionBy(*group).orderBy(time)
    before = F.lag(F.struct(value)).over(order)
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before")[value].eqNullSafe(F.col(value)))
    return starts.withColumn("_next", F.lead(time).over(order)).withColumn("step", F.row_number().over(order)).drop("_before")


def order_status_history(sources: Sources) -> DataFrame:
    """Every status an order was seen in, from when until when."""
    seen = union_all(
        [
            sources.table(t).select(F.lit(t).alias("source"), "order_id", "extracted_at", normalize_status().alias("order_status"))
            for t in S.ORDER_TABLES
        ]
    ).groupBy("source", "order_id", "extracted_at").agg(F.max("order_status").alias("order_status"))
    return runs(seen, ["source", "order_id"], "extracted_at", "order_status").select(
        "source", "order_id", "step", "order_status",
        F.col("extracted_at").alias("seen_from"), F.col("_next").alias("seen_until"),
        F.datediff(utc_date("_next"), utc_date("extracted_at")).alias("days"),
    )


#: Which order tables state the addresses of customers and of craftsmen.
ADDRESSES = {"customer": ["wide_orders", "catalog_orders"], "craftsman": ["wide_orders", "feed_orders"]}


def address_history(sources: Sources) -> DataFrame:
    """Where each customer and craftsman lived when, by the addresses on their orders."""
    stated = union_all(
        [
            latest_rows(sources.table(t)).select(
                F.lit(who).alias("dimension"), *[F.col(f"{who}_{c}").alias(c) for c in ("name", "email", "address")], "order_created_date"
            )
            for who, tables in ADDRESSES.items()
            for t in tables
        ]
    ).dropna()
    person = ["dimension", "name", "email"]
    # one address a day, so even the busiest craftsman has no more rows than the calendar has days
    daily = stated.groupBy(*person, "order_created_date").agg(F.max("address").alias("address"))
    return runs(daily, person, "order_created_date", "address").select(
        *person, "address", F.col("order_created_date").alias("valid_from"), F.date_sub("_next", 1).alias("valid_to")
    )


_STATUS = "CASE WHEN order_status IN ('in-progress', 'in progress') THEN 'in_progress' ELSE order_status END"
_LOGS = "\n  UNION\n  ".join(f"SELECT '{t}' AS source, order_id, extracted_at, {_STATUS} AS order_status FROM {t}" for t in S.ORDER_TABLES)

#: Reference SQL (DuckDB) for order_status_history.
ORDER_STATUS_HISTORY_SQL = f"""WITH seen AS (
  {_LOGS}
), marked AS (
  SELECT *, row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w AS is_new
  FROM seen WINDOW w AS (PARTITION BY source, order_id ORDER BY extracted_at)
), stays AS (
  SELECT source, order_id, row_number() OVER w AS step, order_status, extracted_at AS seen_from, lead(extracted_at) OVER w AS seen_until
  FROM marked WHERE is_new WINDOW w AS (PARTITION BY source, order_id ORDER BY extracted_at)
)
SELECT *, date_diff('day', CAST(seen_from AS DATE), CAST(seen_until AS DATE)) AS days FROM stays"""

_STATED = "\n  UNION ALL\n  ".join(
    f"SELECT '{who}' AS dimension, {who}_name AS name, {who}_email AS email, {who}_address AS address, order_created_date AS day "
    f"FROM {t} WHERE (order_id, extracted_at) IN (SELECT (order_id, max(extracted_at)) FROM {t} GROUP BY order_id)"
    for who, tables in ADDRESSES.items()
    for t in tables
)

#: Reference SQL (DuckDB) for address_history.
ADDRESS_HISTORY_SQL = f"""WITH stated AS (
  {_STATED}
), daily AS (
  SELECT dimension, name, email, day, max(address) AS address FROM stated
  WHERE name IS NOT NULL AND email IS NOT NULL AND address IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY dimension, name, email ORDER BY day) AS is_new FROM daily
)
SELECT dimension, name, email, address, day AS valid_from,
       lead(day) OVER (PARTITION BY dimension, name, email ORDER BY day) - 1 AS valid_to
FROM marked WHERE is_new"""
