"""Accounting for source orders: what the load made of each one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import normalize_status
from atelier.plans.warehouse import WAREHOUSE_CTES, Warehouse, with_ctes
from atelier.sources import Sources, conformed_sources, union_all
from atelier.sources.staging import STAGED_ORDERS_CTES, reject_reason

ORDER = ["source", "order_id"]


def latest_orders(sources: Sources) -> DataFrame:
    """Staged orders of all systems with the order table that each comes from."""
    rows = union_all([df.withColumn("source", F.lit(t)) for t, df in conformed_sources(sources).items()])
    return rows.select("source", *S.ORDER_COLUMNS).withColumn("order_status", normalize_status("order_status"))


def trace_orders(wh: Warehouse, sources: Sources, rows: DataFrame | None = None) -> DataFrame:
    """Per order and fact it gave: the fact's key, and how many orders gave that fact.

    ``rows`` are the ``latest_orders`` that the warehouse was loaded with, if they are at hand.

    An order without a fact was ``rejected`` if its rows lack a value they need, or ``unmatched`` if its
    system has no such customer or listing.
    """
    orders = union_all([sources.table(t).select(F.lit(t).alias("source"), "order_id") for t in S.ORDER_TABLES]).distinct()
    rows = latest_orders(sources) if rows is None else rows
    good = rows.where(reject_reason().isNull()).select(*ORDER, *S.FACT_NATURAL_KEY).distinct()
    facts = wh.with_ids(good).select(*ORDER, *S.FACT_ID_KEY)
    facts = facts.join(facts.groupBy(*S.FACT_ID_KEY).agg(F.count(F.lit(1)).alias("orders_in_fact")), S.FACT_ID_KEY)
    staged = rows.select(*ORDER, F.lit(True).alias("_staged")).distinct()
    outcome = F.when(F.col("orders_in_fact").isNotNull(), "loaded").when(F.col("_staged"), "rejected").otherwise("unmatched")
    return orders.join(staged, ORDER, "left").join(facts, ORDER, "left").select(
        *ORDER, outcome.alias("outcome"), "craftsman_id", "product_id", "customer_id", "order_created_date", "orders_in_fact"
    )


#: Reference SQL (DuckDB) for trace_orders.
TRACE_ORDERS_SQL = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES) + f""",
facts AS (
  SELECT DISTINCT r.source, r.order_id, c.craftsman_id, p.product_id, u.customer_id, r.order_created_date
  FROM conformed r JOIN d_craftsman c USING (craftsman_name, craftsman_email)
  JOIN d_product p USING (product_name, product_description, product_price)
  JOIN d_customer u USING (customer_name, customer_email) WHERE r.order_created_date IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY craftsman_id, product_id, customer_id, order_created_date) AS orders_in_fact FROM facts
), orders AS (
  {" UNION ".join(f"SELECT '{t}' AS source, order_id FROM {t}" for t in S.ORDER_TABLES)}
)
SELECT source, order_id,
       CASE WHEN orders_in_fact IS NOT NULL THEN 'loaded'
            WHEN (source, order_id) IN (SELECT (source, order_id) FROM conformed) THEN 'rejected' ELSE 'unmatched' END AS outcome,
       craftsman_id, product_id, customer_id, order_created_date, orders_in_fact
FROM orders LEFT JOIN counted USING (source, order_id)"""
