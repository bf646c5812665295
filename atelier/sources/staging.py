"""Staging: every system's orders at their latest extracted state, as one set of rows.

An order table is a log of extractions.  Staging keeps, per table and
``order_id``, the rows of the latest extraction, conforms the four systems,
folds the raw status spellings and removes rows equal in all 19 columns,
also across systems.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import first_null_column, normalize_status
from atelier.operators.materialize import materialize
from atelier.sources.conform import REPLACED_AT, conform_catalog, conform_feed, conform_shop, conform_wide
from atelier.sources.tables import Sources


def latest_rows(orders: DataFrame) -> DataFrame:
    """Rows carrying their order's greatest ``extracted_at``; earlier extractions go.

    One shuffle on ``order_id``; an order has few extractions, so no group is hot.
    """
    latest = F.max("extracted_at").over(Window.partitionBy("order_id"))
    return orders.withColumn("_latest", latest).where(F.col("extracted_at") == F.col("_latest")).drop("_latest")


def with_replaced_at(orders: DataFrame) -> DataFrame:
    """Every extraction with the moment that the next one of its order replaced it, NULL for the latest."""
    later = Window.partitionBy("order_id").orderBy(F.unix_micros("extracted_at")).rangeBetween(1, Window.unboundedFollowing)
    return orders.where(F.col("extracted_at").isNotNull()).withColumn(REPLACED_AT, F.min("extracted_at").over(later))


def conformed_sources(
    sources: Sources,
    cutoff: datetime | None = None,
    latest: bool = True,
    systems: list[str] | None = None,
    replaced: bool = False,
) -> dict[str, DataFrame]:
    """The systems as 19-column rows plus ``extracted_at``, keyed by order table.

    With ``latest`` each order table is first reduced to its orders' latest
    extraction; without it every extraction is conformed, and ``replaced`` adds
    the moment that the next one replaced it.  Only the order tables in
    ``systems`` (default: all four) and their entity tables are read.
    """

    names = systems or S.ORDER_TABLES
    sources.open([*names, *[t for n in names for t in S.ENTITIES_OF[n]]])

    def orders(name: str) -> DataFrame:
        df = sources.orders(name, cutoff)
        if replaced:
            return with_replaced_at(df)
        return latest_rows(df) if latest else df

    builders = {
        "wide_orders": lambda: conform_wide(orders("wide_orders")),
        "catalog_orders": lambda: conform_catalog(orders("catalog_orders"), sources.table("catalog_products")),
        "shop_orders": lambda: conform_shop(
            orders("shop_orders"), sources.table("shop_craftsmen"), sources.table("shop_customers")
        ),
        "feed_orders": lambda: conform_feed(orders("feed_orders"), sources.table("feed_customers")),
    }
    return {name: builders[name]() for name in names}


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def stage_orders(
    sources: Sources,
    cutoff: datetime | None = None,
    normalize: bool = True,
    systems: list[str] | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Distinct 19-column order rows of all systems at their latest extraction.

    The union is deduplicated once, after the status rewrite, so rows equal in
    every column collapse even when two systems deliver them.  ``distinct``
    aggregates map-side first, so a hot craftsman's copies shrink before the
    shuffle.  Without ``distinct`` equal rows stay, which spares that shuffle of
    whole rows where they are reduced to match keys anyway.
    """
    conformed = conformed_sources(sources, cutoff, systems=systems)
    rows = union_all([df.select(*S.ORDER_COLUMNS) for df in conformed.values()])
    if normalize:
        rows = rows.withColumn("order_status", normalize_status("order_status"))
    return rows.distinct() if distinct else rows


class Extractions:
    """The orders as they were at any cutoff up to ``last``, conformed once for several loads.

    All extractions are written with the time that each was current, so the rows of a cutoff are found
    by reading the files with a filter.
    """

    def __init__(self, sources: Sources, last: datetime, normalize: bool = True) -> None:
        conformed = conformed_sources(sources, last, latest=False, replaced=True)
        rows = union_all(list(conformed.values()))
        if normalize:
            rows = rows.withColumn("order_status", normalize_status("order_status"))
        self.last = last
        self.rows = materialize(rows, "extractions")

    def at(self, cutoff: datetime) -> DataFrame:
        """Order rows at their latest extraction up to a cutoff; equal rows are not removed."""
        if cutoff > self.last:
            raise ValueError(f"extractions were read up to {self.last}, not to {cutoff}")
        replaced = F.col(REPLACED_AT)
        current = (F.col("extracted_at") <= F.lit(cutoff)) & (replaced.isNull() | (replaced > F.lit(cutoff)))
        return self.rows.where(current).select(*S.ORDER_COLUMNS)

    def during(self, cutoffs: list[datetime], column: str) -> DataFrame:
        """All extractions, with a bit in ``column`` for each of some ascending cutoffs at which they were the latest."""
        if cutoffs[-1] > self.last:
            raise ValueError(f"extractions were read up to {self.last}, not to {cutoffs[-1]}")

        def before(moment: str) -> F.Column:
            return sum((F.col(moment) > F.lit(c)).cast("int") for c in cutoffs)

        came, left = before("extracted_at"), F.coalesce(before(REPLACED_AT), F.lit(len(cutoffs)))
        one = F.lit(1).cast("long")
        bits = F.call_function("shiftleft", one, left) - F.call_function("shiftleft", one, came)
        return self.rows.select(*S.ORDER_COLUMNS, bits.alias(column))


def reject_reason() -> F.Column:
    return first_null_column(S.REJECT_COLUMNS)


def split_rejects(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rejected rows with ``reason``): a natural-key column or the
    creation date is NULL in a rejected row."""
    with_reason = staged.withColumn("reason", reject_reason())
    good = with_reason.where(F.col("reason").isNull()).drop("reason")
    bad = with_reason.where(F.col("reason").isNotNull())
    return good, bad


def _latest_sql(table: str) -> str:
    return (
        f"SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY order_id) AS _latest "
        f"FROM {table}) WHERE extracted_at = _latest"
    )


_ROW = (
    "{o}.order_id, {o}.order_created_date, {o}.order_completion_date, {o}.order_status, "
    "{c}.craftsman_id, {c}.craftsman_name, {c}.craftsman_address, {c}.craftsman_birthday, {c}.craftsman_email, "
    "{p}.product_id, {p}.product_name, {p}.product_description, {p}.product_type, {p}.product_price, "
    "{u}.customer_id, {u}.customer_name, {u}.customer_address, {u}.customer_birthday, {u}.customer_email"
)

#: Reference SQL (DuckDB) for the conformed systems at their latest extraction,
#: one CTE per system, each with the 19 columns plus extracted_at.
CONFORMED_SOURCES_CTES = f"""
wide_latest AS ({_latest_sql('wide_orders')}),
catalog_latest AS ({_latest_sql('catalog_orders')}),
shop_latest AS ({_latest_sql('shop_orders')}),
feed_latest AS ({_latest_sql('feed_orders')}),
conformed AS (
  SELECT 'wide_orders' AS source, {_ROW.format(o='w', c='w', p='w', u='w')}, w.extracted_at
  FROM wide_latest w
  UNION ALL
  SELECT 'catalog_orders', {_ROW.format(o='o', c='p', p='p', u='o')}, o.extracted_at
  FROM catalog_latest o JOIN catalog_products p ON o.product_id = p.product_id AND o.craftsman_id = p.craftsman_id
  UNION ALL
  SELECT 'shop_orders', {_ROW.format(o='o', c='c', p='o', u='u')}, o.extracted_at
  FROM shop_latest o JOIN shop_craftsmen c ON o.craftsman_id = c.craftsman_id
  JOIN shop_customers u ON o.customer_id = u.customer_id
  UNION ALL
  SELECT 'feed_orders', {_ROW.format(o='o', c='o', p='o', u='u')}, o.extracted_at
  FROM feed_latest o JOIN feed_customers u ON o.customer_id = u.customer_id
)"""

_COLS = ", ".join(S.ORDER_COLUMNS)

#: Reference SQL for staged rows: conformed systems, statuses folded, distinct.
STAGED_ORDERS_CTES = CONFORMED_SOURCES_CTES + f""",
staged AS (
  SELECT DISTINCT {_COLS.replace('order_status', "CASE WHEN order_status IN ('in-progress', 'in progress') THEN 'in_progress' ELSE order_status END AS order_status")}
  FROM conformed
),
staged_ok AS (
  SELECT * FROM staged WHERE {' AND '.join(f'{c} IS NOT NULL' for c in S.REJECT_COLUMNS)}
)"""

#: Reference SQL for stage_sources.
STAGED_ORDERS_SQL = f"WITH {STAGED_ORDERS_CTES}\nSELECT * FROM staged"


def _conform_sql(system: str) -> str:
    """Reference SQL for one system's conformed rows, every extraction kept."""
    select, source = {
        "wide_orders": (_ROW.format(o="w", c="w", p="w", u="w"), "wide_orders w"),
        "catalog_orders": (
            _ROW.format(o="o", c="p", p="p", u="o"),
            "catalog_orders o JOIN catalog_products p ON o.product_id = p.product_id AND o.craftsman_id = p.craftsman_id",
        ),
        "shop_orders": (
            _ROW.format(o="o", c="c", p="o", u="u"),
            "shop_orders o JOIN shop_craftsmen c ON o.craftsman_id = c.craftsman_id "
            "JOIN shop_customers u ON o.customer_id = u.customer_id",
        ),
        "feed_orders": (
            _ROW.format(o="o", c="o", p="o", u="u"),
            "feed_orders o JOIN feed_customers u ON o.customer_id = u.customer_id",
        ),
    }[system]
    alias = "w" if system == "wide_orders" else "o"
    return f"SELECT {select}, {alias}.extracted_at FROM {source}"


#: Reference SQL for the four conform queries.
CONFORM_WIDE_SQL = _conform_sql("wide_orders")
CONFORM_CATALOG_SQL = _conform_sql("catalog_orders")
CONFORM_SHOP_SQL = _conform_sql("shop_orders")
CONFORM_FEED_SQL = _conform_sql("feed_orders")

#: Reference SQL for latest_extraction.
LATEST_EXTRACTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, order_id, order_created_date, order_completion_date, order_status, extracted_at "
    f"FROM (SELECT DISTINCT * FROM ({_latest_sql(t)}))"
    for t in S.ORDER_TABLES
)

#: Reference SQL for normalize_status.
NORMALIZE_STATUS_SQL = f"""WITH {CONFORMED_SOURCES_CTES},
raw_staged AS (SELECT DISTINCT {_COLS} FROM conformed)
SELECT CASE WHEN order_status IN ('in-progress', 'in progress') THEN 'in_progress' ELSE order_status END AS order_status,
       count(*) AS n
FROM raw_staged GROUP BY 1"""

_REASON = "CASE " + " ".join(f"WHEN {c} IS NULL THEN '{c}'" for c in S.REJECT_COLUMNS) + " END"

#: Reference SQL for quarantine_rejects.
QUARANTINE_REJECTS_SQL = f"""WITH {STAGED_ORDERS_CTES}
SELECT *, {_REASON} AS reason FROM staged WHERE {_REASON} IS NOT NULL"""
