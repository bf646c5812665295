"""Conforming each source system's shape to the 19-column order row.

Every function keeps ``extracted_at`` so that later steps can choose each
order's latest extraction.  Joins are plain inner equi-joins: a NULL id
matches nothing and an id repeated in an entity table matches every copy.
The join strategy is left to the optimizer; adaptive execution splits the
partition of a hot craftsman when it picks a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas as S

OUTPUT = S.ORDER_COLUMNS + ["extracted_at"]
#: When the next extraction of an order replaced this one; passed on where orders have it.
REPLACED_AT = "replaced_at"


def _output(df: DataFrame) -> list[str]:
    return OUTPUT + [c for c in df.columns if c == REPLACED_AT]


def _project(df: DataFrame, origin: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"{origin.get(c, 'o')}.{c}").alias(c) for c in _output(df)])


def conform_wide(wide: DataFrame) -> DataFrame:
    """The wide system already delivers whole rows."""
    return wide.select(*_output(wide))


def conform_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue orders joined to their (product, craftsman) listing."""
    joined = orders.alias("o").join(
        products.alias("p"),
        (F.col("o.product_id") == F.col("p.product_id")) & (F.col("o.craftsman_id") == F.col("p.craftsman_id")),
        "inner",
    )
    origin = {f.name: "p" for f in S.CRAFTSMAN_FIELDS + S.PRODUCT_FIELDS}
    return _project(joined, origin)


def conform_shop(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Shop orders joined to the shop's craftsmen and customers."""
    joined = (
        orders.alias("o")
        .join(craftsmen.alias("c"), F.col("o.craftsman_id") == F.col("c.craftsman_id"), "inner")
        .join(customers.alias("u"), F.col("o.customer_id") == F.col("u.customer_id"), "inner")
    )
    origin = {f.name: "c" for f in S.CRAFTSMAN_FIELDS}
    origin.update({f.name: "u" for f in S.CUSTOMER_FIELDS})
    return _project(joined, origin)


def conform_feed(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External feed orders joined to the feed's customers."""
    joined = orders.alias("o").join(customers.alias("u"), F.col("o.customer_id") == F.col("u.customer_id"), "inner")
    origin = {f.name: "u" for f in S.CUSTOMER_FIELDS}
    return _project(joined, origin)
