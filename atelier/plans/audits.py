"""Data-quality audits of the source systems, run before a source is loaded or onboarded.

Each audit is a scan of the raw tables with at most a couple of grouped
aggregations (aggregated map-side) and returns a DataFrame for a person to
read.  Audits read tables as stored: exact duplicates, raw status spellings
and NULLs are what they look for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas as S
from atelier.functions import any_null, key_text, utc_date
from atelier.sources import Sources, conformed_sources, split_rejects, stage_orders, union_all

#: columns an order needs, in the order the onboarding audit lists them
REQUIRED_COLUMNS = [
    "craftsman_id",
    "craftsman_birthday",
    "craftsman_address",
    "craftsman_email",
    "product_id",
    "product_price",
    "product_name",
    "order_created_date",
    "order_status",
    "customer_id",
]


def _per_order_table(sources: Sources, fn) -> DataFrame:
    return union_all([fn(name, sources.raw(name)).withColumn("table_name", F.lit(name)) for name in S.ORDER_TABLES])


def audit_schema(sources: Sources) -> DataFrame:
    """Every source column's stored type against the order row's declared type."""
    rows = []
    for name in S.SOURCE_TABLES:
        for f in sources.raw(name).schema.fields:
            expected = S.EXPECTED_TYPES.get(f.name)
            actual = f.dataType.simpleString()
            want = expected.simpleString() if expected is not None else None
            rows.append((name, f.name, actual, want, actual == want))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("actual_type", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("matches", T.BooleanType()),
        ]
    )
    return sources.spark.createDataFrame(rows, schema)


def null_columns(columns: list[str]) -> F.Column:
    """Comma-separated names of the NULL columns among ``columns``, in that order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def audit_nulls(sources: Sources) -> DataFrame:
    """Order rows with a NULL in a column an order needs."""

    def one(name: str, df: DataFrame) -> DataFrame:
        cols = [c for c in REQUIRED_COLUMNS if c in df.columns]
        flagged = df.select("order_id", "extracted_at", null_columns(cols).alias("null_columns"))
        return flagged.where(F.col("null_columns") != F.lit(""))

    return _per_order_table(sources, one).select("table_name", "order_id", "extracted_at", "null_columns")


def audit_duplicate_order_ids(sources: Sources) -> DataFrame:
    """Order ids on more than one row of their own order table."""

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)

    return _per_order_table(sources, one).select("table_name", "order_id", "n")


def audit_duplicate_customer_product(sources: Sources) -> DataFrame:
    """(customer, product) pairs ordered more than once within a system, counting orders."""

    def one(name: str, df: DataFrame) -> DataFrame:
        orders = (
            df.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "customer_id", "product_id")
            .distinct()
        )
        pairs = orders.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n_orders"))
        return pairs.where(F.col("n_orders") > 1)

    return _per_order_table(sources, one).select("table_name", "customer_id", "product_id", "n_orders")


def audit_repeat_customers(sources: Sources) -> DataFrame:
    """How many customers placed one, two, three ... orders, per system."""

    def one(name: str, df: DataFrame) -> DataFrame:
        per_customer = (
            df.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_id")
            .distinct()
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders_per_customer"))
        )
        return per_customer.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))

    return _per_order_table(sources, one).select("table_name", "orders_per_customer", "customers")


def audit_cross_source_ids(sources: Sources) -> DataFrame:
    """Order ids used by two or more systems, with the systems' names."""
    ids = union_all(
        [sources.raw(n).select("order_id").distinct().withColumn("source", F.lit(n)) for n in S.ORDER_TABLES]
    )
    grouped = ids.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_sources"),
        # at most four names per id
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"),
    )
    return grouped.where(F.col("n_sources") >= 2)


def profile_status_values(sources: Sources) -> DataFrame:
    """Frequency of each raw status spelling per order table, NULL included."""

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))

    return _per_order_table(sources, one).select("table_name", "order_status", "n")


def audit_orphan_orders(sources: Sources) -> DataFrame:
    """Order rows that their system's joins drop for a missing listing, craftsman or customer."""

    def tag(df: DataFrame, name: str, missing: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), "order_id", "extracted_at", F.lit(missing).alias("missing"))

    catalog = sources.raw("catalog_orders").join(
        sources.raw("catalog_products").select("product_id", "craftsman_id").distinct(),
        ["product_id", "craftsman_id"],
        "left_anti",
    )
    shop = sources.raw("shop_orders")
    shop_no_craftsman = shop.join(sources.raw("shop_craftsmen").select("craftsman_id").distinct(), "craftsman_id", "left_anti")
    shop_no_customer = shop.join(sources.raw("shop_customers").select("customer_id").distinct(), "customer_id", "left_anti")
    feed_no_customer = sources.raw("feed_orders").join(
        sources.raw("feed_customers").select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return union_all(
        [
            tag(catalog, "catalog_orders", "listing"),
            tag(shop_no_craftsman, "shop_orders", "craftsman"),
            tag(shop_no_customer, "shop_orders", "customer"),
            tag(feed_no_customer, "feed_orders", "customer"),
        ]
    )


#: entity tables and the id that joins them to their orders
ENTITY_KEYS = {
    "catalog_products": ["product_id", "craftsman_id"],
    "shop_craftsmen": ["craftsman_id"],
    "shop_customers": ["customer_id"],
    "feed_customers": ["customer_id"],
}


def audit_duplicate_entity_ids(sources: Sources) -> DataFrame:
    """Entity keys on more than one row, and how many distinct versions they have."""
    parts = []
    for name, key in ENTITY_KEYS.items():
        df = sources.raw(name)
        rows = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
        versions = df.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_versions"))
        both = rows.where(F.col("n_rows") > 1).join(versions, key, "inner")
        parts.append(both.select(F.lit(name).alias("table_name"), F.col(key[0]).alias("entity_id"), "n_rows", "n_versions"))
    return union_all(parts)


def audit_natural_key_conflicts(sources: Sources) -> DataFrame:
    """Natural keys whose staged, loadable rows disagree on their attributes."""
    good, _ = split_rejects(stage_orders(sources))
    parts = []
    for dimension, key, attrs in [
        ("craftsman", S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS),
        ("product", S.PRODUCT_KEY, S.PRODUCT_ATTRS),
        ("customer", S.CUSTOMER_KEY, S.CUSTOMER_ATTRS),
    ]:
        versions = good.select(*key, *attrs).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("n_versions"))
        parts.append(
            versions.where(F.col("n_versions") > 1).select(
                F.lit(dimension).alias("dimension"), key_text(*key).alias("key_text"), "n_versions"
            )
        )
    return union_all(parts)


def lag_band(days: F.Column) -> F.Column:
    return (
        F.when(days < 0, F.lit("negative"))
        .when(days <= 2, F.lit("0-2"))
        .when(days <= 29, F.lit("3-29"))
        .when(days <= 364, F.lit("30-364"))
        .otherwise(F.lit("365+"))
    )


def audit_late_rows(sources: Sources) -> DataFrame:
    """Order rows by lag from creation to the UTC date of extraction, per system and band."""

    def one(name: str, df: DataFrame) -> DataFrame:
        lag = F.datediff(utc_date("extracted_at"), F.col("order_created_date"))
        banded = df.where(F.col("order_created_date").isNotNull()).select("order_id", lag_band(lag).alias("lag_band"))
        return banded.groupBy("lag_band").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
        )

    return _per_order_table(sources, one).select("table_name", "lag_band", "rows", "orders")


def audit_price_restatements(sources: Sources) -> DataFrame:
    """Products (name, description) sold at more than one price."""
    good, _ = split_rejects(stage_orders(sources))
    prices = good.select("product_name", "product_description", "product_price").distinct()
    grouped = prices.groupBy("product_name", "product_description").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )
    return grouped.where(F.col("n_prices") > 1)


def source_overlap_report(sources: Sources) -> DataFrame:
    """How many natural keys each number of systems shares, per dimension."""
    conformed = conformed_sources(sources, latest=False)
    rows = union_all([df.select(*S.ORDER_COLUMNS).withColumn("system", F.lit(n)) for n, df in conformed.items()])
    parts = []
    for dimension, key in [("craftsman", S.CRAFTSMAN_KEY), ("product", S.PRODUCT_KEY), ("customer", S.CUSTOMER_KEY)]:
        present = rows.where(~any_null(key))
        seen = present.select(*key, "system").distinct()
        per_key = seen.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("n_systems"))
        parts.append(
            per_key.groupBy("n_systems").agg(F.count(F.lit(1)).alias("keys")).select(
                F.lit(dimension).alias("dimension"), "n_systems", "keys"
            )
        )
    return union_all(parts)


def audit_exact_duplicates(sources: Sources) -> DataFrame:
    """Rows repeated exactly (NULLs equal) in each source table."""
    parts = []
    for name in S.SOURCE_TABLES:
        df = sources.raw(name)
        # one grouping over all columns gives both counts; NULLs group together
        row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.col("distinct_rows"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates"),
            )
        )
    return union_all(parts)


def audit_new_source(sources: Sources, table: str = "feed_orders") -> DataFrame:
    """Onboarding checks of one order table, one row per check with its count."""
    df = sources.raw(table)
    spark = sources.spark
    mismatched = sum(
        1
        for f in df.schema.fields
        if f.name in S.EXPECTED_TYPES and f.name != "extracted_at" and f.dataType != S.EXPECTED_TYPES[f.name]
    )
    required = [c for c in REQUIRED_COLUMNS if c in df.columns]

    def multi(keys: list[str]) -> DataFrame:
        present = df
        for k in keys:
            present = present.where(F.col(k).isNotNull())
        return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("n"))

    others = union_all([sources.raw(n).select("order_id") for n in S.ORDER_TABLES if n != table]).distinct()
    reused = df.select("order_id").distinct().join(others, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("n"))
    checks = [
        spark.createDataFrame([(int(mismatched),)], "n long"),
        df.agg(F.count_if(any_null(required)).alias("n")),
        multi(["order_id"]),
        multi(["customer_id", "product_id"]),
        multi(["customer_id"]),
        reused,
        df.agg(F.count_distinct("order_status").alias("n")),
    ]
    names = [
        "schema_mismatch",
        "null_required",
        "duplicate_order_id",
        "duplicate_customer_product",
        "repeat_customers",
        "reused_order_id",
        "status_spellings",
    ]
    return union_all([c.select(F.lit(n).alias("check"), F.col("n").cast("long").alias("n")) for n, c in zip(names, checks)])


def _per_table_sql(template: str, tables: list[str] | None = None) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in (tables or S.ORDER_TABLES))


def _null_columns_sql(table_columns: list[str]) -> str:
    cols = [c for c in REQUIRED_COLUMNS if c in table_columns]
    return "concat_ws(',', " + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in cols) + ")"


def _order_table_columns(name: str) -> list[str]:
    from atelier.sources.tables import TABLE_COLUMNS

    return TABLE_COLUMNS[name]


#: Reference SQL (DuckDB) for audit_nulls.
AUDIT_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, order_id, extracted_at, "
    f"{_null_columns_sql(_order_table_columns(t))} AS null_columns FROM {t}) WHERE null_columns <> ''"
    for t in S.ORDER_TABLES
)

#: Reference SQL for audit_duplicate_order_ids.
AUDIT_DUPLICATE_ORDER_IDS_SQL = _per_table_sql(
    "SELECT '{t}' AS table_name, order_id, count(*) AS n FROM {t} GROUP BY order_id HAVING count(*) > 1"
)

#: Reference SQL for audit_duplicate_customer_product.
AUDIT_DUPLICATE_CUSTOMER_PRODUCT_SQL = _per_table_sql(
    "SELECT '{t}' AS table_name, customer_id, product_id, count(DISTINCT order_id) AS n_orders FROM {t} "
    "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id "
    "HAVING count(DISTINCT order_id) > 1"
)

#: Reference SQL for audit_repeat_customers.
AUDIT_REPEAT_CUSTOMERS_SQL = _per_table_sql(
    "SELECT '{t}' AS table_name, n AS orders_per_customer, count(*) AS customers FROM "
    "(SELECT customer_id, count(DISTINCT order_id) AS n FROM {t} WHERE customer_id IS NOT NULL GROUP BY customer_id) "
    "GROUP BY n"
)

#: Reference SQL for audit_cross_source_ids.
AUDIT_CROSS_SOURCE_IDS_SQL = (
    "SELECT order_id, count(*) AS n_sources, string_agg(source, ',' ORDER BY source) AS sources FROM ("
    + _per_table_sql("SELECT DISTINCT order_id, '{t}' AS source FROM {t}")
    + ") GROUP BY order_id HAVING count(*) >= 2"
)

#: Reference SQL for profile_status_values.
PROFILE_STATUS_VALUES_SQL = _per_table_sql(
    "SELECT '{t}' AS table_name, order_status, count(*) AS n FROM {t} GROUP BY order_status"
)

#: Reference SQL for audit_orphan_orders.
AUDIT_ORPHAN_ORDERS_SQL = """
SELECT 'catalog_orders' AS table_name, order_id, extracted_at, 'listing' AS missing FROM catalog_orders o
WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = o.product_id AND p.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'shop_orders', order_id, extracted_at, 'craftsman' FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_craftsmen c WHERE c.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'shop_orders', order_id, extracted_at, 'customer' FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers u WHERE u.customer_id = o.customer_id)
UNION ALL
SELECT 'feed_orders', order_id, extracted_at, 'customer' FROM feed_orders o
WHERE NOT EXISTS (SELECT 1 FROM feed_customers u WHERE u.customer_id = o.customer_id)"""

#: Reference SQL for audit_duplicate_entity_ids.
AUDIT_DUPLICATE_ENTITY_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key[0]} AS entity_id, count(*) AS n_rows, count(DISTINCT x) AS n_versions "
    f"FROM (SELECT *, {t} AS x FROM {t}) GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for t, key in ENTITY_KEYS.items()
)


def _key_text_sql(cols: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


def _staged_sql() -> str:
    from atelier.sources.staging import STAGED_ORDERS_CTES

    return STAGED_ORDERS_CTES


#: Reference SQL for audit_natural_key_conflicts.
AUDIT_NATURAL_KEY_CONFLICTS_SQL = f"WITH {_staged_sql()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {_key_text_sql(k)} AS key_text, count(*) AS n_versions "
    f"FROM (SELECT DISTINCT {', '.join(k + a)} FROM staged_ok) GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for d, k, a in [
        ("craftsman", S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS),
        ("product", S.PRODUCT_KEY, S.PRODUCT_ATTRS),
        ("customer", S.CUSTOMER_KEY, S.CUSTOMER_ATTRS),
    ]
)

#: Reference SQL for audit_late_rows.
AUDIT_LATE_ROWS_SQL = _per_table_sql(
    "SELECT '{t}' AS table_name, lag_band, count(*) AS rows, count(DISTINCT order_id) AS orders FROM ("
    "SELECT order_id, CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 2 THEN '0-2' WHEN lag <= 29 THEN '3-29' "
    "WHEN lag <= 364 THEN '30-364' ELSE '365+' END AS lag_band FROM ("
    "SELECT order_id, CAST(CAST(timezone('UTC', extracted_at) AS DATE) - order_created_date AS INTEGER) AS lag "
    "FROM {t} WHERE order_created_date IS NOT NULL)) GROUP BY lag_band"
)

#: Reference SQL for audit_price_restatements.
AUDIT_PRICE_RESTATEMENTS_SQL = f"""WITH {_staged_sql()}
SELECT product_name, product_description, count(DISTINCT product_price) AS n_prices,
       min(product_price) AS min_price, max(product_price) AS max_price
FROM staged_ok GROUP BY product_name, product_description HAVING count(DISTINCT product_price) > 1"""


def _overlap_sql() -> str:
    from atelier.sources.staging import _conform_sql

    rows = "\nUNION ALL\n".join(f"SELECT *, '{t}' AS system FROM ({_conform_sql(t)})" for t in S.ORDER_TABLES)
    parts = []
    for d, key in [("craftsman", S.CRAFTSMAN_KEY), ("product", S.PRODUCT_KEY), ("customer", S.CUSTOMER_KEY)]:
        k = ", ".join(key)
        cond = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(
            f"SELECT '{d}' AS dimension, n_systems, count(*) AS keys FROM ("
            f"SELECT {k}, CAST(count(DISTINCT system) AS INTEGER) AS n_systems FROM all_rows WHERE {cond} GROUP BY {k}"
            f") GROUP BY n_systems"
        )
    return f"WITH all_rows AS ({rows})\n" + "\nUNION ALL\n".join(parts)


#: Reference SQL for source_overlap_report.
SOURCE_OVERLAP_REPORT_SQL = _overlap_sql()

#: Reference SQL for audit_exact_duplicates.
AUDIT_EXACT_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
    for t in S.SOURCE_TABLES
)
