"""Column groups, table schemas and column descriptions of the marketplace warehouse.

Every source system delivers orders as some subset of four column groups.  A
conformed order row is the 19 columns ORDER, CRAFTSMAN, PRODUCT, CUSTOMER in
that order; order tables add ``extracted_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
]
CRAFTSMAN_FIELDS = [
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
]
PRODUCT_FIELDS = [
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", MONEY),
]
CUSTOMER_FIELDS = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
]
EXTRACTED_AT = T.StructField("extracted_at", T.TimestampType())

ORDER_ROW = T.StructType(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
ORDER_COLUMNS = [f.name for f in ORDER_ROW.fields]
EXTRACTED_ORDER_ROW = T.StructType(ORDER_ROW.fields + [EXTRACTED_AT])

#: expected type of every column a source table may carry, by name
EXPECTED_TYPES = {f.name: f.dataType for f in EXTRACTED_ORDER_ROW.fields}

#: order tables, in the order the systems were onboarded
ORDER_TABLES = ["wide_orders", "catalog_orders", "shop_orders", "feed_orders"]
#: the entity tables that each system's orders are joined to
ENTITIES_OF = {
    "wide_orders": [],
    "catalog_orders": ["catalog_products"],
    "shop_orders": ["shop_craftsmen", "shop_customers"],
    "feed_orders": ["feed_customers"],
}
ENTITY_TABLES = [table for tables in ENTITIES_OF.values() for table in tables]
SOURCE_TABLES = [
    "wide_orders",
    "catalog_products",
    "catalog_orders",
    "shop_orders",
    "shop_craftsmen",
    "shop_customers",
    "feed_orders",
    "feed_customers",
]

# Natural keys and the attributes a merge overwrites, per warehouse table.
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
CRAFTSMAN_ATTRS = ["craftsman_address", "craftsman_birthday"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
PRODUCT_ATTRS = ["product_type"]
CUSTOMER_KEY = ["customer_name", "customer_email"]
CUSTOMER_ATTRS = ["customer_address", "customer_birthday"]
FACT_ID_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
FACT_ATTRS = ["order_completion_date", "order_status"]
#: the fact key spelled in natural terms
FACT_NATURAL_KEY = CRAFTSMAN_KEY + PRODUCT_KEY + CUSTOMER_KEY + ["order_created_date"]

#: columns whose NULL makes a staged order unloadable, in the order reasons are given
REJECT_COLUMNS = [
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "customer_name",
    "customer_email",
    "order_created_date",
]

LOAD_DTTM = T.StructField("load_dttm", T.TimestampType())

D_CRAFTSMAN = T.StructType(CRAFTSMAN_FIELDS + [LOAD_DTTM])
D_PRODUCT = T.StructType(PRODUCT_FIELDS + [LOAD_DTTM])
D_CUSTOMER = T.StructType(CUSTOMER_FIELDS + [LOAD_DTTM])
F_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("craftsman_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_completion_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        LOAD_DTTM,
        # partition column: the creation month, 'YYYY-MM'
        T.StructField("order_month", T.StringType()),
    ]
)

REPORT_FIELDS = [
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("customer_address", T.StringType(), False),
    T.StructField("customer_birthday", T.DateType(), False),
    T.StructField("customer_email", T.StringType(), False),
    T.StructField("total_spent", T.DecimalType(15, 2), False),
    T.StructField("platform_earnings", T.DecimalType(15, 2), False),
    T.StructField("count_order", T.LongType(), False),
    T.StructField("avg_order_price", T.DecimalType(10, 2), False),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
    T.StructField("top_product_category", T.StringType(), False),
    T.StructField("top_craftsman_id", T.LongType(), False),
    T.StructField("count_order_created", T.LongType(), False),
    T.StructField("count_order_in_progress", T.LongType(), False),
    T.StructField("count_order_delivery", T.LongType(), False),
    T.StructField("count_order_done", T.LongType(), False),
    T.StructField("count_order_not_done", T.LongType(), False),
    T.StructField("report_period", T.StringType(), False),
]
REPORT_COLUMNS = [f.name for f in REPORT_FIELDS]
REPORT_KEY = ["customer_id", "report_period"]
MART = T.StructType([T.StructField("id", T.LongType(), False)] + REPORT_FIELDS)
MART_COLUMNS = [f.name for f in MART.fields]

#: what each mart column means, attached to the column as its comment
MART_DESCRIPTIONS = {
    "id": "Number given to the row when it first appeared; refreshes keep it",
    "customer_id": "Warehouse id of the customer (customer dimension)",
    "customer_name": "Name as the customer dimension has it now",
    "customer_address": "Latest known address, also for past months",
    "customer_birthday": "Birthday as the customer dimension has it now",
    "customer_email": "E-mail address, matched exactly: other capitals make another customer",
    "total_spent": "Sum of product prices over all orders created in report_period, whatever their status",
    "platform_earnings": "A tenth of total_spent, rounded half up after summing",
    "count_order": "Orders created in report_period; an order is one unit of one product",
    "avg_order_price": "total_spent divided by count_order, rounded half up",
    "median_time_order_completed": "Exact median of days from creation to completion; NULL if no order has a completion date",
    "top_product_category": "Product type with the most orders in report_period; of equal ones the alphabetically first",
    "top_craftsman_id": "Craftsman with the most orders over all months of this customer; of equal ones the smallest id",
    "count_order_created": "Orders of report_period whose status is now 'created'",
    "count_order_in_progress": "Orders of report_period whose status is now 'in_progress'",
    "count_order_delivery": "Orders of report_period whose status is now 'delivery'",
    "count_order_done": "Orders of report_period whose status is now 'done'",
    "count_order_not_done": "Orders of report_period with any other known status than 'done'",
    "report_period": "Month in which the orders were created, as YYYY-MM",
}

# Canonical order statuses and the raw spellings folded into them.
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in_progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"
#: raw spellings of the in-progress status, rewritten to 'in_progress'
IN_PROGRESS_SPELLINGS = ["in-progress", "in progress"]

#: share of an order's price that the platform keeps
PLATFORM_FEE_RATE = "0.1"
