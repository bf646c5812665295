"""The monthly customer report and its parts.

Row grain: one customer and one report period, the 'YYYY-MM' of the order's
creation date.  Every measure is an aggregate that Spark computes map-side
first (sums, conditional counts, the exact median's value histogram, the
most frequent value), so a customer with a very large number of orders is
reduced inside each task before anything is shuffled.  The customer's
attributes are joined after aggregation, so names and addresses never travel
through the big shuffle.

Top category is per customer *and month*; top craftsman is per customer over
all months, so every month of a customer carries the same craftsman.  Ties
go to the smallest value unless ``ties='all'``, which keeps every tied
winner and yields one row per tied category and tied craftsman.  Products
without a type count as a category of their own, NULL, the smallest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import days_to_complete, exact_mean, median_days, money, platform_fee, report_period
from atelier.plans.warehouse import WAREHOUSE_CTES, with_ctes
from atelier.sources.staging import STAGED_ORDERS_CTES


def order_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with their product's price and type, report period and days to complete."""
    return (
        fact.select("customer_id", "product_id", "craftsman_id", "order_created_date",
                    "order_completion_date", "order_status")
        .join(products.select("product_id", "product_price", "product_type"), "product_id", "inner")
        .withColumn("report_period", report_period("order_created_date"))
        .withColumn("days", days_to_complete())
    )


def _status_count(status: str) -> F.Column:
    return F.count_if(F.col("order_status") == F.lit(status))


def monthly_measures(lines: DataFrame, *more: F.Column) -> DataFrame:
    """Spend, fee, counts, mean price, median days and status counts per (customer, period), and ``more`` aggregates."""
    agg = lines.groupBy("customer_id", "report_period").agg(
        F.sum("product_price").alias("_total"),
        F.count(F.lit(1)).alias("count_order"),
        median_days("days").alias("median_time_order_completed"),
        _status_count(S.STATUS_CREATED).alias("count_order_created"),
        _status_count(S.STATUS_IN_PROGRESS).alias("count_order_in_progress"),
        _status_count(S.STATUS_DELIVERY).alias("count_order_delivery"),
        _status_count(S.STATUS_DONE).alias("count_order_done"),
        F.count_if(F.col("order_status") != F.lit(S.STATUS_DONE)).alias("count_order_not_done"),
        *more,
    )
    return (
        agg.withColumn("total_spent", money("_total"))
        .withColumn("platform_earnings", platform_fee("_total"))
        .withColumn("avg_order_price", exact_mean("_total", "count_order"))
        .drop("_total")
    )


def top_by_count(lines: DataFrame, group: list[str], value: str, ties: str = "first") -> DataFrame:
    """The most frequent ``value`` per ``group`` with its count ``n_orders``.

    ``ties='first'`` keeps the smallest of the tied values; ``ties='all'`` keeps
    every tied value.  Counting happens at (group, value) grain map-side first;
    the pick is a second small aggregation, or a rank for ``ties='all'``.
    """
    counts = lines.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n_orders"))
    if ties == "all":
        best = F.max("n_orders").over(Window.partitionBy(*group))
        return counts.withColumn("_best", best).where(F.col("n_orders") == F.col("_best")).drop("_best")
    # the minimum of (-count, value) is the highest count, then the smallest value
    pick = counts.groupBy(*group).agg(F.min(F.struct((-F.col("n_orders")).alias("neg"), F.col(value).alias("v"))).alias("_p"))
    return pick.select(*group, F.col("_p.v").alias(value), (-F.col("_p.neg")).alias("n_orders"))


def top_category(lines: DataFrame, ties: str = "first") -> DataFrame:
    out = top_by_count(lines, ["customer_id", "report_period"], "product_type", ties)
    return out.withColumnRenamed("product_type", "top_product_category")


def top_craftsman(lines: DataFrame, ties: str = "first") -> DataFrame:
    out = top_by_count(lines, ["customer_id"], "craftsman_id", ties)
    return out.withColumnRenamed("craftsman_id", "top_craftsman_id")


def customer_report(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    ties: str = "first",
) -> DataFrame:
    """One row per customer and report period over the given facts.

    Facts meet their products once: the top category is one of the monthly aggregates, and craftsmen are
    counted over the facts alone.  Only ``ties='all'`` needs the category counts of their own.
    """
    lines = order_lines(fact, products)
    if ties == "all":
        category = top_category(lines, ties).drop("n_orders")
        measures = monthly_measures(lines).join(category, ["customer_id", "report_period"], "inner")
    else:
        # the mode skips NULLs, so a missing type becomes "" and any other one gets a character in front
        marked = F.coalesce(F.concat(F.lit("="), "product_type"), F.lit(""))
        measures = monthly_measures(lines, F.mode(marked, deterministic=True).alias("_type"))
        measures = measures.withColumn("top_product_category", F.when(F.col("_type") != "", F.expr("substring(_type, 2)")))
    craftsman = top_craftsman(fact, ties).drop("n_orders")
    people = customers.select("customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email")
    report = (
        measures.join(craftsman, "customer_id", "inner")
        .join(people, "customer_id", "inner")
    )
    return report.select(*S.REPORT_COLUMNS)


#: Reference SQL (DuckDB) for the report's CTEs over ``order_lines`` and ``d_customer``.
REPORT_CTES = """
monthly AS (
  SELECT customer_id, report_period,
         sum(product_price) AS total, count(*) AS n,
         CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
         count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
         count(*) FILTER (WHERE order_status = 'in_progress') AS count_order_in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
         count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
         count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
  FROM order_lines GROUP BY customer_id, report_period
),
category_counts AS (
  SELECT customer_id, report_period, product_type, count(*) AS n_orders
  FROM order_lines GROUP BY customer_id, report_period, product_type
),
top_category AS (
  SELECT customer_id, report_period, product_type AS top_product_category, n_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, report_period
                                 ORDER BY n_orders DESC, product_type NULLS FIRST) AS _rn FROM category_counts
  ) WHERE _rn = 1
),
craftsman_counts AS (
  SELECT customer_id, craftsman_id, count(*) AS n_orders FROM order_lines GROUP BY customer_id, craftsman_id
),
top_craftsman AS (
  SELECT customer_id, craftsman_id AS top_craftsman_id, n_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n_orders DESC, craftsman_id) AS _rn
    FROM craftsman_counts
  ) WHERE _rn = 1
),
report AS (
  SELECT m.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
         CAST(m.total AS DECIMAL(15,2)) AS total_spent,
         CAST(m.total * 0.1 AS DECIMAL(15,2)) AS platform_earnings,
         m.n AS count_order,
         CAST(CAST((CAST(m.total * 100 AS HUGEINT) * 2 + m.n) // (2 * m.n) AS DECIMAL(20,0)) / 100
              AS DECIMAL(10,2)) AS avg_order_price,
         m.median_time_order_completed,
         c.top_product_category, k.top_craftsman_id,
         m.count_order_created, m.count_order_in_progress, m.count_order_delivery,
         m.count_order_done, m.count_order_not_done, m.report_period
  FROM monthly m
  JOIN top_category c USING (customer_id, report_period)
  JOIN top_craftsman k USING (customer_id)
  JOIN d_customer u USING (customer_id)
)"""

#: Reference SQL for customer_report over a warehouse loaded from empty.
CUSTOMER_REPORT_SQL = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES, REPORT_CTES) + "\nSELECT * FROM report"

_BASE = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES, REPORT_CTES)

#: Reference SQL for customer_report_all_ties: every tied category and craftsman kept.
CUSTOMER_REPORT_ALL_TIES_SQL = _BASE + """,
tied_category AS (
  SELECT customer_id, report_period, product_type AS top_product_category FROM (
    SELECT *, max(n_orders) OVER (PARTITION BY customer_id, report_period) AS _best FROM category_counts
  ) WHERE n_orders = _best
),
tied_craftsman AS (
  SELECT customer_id, craftsman_id AS top_craftsman_id FROM (
    SELECT *, max(n_orders) OVER (PARTITION BY customer_id) AS _best FROM craftsman_counts
  ) WHERE n_orders = _best
)
SELECT r.customer_id, r.customer_name, r.customer_address, r.customer_birthday, r.customer_email, r.total_spent,
       r.platform_earnings, r.count_order, r.avg_order_price, r.median_time_order_completed,
       c.top_product_category, k.top_craftsman_id, r.count_order_created, r.count_order_in_progress,
       r.count_order_delivery, r.count_order_done, r.count_order_not_done, r.report_period
FROM report r JOIN tied_category c USING (customer_id, report_period) JOIN tied_craftsman k USING (customer_id)"""

#: Reference SQL for top_category_per_month.
TOP_CATEGORY_PER_MONTH_SQL = _BASE + "\nSELECT customer_id, report_period, top_product_category, n_orders FROM top_category"

#: Reference SQL for top_craftsman_per_customer.
TOP_CRAFTSMAN_PER_CUSTOMER_SQL = _BASE + "\nSELECT customer_id, top_craftsman_id, n_orders FROM top_craftsman"

#: Reference SQL for median_completion_days.
MEDIAN_COMPLETION_DAYS_SQL = _BASE + """
SELECT customer_id, report_period, CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_time_order_completed,
       count(days) AS n_completed
FROM order_lines GROUP BY customer_id, report_period"""

#: Reference SQL for status_counts_per_month.
STATUS_COUNTS_PER_MONTH_SQL = _BASE + """
SELECT customer_id, report_period, count_order_created, count_order_in_progress, count_order_delivery,
       count_order_done, count_order_not_done FROM report"""

#: Reference SQL for monthly_spend_and_fee.
MONTHLY_SPEND_AND_FEE_SQL = _BASE + """
SELECT customer_id, report_period, total_spent, platform_earnings, count_order, avg_order_price FROM report"""

_NOT_NULL = [f.name for f in S.REPORT_FIELDS if not f.nullable]

#: Reference SQL for check_constraints over the report.
CHECK_CONSTRAINTS_SQL = _BASE + "\n" + "\nUNION ALL\n".join(
    [f"SELECT 'null:{c}' AS kind, count(*) FILTER (WHERE {c} IS NULL) AS n FROM report" for c in _NOT_NULL]
    + ["SELECT 'duplicate_key', count(*) FROM (SELECT customer_id, report_period FROM report GROUP BY 1, 2 HAVING count(*) > 1)"]
)

#: Reference SQL for monthly_platform_revenue.
MONTHLY_PLATFORM_REVENUE_SQL = _BASE + """
SELECT report_period, CAST(sum(platform_earnings) AS DECIMAL(25,2)) AS platform_earnings,
       CAST(sum(total_spent) AS DECIMAL(25,2)) AS total_spent, sum(count_order) AS orders, count(*) AS customers
FROM report GROUP BY report_period"""

#: Reference SQL for category_monthly_trend.
CATEGORY_MONTHLY_TREND_SQL = _BASE + """
SELECT product_type, report_period, count(*) AS orders, CAST(sum(product_price) AS DECIMAL(25,2)) AS spent,
       count(DISTINCT customer_id) AS customers
FROM order_lines GROUP BY product_type, report_period"""

#: Reference SQL for completion_time_by_category.
COMPLETION_TIME_BY_CATEGORY_SQL = _BASE + """
SELECT product_type, report_period, CAST(quantile_cont(days, 0.5) AS DECIMAL(10,1)) AS median_days,
       count(*) AS n_completed
FROM order_lines WHERE days IS NOT NULL GROUP BY product_type, report_period"""

#: Reference SQL for customer_retention_cohorts.
CUSTOMER_RETENTION_COHORTS_SQL = _BASE + """,
active AS (
  SELECT DISTINCT customer_id, year(order_created_date) * 12 + month(order_created_date) - 1 AS m FROM order_lines
),
first_month AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_period, CAST(m - cohort AS INTEGER) AS months_since,
       count(*) AS customers
FROM active JOIN first_month USING (customer_id) GROUP BY cohort, m - cohort"""

#: Reference SQL for top_craftsmen_by_revenue.
TOP_CRAFTSMEN_BY_REVENUE_SQL = _BASE + """,
sales AS (
  SELECT craftsman_id, CAST(sum(product_price) AS DECIMAL(25,2)) AS spent, count(*) AS orders
  FROM order_lines GROUP BY craftsman_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY spent DESC, craftsman_id) AS INTEGER) AS rank, s.craftsman_id,
         c.craftsman_name, c.craftsman_email, s.spent, s.orders
  FROM sales s JOIN d_craftsman c USING (craftsman_id)
) WHERE rank <= 10"""

#: Reference SQL for related_craftsmen: every two craftsmen compared.
RELATED_CRAFTSMEN_SQL = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES) + """,
met AS (SELECT DISTINCT craftsman_id, customer_id FROM f_order),
sizes AS (SELECT craftsman_id, count(*) AS n FROM met GROUP BY 1),
shared AS (
  SELECT a.craftsman_id, b.craftsman_id AS related_craftsman_id, count(*) AS shared_customers
  FROM met a JOIN met b ON a.customer_id = b.customer_id AND a.craftsman_id <> b.craftsman_id GROUP BY 1, 2
),
compared AS (
  SELECT s.*, shared_customers / (x.n + y.n - shared_customers) AS similarity
  FROM shared s JOIN sizes x ON s.craftsman_id = x.craftsman_id JOIN sizes y ON s.related_craftsman_id = y.craftsman_id
)
SELECT craftsman_id, row_number() OVER (PARTITION BY craftsman_id ORDER BY similarity DESC, shared_customers DESC, related_craftsman_id) AS rank,
       related_craftsman_id, shared_customers, similarity
FROM compared QUALIFY rank <= 5"""
