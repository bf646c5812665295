"""The original refresh statement's semantics, defects included, for comparison.

The corrected refresh lives in ``mart``.  This module reproduces what the
original statement computes, so the two can be compared on the same data:

- loads restamp every matched row, and fold the in-progress spellings only
  after the merge, without a new stamp;
- the watermark log stores dates, so rows loaded later the same day are
  picked up again;
- the delta is left-joined to the mart on the customer, repeating each order
  once per existing mart row of its customer;
- top category and top craftsman keep every tied value;
- "new" is decided per customer, so a known customer's new month is never
  inserted;
- existing customers are aggregated over the delta only, and the update
  matches on the customer alone, so every month of a customer is
  overwritten from one of its delta rows (the statement's misplaced
  ``using`` read as that match);
- an empty delta still logs the current time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import days_to_complete, money, platform_fee, report_period
from atelier.operators.surrogate import number_rows
from atelier.operators.upsert import max_id
from atelier.plans.mart import LOG, MART, MART_TABLE, LOG_TABLE, Mart, with_descriptions
from atelier.plans.report import monthly_measures, top_category, top_craftsman
from atelier.plans.warehouse import FACT_TABLE, Warehouse
from atelier.sources import Extractions, Sources


def literal_load(wh: Warehouse, extractions: Extractions, cutoff: datetime) -> None:
    """Merge with every matched row restamped, then fold statuses without a stamp."""
    wh.load_extractions(extractions, cutoff, touch="always")
    fact = wh.fact()
    folded = fact.withColumn(
        "order_status",
        F.when(F.col("order_status").isin(*S.IN_PROGRESS_SPELLINGS), F.lit(S.STATUS_IN_PROGRESS)).otherwise(
            F.col("order_status")
        ),
    )
    wh.store.write(FACT_TABLE, folded, S.F_ORDER, partition_by=["order_month"])


def repeated_measures(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Measures per (customer, period) as if each order came once per mart row of its customer.

    Sums and counts grow by that factor, medians and means don't change; so the orders need not be repeated.
    ``known`` tells customers that the mart has.
    """
    times = F.coalesce("_times", F.lit(1))
    counts = [c for c in S.REPORT_COLUMNS if c.startswith("count_order")]
    mart_rows = mart.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_times"))
    measures = monthly_measures(delta).join(mart_rows, "customer_id", "left")
    total = money(F.col("total_spent") * times.cast("decimal(15,0)"))
    return measures.withColumns(
        {c: F.col(c) * times for c in counts} | {"total_spent": total, "platform_earnings": platform_fee(total), "known": F.col("_times").isNotNull()}
    ).drop("_times")


def literal_refresh(wh: Warehouse, mart: Mart, now: datetime) -> None:
    log = mart.log()
    watermark = log.agg(
        F.coalesce(F.max(F.to_date("load_dttm")), F.lit("1900-01-01").cast("date")).alias("w")
    ).first()["w"]
    w = F.lit(watermark).cast("timestamp")
    current = mart.mart()
    delta = (
        wh.fact().withColumnRenamed("load_dttm", "order_load_dttm")
        .join(wh.customers().select("customer_id", F.col("load_dttm").alias("customer_load_dttm")), "customer_id")
        .join(wh.products().select("product_id", "product_price", "product_type", F.col("load_dttm").alias("product_load_dttm")), "product_id")
        .where((F.col("order_load_dttm") > w) | (F.col("customer_load_dttm") > w) | (F.col("product_load_dttm") > w))
        .withColumn("report_period", report_period("order_created_date"))
        .withColumn("days", days_to_complete())
    )
    repeated = repeated_measures(delta, current)
    category, craftsman = (top(delta, ties="all").drop("n_orders") for top in (top_category, top_craftsman))

    def result(measures: DataFrame, category: DataFrame, craftsman: DataFrame) -> DataFrame:
        joined = measures.join(category, ["customer_id", "report_period"]).join(craftsman, "customer_id")
        return joined.join(wh.customers().drop("load_dttm"), "customer_id").select(*S.REPORT_COLUMNS)

    inserts = result(repeated.where(~F.col("known")), category, craftsman)
    # one arbitrary update row per customer overwrites all of that customer's rows
    one_per_customer = result(
        repeated.where(F.col("known")).dropDuplicates(["customer_id"]),
        category.dropDuplicates(["customer_id", "report_period"]),
        craftsman.dropDuplicates(["customer_id"]),
    )
    replaced = current.select("id", "customer_id").join(one_per_customer, "customer_id", "inner").select(*S.MART_COLUMNS)
    untouched = current.join(delta.select("customer_id"), "customer_id", "left_anti")
    new_rows = number_rows(inserts, ["customer_id", "report_period", "top_product_category", "top_craftsman_id"], "id", start=max_id(current, "id"))
    nxt = untouched.select(*S.MART_COLUMNS).unionByName(replaced).unionByName(new_rows.select(*S.MART_COLUMNS))
    mart.store.write(MART_TABLE, with_descriptions(nxt), MART, partition_by=["report_period"])

    stamps = delta.agg(
        F.greatest(
            F.coalesce(F.max("order_load_dttm"), F.lit(now).cast("timestamp")),
            F.coalesce(F.max("customer_load_dttm"), F.lit(now).cast("timestamp")),
            F.coalesce(F.max("product_load_dttm"), F.lit(now).cast("timestamp")),
        ).alias("m")
    )
    next_id = max_id(log, "id") + 1
    # the log column is a date: the time of day is lost
    row = stamps.select(F.lit(next_id).cast("long").alias("id"), F.to_date("m").cast("timestamp").alias("load_dttm"))
    mart.store.append(LOG_TABLE, row, LOG)


def refresh_mart_literal(spark, source_dir: str, cutoffs: list[datetime]) -> DataFrame:
    from atelier.plans.store import TableStore, new_run_dir

    wh = Warehouse(TableStore(spark, new_run_dir(spark, "literal")))
    mart = Mart(wh.store)
    mart.recreate()
    extractions = Extractions(Sources(spark, source_dir), max(cutoffs), normalize=False)
    for cutoff in cutoffs:
        literal_load(wh, extractions, cutoff)
        literal_refresh(wh, mart, datetime.now(timezone.utc))
    return mart.mart()
