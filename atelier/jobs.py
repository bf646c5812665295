"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every function here reads the eight source tables from ``source_dir`` (a
folder holding ``<table>.parquet``), runs one job of the library and returns
its result as a DataFrame.  Jobs that keep state (a warehouse, a mart, a
watermark log) create a fresh folder for it under ``spark.checkpoint.dir``,
the folder the cluster shares between executors.

Batch jobs take their extraction cutoffs as parameters; the defaults are the
calendar points the marketplace reports on: the end of 2023, the middle of
2024 and the end of 2025, or the last instant of every quarter.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import report_period
from atelier.operators.materialize import materialize
from atelier.operators.constraints import check_constraints as _check_constraints
from atelier.operators.resolve import CANDIDATES, resolve_candidates
from atelier.plans import report as R
from atelier.plans.deliveries import MOST_CUTOFFS, Deliveries
from atelier.plans.mart import Mart, delta_rows, touched_customers, watermark_of
from atelier.plans.store import TableStore, new_run_dir
from atelier.plans.warehouse import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT_TABLE, MATCHED, PRODUCT, Warehouse
from atelier.sources import Extractions, Sources, split_rejects, stage_orders


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


END_2023 = utc(2023, 12, 31, 23, 59, 59)
MID_2024 = utc(2024, 6, 30, 23, 59, 59)
END_2025 = utc(2025, 12, 31, 23, 59, 59)


def quarter_ends(first_year: int = 2022, last_year: int = 2025) -> list[datetime]:
    """The last instant of every quarter, UTC."""
    out = []
    for year in range(first_year, last_year + 1):
        for month in (4, 7, 10, 13):
            start_next = utc(year + (month == 13), 1 if month == 13 else month, 1)
            out.append(start_next - timedelta(microseconds=1))
    return out


def quarter_seconds() -> list[datetime]:
    """The last full second of every quarter, 2022 through 2025."""
    return [moment.replace(microsecond=0) for moment in quarter_ends()]


def run_time() -> datetime:
    """The load time of a one-off run, captured once."""
    return datetime.now(timezone.utc).replace(microsecond=0)


# -- building blocks ---------------------------------------------------------

def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(TableStore(spark, new_run_dir(spark, purpose)))


def loaded_warehouse(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
    """A warehouse loaded from empty with every system's latest extractions."""
    wh = new_warehouse(spark, purpose)
    wh.load(Sources(spark, source_dir), load_ts=run_time())
    return wh


def warehouse_by_batch(
    spark: SparkSession, source_dir: str, cutoffs: list[datetime], purpose: str = "batches"
) -> Warehouse:
    """A warehouse loaded at successive cutoffs, each stamped with its cutoff."""
    wh = new_warehouse(spark, purpose)
    load_each(wh, Extractions(Sources(spark, source_dir), max(cutoffs)), cutoffs)
    return wh


def load_each(wh: Warehouse, extractions: Extractions, cutoffs: list[datetime], *then: Callable, **ahead: Callable) -> None:
    """Load an empty warehouse at successive cutoffs; for the rest see ``Warehouse.load_deliveries``."""
    for start in range(0, len(cutoffs), MOST_CUTOFFS):
        some = cutoffs[start : start + MOST_CUTOFFS]
        wh.load_deliveries(Deliveries(extractions, some, MATCHED, first=not start), *then, **ahead)


def deliveries_at(spark: SparkSession, source_dir: str, cutoffs: list[datetime]) -> Deliveries:
    return Deliveries(Extractions(Sources(spark, source_dir), max(cutoffs)), cutoffs, MATCHED)


def refreshed_mart(
    spark: SparkSession, source_dir: str, cutoffs: list[datetime], purpose: str = "refresh"
) -> tuple[Warehouse, Mart]:
    """Per cutoff: load the warehouse, then refresh the mart."""
    wh = new_warehouse(spark, purpose)
    mart = Mart(wh.store)
    mart.recreate()
    load_each(wh, Extractions(Sources(spark, source_dir), max(cutoffs)), cutoffs, ahead=mart.refreshes())
    return wh, mart


def first_refresh(deliveries: Deliveries, purpose: str) -> tuple[Warehouse, Mart]:
    """A warehouse and its mart after the first of several deliveries."""
    wh = new_warehouse(deliveries.spark, purpose)
    mart = Mart(wh.store)
    mart.recreate()
    wh.load_delivery(deliveries, deliveries.cutoffs[0])
    mart.refresh(wh)
    return wh, mart


NATURAL_FACT = S.FACT_NATURAL_KEY + S.FACT_ATTRS


def lines_of(wh: Warehouse) -> DataFrame:
    return R.order_lines(wh.fact(), wh.products())


# -- staging ------------------------------------------------------------------

def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct 19-column order rows of the four systems at each order's latest extraction."""
    return stage_orders(Sources(spark, source_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def normalize_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows per status after folding the in-progress spellings."""
    from atelier.functions import normalize_status as fold

    raw = stage_orders(Sources(spark, source_dir), normalize=False)
    return raw.select(fold("order_status").alias("order_status")).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders that cannot load, with the first NULL key column as reason."""
    wh = loaded_warehouse(spark, source_dir, "quarantine")
    return wh.quarantine().select(*S.ORDER_COLUMNS, "reason")


def resolve_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per warehouse table: keys kept and candidate tuples dropped by the one-per-key rule."""
    good, _ = split_rejects(stage_orders(Sources(spark, source_dir)))
    good = good.persist(StorageLevel.MEMORY_AND_DISK)
    parts = [(d.table, d.key, d.attrs) for d in DIMENSIONS] + [(FACT_TABLE, S.FACT_NATURAL_KEY, S.FACT_ATTRS)]
    out = None
    for table, key, attrs in parts:
        resolved = resolve_candidates(good, key, attrs)
        row = resolved.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("kept"),
            (F.coalesce(F.sum(CANDIDATES), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("dropped"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# -- the warehouse --------------------------------------------------------------

def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema from empty and return the fact in natural terms."""
    wh = loaded_warehouse(spark, source_dir, "load")
    cols = NATURAL_FACT + ["product_type", "craftsman_address", "craftsman_birthday", "customer_address", "customer_birthday"]
    return wh.natural_fact().select(*cols)


def load_warehouse_by_batch(spark: SparkSession, source_dir: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """The fact after loads at the end of 2023 and the end of 2025, with load times."""
    wh = warehouse_by_batch(spark, source_dir, cutoffs or [END_2023, END_2025])
    return wh.natural_fact().select(*NATURAL_FACT, "load_dttm")


def _dimension_after_two_loads(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = warehouse_by_batch(spark, source_dir, [END_2023, END_2025], f"upsert-{table}")
    dim = {d.table: d for d in DIMENSIONS}[table]
    return wh.dimension(dim)


def upsert_craftsman_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The craftsman dimension after merging the 2025 batch into the 2023 warehouse."""
    return _dimension_after_two_loads(spark, source_dir, CRAFTSMAN.table)


def upsert_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after merging the 2025 batch into the 2023 warehouse."""
    return _dimension_after_two_loads(spark, source_dir, PRODUCT.table)


def upsert_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after merging the 2025 batch into the 2023 warehouse."""
    return _dimension_after_two_loads(spark, source_dir, CUSTOMER.table)


def upsert_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, in natural terms, after merging the 2025 batch into the 2023 warehouse."""
    return load_warehouse_by_batch(spark, source_dir, [END_2023, END_2025])


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids after two loads: first-load keys 1..n in key order, later keys after n."""
    wh = new_warehouse(spark, "keys")
    deliveries = deliveries_at(spark, source_dir, [END_2023, END_2025])
    wh.load_delivery(deliveries, END_2023)
    first_n = int(wh.customers().agg(F.max("customer_id")).first()[0] or 0)
    wh.load_delivery(deliveries, END_2025)
    return wh.customers().select(
        "customer_id", "customer_name", "customer_email", (F.col("customer_id") <= F.lit(first_n)).alias("first_load")
    )


def lookup_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged loadable orders with their natural keys replaced by warehouse ids."""
    wh = new_warehouse(spark, "lookup")
    staged = materialize(stage_orders(Sources(spark, source_dir), distinct=False))
    wh.merge_staged(staged, run_time(), written=True)
    good, _ = split_rejects(staged)
    return wh.with_ids(good.select(*NATURAL_FACT)).select(*S.FACT_ID_KEY, *S.FACT_ATTRS).distinct()


def reload_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, restamps and renumbered ids when the same batch is merged twice."""
    wh = new_warehouse(spark, "reload")
    sources = Sources(spark, source_dir)
    first_ts, second_ts = END_2025, END_2025 + timedelta(days=1)
    staged = materialize(stage_orders(sources, END_2025, distinct=False))
    wh.merge_staged(staged, first_ts, written=True)
    tables = [(d.table, d.schema, d.id_col, d.key) for d in DIMENSIONS] + [
        (FACT_TABLE, S.F_ORDER, "order_id", S.FACT_ID_KEY)
    ]
    # a snapshot, once written, never changes: these frames keep reading the first state
    before = {name: wh.store.read(name, schema) for name, schema, _, _ in tables}
    wh.merge_staged(staged, second_ts, written=True)
    stamp = F.lit(second_ts).cast("timestamp")
    out = None
    for name, schema, id_col, key in tables:
        old, new = before[name], wh.store.read(name, schema)
        ids = old.select(*key, F.col(id_col).alias("_old")).join(
            new.select(*key, F.col(id_col).alias("_new"), F.col("load_dttm").alias("_stamp")), key, "full_outer"
        )
        row = ids.agg(
            F.lit(name).alias("table_name"),
            F.count("_old").alias("rows_before"),
            F.count("_new").alias("rows_after"),
            F.count_if(F.col("_stamp") == stamp).alias("restamped"),
            F.count_if(~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed_ids"),
        )
        out = row if out is None else out.unionByName(row)
    return out.select("table_name", "rows_before", "rows_after", "restamped", "changed_ids")


# -- the report -------------------------------------------------------------------

def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly report per customer over a warehouse loaded from empty."""
    wh = loaded_warehouse(spark, source_dir, "customer-report")
    return R.customer_report(wh.fact(), wh.products(), wh.customers())


def customer_report_all_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report with every tied top category and tied top craftsman kept."""
    wh = loaded_warehouse(spark, source_dir, "all-ties")
    return R.customer_report(wh.fact(), wh.products(), wh.customers(), ties="all")


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL and key violations of the report as computed, one row per check."""
    report = customer_report(spark, source_dir)
    not_null = [f.name for f in S.REPORT_FIELDS if f.nullable is False]
    return _check_constraints(report, not_null, S.REPORT_KEY)


def top_category_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-ordered product type per customer and month, ties to the smallest type."""
    return R.top_category(lines_of(loaded_warehouse(spark, source_dir, "top-category")))


def top_craftsman_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-used craftsman per customer over all months, ties to the smallest id."""
    return R.top_craftsman(lines_of(loaded_warehouse(spark, source_dir, "top-craftsman")))


def median_completion_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median days to complete per customer and month, with the completed count."""
    lines = lines_of(loaded_warehouse(spark, source_dir, "median"))
    return lines.groupBy("customer_id", "report_period").agg(
        R.median_days("days").alias("median_time_order_completed"),
        F.count("days").alias("n_completed"),
    )


def status_counts_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer and month in each canonical status, and those not done."""
    measures = R.monthly_measures(lines_of(loaded_warehouse(spark, source_dir, "status")))
    return measures.select(
        "customer_id", "report_period", "count_order_created", "count_order_in_progress",
        "count_order_delivery", "count_order_done", "count_order_not_done",
    )


def monthly_spend_and_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, platform fee, order count and mean price per customer and month."""
    measures = R.monthly_measures(lines_of(loaded_warehouse(spark, source_dir, "spend")))
    return measures.select("customer_id", "report_period", "total_spent", "platform_earnings", "count_order", "avg_order_price")


# -- the incremental mart -------------------------------------------------------------

def refresh_mart(spark: SparkSession, source_dir: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """The mart after load-and-refresh runs at the end of 2023, mid 2024 and the end of 2025."""
    _, mart = refreshed_mart(spark, source_dir, cutoffs or [END_2023, MID_2024, END_2025])
    return mart.mart()


def rebuild_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recreate mart and log with column descriptions and fill the mart from the whole warehouse."""
    wh = loaded_warehouse(spark, source_dir, "rebuild")
    mart = Mart(wh.store)
    mart.rebuild(wh)
    return mart.mart()


def read_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-water mark after refreshes at the end of 2023 and mid 2024."""
    _, mart = refreshed_mart(spark, source_dir, [END_2023, MID_2024], "watermark")
    return watermark_of(mart.log()).select("watermark")


def _two_load_warehouse(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    return warehouse_by_batch(spark, source_dir, [END_2023, END_2025], purpose)


def extract_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts changed after the end-2023 watermark by the end-2025 load, in natural terms."""
    wh = _two_load_warehouse(spark, source_dir, "delta")
    delta = delta_rows(wh.fact(), wh.customers(), wh.products(), END_2023)
    natural = (
        delta.join(wh.craftsmen().select("craftsman_id", *S.CRAFTSMAN_KEY), "craftsman_id")
        .join(wh.products().select("product_id", "product_name", "product_description"), "product_id")
        .join(wh.customers().select("customer_id", *S.CUSTOMER_KEY), "customer_id")
    )
    return natural.select(*NATURAL_FACT, "product_type", report_period("order_created_date").alias("report_period"))


def changed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers touched since the end-2023 watermark, with their number of report months."""
    wh = _two_load_warehouse(spark, source_dir, "changed")
    fact = wh.fact()
    touched = touched_customers(wh, END_2023)
    months = fact.join(touched, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count_distinct("order_month").alias("months")
    )
    return months.join(wh.customers().select("customer_id", *S.CUSTOMER_KEY), "customer_id").select(
        "customer_id", "customer_name", "customer_email", "months"
    )


def _mart_then_load(spark: SparkSession, source_dir: str, purpose: str) -> tuple[Warehouse, Mart, DataFrame]:
    deliveries = deliveries_at(spark, source_dir, [END_2023, END_2025])
    wh, mart = first_refresh(deliveries, purpose)
    wh.load_delivery(deliveries, END_2025)
    _, report, _ = mart.recompute(wh, mart.watermark())
    return wh, mart, report


def mart_insert_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed report rows of changed customers whose (customer, month) the mart lacks."""
    _, mart, report = _mart_then_load(spark, source_dir, "insert")
    return report.join(mart.mart().select(*S.REPORT_KEY), S.REPORT_KEY, "left_anti")


def mart_update_existing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing mart rows of changed customers with every column recomputed, ids kept."""
    _, mart, report = _mart_then_load(spark, source_dir, "update")
    return mart.mart().select("id", *S.REPORT_KEY).join(report, S.REPORT_KEY, "inner").select(*S.MART_COLUMNS)


def advance_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The watermark log after refreshes at the end of 2023 and 2025 and one with nothing new."""
    wh, mart = refreshed_mart(spark, source_dir, [END_2023, END_2025], "advance")
    mart.refresh(wh)
    return mart.log().select("load_dttm")


def compare_incremental_to_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows where quarterly incremental refreshes and a full rebuild disagree."""
    wh, mart = refreshed_mart(spark, source_dir, quarter_ends(), "incremental")
    rebuilt = Mart(TableStore(spark, new_run_dir(spark, "rebuilt")))
    rebuilt.rebuild(wh)
    return mart_differences(mart.mart(), rebuilt.mart())


def mart_differences(incremental: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Keys present on one side only, or with any differing column (id ignored)."""
    key = S.REPORT_KEY
    values = [c for c in S.REPORT_COLUMNS if c not in key]
    a = incremental.select(*key, *[F.col(c).alias(f"a_{c}") for c in values]).withColumn("_a", F.lit(True))
    b = rebuild.select(*key, *[F.col(c).alias(f"b_{c}") for c in values]).withColumn("_b", F.lit(True))
    joined = a.join(b, key, "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    side = (
        F.when(F.col("_b").isNull(), F.lit("incremental_only"))
        .when(F.col("_a").isNull(), F.lit("rebuild_only"))
        .when(differs, F.lit("different"))
    )
    return joined.select(*key, side.alias("side")).where(F.col("side").isNotNull())


def reconcile_mart_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, mart totals against fact totals after quarterly incremental refreshes."""
    wh, mart = refreshed_mart(spark, source_dir, quarter_ends(), "reconcile")
    return reconcile(mart.mart(), lines_of(wh))


def reconcile(mart: DataFrame, lines: DataFrame) -> DataFrame:
    m = mart.groupBy("report_period").agg(
        F.sum("total_spent").cast("decimal(25,2)").alias("mart_spent"),
        F.sum("count_order").alias("mart_orders"),
    )
    f = lines.groupBy("report_period").agg(
        F.sum("product_price").cast("decimal(25,2)").alias("fact_spent"),
        F.count(F.lit(1)).alias("fact_orders"),
    )
    return f.join(m, "report_period", "left").select("report_period", "mart_spent", "fact_spent", "mart_orders", "fact_orders")


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart after a run that was stopped in the middle of each of its writes in turn, and started again."""
    from atelier.plans.drill import run_with_stops

    deliveries = deliveries_at(spark, source_dir, [END_2023, END_2025])
    wh, mart = first_refresh(deliveries, "rerun")

    def run(store: TableStore) -> None:
        warehouse = Warehouse(store)
        warehouse.load_delivery(deliveries, END_2025)
        Mart(store).refresh(warehouse)

    run_with_stops(spark, wh.store.root, run)
    return mart.mart()


def roll_back_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after undoing the end-2025 load of a warehouse and its report, in natural terms and ids."""
    wh, _ = refreshed_mart(spark, source_dir, [END_2023, MID_2024, END_2025], "roll-back")
    wh.return_to(MID_2024)
    return wh.natural_fact().select(*NATURAL_FACT, "load_dttm", "craftsman_id", "product_id", "customer_id")


def load_history(spark: SparkSession, source_dir: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """Rows that each quarterly load inserted, updated and rejected, per warehouse table."""
    wh = warehouse_by_batch(spark, source_dir, cutoffs or quarter_seconds(), "load-history")
    return wh.load_report().select("load_dttm", "table_name", "inserted", "updated", "rejected")


def settle_craftsmen(spark: SparkSession, source_dir: str, cutoffs: list[datetime] | None = None) -> DataFrame:
    """The ledger of what craftsmen have earned, booked after each quarterly load."""
    from atelier.plans.settlement import book, ledger

    wh = new_warehouse(spark, "settlement")
    cutoffs = cutoffs or quarter_seconds()
    load_each(wh, Extractions(Sources(spark, source_dir), max(cutoffs)), cutoffs, lambda cutoff: book(wh, cutoff))
    return ledger(wh)


def forget_inactive_customers(spark: SparkSession, source_dir: str, since: date = date(2023, 7, 1)) -> DataFrame:
    """Customers after erasing those without an order since July 2023 and loading the same sources again."""
    from atelier.plans.forgetting import customers_with_totals, forget, inactive_customers

    wh = Warehouse(TableStore(spark, new_run_dir(spark, "forget")), erasure_key=secrets.token_hex(32))
    mart = Mart(wh.store)
    first = run_time()
    wh.load(Sources(spark, source_dir), load_ts=first)
    mart.rebuild(wh)
    forget(wh, inactive_customers(wh, since), first + timedelta(seconds=1))
    mart.refresh(wh)
    wh.store.drop_history()
    wh.load(Sources(spark, source_dir), load_ts=first + timedelta(seconds=2))
    return customers_with_totals(wh)


def trace_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the load made of every source order."""
    from atelier.plans.tracing import latest_orders
    from atelier.plans.tracing import trace_orders as trace

    sources = Sources(spark, source_dir)
    rows = materialize(latest_orders(sources))
    wh = new_warehouse(spark, "trace")
    wh.merge_staged(rows.select(*S.ORDER_COLUMNS), run_time(), written=True)
    return trace(wh, sources, rows)


# -- histories of the sources ----------------------------------------------------------

def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status each order was seen in, and for how long."""
    from atelier.plans.histories import order_status_history as history

    return history(Sources(spark, source_dir))


def address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated addresses of customers and craftsmen."""
    from atelier.plans.histories import address_history as history

    return history(Sources(spark, source_dir))


# -- conforming the sources -----------------------------------------------------------

def conform_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide system's rows as 19-column orders with their extraction time, every extraction kept."""
    from atelier.sources import conform_wide as conform

    return conform(Sources(spark, source_dir).table("wide_orders"))


def conform_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue orders joined to their (product, craftsman) listing."""
    from atelier.sources import conform_catalog as conform

    src = Sources(spark, source_dir)
    return conform(src.table("catalog_orders"), src.table("catalog_products"))


def conform_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop orders joined to the shop's craftsmen and customers."""
    from atelier.sources import conform_shop as conform

    src = Sources(spark, source_dir)
    return conform(src.table("shop_orders"), src.table("shop_craftsmen"), src.table("shop_customers"))


def conform_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """External feed orders joined to the feed's customers."""
    from atelier.sources import conform_feed as conform

    src = Sources(spark, source_dir)
    return conform(src.table("feed_orders"), src.table("feed_customers"))


def latest_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's latest extracted state, per order table."""
    from atelier.sources import latest_rows, union_all

    src = Sources(spark, source_dir)
    parts = [
        latest_rows(src.table(name)).distinct().select(
            F.lit(name).alias("source"), "order_id", "order_created_date", "order_completion_date", "order_status",
            "extracted_at",
        )
        for name in S.ORDER_TABLES
    ]
    return union_all(parts)


# -- audits -----------------------------------------------------------------------------

def _audit(name: str):
    from atelier.plans import audits

    fn = getattr(audits, name)

    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Sources(spark, source_dir))

    return run


def audit_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored column types of every source table against the declared order row."""
    return _audit("audit_schema")(spark, source_dir)


def audit_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with a NULL in a column an order needs, per order table."""
    return _audit("audit_nulls")(spark, source_dir)


def audit_duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids on more than one row of their own order table."""
    return _audit("audit_duplicate_order_ids")(spark, source_dir)


def audit_duplicate_customer_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who ordered the same product more than once within one system."""
    return _audit("audit_duplicate_customer_product")(spark, source_dir)


def audit_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of orders per customer in each system."""
    return _audit("audit_repeat_customers")(spark, source_dir)


def audit_cross_source_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that two or more systems use."""
    return _audit("audit_cross_source_ids")(spark, source_dir)


def profile_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each raw status spelling per order table."""
    return _audit("profile_status_values")(spark, source_dir)


def audit_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that their system's joins would drop."""
    return _audit("audit_orphan_orders")(spark, source_dir)


def audit_duplicate_entity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity ids repeated in a system's entity table."""
    return _audit("audit_duplicate_entity_ids")(spark, source_dir)


def audit_natural_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys whose staged rows disagree on attributes."""
    return _audit("audit_natural_key_conflicts")(spark, source_dir)


def audit_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows by lag from creation to extraction, per system and band."""
    return _audit("audit_late_rows")(spark, source_dir)


def audit_price_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold at more than one price."""
    return _audit("audit_price_restatements")(spark, source_dir)


def source_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many natural keys each number of systems shares."""
    return _audit("source_overlap_report")(spark, source_dir)


def audit_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows repeated exactly in each source table."""
    return _audit("audit_exact_duplicates")(spark, source_dir)


def audit_new_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onboarding checks of the external feed."""
    return _audit("audit_new_source")(spark, source_dir)


def add_source_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse rows that onboarding the external feed inserted or changed."""
    from atelier.plans import audits
    from atelier.plans.onboarding import onboard_source

    sources = Sources(spark, source_dir)
    audits.audit_new_source(sources).collect()
    wh = new_warehouse(spark, "onboard")
    return onboard_source(wh, sources, "feed_orders", utc(2025, 12, 31), utc(2026, 1, 1))


# -- analytics -------------------------------------------------------------------------

def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month that order again k months later."""
    from atelier.plans.analytics import customer_retention_cohorts as cohorts

    return cohorts(lines_of(loaded_warehouse(spark, source_dir, "cohorts")))


def top_craftsmen_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten craftsmen with the highest total sales."""
    from atelier.plans.analytics import top_craftsmen_by_revenue as top

    wh = loaded_warehouse(spark, source_dir, "top-revenue")
    return top(lines_of(wh), wh.craftsmen())


def related_craftsmen(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every craftsman the five others whose customers overlap most with theirs."""
    from atelier.plans.analytics import related_craftsmen as related

    return related(loaded_warehouse(spark, source_dir, "related").fact())


def monthly_platform_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform earnings, spend, orders and active customers per month."""
    from atelier.plans.analytics import monthly_platform_revenue as revenue

    return revenue(customer_report(spark, source_dir))


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, spend and customers per product category and month."""
    from atelier.plans.analytics import category_monthly_trend as trend

    return trend(lines_of(loaded_warehouse(spark, source_dir, "trend")))


def completion_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median days to complete per product category and month."""
    from atelier.plans.analytics import completion_time_by_category as completion

    return completion(lines_of(loaded_warehouse(spark, source_dir, "completion")))


def approx_distinct_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    from atelier.plans.analytics import approx_distinct_customers_per_month as approx

    good, _ = split_rejects(stage_orders(Sources(spark, source_dir)))
    return approx(good)


def approx_median_completion_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median days to complete per product category."""
    from atelier.plans.analytics import approx_median_completion_days as approx

    return approx(lines_of(loaded_warehouse(spark, source_dir, "approx-median")))


def approx_top_craftsmen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate heaviest craftsmen by order count."""
    from atelier.plans.analytics import approx_top_craftsmen as approx

    return approx(lines_of(loaded_warehouse(spark, source_dir, "approx-top")))


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records of all systems grouped into people."""
    from atelier.plans.identities import resolve_customer_identities as resolve
    from atelier.sources import conformed_sources, union_all

    conformed = conformed_sources(Sources(spark, source_dir), latest=False)
    tagged = union_all([df.withColumn("source", F.lit(name)) for name, df in conformed.items()])
    return resolve(tagged)


def predict_completion_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted days to complete for finished orders created from July 2024 on."""
    from atelier.plans.prediction import predict_completion_days as predict

    wh = loaded_warehouse(spark, source_dir, "predict")
    lines = lines_of(wh)
    predicted = predict(lines)
    natural = (
        predicted.join(wh.craftsmen().select("craftsman_id", *S.CRAFTSMAN_KEY), "craftsman_id")
        .join(wh.products().select("product_id", "product_name", "product_description"), "product_id")
        .join(wh.customers().select("customer_id", *S.CUSTOMER_KEY), "customer_id")
    )
    return natural.select(*S.FACT_NATURAL_KEY, "predicted_days")


# -- streaming --------------------------------------------------------------------------

def stream_feed_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact, in natural terms, after streaming the external feed into an empty warehouse."""
    from atelier.streaming.ingest import stream_orders

    wh = new_warehouse(spark, "stream-feed")
    stream_orders(spark, source_dir, wh, f"{wh.store.root}/_streams", ["feed_orders"])
    return wh.natural_fact().select(*NATURAL_FACT)


def stream_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart, in natural terms, after streaming all four order tables with a refresh per micro-batch."""
    from atelier.streaming.ingest import stream_orders

    wh = new_warehouse(spark, "stream-report")
    mart = Mart(wh.store)
    mart.recreate()
    stream_orders(spark, source_dir, wh, f"{wh.store.root}/_streams", list(S.ORDER_TABLES), mart=mart)
    cols = [c for c in S.REPORT_COLUMNS if c not in ("customer_id", "top_craftsman_id")]
    return mart.mart().select(*cols)


def refresh_mart_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart as the original refresh statement leaves it after the end-2023 and end-2025 runs."""
    from atelier.plans.literal import refresh_mart_literal as literal

    return literal(spark, source_dir, [END_2023, END_2025])
