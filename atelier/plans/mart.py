"""The customer report mart and its incremental refresh.

A refresh reads the high-water mark W from the watermark log (1900-01-01
when the log is empty).  A customer is *touched* when one of its facts, its
customer row or a product row of its facts was loaded strictly after W.
Medians cannot be merged from stored results and the top craftsman spans
months, so touched customers are recomputed over their full history.  Report
rows whose (customer, month) the mart has are updated keeping their id; the
others are inserted with new ids; rows of other customers stay.  The log
then gains one row, the greatest load time among the changed rows.  When
nothing is touched, mart and log stay as they are.

Mart and log become current in one step: a refresh that stops before it is
simply repeated by the next run, which finds the same touched customers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas as S
from atelier.operators.constraints import ConstraintViolation, require_constraints
from atelier.operators.upsert import CHANGE, GONE, INSERTED, REMOVED, UPDATED, max_id, merged, with_new_ids
from atelier.plans.report import customer_report
from atelier.plans.store import TableStore, instant, micros, replaced
from atelier.plans.warehouse import PRODUCT, REMOVALS, REMOVED_TABLE, Warehouse
from atelier.sources import union_all

MART_TABLE = "customer_report_datamart"
LOG_TABLE = "load_dates_customer_report_datamart"
FLOOR = datetime(1900, 1, 1, tzinfo=timezone.utc)

LOG = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("load_dttm", T.TimestampType(), False)]
)


def described_mart_schema() -> T.StructType:
    """The mart's declared schema with each column's description as its comment."""
    return T.StructType(
        [
            T.StructField(f.name, f.dataType, f.nullable, {"comment": S.MART_DESCRIPTIONS[f.name]})
            for f in S.MART.fields
        ]
    )


MART = described_mart_schema()


def with_descriptions(df: DataFrame) -> DataFrame:
    """Attach the mart's column descriptions to a frame with the mart's columns."""
    for name, text in S.MART_DESCRIPTIONS.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def watermark_of(log: DataFrame) -> DataFrame:
    """One row: the greatest logged load time, or 1900-01-01 for an empty log."""
    mark = F.coalesce(F.max("load_dttm"), F.lit(FLOOR).cast("timestamp"))
    return log.agg(mark.alias("watermark"), F.unix_micros(mark).alias("watermark_us"))


def delta_rows(fact: DataFrame, customers: DataFrame, products: DataFrame, watermark: datetime) -> DataFrame:
    """Facts whose own, customer's or product's load time is strictly after ``watermark``.

    The OR spans three tables, so no single filter reaches a scan; the three
    load times travel with the star join and are tested together.  A
    craftsman's change alone does not count: the report stores only its id.
    """
    w = F.lit(watermark).cast("timestamp")
    rows = (
        fact.withColumnRenamed("load_dttm", "fact_load_dttm")
        .join(customers.select("customer_id", F.col("load_dttm").alias("customer_load_dttm")), "customer_id")
        .join(
            products.select("product_id", "product_type", "product_price", F.col("load_dttm").alias("product_load_dttm")),
            "product_id",
        )
    )
    return rows.where(
        (F.col("fact_load_dttm") > w) | (F.col("customer_load_dttm") > w) | (F.col("product_load_dttm") > w)
    )


def touched_customers(wh: Warehouse, watermark: datetime) -> DataFrame:
    """Customers whose report rows must be recomputed, each with the newest load time among its changes.

    Months in which nothing was loaded after the watermark are not read.  Customers of a changed product
    are looked for in all facts, but only if a load since then has updated a product: new products are
    in new facts alone.
    """
    w = F.lit(watermark).cast("timestamp")
    removed = wh.store.read(REMOVED_TABLE, REMOVALS, since=watermark)
    changes = [df.where(F.col("load_dttm") > w).select("customer_id", "load_dttm") for df in (wh.fact(since=watermark), wh.customers(), removed)]
    loads = wh.store.manifest()["loads"]
    if any(r["table_name"] == PRODUCT.table and r["updated"] and r["at"] > micros(watermark) for r in loads):
        products = wh.products().where(F.col("load_dttm") > w).select("product_id", "load_dttm")
        changes.append(wh.fact().select("customer_id", "product_id").join(products, "product_id").drop("product_id"))
    return union_all(changes).groupBy("customer_id").agg(F.max("load_dttm").alias("load_dttm"))


@dataclass
class RefreshResult:
    watermark: datetime
    new_watermark: datetime | None
    inserted: int
    updated: int


class Mart:
    """The report mart and its watermark log, kept in a ``TableStore``."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark

    def mart(self) -> DataFrame:
        """The current mart, every column carrying its description."""
        return with_descriptions(self.store.read(MART_TABLE, MART))

    def log(self) -> DataFrame:
        return self.store.read(LOG_TABLE, LOG)

    def watermark(self) -> datetime:
        return instant(watermark_of(self.log()).first()["watermark_us"])

    def recreate(self) -> None:
        """Drop and recreate the mart and the log, empty and typed as declared."""
        self.store.create_empty(MART_TABLE, MART)
        self.store.create_empty(LOG_TABLE, LOG)

    def recompute(self, wh: Warehouse, watermark: datetime) -> tuple[DataFrame, DataFrame, datetime | None]:
        """Touched customers, their report rows over their whole history, and the newest change (None if none)."""
        touched = wh.store.fix(touched_customers(wh, watermark))
        n, newest = touched.agg(F.count("*"), F.unix_micros(F.max("load_dttm"))).first()
        facts = of_customers(wh.fact(), touched, n)
        return touched, customer_report(facts, wh.products(), wh.customers()), instant(newest)

    def refresh(self, wh: Warehouse) -> RefreshResult:
        """Recompute what changed since the last refresh; mart and log change in one step, or not at all."""
        return self.refreshes()(wh)()

    def refreshes(self) -> Callable[[Warehouse], Callable[[], RefreshResult]]:
        """Refreshes in two steps, for loads that are worked out ahead of time.

        The first takes the warehouse after a load and recomputes the report of its touched customers, with
        no need of the mart.  It returns the second, which brings the mart up to date.
        """
        watermark = self.watermark()

        def recompute(wh: Warehouse) -> Callable[[], RefreshResult]:
            nonlocal watermark
            since = watermark
            touched, report, newest = self.recompute(wh, since)
            if newest is not None:
                # the log will say so by the next refresh
                report, watermark = wh.store.fix(report), newest

            def update() -> RefreshResult:
                result = self._bring_up_to_date(since, touched, report, newest, rebuild=False)
                wh.store.clear()
                return result

            return update

        return recompute

    def rebuild(self, wh: Warehouse) -> RefreshResult:
        """Replace mart and log by ones computed from every fact.

        Readers keep the old ones until the new mart is complete and has passed its checks.
        """
        touched, report, newest = self.recompute(wh, FLOOR)
        if newest is not None:
            report = self.store.fix(report)
        result = self._bring_up_to_date(FLOOR, touched, report, newest, rebuild=True)
        if result.new_watermark is None:
            self.recreate()
        return result

    def _bring_up_to_date(
        self, watermark: datetime, touched: DataFrame, report: DataFrame, newest: datetime | None, rebuild: bool
    ) -> RefreshResult:
        """Put the touched customers' report rows in the mart."""
        if newest is None:
            return RefreshResult(watermark, None, 0, 0)
        mart = self.spark.createDataFrame([], MART) if rebuild else self.store.read(MART_TABLE, MART)
        existing = mart.join(touched, "customer_id", "left_semi").select(*S.MART_COLUMNS)
        rows = self._merged(existing, report)

        not_null = [f.name for f in S.MART.fields if not f.nullable and f.name != "id"]
        found = rows.groupBy("report_period").agg(
            *[F.count_if(F.col(CHANGE) == c).alias(c) for c in (INSERTED, UPDATED, REMOVED)],
            *[F.count_if(F.col(c).isNull() & (F.col(CHANGE) != REMOVED)).alias(f"null:{c}") for c in not_null],
        ).collect()
        bad = {c: n for c in not_null if (n := sum(r[f"null:{c}"] for r in found))}
        if bad:
            raise ConstraintViolation(f"refusing to write {MART_TABLE}: NULL in {bad}")
        inserted, updated = (sum(r[c] for r in found) for c in (INSERTED, UPDATED))
        # only months with a changed row are written, together with their other customers' rows
        periods = [r["report_period"] for r in found if r[INSERTED] or r[UPDATED] or r[REMOVED]]
        start = 0 if rebuild else max_id(mart, "id")
        rows = with_new_ids(rows.where(F.col("report_period").isin(periods)), S.REPORT_KEY, "id", start, inserted, self.store.fix)
        rows = rows.where(F.col(CHANGE) != REMOVED).select(*S.MART_COLUMNS)
        with ThreadPoolExecutor(max_workers=2) as pool:
            # nothing is current before it is published, so the ids can be checked meanwhile
            checked = pool.submit(require_constraints, rows.select("id"), ["id"], ["id"], MART_TABLE)
            logged = pool.submit(lambda: self.store.save(LOG_TABLE, self._log_row(newest, rebuild), LOG))
            if not rebuild:
                others = self.store.read(MART_TABLE, MART, only=periods).join(touched, "customer_id", "left_anti")
                rows = rows.unionByName(others.select(*S.MART_COLUMNS))
            parts = self.store.save(MART_TABLE, with_descriptions(rows), MART, "report_period", ["customer_id"]) if periods else []
            checked.result()
            entry = logged.result()

        def change(manifest: dict) -> None:
            tables = manifest["tables"]
            tables[MART_TABLE] = parts if rebuild else replaced(tables.get(MART_TABLE, []), set(periods), parts)
            tables[LOG_TABLE] = entry if rebuild else tables.get(LOG_TABLE, []) + entry

        self.store.publish(change)
        self.store.clear()
        return RefreshResult(watermark, newest, inserted, updated)

    def _merged(self, existing: DataFrame, report: DataFrame) -> DataFrame:
        """Touched customers' rows as they should be; rows left without facts are to go."""
        values = [c for c in S.REPORT_COLUMNS if c not in S.REPORT_KEY]
        left = existing.join(report.select(*S.REPORT_KEY), S.REPORT_KEY, "left_anti").select(*S.REPORT_COLUMNS)
        batch = report.withColumn(GONE, F.lit(False)).unionByName(left.withColumn(GONE, F.lit(True)))
        return self.store.fix(merged(existing, batch, S.REPORT_KEY, values))

    def _log_row(self, load_dttm: datetime, first: bool) -> DataFrame:
        next_id = 1 if first else max_id(self.log(), "id") + 1
        return self.spark.createDataFrame([(next_id, load_dttm)], LOG)


#: Facts of so many customers are found by their ids, which lets the scan pass over other customers' rows.
FEW_CUSTOMERS = 1000


def of_customers(fact: DataFrame, customers: DataFrame, n: int) -> DataFrame:
    """Facts of the ``n`` customers in a frame."""
    if n <= FEW_CUSTOMERS:
        return fact.where(F.col("customer_id").isin([r["customer_id"] for r in customers.select("customer_id").collect()]))
    return fact.join(customers, "customer_id", "left_semi")
