"""Loading staged orders into the star schema.

One load: stage the sources, quarantine rows that cannot load, merge the
craftsman, product and customer dimensions on their natural keys, look the
dimension ids up for every staged order and merge the order fact on
(product, craftsman, customer, creation date).  Tables are published in that
order (dimensions, fact), each in one step with the counts of what the load did
to it.  So a load that stops half-way leaves the previous state readable, and a
rerun repeats work but never skips it.  Load times are a parameter, so a rerun
stamps the same values.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas as S
from atelier.functions import report_period
from atelier.operators.codes import CODED, code, coded, told_apart
from atelier.operators.masking import masked, person_hash
from atelier.operators.resolve import CANDIDATES, resolve_candidates
from atelier.operators.upsert import CHANGE, INSERTED, KEPT, REMOVED, UPDATED, max_id, merged, with_new_ids
from atelier.plans.deliveries import Deliveries
from atelier.plans.store import Changes, Draft, TableStore, instant, micros, replaced
from atelier.sources import Extractions, Sources, stage_orders
from atelier.sources.staging import STAGED_ORDERS_CTES, reject_reason


@dataclass(frozen=True, eq=False)
class Dimension:
    table: str
    id_col: str
    key: list[str]
    attrs: list[str]
    schema: T.StructType


CRAFTSMAN = Dimension("d_craftsman", "craftsman_id", S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS, S.D_CRAFTSMAN)
PRODUCT = Dimension("d_product", "product_id", S.PRODUCT_KEY, S.PRODUCT_ATTRS, S.D_PRODUCT)
CUSTOMER = Dimension("d_customer", "customer_id", S.CUSTOMER_KEY, S.CUSTOMER_ATTRS, S.D_CUSTOMER)
DIMENSIONS = [CRAFTSMAN, PRODUCT, CUSTOMER]
FACT_TABLE = "f_order"
#: match key and attributes of each table, in natural terms
MATCHED = {d.table: (d.key, d.attrs) for d in DIMENSIONS} | {FACT_TABLE: (S.FACT_NATURAL_KEY, S.FACT_ATTRS)}
QUARANTINE_TABLE = "quarantine"
#: keyed hashes of erased customers
ERASED_TABLE = "erased_customers"
ERASED = T.StructType([T.StructField("hash", T.StringType()), T.StructField("erased_id", T.LongType())])
#: customers that lost a fact, and when
REMOVED_TABLE = "removed_facts"
REMOVALS = T.StructType([T.StructField("customer_id", T.LongType()), S.LOAD_DTTM])

QUARANTINE = T.StructType(
    S.ORDER_ROW.fields
    + [T.StructField("reason", T.StringType()), T.StructField("load_dttm", T.TimestampType())]
)
LOAD_REPORT = T.StructType(
    [
        T.StructField("load_dttm", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("kept", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("removed", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    load_ts: datetime
    rejected: int = 0
    tables: dict[str, dict[str, int]] = field(default_factory=dict)


def customer_fillers(customer_id: F.Column) -> dict[str, F.Column]:
    """What stands in an erased customer's columns: never NULL, as keys and reports need values."""
    return {
        "customer_name": F.concat(F.lit("erased customer "), customer_id.cast("string")),
        "customer_email": F.lit(""),
        "customer_address": F.lit(""),
        "customer_birthday": F.lit("1900-01-01").cast("date"),
    }


def fact_candidates(good: DataFrame) -> DataFrame:
    """One candidate per fact key in natural terms: the greatest (completion, status)."""
    return resolve_candidates(good, S.FACT_NATURAL_KEY, S.FACT_ATTRS)


def lookup_ids(rows: DataFrame, craftsmen: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace natural keys by the three dimensions' ids (inner joins on exact keys).

    Any source-system ids the rows carry are dropped first: they are local to
    their system and mean nothing in the warehouse.
    """
    rows = rows.drop(CRAFTSMAN.id_col, PRODUCT.id_col, CUSTOMER.id_col)
    return (
        rows.join(craftsmen.select(CRAFTSMAN.id_col, *CRAFTSMAN.key), CRAFTSMAN.key, "inner")
        .join(products.select(PRODUCT.id_col, *PRODUCT.key), PRODUCT.key, "inner")
        .join(customers.select(CUSTOMER.id_col, *CUSTOMER.key), CUSTOMER.key, "inner")
    )


def fact_in_natural_terms(
    fact: DataFrame, craftsmen: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """The fact with each dimension id replaced by its natural key and current attributes."""
    return (
        fact.join(craftsmen.drop("load_dttm"), "craftsman_id", "inner")
        .join(products.drop("load_dttm"), "product_id", "inner")
        .join(customers.drop("load_dttm"), "customer_id", "inner")
    )


class Warehouse:
    """The star schema kept in a ``TableStore``."""

    def __init__(self, store: TableStore, erasure_key: str | None = None) -> None:
        """``erasure_key`` recognises erased customers in later deliveries; it is not stored."""
        self.store = store
        self.spark = store.spark
        self.erasure_key = erasure_key

    # -- reading -----------------------------------------------------------
    def dimension(self, dim: Dimension) -> DataFrame:
        return self.store.read(dim.table, dim.schema)

    def craftsmen(self) -> DataFrame:
        return self.dimension(CRAFTSMAN)

    def products(self) -> DataFrame:
        return self.dimension(PRODUCT)

    def customers(self) -> DataFrame:
        return self.dimension(CUSTOMER)

    def fact(self, months: list[str] | None = None, since: datetime | None = None) -> DataFrame:
        """The order fact; ``since`` leaves out months in which nothing was loaded after that moment."""
        return self.store.read(FACT_TABLE, S.F_ORDER, months, since)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE_TABLE, QUARANTINE)

    def load_report(self) -> DataFrame:
        """What each load did to each table; written together with the table."""
        rows = [(instant(r["at"]), *[r[f.name] for f in LOAD_REPORT.fields[1:]]) for r in self.store.manifest()["loads"]]
        return self.spark.createDataFrame(rows, LOAD_REPORT)

    def return_to(self, load_ts: datetime) -> None:
        """Undo all later loads: every table of the store is again as it was after a load and what followed it.

        All tables change in one step.  The states in between stay in the store's history.
        """
        at = micros(load_ts)
        for version in range(self.store.version(), 0, -1):
            state = self.store.manifest(version)
            if state["loads"] and max(r["at"] for r in state["loads"]) == at:
                break
        else:
            raise ValueError(f"the store has no state after a load at {load_ts}")

        def change(manifest: dict) -> None:
            manifest.clear()
            manifest.update(state)

        if state != self.store.manifest():
            self.store.publish(change)

    def natural_fact(self) -> DataFrame:
        return fact_in_natural_terms(self.fact(), self.craftsmen(), self.products(), self.customers())

    # -- loading -----------------------------------------------------------
    def load(
        self,
        sources: Sources,
        load_ts: datetime,
        cutoff: datetime | None = None,
        systems: list[str] | None = None,
        touch: str = "changed",
    ) -> LoadResult:
        """Stage the sources (extractions at or before ``cutoff``) and merge them."""
        staged = stage_orders(sources, cutoff, systems=systems, distinct=False)
        return self.merge_staged(staged, load_ts, touch=touch)

    def load_extractions(self, extractions: Extractions, cutoff: datetime, touch: str = "changed") -> LoadResult:
        """Merge the orders as they were at a cutoff, which is the load time too."""
        return self._merge(self.checked(extractions.at(cutoff)), cutoff, touch)

    def load_delivery(self, deliveries: Deliveries, cutoff: datetime) -> LoadResult:
        """Merge what is new at a cutoff, which is the load time too; all earlier cutoffs must have been loaded."""
        if self.store.exists(ERASED_TABLE):
            # fillers change match keys, so these are decided again
            return self.load_extractions(deliveries.extractions, cutoff)
        rejects, n = deliveries.rejects(cutoff)
        batches = {dim: deliveries.batch(dim.table, cutoff) for dim in DIMENSIONS}
        facts = deliveries.batch(FACT_TABLE, cutoff)
        return self._merge_all(batches, lambda: (facts, deliveries.months(FACT_TABLE, cutoff)), rejects, n, cutoff)

    def load_deliveries(
        self,
        deliveries: Deliveries,
        then: Callable[[datetime], object] = lambda cutoff: None,
        ahead: Callable[[Warehouse], Callable[[], object]] = lambda state: lambda: None,
    ) -> None:
        """Load all deliveries in turn and call ``then`` after each load.

        Loads are worked out ahead: a load's dimensions while the facts of the one before are merged, and both
        while ``then`` runs.  They become current one after the other, as if each had been started when the one
        before was done.  So ``then`` may keep tables of its own, but not change those that loads write.

        ``ahead`` gets the warehouse as a load leaves it, before that is current, and returns what is to be
        done once it is.
        """
        if self.store.exists(ERASED_TABLE):
            for cutoff in deliveries.cutoffs:
                self.load_delivery(deliveries, cutoff)
                then(cutoff)
                ahead(self)()
            return
        people, orders = Warehouse(Draft(self.store)), Warehouse(Draft(self.store))

        def dimensions(cutoff: datetime) -> tuple[Changes, Callable[[dict], None]]:
            rejects, n = deliveries.rejects(cutoff)
            more = people.quarantined(rejects, cutoff, n)
            people.merge_dimensions({dim: deliveries.batch(dim.table, cutoff) for dim in DIMENSIONS}, cutoff)
            return people.store.taken(), more

        def facts(cutoff: datetime, merged_people: Future) -> tuple[Changes, Warehouse]:
            changes, more = merged_people.result()
            orders.store.publish_all(changes)
            rows, n_rejects = deliveries.batch(FACT_TABLE, cutoff), deliveries.rejects(cutoff)[1]
            orders.merge_orders(rows, deliveries.months(FACT_TABLE, cutoff), cutoff, "changed", n_rejects, more)
            return orders.store.taken(), Warehouse(Draft(orders.store))

        # one thread for each step, so that a step's loads stay in order
        pools = [ThreadPoolExecutor(max_workers=1) for _ in range(3)]
        try:
            loads = [pools[1].submit(facts, cutoff, pools[0].submit(dimensions, cutoff)) for cutoff in deliveries.cutoffs]
            rest = [pools[2].submit(lambda load: ahead(load.result()[1]), load) for load in loads]
            for cutoff, load, finish in zip(deliveries.cutoffs, loads, rest, strict=True):
                self.store.publish_all(load.result()[0])
                then(cutoff)
                finish.result()()
        finally:
            for pool in pools:
                pool.shutdown(wait=False, cancel_futures=True)
            for pool in pools:
                pool.shutdown()

    def merge_staged(self, staged: DataFrame, load_ts: datetime, touch: str = "changed", written: bool = False) -> LoadResult:
        """Merge already staged 19-column rows; equal rows count once.

        They are written once for all readers, unless the caller has ``written`` them.
        """
        rows = self.checked(staged)
        return self._merge(rows if written else self.store.fix(rows), load_ts, touch)

    def checked(self, rows: DataFrame) -> DataFrame:
        """Order rows without erased people, with their month and why they can't load (NULL if they can)."""
        return self.without_erased(rows).withColumns({"reason": reject_reason(), "order_month": report_period()})

    def _merge(self, staged: DataFrame, load_ts: datetime, touch: str) -> LoadResult:
        """Merge checked rows."""
        good = staged.where(F.col("reason").isNull())
        rejects = self.store.fix(staged.where(F.col("reason").isNotNull()).distinct())
        batches = {dim: resolve_candidates(good, dim.key, dim.attrs) for dim in DIMENSIONS}

        def facts() -> tuple[DataFrame, list[str]]:
            # months are bounded by the calendar, not by the data
            return good.select(*S.FACT_NATURAL_KEY, *S.FACT_ATTRS), sorted(good.agg(F.collect_set("order_month")).first()[0])

        return self._merge_all(batches, facts, rejects, rejects.count(), load_ts, touch)

    def _merge_all(
        self,
        batches: dict[Dimension, DataFrame],
        facts: Callable[[], tuple[DataFrame, list[str]]],
        rejects: DataFrame,
        n_rejects: int,
        load_ts: datetime,
        touch: str = "changed",
    ) -> LoadResult:
        """Merge dimension rows, one for each key, then the facts, given in natural terms with their months."""
        result = LoadResult(load_ts, n_rejects)
        with ThreadPoolExecutor(max_workers=2) as pool:
            found = pool.submit(facts)
            quarantined = pool.submit(self.quarantined, rejects, load_ts, n_rejects)
            result.tables = self.merge_dimensions(batches, load_ts, touch)
        result.tables[FACT_TABLE] = self.merge_orders(*found.result(), load_ts, touch, n_rejects, quarantined.result())
        self.store.clear()
        return result

    def merge_dimensions(self, batches: dict[Dimension, DataFrame], load_ts: datetime, touch: str = "changed") -> dict[str, dict[str, int]]:
        """Merge rows into the dimensions.  They don't depend on each other, so they run as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            merges = {dim.table: pool.submit(self.merge_dimension, dim, batch, load_ts, touch) for dim, batch in batches.items()}
            return {table: merge.result() for table, merge in merges.items()}

    def merge_orders(
        self, rows: DataFrame, months: list[str], load_ts: datetime, touch: str, rejected: int, more: Callable[[dict], None]
    ) -> dict[str, int]:
        """Merge facts in natural terms, whose people and products the dimensions have by now."""
        # ids stand for the keys, and are much shorter to compare and to send
        rows = self.with_ids(rows)
        if CANDIDATES not in rows.columns:
            # brought together by key, rows are resolved and merged where they are
            rows = resolve_candidates(rows.repartition(*S.FACT_ID_KEY), S.FACT_ID_KEY, S.FACT_ATTRS)
        return self.merge_fact(rows, months, load_ts, touch, rejected, more)

    def with_ids(self, rows: DataFrame) -> DataFrame:
        """Orders in natural terms, or coded, with the warehouse's ids in place of natural keys.

        Their people and products must be in the dimensions.  Where these are large, names and descriptions
        would be most of what the joins send, so codes stand for them.
        """
        dims = dict(zip(CODED, DIMENSIONS, strict=True))
        if not set(CODED) <= set(rows.columns):
            ids = self.store.manifest().get("ids", {})
            many = any(ids.get(dim.table, 0) > FEW_KEYS for dim in DIMENSIONS)
            if not many or not told_apart({c: self.dimension(dim) for c, dim in dims.items()}):
                return lookup_ids(rows, self.craftsmen(), self.products(), self.customers())
            rows = coded(rows.drop(*[dim.id_col for dim in DIMENSIONS]))
        for column, dim in dims.items():
            rows = rows.join(self.dimension(dim).select(dim.id_col, code(dim.key).alias(column)), column).drop(column)
        return rows

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Order rows with fillers in place of the data of erased customers."""
        if not self.store.exists(ERASED_TABLE):
            return rows
        if self.erasure_key is None:
            raise ValueError("customers were erased from this warehouse; loading needs its erasure key")
        person = person_hash(self.erasure_key, "customer_name", "customer_email", "customer_birthday")
        return masked(rows, self.store.read(ERASED_TABLE, ERASED), person, customer_fillers(F.col("erased_id")), S.CUSTOMER_KEY)

    def quarantined(self, rejects: DataFrame, load_ts: datetime, n: int) -> Callable[[dict], None]:
        """Save the ``n`` rejects of a load; they become current with its facts.

        They replace those of the same load time, so that a repeated load leaves them as they were.
        """
        at = micros(load_ts)
        rows = rejects.withColumn("load_dttm", F.lit(load_ts).cast("timestamp"))
        parts = [p | {"load": at} for p in self.store.save(QUARANTINE_TABLE, rows, QUARANTINE)] if n else []

        def change(manifest: dict) -> None:
            earlier = [p for p in manifest["tables"].get(QUARANTINE_TABLE, []) if p.get("load") != at]
            manifest["tables"][QUARANTINE_TABLE] = earlier + parts

        return change

    def merge_dimension(self, dim: Dimension, batch: DataFrame, load_ts: datetime, touch: str = "changed") -> dict[str, int]:
        target = self.dimension(dim)
        rows = self.store.fix(merged(target, batch, dim.key, dim.attrs, load_ts, touch, rest=False))
        counts = {k: int(v or 0) for k, v in rows.agg(*_counts()).first().asDict().items()}
        start = self._last_id(dim.table, target, dim.id_col)
        parts = self.store.parts(dim.table)
        if counts["inserted"] or counts["updated"] or not self.store.exists(dim.table):
            new = with_new_ids(rows.where(F.col(CHANGE) != KEPT), dim.key, dim.id_col, start, counts["inserted"], self.store.fix)
            new = new.select(*dim.schema.names)
            if counts["updated"] or len(parts) >= PARTS_AT_MOST:
                parts, new = [], _without(target, rows, dim.id_col).unionByName(new)
            parts = parts + self.store.save(dim.table, new, dim.schema)
        self._publish(dim.table, lambda old: parts, load_ts, counts, start)
        return counts

    def merge_fact(
        self,
        batch: DataFrame,
        months: list[str],
        load_ts: datetime,
        touch: str = "changed",
        rejected: int = 0,
        more: Callable[[dict], None] | None = None,
    ) -> dict[str, int]:
        """Merge fact rows in warehouse ids, one for each key, whose creation months are ``months``.

        Other months are not read, and only months with a changed row are written.  ``more`` is published
        together with the fact.
        """
        target = self.fact(months)
        rows = merged(target, batch, S.FACT_ID_KEY, S.FACT_ATTRS, load_ts, touch, rest=False)
        rows = self.store.fix(rows.withColumn("order_month", report_period()))
        found = rows.groupBy("order_month").agg(*_counts()).collect()
        counts = {k: sum(int(r[k] or 0) for r in found) for k in COUNTED}
        changed = {r["order_month"]: r for r in found if r["inserted"] or r["updated"] or r["removed"]}
        start = self._last_id(FACT_TABLE, target, "order_id")
        parts: list[dict] = []
        if changed:
            new = rows.where(~F.col(CHANGE).isin(KEPT, REMOVED))
            new = with_new_ids(new, S.FACT_ID_KEY, "order_id", start, counts["inserted"], self.store.fix).select(*S.F_ORDER.names)
            whole = _without(self.fact(list(changed)), rows, "order_id").unionByName(new)
            earlier = [p for p in self.store.parts(FACT_TABLE) if p["value"] in changed]
            # a customer's orders lie together, for reports on a few customers
            parts = self.store.save(FACT_TABLE, whole, S.F_ORDER, "order_month", ["customer_id"], _month_stats(earlier, changed, micros(load_ts)))
            if counts["removed"]:
                gone = rows.where(F.col(CHANGE) == REMOVED).select("customer_id", F.lit(load_ts).cast("timestamp").alias("load_dttm")).distinct()
                lost = [p | {"most": micros(load_ts)} for p in self.store.save(REMOVED_TABLE, gone, REMOVALS)]

        def also(manifest: dict) -> None:
            if counts["removed"]:
                manifest["tables"].setdefault(REMOVED_TABLE, []).extend(lost)
            if more:
                more(manifest)

        self._publish(FACT_TABLE, lambda old: replaced(old, set(changed), parts), load_ts, counts, start, rejected, also)
        return counts

    def _last_id(self, table: str, target: DataFrame, id_col: str) -> int:
        """The greatest id ever given in a table."""
        known = self.store.manifest().get("ids", {})
        return known[table] if table in known else max_id(target, id_col)

    def _publish(
        self,
        table: str,
        parts: Callable[[list[dict]], list[dict]],
        load_ts: datetime,
        counts: dict[str, int],
        last_id: int,
        rejected: int = 0,
        also: Callable[[dict], None] | None = None,
    ) -> None:
        """Make a merged table current, in one step with what the load did to it.

        A repeated load finds its rows merged already, so what it still does is added to the first count.
        """
        at = micros(load_ts)

        def change(manifest: dict) -> None:
            manifest["tables"][table] = parts(manifest["tables"].get(table, []))
            manifest.setdefault("ids", {})[table] = last_id + counts["inserted"]
            earlier = [r for r in manifest["loads"] if (r["at"], r["table_name"]) == (at, table)]
            row = {"at": at, "table_name": table, "kept": counts["kept"], "dropped": counts["dropped"], "rejected": rejected}
            for k in ("inserted", "updated", "removed"):
                row[k] = counts[k] + sum(r[k] for r in earlier)
            manifest["loads"] = [r for r in manifest["loads"] if r not in earlier] + [row]
            if also:
                also(manifest)

        self.store.publish(change)


#: Dimensions of at most so many rows are looked up by their natural keys as they are.
FEW_KEYS = 100_000
#: A dimension that only gains rows gets a new part for them, but no more parts than this.
PARTS_AT_MOST = 8


def _without(target: DataFrame, merged_rows: DataFrame, id_col: str) -> DataFrame:
    """A table's rows that a merge has neither updated nor removed."""
    return target.join(merged_rows.where(F.col(CHANGE).isin(UPDATED, REMOVED)).select(id_col), id_col, "left_anti").select(*target.columns)


def _month_stats(earlier: list[dict], changed: dict[str, Row], at: int) -> dict[str, dict]:
    """Number of rows and bounds of the load times of each changed month, from those before; None where not known."""
    stats = {}
    for month, found in changed.items():
        old = [p for p in earlier if p["value"] == month]
        known = all(p["rows"] is not None for p in old)
        stats[month] = {
            "rows": sum(p["rows"] for p in old) + found["inserted"] - found["removed"] if known else None,
            "least": min([at, *[p["least"] for p in old]]) if known else None,
            # removals count as changes too
            "most": max([at, *[p["most"] for p in old]]) if known else None,
        }
    return stats


#: What a merge counts: rows by what happened to them, batch keys, and candidates dropped for them.
COUNTED = ["inserted", "updated", "removed", "kept", "dropped"]


def _counts() -> list[F.Column]:
    changes = [F.count_if(F.col(CHANGE) == c).alias(c) for c in (INSERTED, UPDATED, REMOVED)]
    return [*changes, F.count(CANDIDATES).alias("kept"), F.sum(F.col(CANDIDATES) - 1).alias("dropped")]


def _dimension_cte(name: str, id_col: str, key: list[str], attrs: list[str]) -> str:
    k = ", ".join(key)
    a = ", ".join(attrs)
    best = ", ".join(f"{c} DESC NULLS LAST" for c in attrs)
    return f"""{name} AS (
  SELECT row_number() OVER (ORDER BY {k}) AS {id_col}, {k}, {a} FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY {best}) AS _rn
    FROM (SELECT DISTINCT {k}, {a} FROM staged_ok)
  ) WHERE _rn = 1
)"""


#: Reference SQL (DuckDB) for a warehouse loaded from empty: the three
#: dimensions numbered in key order and the fact in warehouse ids.
WAREHOUSE_CTES = ",\n".join(
    [
        _dimension_cte("d_craftsman", "craftsman_id", S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS),
        _dimension_cte("d_product", "product_id", S.PRODUCT_KEY, S.PRODUCT_ATTRS),
        _dimension_cte("d_customer", "customer_id", S.CUSTOMER_KEY, S.CUSTOMER_ATTRS),
        f"""fact_natural AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(S.FACT_NATURAL_KEY)}
                                 ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS _rn
    FROM (SELECT DISTINCT {', '.join(S.FACT_NATURAL_KEY + S.FACT_ATTRS)} FROM staged_ok)
  ) WHERE _rn = 1
)""",
        """f_order AS (
  SELECT p.product_id, c.craftsman_id, u.customer_id, f.order_created_date, f.order_completion_date, f.order_status
  FROM fact_natural f
  JOIN d_craftsman c ON f.craftsman_name = c.craftsman_name AND f.craftsman_email = c.craftsman_email
  JOIN d_product p ON f.product_name = p.product_name AND f.product_description = p.product_description
                  AND f.product_price = p.product_price
  JOIN d_customer u ON f.customer_name = u.customer_name AND f.customer_email = u.customer_email
)""",
        """fact_natural_current AS (
  SELECT c.craftsman_name, c.craftsman_email, p.product_name, p.product_description, p.product_price,
         u.customer_name, u.customer_email, f.order_created_date, f.order_completion_date, f.order_status,
         p.product_type, c.craftsman_address, c.craftsman_birthday, u.customer_address, u.customer_birthday
  FROM f_order f JOIN d_craftsman c USING (craftsman_id) JOIN d_product p USING (product_id)
  JOIN d_customer u USING (customer_id)
)""",
        """order_lines AS (
  SELECT f.customer_id, f.product_id, f.craftsman_id, f.order_created_date, f.order_completion_date,
         f.order_status, p.product_price, p.product_type, strftime(f.order_created_date, '%Y-%m') AS report_period,
         CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days
  FROM f_order f JOIN d_product p USING (product_id)
)""",
    ]
)



def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)


#: Reference SQL for load_warehouse: the fact in natural terms.
LOAD_WAREHOUSE_SQL = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES) + "\nSELECT * FROM fact_natural_current"


def _resolve_sql(table: str, key: list[str], attrs: list[str]) -> str:
    k = ", ".join(key)
    a = ", ".join(attrs)
    return (
        f"SELECT '{table}' AS table_name, count(DISTINCT ({k})) AS kept, count(*) - count(DISTINCT ({k})) AS dropped "
        f"FROM (SELECT DISTINCT {k}, {a} FROM staged_ok)"
    )


#: Reference SQL for resolve_duplicate_keys.
RESOLVE_DUPLICATE_KEYS_SQL = with_ctes(STAGED_ORDERS_CTES) + "\n" + "\nUNION ALL\n".join(
    [
        _resolve_sql("d_craftsman", S.CRAFTSMAN_KEY, S.CRAFTSMAN_ATTRS),
        _resolve_sql("d_product", S.PRODUCT_KEY, S.PRODUCT_ATTRS),
        _resolve_sql("d_customer", S.CUSTOMER_KEY, S.CUSTOMER_ATTRS),
        _resolve_sql("f_order", S.FACT_NATURAL_KEY, S.FACT_ATTRS),
    ]
)

#: Reference SQL for lookup_surrogate_keys.
LOOKUP_SURROGATE_KEYS_SQL = with_ctes(STAGED_ORDERS_CTES, WAREHOUSE_CTES) + """
SELECT DISTINCT p.product_id, c.craftsman_id, u.customer_id, s.order_created_date, s.order_completion_date, s.order_status
FROM staged_ok s
JOIN d_craftsman c ON s.craftsman_name = c.craftsman_name AND s.craftsman_email = c.craftsman_email
JOIN d_product p ON s.product_name = p.product_name AND s.product_description = p.product_description
                AND s.product_price = p.product_price
JOIN d_customer u ON s.customer_name = u.customer_name AND s.customer_email = u.customer_email"""
