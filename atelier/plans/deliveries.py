"""What loads at successive cutoffs have to merge, worked out for all of them in one pass.

For a warehouse table, a load needs the row that each match key has at its cutoff, but only where it
differs from the one at the cutoff before: everything else is in the warehouse already.  A row is in
force at some of the cutoffs, kept as the bits of a number.  Grouped by match key these tell the key's
row at every cutoff, so the sources are gone through once, not once for each load.  The rows of each
load lie in a folder of their own, and a load reads nothing else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas as S
from atelier.functions import report_period
from atelier.operators.codes import CODED, coded, told_apart
from atelier.operators.materialize import materialize
from atelier.operators.resolve import CANDIDATES
from atelier.plans.store import COMPRESSION, new_run_dir
from atelier.sources.staging import Extractions, reject_reason

#: So many cutoffs have a bit each in a long.
MOST_CUTOFFS = 62
_DURING, _LOAD = "_during", "_load"


def rows_by_cutoff(rows: DataFrame, key: list[str], attrs: list[str], cutoffs: int) -> DataFrame:
    """For each key and cutoff: the greatest attribute tuple and ``CANDIDATES``, if it is not that of the cutoff before.

    ``rows`` have in ``_during`` a bit for each cutoff at which they are in force.  Tuples in force at the same
    cutoffs are reduced to one before a key's are brought together, so no key has many.
    """
    if attrs == S.FACT_ATTRS:
        # an order key has few rows, so they are brought together once for both groupings
        rows = rows.repartition(*key)
    tuples = rows.groupBy(*key, *attrs).agg(F.bit_or(_DURING).alias(_DURING))
    if attrs != S.FACT_ATTRS:
        tuples = tuples.groupBy(*key, _DURING).agg(F.max(F.struct(*attrs)).alias("best"), F.count(F.lit(1)).alias("n"))
    else:
        # the dates and statuses that one order key can have are few
        tuples = tuples.select(*key, _DURING, F.struct(*attrs).alias("best"), F.lit(1).cast("long").alias("n"))
    found = tuples.groupBy(*key).agg(F.collect_list(F.struct(_DURING, "best", "n")).alias("_found"))

    def state(load: F.Column) -> F.Column:
        here = F.filter("_found", lambda t: F.getbit(t[_DURING], load) == 1)
        total = F.aggregate(here, F.lit(0).cast("long"), lambda n, t: n + t["n"])
        return F.struct(load.alias(_LOAD), F.array_max(F.transform(here, lambda t: t["best"])).alias("best"), total.alias(CANDIDATES))

    states = found.select(*key, F.transform(F.sequence(F.lit(0), F.lit(cutoffs - 1)), state).alias("_states"))
    news = F.filter("_states", lambda s, i: s["best"].isNotNull() & ~s["best"].eqNullSafe(F.get("_states", i - 1)["best"]))
    out = states.select(*key, F.explode(news).alias("_state"))
    return out.select(*key, *[F.col(f"_state.best.{a}").alias(a) for a in attrs], f"_state.{CANDIDATES}", f"_state.{_LOAD}")


class Deliveries:
    """The batches of loads at ascending ``cutoffs``, for a warehouse that gets all of them in this order."""

    def __init__(
        self, extractions: Extractions, cutoffs: list[datetime], tables: dict[str, tuple[list[str], list[str]]], first: bool = True
    ) -> None:
        """``tables`` has match key and attributes of each warehouse table, in natural terms.

        If these are the ``first`` deliveries of a warehouse, all people and products that it will know are among
        them.  So codes can be told apart here, and facts have codes in place of natural keys.
        """
        if len(cutoffs) > MOST_CUTOFFS or sorted(cutoffs) != list(cutoffs):
            raise ValueError(f"deliveries need at most {MOST_CUTOFFS} ascending cutoffs")
        self.extractions, self.cutoffs = extractions, list(cutoffs)
        self.spark = extractions.rows.sparkSession
        rows = extractions.during(self.cutoffs, _DURING).where(F.col(_DURING) != 0).withColumn("reason", reject_reason())
        good = rows.where(F.col("reason").isNull())
        self._batches: dict[str, tuple[str, T.StructType, dict[int, list[str]]]] = {}
        named = {c: name for c, key in CODED.items() for name, columns in tables.items() if columns[0] == key}
        facts = {name for name, columns in tables.items() if columns[0] == S.FACT_NATURAL_KEY and first and len(named) == len(CODED)}

        def save(name: str, codes: bool) -> tuple[str, T.StructType, dict[int, list[str]]]:
            key, attrs = tables[name]
            if codes:
                return self._save(name, coded(good), [*CODED, "order_created_date"], attrs)
            return self._save(name, good, key, attrs)

        with ThreadPoolExecutor(max_workers=len(tables) + 1) as pool:
            saved = {name: pool.submit(save, name, name in facts) for name in tables}
            bad = rows.where(F.col("reason").isNotNull()).groupBy(*S.ORDER_COLUMNS, "reason").agg(F.bit_or(_DURING).alias(_DURING))
            self._rejects = materialize(bad, "rejects")
            here = [F.count_if(F.getbit(_DURING, F.lit(i)) == 1) for i in range(len(cutoffs))]
            self._n_rejects = list(self._rejects.agg(*here).first())
            self._batches = {name: future.result() for name, future in saved.items()}
        if facts and not told_apart({c: self._all(name) for c, name in named.items()}):
            self._batches |= {name: save(name, False) for name in facts}

    def _save(self, name: str, rows: DataFrame, key: list[str], attrs: list[str]) -> tuple[str, T.StructType, dict[int, list[str]]]:
        """Write a table's batches; returns their folder, their columns and the creation months in each."""
        out = rows_by_cutoff(rows, key, attrs, len(self.cutoffs))
        month = report_period() if "order_created_date" in key else F.lit(None).cast("string")
        path = new_run_dir(self.spark, f"batches-{name}")
        out.withColumn("order_month", month).write.partitionBy(_LOAD).parquet(path, compression=COMPRESSION)
        schema = out.drop(_LOAD).schema
        stored = self.spark.read.schema(T.StructType([*schema, T.StructField("order_month", T.StringType()), T.StructField(_LOAD, T.IntegerType())]))
        # months are bounded by the calendar, not by the data
        months = stored.parquet(path).groupBy(_LOAD).agg(F.collect_set("order_month")).collect()
        return path, schema, {load: sorted(found) for load, found in months}

    def _all(self, table: str) -> DataFrame:
        path, schema, months = self._batches[table]
        return self.spark.read.schema(schema).parquet(path) if months else self.spark.createDataFrame([], schema)

    def batch(self, table: str, cutoff: datetime) -> DataFrame:
        """What a load merges into a table, one row for each key; facts may be coded."""
        path, schema, months = self._batches[table]
        load = self.cutoffs.index(cutoff)
        return self.spark.read.schema(schema).parquet(f"{path}/{_LOAD}={load}") if load in months else self.spark.createDataFrame([], schema)

    def months(self, table: str, cutoff: datetime) -> list[str]:
        """The creation months of a load's facts."""
        return self._batches[table][2].get(self.cutoffs.index(cutoff), [])

    def rejects(self, cutoff: datetime) -> tuple[DataFrame, int]:
        """All distinct order rows in force at a cutoff that can't be loaded, with the reason, and their number."""
        load = self.cutoffs.index(cutoff)
        rows = self._rejects.where(F.getbit(_DURING, F.lit(load)) == 1).drop(_DURING)
        return rows, self._n_rejects[load]
