"""Reading the source systems' tables.

Each source table lives at ``<source_dir>/<name>.parquet``.  Readers select
the columns the loader uses and cast them to the declared types, so a source
that delivers a compatible but different type still conforms; ``audit_schema``
reports such differences from the raw files.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas as S

_ORDER = [f.name for f in S.ORDER_FIELDS]
_CRAFTSMAN = [f.name for f in S.CRAFTSMAN_FIELDS]
_PRODUCT = [f.name for f in S.PRODUCT_FIELDS]
_CUSTOMER = [f.name for f in S.CUSTOMER_FIELDS]

#: the columns each source table is expected to deliver, in stored order
TABLE_COLUMNS: dict[str, list[str]] = {
    "wide_orders": _ORDER + _CRAFTSMAN + _PRODUCT + _CUSTOMER + ["extracted_at"],
    "catalog_products": _CRAFTSMAN + _PRODUCT,
    "catalog_orders": _ORDER + _CUSTOMER + ["craftsman_id", "product_id", "extracted_at"],
    "shop_orders": _ORDER + _PRODUCT + ["craftsman_id", "customer_id", "extracted_at"],
    "shop_craftsmen": _CRAFTSMAN,
    "shop_customers": _CUSTOMER,
    "feed_orders": _ORDER + _CRAFTSMAN + _PRODUCT + ["customer_id", "extracted_at"],
    "feed_customers": _CUSTOMER,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table exactly as stored, with the schema its files carry."""
    return spark.read.parquet(table_path(source_dir, name))


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Select a table's expected columns, cast to their declared types."""
    return df.select(*[F.col(c).cast(S.EXPECTED_TYPES[c]).alias(c) for c in TABLE_COLUMNS[name]])


class Sources:
    """The eight source tables of one delivery, by name.

    Tables are read lazily from ``source_dir``; ``overrides`` replaces any of
    them with a DataFrame (a streaming micro-batch, or rows built by a test).
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.overrides = dict(overrides or {})
        self._read: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.source_dir is None:
            raise KeyError(f"no source directory and no frame for {name}")
        if name not in self._read:
            self._read[name] = read_raw(self.spark, self.source_dir, name)
        return self._read[name]

    def open(self, names: list[str]) -> None:
        """Look at the files' schemas at the same time; each takes a small Spark job."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(self.raw, names))

    def table(self, name: str) -> DataFrame:
        return conform_types(self.raw(name), name)

    def orders(self, name: str, cutoff: datetime | None = None) -> DataFrame:
        """An order table, limited to extractions at or before ``cutoff`` when given."""
        df = self.table(name)
        if cutoff is not None:
            df = df.where(F.col("extracted_at") <= F.lit(cutoff))
        return df
