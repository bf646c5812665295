"""Reading documents and keeping intermediate tables and files where every executor sees them."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.store import new_run_dir

#: Ids of up to so many rows are sent to all executors; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id and text alone, whatever else the table holds.

    A null text is an empty one.  A row without an id is left out, as no result could name it.
    """
    return docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    ).where(F.col("doc_id").isNotNull())


def keep(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: computed once, safe from lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is among the chosen ones."""
    ids = keep(chosen.select("doc_id").distinct(), "chosen-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi").select(docs.columns)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write themselves, in the shared folder."""
    path = new_run_dir(spark, name)
    store, inner = located(path)
    store.create_dir(inner, recursive=True)
    return path


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system a path or URI lies on, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
