"""Fixing an intermediate result that several later steps read.

The rows are written once as Parquet to the shared folder and read back.  Readers then load only the
columns they need, and a lost executor costs its own tasks alone, never the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from atelier.plans.store import COMPRESSION, new_run_dir


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
