"""Choosing one candidate row per match key before a merge.

A merge source may hold several attribute tuples for one key (a person who
moved, a listing repeated with an old price).  The survivor is the tuple
greatest by its attributes in the given order, NULLs lowest, which is how
Spark orders structs.  Both steps aggregate map-side, so a key that appears
on a third of all rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATES = "_candidates"


def resolve_candidates(rows: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """One row per ``key`` with the greatest attribute tuple and ``_candidates``,
    the number of distinct tuples the key had."""
    distinct = rows.select(*key, *attrs).distinct()
    best = distinct.groupBy(*key).agg(
        F.max(F.struct(*attrs)).alias("_best"),
        F.count(F.lit(1)).alias(CANDIDATES),
    )
    return best.select(*key, *[F.col(f"_best.{a}").alias(a) for a in attrs], CANDIDATES)


def dropped_candidates(resolved: DataFrame) -> tuple[int, int]:
    """(kept keys, dropped candidate tuples) of a resolved frame."""
    row = resolved.agg(F.count(F.lit(1)).alias("kept"), F.sum(CANDIDATES).alias("all")).first()
    kept = int(row["kept"] or 0)
    return kept, int(row["all"] or 0) - kept
