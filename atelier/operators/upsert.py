"""Merging a batch into a table: update matched rows, insert new ones, keep the rest.

Matched rows take the batch's values (a NULL overwrites) and are restamped only when a value changed,
compared NULL-safely.  A batch that has a key twice, or a NULL in one, is refused: there would be no
telling which row wins (see ``resolve_candidates``).  So neither side of the join has a hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions import any_null, changed
from atelier.operators.materialize import materialize
from atelier.operators.resolve import CANDIDATES
from atelier.operators.surrogate import number_rows

#: What a merge did to a row: one of these in the column ``CHANGE``.
CHANGE = "_change"
INSERTED, UPDATED, REMOVED, KEPT = "inserted", "updated", "removed", "kept"
#: Marks a key of a batch whose row is to go.
GONE = "_gone"
#: So many new rows are numbered by one task; more are numbered in parallel.
NUMBERED_AT_ONCE = 200_000


def max_id(table: DataFrame, id_col: str) -> int:
    return int(table.agg(F.max(id_col)).first()[0] or 0)


def merged(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    attrs: list[str],
    load_ts: datetime | None = None,
    touch: str = "changed",
    rest: bool = True,
) -> DataFrame:
    """Every row of ``target`` and ``batch`` as it should be, with ``CHANGE``.

    Without ``rest``, rows of ``target`` whose keys the batch lacks are left out.

    ``load_ts`` goes into ``load_dttm`` of inserted and updated rows, if the target has that column.
    New rows have NULL in the columns that the batch lacks.  A batch may have a column ``GONE``, true
    for keys whose row is to be removed; those come back as ``REMOVED`` if the target has them.
    ``CANDIDATES``, if the batch has it, is passed on.
    """
    gone = F.max(GONE) if GONE in batch.columns else F.lit(False)
    candidates = F.max(CANDIDATES) if CANDIDATES in batch.columns else F.lit(1).cast("long")
    # grouped by the join's keys, so this needs no shuffle of its own
    incoming = batch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(*attrs)).alias("_new"), gone.alias(GONE), candidates.alias(CANDIDATES)
    )
    refused = F.raise_error(F.concat(F.lit(f"a merge needs each key {key} once and without NULL; not so: "), F.to_json(F.struct(*key))))
    incoming = incoming.withColumn(GONE, F.when((F.col("_n") > 1) | any_null(key), refused.cast("boolean")).otherwise(F.col(GONE)))
    rows = target.withColumn("_old", F.lit(True)).join(incoming, key, "full_outer" if rest else "right_outer")
    found, matched = F.col("_old").isNotNull(), F.col(GONE).isNotNull()
    differs = changed([F.col(a) for a in attrs], [F.col(f"_new.{a}") for a in attrs]) if touch == "changed" else F.lit(True)
    change = (
        F.when(~matched, KEPT)
        .when(F.col(GONE), F.when(found, REMOVED))
        .when(~found, INSERTED)
        .when(differs, UPDATED)
        .otherwise(KEPT)
    )
    rows = rows.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull())
    stamped = F.col(CHANGE).isin(INSERTED, UPDATED)
    values = {a: F.when(matched, F.col(f"_new.{a}")).otherwise(F.col(a)) for a in attrs}
    if "load_dttm" in target.columns:
        values["load_dttm"] = F.when(stamped, F.lit(load_ts).cast("timestamp")).otherwise(F.col("load_dttm"))
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in target.columns], CHANGE, CANDIDATES)


def with_new_ids(
    rows: DataFrame, order_by: list[str], id_col: str, start: int, n_new: int, fix: Callable = materialize
) -> DataFrame:
    """Give the ``n_new`` inserted rows of a merge the ids after ``start``, in ascending order."""
    if not n_new:
        return rows
    new = rows.where(F.col(CHANGE) == INSERTED)
    if n_new <= NUMBERED_AT_ONCE:
        number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
        new = new.withColumn(id_col, (number + F.lit(start)).cast("long"))
    else:
        new = number_rows(new.drop(id_col), order_by, id_col, start=start, fix=fix)
    return rows.where(F.col(CHANGE) != INSERTED).unionByName(new)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: list[str],
    attrs: list[str],
    load_ts: datetime,
    id_col: str,
    touch: str = "changed",
) -> DataFrame:
    """Next state of ``target`` after merging ``batch``; new rows get the next ids in key order."""
    rows = materialize(merged(target, batch, key, attrs, load_ts, touch))
    n_new = rows.where(F.col(CHANGE) == INSERTED).count()
    return with_new_ids(rows, key, id_col, max_id(target, id_col), n_new).where(F.col(CHANGE) != REMOVED).drop(CHANGE, CANDIDATES)
