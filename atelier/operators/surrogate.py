"""Gap-free surrogate keys in key order, assigned without a single-partition sort.

``row_number() OVER (ORDER BY key)`` would pull every row into one task.
Instead rows are range-partitioned and sorted by key, materialised with their
partition index and in-partition position, and each partition's offset is the
number of rows in the partitions before it.  Only one count per partition
reaches the Spark driver.  The result equals ``start + row_number() OVER (ORDER BY
key)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators.materialize import materialize

_PART = "_part"
_POS = "_pos"


def number_rows(df: DataFrame, order_by: list[str], id_col: str, start: int = 0, fix: Callable = materialize) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... in ascending ``order_by`` order.

    ``order_by`` must be unique and non-NULL in ``df``.  The sorted rows are
    written to the shared folder (by ``fix``), so that the numbering is fixed
    even if an executor is lost and a stage is recomputed.
    """
    spark = df.sparkSession
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition index << 33) + position in partition
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranged = fix(ranged)

    counts = sorted((r[_PART], r["n"]) for r in ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    schema = T.StructType([T.StructField(_PART, T.IntegerType()), T.StructField("_offset", T.LongType())])
    # one row per shuffle partition: a size bound that does not grow with the data
    offset_df = F.broadcast(spark.createDataFrame(offsets, schema))
    numbered = ranged.join(offset_df, _PART, "inner").withColumn(
        id_col, F.col("_offset") + F.col(_POS) + F.lit(1).cast("long")
    )
    return numbered.drop(_PART, _POS, "_offset")
