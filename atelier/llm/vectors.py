"""Embedding vectors as whole numbers, so that distances and products of them are exact.

Each component x becomes floor(256 * x).  Rows without a vector, or with a null or non-finite
component, are left out; an empty vector counts as none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Components beyond this are refused: sums of their squares would no longer be exact.
LARGEST = 1 << 24


def whole_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, label and the vector as an array of whole numbers, whatever else the table holds."""
    vec_id, label, vector = F.col(vec_id).cast("long"), F.col(label).cast("long"), F.col(vector).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE))
    return df.where(vec_id.isNotNull() & (F.size(vector) > 0) & finite).select(
        vec_id.alias("vec_id"), label.alias("label"), whole.alias("vector")
    )


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column as rows of a matrix; they must be equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(column):
        return flat.reshape(0, 0)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != lengths[0]).any():
        raise ValueError(f"vectors of different lengths: {lengths.min()} and {lengths.max()}")
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // SCALE}")
    return flat.reshape(len(column), -1)
