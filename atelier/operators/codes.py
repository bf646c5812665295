"""Short codes for natural keys, so that orders need not carry names and descriptions to where ids are found.

A code is a 64-bit hash of a key.  Two keys hardly ever share one, but it can happen, so codes stand for keys
only after ``told_apart`` has looked at all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas as S
from atelier.functions import any_null

#: Columns of codes and the keys that they stand for.
CODED = {"_craftsman": S.CRAFTSMAN_KEY, "_product": S.PRODUCT_KEY, "_customer": S.CUSTOMER_KEY}


def code(key: list[str]) -> F.Column:
    """The code of a natural key; NULL, which matches nothing, if a part of the key is."""
    return F.when(~any_null(key), F.xxhash64(*key))


def coded(rows: DataFrame) -> DataFrame:
    """Orders in natural terms with codes in place of the three natural keys."""
    texts = {c for key in CODED.values() for c in key}
    return rows.select(*[code(key).alias(c) for c, key in CODED.items()], *[c for c in rows.columns if c not in texts])


def told_apart(tables: dict[str, DataFrame]) -> bool:
    """Whether no two different keys have the same code; there is a frame of keys for each column of codes.

    Keys may be repeated.  A second hash of another kind tells different keys from repeated ones.
    """
    found = None
    for column, df in tables.items():
        key = CODED[column]
        codes = df.select(F.lit(column).alias("_of"), code(key).alias("_code"), F.hash(*key).alias("_other"))
        found = codes if found is None else found.unionByName(codes)
    return found.groupBy("_of", "_code").agg(F.min("_other").alias("a"), F.max("_other").alias("b")).where("a <> b").isEmpty()
