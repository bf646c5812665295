"""Recognising people whose data were erased, without keeping the data.

A list holds keyed hashes (HMAC-like, SHA-256) of what identified a person.  Without the key, which is
not stored, a hash can't be checked against guessed names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lists of up to so many hashes are sent to all executors.
BROADCAST_HASHES = 200_000


def keyed_hash(key: str, kind: str, *values: str | Column) -> Column:
    """A hash of values that only someone with the key can repeat; NULL if a value is NULL."""
    text = F.to_json(F.array(F.lit(kind), *[(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]))
    inner = F.sha2(F.concat(F.lit(f"{key}|inner|"), text), 256)
    known = F.lit(True)
    for v in values:
        known = known & (F.col(v) if isinstance(v, str) else v).isNotNull()
    return F.when(known, F.sha2(F.concat(F.lit(f"{key}|outer|"), inner), 256))


def person_hash(key: str, name: str, email: str, birthday: str) -> Column:
    """The hash by which a row's person is looked up: name and e-mail, or what a row has of them."""
    return F.coalesce(
        keyed_hash(key, "name and e-mail", name, email),
        keyed_hash(key, "e-mail", email),
        keyed_hash(key, "name and birthday", name, birthday),
        keyed_hash(key, "name", name),
    )


def person_hashes(key: str, name: str, email: str, birthday: str) -> Column:
    """All hashes under which later rows of a person may be looked up."""
    kinds = {"name and e-mail": (name, email), "e-mail": (email,), "name and birthday": (name, birthday), "name": (name,)}
    return F.array_compact(F.array(*[keyed_hash(key, kind, *values) for kind, values in kinds.items()]))


def masked(rows: DataFrame, erased: DataFrame, person: Column, fillers: dict[str, Column], key: list[str]) -> DataFrame:
    """Rows with ``fillers`` in place of the columns of people on the list (hash, erased_id).

    A NULL in a ``key`` column stays, so a row that was not fit for loading doesn't become so.
    """
    small = erased.count() <= BROADCAST_HASHES
    marked = rows.withColumn("hash", person).join(F.broadcast(erased) if small else erased, "hash", "left")
    there = F.col("erased_id").isNotNull()
    replaced = {c: there & F.col(c).isNotNull() if c in key else there for c in fillers}
    return marked.select(*[F.when(replaced[c], fillers[c]).otherwise(F.col(c)).alias(c) if c in fillers else c for c in rows.columns])
