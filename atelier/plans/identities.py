"""Grouping customer records of different source systems that belong to one person.

A record is a (source, customer_id) pair.  Two records link when they share
an e-mail (trimmed, lower-cased) or a name (trimmed, lower-cased) together
with a birthday; NULLs never link.  People are the connected components.

Each record is joined to the smallest record with the same link value, so no
pair of records beyond that is ever made: a popular e-mail shared by many
records is a star around one of them, not a clique.  The number of rounds to
find the components grows with the logarithm of the longest chain of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.components import connected_components
from atelier.operators.materialize import materialize
from atelier.operators.surrogate import number_rows


def link_values(rows: DataFrame) -> DataFrame:
    """(source, customer_id, link) edges: one per normalised e-mail and name+birthday."""
    email = F.lower(F.trim(F.col("customer_email")))
    name = F.lower(F.trim(F.col("customer_name")))
    by_email = rows.where(F.col("customer_email").isNotNull()).select(
        "source", "customer_id", F.concat(F.lit("e:"), email).alias("link")
    )
    by_name = rows.where(F.col("customer_name").isNotNull() & F.col("customer_birthday").isNotNull()).select(
        "source",
        "customer_id",
        F.concat(F.lit("n:"), name, F.lit("|"), F.col("customer_birthday").cast("string")).alias("link"),
    )
    return by_email.unionByName(by_name).distinct()


def connected_records(records: DataFrame, edges: DataFrame) -> DataFrame:
    """(source, customer_id, person_source, person_customer_id) for every record."""
    numbered = number_rows(records.select("source", "customer_id").distinct(), ["source", "customer_id"], "rid")
    numbered = materialize(numbered)
    graph = materialize(edges.join(numbered, ["source", "customer_id"]).select("rid", "link"))
    first = graph.groupBy("link").agg(F.min("rid").alias("first"))
    people = connected_components(graph.join(first, "link"), "rid", "first")
    labels = numbered.join(people.withColumnRenamed("node", "rid"), "rid", "left").select(
        "source", "customer_id", F.coalesce("component", "rid").alias("label")
    )
    person = numbered.select(
        F.col("rid").alias("label"), F.col("source").alias("person_source"), F.col("customer_id").alias("person_customer_id")
    )
    return labels.join(person, "label").select("source", "customer_id", "person_source", "person_customer_id")


def resolve_customer_identities(conformed: DataFrame) -> DataFrame:
    """People behind the customer records of ``conformed`` rows tagged with ``source``."""
    rows = conformed.where(F.col("customer_id").isNotNull()).select(
        "source", "customer_id", "customer_name", "customer_email", "customer_birthday"
    ).distinct()
    records = rows.select("source", "customer_id").distinct()
    return connected_records(records, link_values(rows))
