"""A corpus made ready for training: filter, deduplicate, mask and pack.

`STAGES` are functions of (spark, docs, source_dir).  Each works on all documents that the one before
kept; all but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import queries
from atelier.llm.neardup import near_duplicates
from atelier.llm.packing import pack, token_pieces
from atelier.llm.pii import find_personal_data, masked
from atelier.llm.quality import judge_quality
from atelier.llm.repeats import drop_repeats
from atelier.llm.shared import keep, only


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return only(docs, judge_quality(docs, queries.table(spark, source_dir, "labels")).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return only(docs, near_duplicates(docs).where("kept"))


def new_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has already."""
    return _measured(drop_repeats(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = find_personal_data(docs, into="_found")
    return _measured(found.withColumn("text", masked(F.col("text"), F.col("_found"))).drop("_found"))


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences, with their token ids."""
    pieces = token_pieces(docs, queries.tokenizer("word_bpe_49k.json"), queries.SEQUENCE_IDS, with_ids=True)
    return pack(pieces, queries.SEQUENCE_IDS)


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the corpus in `source_dir`, each one's result kept before the next begins."""
    docs = queries.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
