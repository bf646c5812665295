"""The operators over the tables of a corpus folder: one function of (spark, source_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.fingerprints import edited_fingerprints
from atelier.llm.language_model import score_texts
from atelier.llm.neardup import near_duplicates
from atelier.llm.packing import pack, token_pieces
from atelier.llm.pii import personal_data
from atelier.llm.quality import judge_quality
from atelier.llm.repeats import describe_repeats
from atelier.llm.segmentation import segmentations
from atelier.llm.token_files import token_table
from atelier.llm.urls import judge_urls
from atelier.llm.vector_codes import compress
from atelier.llm.warc import archive_pages

#: Ids in a training sequence.
SEQUENCE_IDS = 2048
#: Segmentations returned for each text.
BEST_SEGMENTATIONS = 3
#: Addresses and what to do with the pages below them.
LISTED_ADDRESSES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the corpus's tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    docs = table(spark, source_dir, "documents")
    return pack(token_pieces(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_IDS), SEQUENCE_IDS)


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which listed address."""
    listed = spark.createDataFrame(LISTED_ADDRESSES, "address string, verdict string")
    return judge_urls(table(spark, source_dir, "pages"), listed)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place and checksum in the token files written for the corpus."""
    return token_table(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return edited_fingerprints(table(spark, source_dir, "documents"))


def documents_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data(table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and which document of each group stays."""
    return near_duplicates(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules count in each document, and their verdict."""
    return judge_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's record in the web archives written for the crawl."""
    return archive_pages(table(spark, source_dir, "pages"))


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best segmentations of each document into SentencePiece pieces."""
    docs = table(spark, source_dir, "documents")
    return segmentations(docs, tokenizer("piece_bpe_32k.model"), BEST_SEGMENTATIONS)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in an earlier one already."""
    return describe_repeats(table(spark, source_dir, "documents"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a language model finds each document; a tenth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(table(spark, source_dir, "documents"), ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out.alias("held_out"), *columns)


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding as 16 bytes, one for each of its parts, and what that loses."""
    return compress(table(spark, source_dir, "embeddings"))
