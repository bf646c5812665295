"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each element modulo 2**32.  The order of paragraphs doesn't matter,
and a paragraph is inserted or deleted by adding or subtracting its vector (`combined`).

A vector has two parts.  `EXACT` elements tell whether two documents have the same
paragraphs.  `SIGNS` elements count, for as many random bits, the paragraph's runs of
up to three words with that bit; the distance of two such counts estimates how many runs two documents
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.shared import documents, keep

EXACT = 8
SIGNS = 64
_HALF = 0xFFFFFFFF
#: Words end at a space; scripts written without spaces are taken by character.
_WORD_END = r"(?<=[ \p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One vector for each combination of `keys`: the sum over the paragraphs of all its texts.

    Returns the keys and fingerprint, an array of EXACT + SIGNS + 1 numbers; the last counts
    runs of words, one from each word on.  An empty text is one empty paragraph.
    """
    lines = texts.select(*keys, F.explode(F.split(text, "\n")).alias("_line")).withColumn("_words", F.split("_line", _WORD_END))
    runs = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = lines.select(
        *keys,
        *(F.xxhash64("_line", F.lit(seed)).alias(f"_h{seed}") for seed in range(EXACT // 2)),
        F.posexplode(runs).alias("_nth", "_bits"),
    )
    sums = [
        F.sum(F.when(F.col("_nth") == 0, half).otherwise(0)).alias(f"_e{seed}{name}")
        for seed in range(EXACT // 2)
        for name, half in (
            ("low", F.col(f"_h{seed}").bitwiseAND(_HALF)),
            ("high", F.shiftrightunsigned(f"_h{seed}", 32)),
        )
    ]
    # two counters to a sum, 32 bits apart
    pairs = [F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND((1 << 32) + 1)).alias(f"_s{i}") for i in range(SIGNS // 2)]
    summed = hashed.groupBy(*keys).agg(*sums, *pairs, F.count("*").alias("_n"))
    exact = [F.col(f"_e{seed}{name}").bitwiseAND(_HALF) for seed in range(EXACT // 2) for name in ("low", "high")]
    low = [F.col(f"_s{i}").bitwiseAND(_HALF) for i in range(SIGNS // 2)]
    high = [F.shiftrightunsigned(f"_s{i}", 32) for i in range(SIGNS // 2)]
    return summed.select(*keys, F.array(*exact, *low, *high, F.col("_n").bitwiseAND(_HALF)).alias("fingerprint"))


def combined(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint of a's paragraphs and b's, or of a's without b's."""
    return F.transform(
        F.arrays_zip(a.alias("a"), b.alias("b")),
        lambda x: F.pmod(x.a - x.b if remove else x.a + x.b, F.lit(1 << 32)),
    )


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """About the share of runs of words that two fingerprints have in common (0 to 1), 1 for equal ones."""

    def signs(x: Column) -> Column:
        """For each bit: runs with it less runs without it."""
        return F.transform(F.slice(x, EXACT + 1, SIGNS), lambda v: (2 * v - F.element_at(x, -1)).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda v, w: v * w), F.lit(0.0), lambda s, v: s + v)

    x, y = signs(a), signs(b)
    size = product(x, x) + product(y, y)
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product(x, y) / size)))


def next_ids(ids: DataFrame) -> DataFrame:
    """For each doc_id the next larger one, and for the largest the smallest, without sorting in one task."""
    parts = keep(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "next-ids")
    following = F.lead("first").over(Window.orderBy("part"))  # a row for each partition
    bounds = parts.groupBy("part").agg(F.min("doc_id").alias("first"))
    bounds = bounds.select("part", F.coalesce(following, F.min("first").over(Window.partitionBy())).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return parts.withColumn("next_id", inside).join(bounds, "part").withColumn("next_id", F.coalesce("next_id", "after")).drop("part", "after")


def one_text_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id: the one with the smallest text."""
    earlier = F.lag("doc_id").over(Window.partitionBy("doc_id").orderBy("text"))
    return docs.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).drop("_earlier")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and a copy whose last quarter is the beginning of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next: how like its fingerprint is to the edited copy's and to the next document's.
    The next document has the next larger id; the first follows the last.  A null text is empty.
    Rows without an id are left out; of several rows with one id, that with the smallest text counts.
    """
    own = one_text_each(documents(docs))
    links = keep(next_ids(documents(docs).select("doc_id").distinct()), "next-documents")
    # the next document's beginning, at most as long as is needed, goes to the document before it
    sizes = own.select("doc_id", F.length("text").alias("n_chars"))
    needs = links.join(sizes, "doc_id").select(
        F.col("doc_id").alias("_before"), F.col("next_id").alias("doc_id"), F.floor(F.col("n_chars") / 4).cast("int").alias("_need")
    )
    heads = own.join(needs, "doc_id").select(F.col("_before").alias("doc_id"), "_need", F.left("text", F.col("_need")).alias("_head"))
    kept = F.left("text", F.length("text") - F.col("_need"))
    both = own.join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "_head").alias("edited"))
    texts = both.select("doc_id", F.posexplode(F.array("text", "edited")).alias("_copy", "text"))
    facts = texts.select(
        "doc_id", "_copy", "text", F.length("text").alias("n_chars"), F.when(F.col("_copy") == 1, F.sha2("text", 256)).alias("sha256")
    )
    prints = keep(fingerprints(facts, ["doc_id", "_copy", "n_chars", "sha256"]), "fingerprints")
    first = prints.where("_copy = 0").select("doc_id", "n_chars", F.col("fingerprint").alias("_own"))
    second = prints.where("_copy = 1").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("_edited"))
    after = first.select(F.col("doc_id").alias("next_id"), F.col("_own").alias("_next"))
    rows = first.join(second, "doc_id").join(links, "doc_id").join(after, "next_id")
    return rows.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"), as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
