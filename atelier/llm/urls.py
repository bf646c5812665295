"""Judging URLs by a list of allowed and blocked addresses.

A listed address is a host and the beginning of a path, such as ``example.org/es/``.  It covers
its host, all subdomains, and every path that begins so; of several that fit, the longest decides.

Few URLs of a crawl fit a listed address, so a blocked Bloom filter (each entry sets its bits in
one 64-bit word) passes on only the possible hits.  An exact join with the list then removes the
filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter grows with the list up to so many words (1 MB).  Beyond that more false positives
#: reach the join; the result stays the same.
MOST_WORDS = 1 << 17
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def _word_and_bits(address: Column, n_words: int) -> tuple[Column, Column]:
    """The filter word an address belongs to, and its four bits there."""
    code = F.xxhash64(address)
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(code, shift).bitwiseAND(63).cast("int")))
    return F.pmod(F.shiftright(code, 24), F.lit(n_words)).cast("int"), bits


def judge_urls(pages: DataFrame, listed: DataFrame, page_id: str = "page_id", url: str = "url", unlisted: str = "allow") -> DataFrame:
    """Judge every row's URL by `listed` (columns address and verdict).

    Returns page_id, host, path, rule and verdict.  Where no address fits, as for a null, empty
    or malformed URL, rule is null and the verdict is `unlisted`.  Repeated rows are each judged.
    If an address is listed with several verdicts, the alphabetically last counts, so ``block``
    wins over ``allow``.  Null addresses are ignored.  Other columns are not read.
    """
    rules = (
        listed.where(F.col("address").contains("/"))
        .groupBy(F.col("address").alias("rule"))
        .agg(F.max("verdict").alias("listed_verdict"))
    )
    # the shapes that listed addresses have: so many host labels, so many characters of path
    host_part = F.substring_index("rule", "/", 1)
    shape = F.struct(
        F.size(F.split(host_part, r"\.")).alias("labels"), (F.length("rule") - F.length(host_part)).alias("length")
    )
    known = rules.agg(F.count("*"), F.collect_set(shape)).first()  # bounded by the longest address
    parts = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"))
    host, path = host_and_path(F.col("url"))
    parts = parts.select("page_id", host.alias("host"), path.alias("path"))
    if not known[0]:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})

    n_words = min(MOST_WORDS, 1 << max(4, (int(known[0]) // 4).bit_length()))
    word, bits = _word_and_bits(F.col("rule"), n_words)
    words = rules.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    every = pages.sparkSession.range(n_words).select(F.col("id").cast("int").alias("word"))
    bloom = (
        every.join(words, "word", "left")
        .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
        .select(F.col("all.bits"))
        .scalar()
    )

    def possible(address: Column) -> Column:
        word, bits = _word_and_bits(address, n_words)
        return F.get(bloom, word).bitwiseAND(bits) == bits

    n_labels = F.size(F.split("host", r"\."))
    candidates = []
    for labels in sorted({s.labels for s in known[1]}):
        suffix = F.substring_index("host", ".", -labels)
        for length in sorted(s.length for s in known[1] if s.labels == labels):
            fits = (n_labels >= labels) & (F.length("path") >= length)
            candidates.append(F.when(fits, F.concat(suffix, F.substring("path", 1, length))))
    judged = (
        parts.select("host", "path", F.explode(F.array_compact(F.array(*candidates))).alias("rule"))
        .where(possible(F.col("rule")))
        .distinct()
        .join(rules, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "listed_verdict")).alias("best"))
    )
    return parts.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.listed_verdict", F.lit(unlisted)).alias("verdict")
    )
