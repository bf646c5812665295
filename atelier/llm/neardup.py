"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Candidates come from an *LSH forest* over MinHash signatures.  A signature is put in several sorted
orders, each beginning with other values.  Documents with a long common prefix are neighbours there;
in a crowded region neighbours agree on more values than in an empty one, so the depth adapts itself.
Neighbours with similar signatures join a cluster of candidates, and within a cluster documents are
linked by their full shingle sets.

Where more documents share a prefix than are compared as neighbours, or a cluster is too large for one
task, an exact join finds the links still missing: two similar documents have one of their rarest
shingles in common.  Each pair found so is confirmed on full shingle sets.

Documents with equal shingle sets are reduced to one first, so thousands of copies cost no more
than one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.shared import BROADCAST_IDS, documents, keep, only
from atelier.llm.text import blocks, mix, prefix_hash, span_hash, utf8, window_hash, words
from atelier.operators.components import connected_components

SHINGLE_WORDS = 5
#: Percentage of the union that two linked documents share at least.
SIMILAR = 75
#: Sorted orders, and the values two documents must share at the beginning of one.  A pair at the
#: limit of similarity is missed by all orders in about 5 of a million cases.
ORDERS, PREFIX = 32, 4
SIGNATURE = ORDERS * PREFIX
#: Following documents of an order that each is compared with.  Documents of a prefix that more share
#: are also joined by their rarest shingles.
NEIGHBOURS = 8
#: Share of equal signature values that makes neighbours candidates: five standard deviations below `SIMILAR`.
LIKELY = 0.56
#: Shingles that one task links at once.  A larger cluster is cut into runs of similar documents, in
#: `RUN_ORDERS` of the sorted orders; links between runs are found by the documents' rarest shingles.
PART_SHINGLES = 3_000_000
RUN_ORDERS = 8
#: Shingles of the sample of documents that tells common shingles from rare ones.
SAMPLE_SHINGLES = 4_000_000
#: Documents with one shingle that one task pairs with all others that have it.
SLICE = 20_000

_FACTORS = np.random.default_rng(11).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    start, end, first = words(raw, offsets)
    hashes = span_hash(prefix_hash(raw, lower=True), start, end)
    windows = window_hash(hashes, SHINGLE_WORDS)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
        else:
            yield window_hash(hashes[a:b], b - a) if b > a else windows[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of SIGNATURE hash functions the smallest value of any shingle."""
    out = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(out, (shingles[i : i + 512, None] * _FACTORS).min(0), out=out)
    return mix(out)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, a hash of the whole set, its signature (a byte for each
    value) and a key for its place in each order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.arange(ORDERS, dtype=np.uint64)
        for batch in batches:
            raw, offsets = utf8(batch["text"])
            for a, b in blocks(offsets):
                sizes, sets, signatures, keys = [], [], [], []
                for shingles in shingle_sets(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                    values = signature(shingles)
                    sizes.append(len(shingles))
                    sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(values.astype(np.uint8).tobytes())
                    code = shift
                    for column in values.reshape(ORDERS, PREFIX).T:
                        code = mix(code + column)
                    keys.append(code.view(np.int64))
                columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], *columns], names=names)

    names = ["doc_id", "n_shingles", "shingle_set", "signature", "keys"]
    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, shingle_set binary, signature binary, keys array<long>")


def _turned() -> Column:
    """The signature as the order `nth` has it: from that order's own values on."""
    return F.concat(F.expr(f"substring(signature, nth * {PREFIX} + 1)"), F.expr(f"substring(signature, 1, nth * {PREFIX})")).alias("turned")


def places(sets: DataFrame) -> DataFrame:
    """doc_id, nth, key and crowded for each order in which a document shares its key.

    A key is crowded if more documents have it than are all compared with each other.
    """
    placed = sets.select("doc_id", F.posexplode("keys").alias("nth", "key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return placed.join(shared.select("key", (F.col("n") > NEIGHBOURS + 1).alias("crowded")), "key")


def candidates(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs a, b of neighbours with similar signatures: all of a key, or some of each document in a crowded one."""
    rows = placed.join(sets.select("doc_id", "signature"), "doc_id").select("key", "crowded", _turned(), "doc_id")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8)
        whole = np.zeros(0, bool)  # rows whose key is not crowded
        for batch in batches:
            # the last rows of a batch are compared with the first of the next
            old = len(key)
            key = np.concatenate([key, batch["key"].to_numpy()])
            doc = np.concatenate([doc, batch["doc_id"].to_numpy()])
            whole = np.concatenate([whole, ~batch["crowded"].to_numpy(zero_copy_only=False)])
            new = np.frombuffer(b"".join(batch["turned"].to_pylist()), np.uint8)
            values = np.concatenate([values, new.reshape(-1, SIGNATURE)])
            found = []
            after, before = np.ones(len(key), bool), np.ones(len(key), bool)  # still without a pair
            for step in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
                i = np.flatnonzero((key[step:] == key[:-step]) & (whole[step:] | after[:-step] | before[step:]))
                i = i[i + step >= old]
                i = i[(values[i] == values[i + step]).mean(1) >= LIKELY]
                found.append(np.stack([doc[i], doc[i + step]]))
                after[i] = before[i + step] = False
            if found:
                a, b = np.concatenate(found, 1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            key, doc, values, whole = key[-NEIGHBOURS:], doc[-NEIGHBOURS:], values[-NEIGHBOURS:], whole[-NEIGHBOURS:]

    # only a crowded key may be parted
    ordered = rows.repartitionByRange("key", F.when(F.col("crowded"), F.col("turned"))).sortWithinPartitions("key", "turned")
    return ordered.mapInArrow(pair, "a long, b long")


def link(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    group = np.full(n, -1)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, bool)
    left, left_codes = np.arange(n), codes  # those that no group has yet, and their shingles
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed], waiting = seed, [seed]
        while waiting:
            i = waiting.pop()
            own = codes[bounds[i] : bounds[i + 1]]
            marked[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]]) if len(left) else np.zeros(0, np.int64)
            common = np.add.reduceat(marked[left_codes], starts, dtype=np.int64) if len(left) else starts
            marked[own] = False
            near = left[100 * common >= SIMILAR * (sizes[left] + sizes[i] - common)]
            new = near[group[near] < 0]
            group[new] = seed
            waiting.extend(new.tolist())
            done = group[left] >= 0
            if 4 * done.sum() > len(left):
                left_codes = left_codes[np.repeat(~done, sizes[left])]
                left = left[~done]
    return group


def _link_rows(rows: pd.DataFrame) -> pd.DataFrame:
    raw, offsets = utf8(pa.array(rows["text"], pa.large_string()))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"doc_id": ids, "first": ids[link(list(shingle_sets(raw, offsets)))]})


def _link_runs(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Link runs of sorted rows: as many rows of a cluster as have `most` shingles."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        for _, rows in batch.groupby(["nth", "cluster"], sort=False):
            new = held and tuple(held[-1][["nth", "cluster"]].iloc[-1]) != tuple(rows[["nth", "cluster"]].iloc[0])
            parts = (rows["n_shingles"].cumsum() + (0 if new else size)) // most
            for _, part in rows.groupby(parts):
                more = int(part["n_shingles"].sum())
                if held and (new or size + more > most):
                    yield _link_rows(pd.concat(held))
                    held, size = [], 0
                held.append(part)
                size, new = size + more, False
    if held:
        yield _link_rows(pd.concat(held))


def sized(members: DataFrame) -> DataFrame:
    """The members of clusters, and whether their cluster is too large for one task."""
    sizes = members.groupBy("cluster").agg((F.sum("n_shingles") > PART_SHINGLES).alias("large"))
    return keep(members.join(sizes, "cluster"), "near-members")


def _joined(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some ids with the other columns of `ids`; few ids go to the texts, not the texts to them."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id")


def linked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Edges doc_id, first between documents of a cluster that full shingle sets link.

    `members` has doc_id, n_shingles, signature, cluster and large.  All links of a cluster are found
    unless it is large.
    """
    schema = "doc_id long, first long"
    most = PART_SHINGLES
    whole = _joined(texts, members.where("not large").select("doc_id", "cluster"))
    orders = members.where("large").withColumn("nth", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1), F.lit(ORDERS // RUN_ORDERS))))
    runs = texts.join(orders.select("doc_id", "n_shingles", "cluster", "nth", _turned()), "doc_id")
    runs = runs.repartitionByRange("nth", "cluster", "turned", "doc_id").sortWithinPartitions("nth", "cluster", "turned", "doc_id")
    edges = whole.groupBy("cluster").applyInPandas(_link_rows, schema)
    return edges if members.where("large").isEmpty() else edges.unionByName(runs.drop("turned").mapInPandas(lambda rows: _link_runs(rows, most), schema))


def common_shingles(texts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample have, sorted, and how many have each."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = utf8(batch["text"])
            for a, b in blocks(offsets):
                found = np.concatenate(list(shingle_sets(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(total // SAMPLE_SHINGLES + 1)) == 0)
    counts = sample.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    found = counts.toArrow()
    shingle, n = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def rare_shingles(texts: DataFrame, total: int) -> DataFrame:
    """The rarest shingles of each document, one of which any similar document has among its own.

    `texts` has doc_id, text and group.  Returns shingle, doc_id, group, n (the document's shingles) and
    rest (those from this one on, in the order from rare to common that all documents follow).
    """
    known = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, total))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = known.value
        for batch in batches:
            raw, offsets = utf8(batch["text"])
            ids, groups = batch["doc_id"].to_numpy(), batch["group"].to_numpy()
            for a, b in blocks(offsets):
                shingles, sizes, rests = [], [], []
                for found in shingle_sets(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                    n = len(found)
                    often = np.zeros(n, np.int64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                        often = np.where(common[at] == found, counts[at], 0)
                    first = np.argsort(often, kind="stable")[: n - -(-SIMILAR * n // 100) + 1]
                    shingles.append(found[first].view(np.int64))
                    sizes.append(n)
                    rests.append(n - np.arange(len(first)))
                times = [len(x) for x in shingles]
                columns = [np.concatenate(shingles), *(np.repeat(x, times) for x in (ids[a:b], groups[a:b], sizes)), np.concatenate(rests)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "doc_id", "group", "n", "rest"])

    return texts.mapInArrow(rarest, "shingle long, doc_id long, group long, n long, rest long")


def _possible(rows: DataFrame) -> DataFrame:
    """Pairs a, b of documents in different groups that may be similar, by their rarest shingles.

    `rows` are those of `rare_shingles`.  Two documents with n and m shingles need
    SIMILAR / (100 + SIMILAR) * (n + m) in common, and their first common one has all others after it.
    """
    brief = (100 + SIMILAR) * F.col("rest") >= 2 * SIMILAR * F.col("n")  # can be the first in common with a larger document
    one = Window.partitionBy("shingle")
    rows = rows.withColumn("brief", brief).withColumns({"low": F.min("group").over(one), "high": F.max("group").over(one), "any": F.max("brief").over(one)})
    rows = keep(rows.where("low < high and any").drop("low", "high", "any"), "rare-shingles")
    # documents of a shingle's largest group are compared with those of other groups alone
    groups = rows.groupBy("shingle", "group").agg(F.count("*").alias("size")).groupBy("shingle")
    groups = groups.agg(F.max(F.struct("size", "group"))["group"].alias("main"), F.floor(F.sum("size") / SLICE + 1).cast("int").alias("slices"))
    rows = rows.join(groups, "shingle").withColumn("other", F.col("group") != F.col("main"))
    small = rows.where("brief").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    small = small.select("shingle", "slice", "other", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "rest", "group")))
    large = rows.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    large = large.withColumn("other", F.explode(F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    pairs = small.join(large, ["shingle", "slice", "other"]).where(
        (F.col("group_a") != F.col("group"))
        & (F.struct("n_a", "doc_id_a") < F.struct("n", "doc_id"))
        & ((100 + SIMILAR) * F.least("rest_a", "rest") >= SIMILAR * (F.col("n_a") + F.col("n")))
    )
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b")).distinct()


def missing_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Edges doc_id, first between all similar documents in different groups; `members` has doc_id, n_shingles and group."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for i in range(batch.num_rows):
                x, y = (next(shingle_sets(*utf8(batch[c].slice(i, 1)))) for c in ("text_a", "text_b"))
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * common >= SIMILAR * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch[c].filter(pa.array(near, pa.bool_())) for c in ("a", "b")], names=["doc_id", "first"])

    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    pairs = keep(_possible(rare_shingles(_joined(texts, members.select("doc_id", "group")), total)), "possible-links")
    chosen = only(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    first, second = (chosen.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(confirm, "doc_id long, first long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id it is linked with) and kept.

    Words are split at white space and A-Z lower-cased.  Kept is one document of each component, that
    of the smallest id.  A null text or one without words has no shingles and no links.  Rows with one
    id should have one text; they share a component.  Rows without an id are left out.
    """
    texts = documents(docs)
    sets = keep(sketches(texts), "sketches")
    worded = sets.where("n_shingles > 0")
    firsts = keep(worded.groupBy("shingle_set").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    distinct = worded.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    placed = keep(places(distinct), "places")
    clusters = connected_components(candidates(distinct, placed), "a", "b")
    members = distinct.select("doc_id", "n_shingles", "signature").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
    members = members.withColumnRenamed("component", "cluster").dropDuplicates(["doc_id"])
    members = sized(members)
    edges = keep(linked(texts, members), "links")
    groups = connected_components(edges, "doc_id", "first")
    open_ids = placed.where("crowded").select("doc_id").union(members.where("large").select("doc_id")).distinct()
    if not open_ids.isEmpty():
        grouped = distinct.select("doc_id", "n_shingles").join(open_ids, "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        grouped = keep(grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")), "open-groups")
        more = keep(missing_links(texts, grouped), "missing-links")
        if not more.isEmpty():
            groups = connected_components(edges.unionByName(more), "doc_id", "first")
    named = sets.select("doc_id", "n_shingles", "shingle_set").join(firsts, "shingle_set", "left")
    result = named.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
