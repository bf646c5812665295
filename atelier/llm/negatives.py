"""Hard negatives: rows of another label almost as near to an anchor as its own label's nearest rows.

The rows are searched through a tree.  Each of its nodes has several split points, and a row belongs
to the child whose split point is nearest.  A node also stores, for each split point and each child,
the smallest and largest distance between that split point and the child's rows.

A range of scores (inner products) around an anchor is a ring of distances around it once every
vector has one more component, which makes all of them equally long.  A child whose distances from
some split point can't meet the ring is passed over.  What is left are leaves, whose rows are all
compared with the anchor.  So the results are exact, whatever the tree is like.

Split points come from a sample of bounded size; the distances come from all rows.  Leaves are
stored in slices, so that a leaf with very many equal vectors is many rows and not one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.shared import keep
from atelier.llm.vectors import matrix

#: Split points of a node.
WIDTH = 12
#: Rows from which split points are chosen, and first bounds for the searches.
SAMPLE_ROWS = 4096
#: Rows that a leaf should have.  Beyond LEAVES leaves, they grow instead.
LEAF_ROWS = 1500
LEAVES = 4096
#: Rows in a slice of a leaf, and requests that are compared with it together.
SLICE_ROWS = 2048
BLOCK_ROWS = 512
#: Distances are worked out in floating point; this much of the largest one covers the rounding.
_SLACK = 1e-6

#: Less than any score.
_NEVER = float(-(2**62))


@dataclass
class Node:
    """Split points, the number of each child's node or leaf, and the distances to their rows."""

    points: np.ndarray
    children: list[int]
    leaf: list[bool]
    least: np.ndarray
    most: np.ndarray


def spread_points(x: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` different rows of `x`, each the farthest from those before it."""
    chosen = [0]
    apart = ((x - x[0]) ** 2).sum(1)
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((x - x[chosen[-1]]) ** 2).sum(1))
    return x[chosen]


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(1)[:, None] + (points**2).sum(1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


def grown(sample: np.ndarray, leaves: int) -> list[Node]:
    """The tree over a sample of equally long vectors, with about so many leaves."""
    nodes: list[Node] = []
    n_leaves = 0

    def grow(x: np.ndarray, share: float) -> int:
        nonlocal n_leaves
        points = spread_points(x, min(WIDTH, max(2, round(share))))
        k, at = len(points), len(nodes)
        nodes.append(Node(points, [0] * k, [True] * k, np.full((k, k), np.inf), np.full((k, k), -np.inf)))
        child = distances(x, points).argmin(1)
        for j in range(k):
            inside = x[child == j]
            part = share * len(inside) / len(x)
            if part >= 2 and len(inside) > 2 and (inside != inside[0]).any():
                nodes[at].leaf[j], nodes[at].children[j] = False, grow(inside, part)
            else:
                nodes[at].children[j] = n_leaves
                n_leaves += 1
        return at

    grow(sample, leaves)
    return nodes


def lengthened(x: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more component, so that the square of each length is `square`."""
    return np.column_stack([x, np.sqrt(np.maximum(square - (x.astype(float) ** 2).sum(1), 0))])


def placed(x: np.ndarray, nodes: list[Node], measure: bool) -> np.ndarray:
    """The leaf of each lengthened vector; `measure` widens the nodes' distances to cover them."""
    leaf = np.zeros(len(x), np.int64)
    open_nodes = [(0, np.arange(len(x)))]
    while open_nodes:
        at, rows = open_nodes.pop()
        node = nodes[at]
        apart = distances(x[rows], node.points)
        child = apart.argmin(1)
        for j in np.unique(child):
            mine = child == j
            if measure:
                node.least[:, j] = np.minimum(node.least[:, j], apart[mine].min(0))
                node.most[:, j] = np.maximum(node.most[:, j], apart[mine].max(0))
            if node.leaf[j]:
                leaf[rows[mine]] = node.children[j]
            else:
                open_nodes.append((node.children[j], rows[mine]))
    return leaf


def leaves_within(
    x: np.ndarray, low: np.ndarray, high: np.ndarray, nodes: list[Node], square: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that may hold rows with scores from `low` to `high`, each with the rows of `x` that need it."""
    x = np.column_stack([x, np.zeros(len(x))])
    own = (x**2).sum(1)
    slack = _SLACK * np.sqrt(square + own)
    # a higher score is a smaller distance
    inner = np.sqrt(np.maximum(own + square - 2 * high, 0)) - slack
    outer = np.sqrt(np.maximum(own + square - 2 * low, 0)) + slack
    open_nodes = [(0, np.flatnonzero(low <= high))]
    while open_nodes:
        at, rows = open_nodes.pop()
        node = nodes[at]
        apart = distances(x[rows], node.points)
        # how near to and how far from each split point the ring comes
        near = np.maximum(apart - outer[rows, None], inner[rows, None] - apart) - slack[rows, None]
        far = apart + outer[rows, None] + slack[rows, None]
        meets = (node.most >= near[:, :, None]) & (node.least <= far[:, :, None])
        needed = meets.all(1)
        for j in np.flatnonzero(needed.any(0)):
            if node.leaf[j]:
                yield node.children[j], rows[needed[:, j]]
            else:
                open_nodes.append((node.children[j], rows[needed[:, j]]))


def _numbers(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in names])


def _vectors(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, np.int32).reshape(rows, -1).astype(float)


class Index:
    """All rows of `whole_vectors` that have a label, in the leaves of a tree."""

    def __init__(self, vectors: DataFrame) -> None:
        self.vectors = keep(vectors.where(F.col("label").isNotNull()), "labelled-vectors")
        square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
        self.rows, largest = self.vectors.agg(F.count("*"), F.max(square)).first()
        if not self.rows:
            return
        self.square = float(largest)
        chosen = self.vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
        self.sample = matrix(pa.array([r["vector"] for r in chosen], pa.list_(pa.int64()))).astype(float)
        self.sample_rows = np.array([(r["vec_id"], r["label"]) for r in chosen])
        self.nodes = grown(lengthened(self.sample, self.square), max(2, min(LEAVES, self.rows // LEAF_ROWS)))
        self._measure()
        self.slices = keep(self._sliced(), "leaves")

    def _measure(self) -> None:
        """Fill in the distances between split points and the rows of their siblings."""
        nodes, square = self.nodes, self.square
        starts = np.cumsum([0, *(node.least.size for node in nodes)])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    placed(lengthened(matrix(batch["vector"]), square), nodes, measure=True)
            least, most = (np.concatenate([getattr(n, side).ravel() for n in nodes]) for side in ("least", "most"))
            place = np.flatnonzero(most >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (place, least[place], most[place])], names=names)

        names = ["place", "least", "most"]
        found = self.vectors.select("vector").mapInArrow(measure, "place long, least double, most double")
        # a row for each pair of split points in a node: bounded by the number of leaves
        for row in found.groupBy("place").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
            at = int(np.searchsorted(starts, row["place"], "right")) - 1
            where = np.unravel_index(row["place"] - starts[at], nodes[at].least.shape)
            nodes[at].least[where], nodes[at].most[where] = row["least"], row["most"]

    def _sliced(self) -> DataFrame:
        """The rows by leaf, up to SLICE_ROWS packed into one."""
        nodes, square = self.nodes, self.square

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = placed(lengthened(matrix(batch["vector"]), square), nodes, measure=False)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = batch["leaf"].to_numpy()
                if not len(leaf):
                    continue
                edges = [*np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])), len(leaf)]
                cuts = [i for a, b in zip(edges, edges[1:], strict=False) for i in range(a, b, SLICE_ROWS)]
                spans = list(zip(cuts, [*cuts[1:], len(leaf)], strict=True))
                blobs = [
                    pa.array([v[a:b].tobytes() for a, b in spans], pa.binary())
                    for v in (_numbers(batch, ["vec_id", "label"]), matrix(batch["vector"]).astype(np.int32))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(leaf[cuts]), *blobs], names=["leaf", "rows", "vectors"])

        in_leaf = self.vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, leaf long")
        # the second key lets a leaf with very many rows span several partitions
        ordered = in_leaf.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
        return ordered.mapInArrow(pack, "leaf long, rows binary, vectors binary")

    def search(self, requests: DataFrame, same_label: bool, n: int) -> DataFrame:
        """The best `n` rows for each request: vec_id, positive_id, positive_score, rank, found_id, score.

        A request is a row of `whole_vectors` with positive_id, positive_score, low and high (scores).
        It finds other rows of its own label, or rows of other labels.
        """
        nodes, square, sample, sample_rows = self.nodes, self.square, self.sample, self.sample_rows
        asked = ["vec_id", "label", "positive_id", "positive_score", "low", "high"]

        def fitting(rows: np.ndarray, x: np.ndarray, other: np.ndarray, y: np.ndarray) -> np.ndarray:
            """Scores of a block of requests with other rows, _NEVER where the row isn't wanted."""
            found = x @ y.T
            same = rows[:, 1, None] == other[:, 1]
            wanted = (same & (rows[:, 0, None] != other[:, 0])) if same_label else ~same
            wanted &= (found >= rows[:, 4, None]) & (found <= rows[:, 5, None])
            return np.where(wanted, found, _NEVER)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows, x = _numbers(batch, asked), matrix(batch["vector"])
                for first in range(0, len(rows), BLOCK_ROWS):
                    block = slice(first, first + BLOCK_ROWS)
                    if len(sample) >= n:
                        # the n-th best row of the sample is a bound for the n-th best of all
                        known = np.partition(fitting(rows[block], x[block].astype(float), sample_rows, sample), -n, axis=1)[:, -n]
                        rows[block, 4] = np.maximum(rows[block, 4], known.astype(np.int64))
                    leaves = leaves_within(x[block].astype(float), rows[block, 4], rows[block, 5], nodes, square)
                    found = [(leaf, rows[block][i].tobytes(), x[block][i].astype(np.int32).tobytes()) for leaf, i in leaves]
                    yield pa.RecordBatch.from_pydict(dict(zip(routed, zip(*found, strict=True), strict=False)), schema=arrow)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_pylist():
                    rows = np.frombuffer(pair["asked"], np.int64).reshape(-1, len(asked))
                    other = np.frombuffer(pair["rows"], np.int64).reshape(-1, 2)
                    score = fitting(rows, _vectors(pair["asked_vectors"], len(rows)), other, _vectors(pair["vectors"], len(other)))
                    for _ in range(min(n, len(other))):
                        best = score.argmax(1)  # the smallest vec_id of equal scores
                        top = score[np.arange(len(rows)), best]
                        is_found = top > _NEVER
                        columns = *rows[is_found][:, [0, 2, 3]].T, other[best[is_found], 0], top[is_found].astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)
                        score[np.arange(len(rows)), best] = _NEVER

        routed = ["leaf", "asked", "asked_vectors"]
        arrow = pa.schema([("leaf", pa.int64()), ("asked", pa.binary()), ("asked_vectors", pa.binary())])
        names = ["vec_id", "positive_id", "positive_score", "found_id", "score"]
        routes = requests.select(*asked, "vector").mapInArrow(route, "leaf long, asked binary, asked_vectors binary")
        found = routes.join(self.slices, "leaf").mapInArrow(compare, ", ".join(f"{c} long" for c in names))
        order = Window.partitionBy("vec_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a range of scores.

    `vectors` are whole vectors (see `whole_vectors`) with a vec_id of their own; rows without a label
    take no part.  A row's score is its inner product with the anchor; of equal scores the smaller
    vec_id comes first.  Positives are the anchor's best other rows of its label.  A negative's score is
    from `low` to `high` per cent of the positive's.  A positive without negatives has no row.
    """
    index = Index(vectors)
    if not index.rows:
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return vectors.sparkSession.createDataFrame([], ", ".join(f"{c} long" for c in names)).withColumn("rank", F.lit(1))
    anchors = index.vectors.where(is_anchor)
    any_score = int(index.square) + 1
    requests = anchors.select("*", *[F.lit(v).cast("long").alias(c) for c, v in [("positive_id", 0), ("positive_score", 0), ("low", -any_score), ("high", any_score)]])
    near = keep(index.search(requests, same_label=True, n=positives).select("vec_id", "found_id", "score"), "positives")
    requests = anchors.join(near, "vec_id").select(
        *anchors.columns,
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * low / 100).alias("low"),
        F.floor(F.col("score") * high / 100).alias("high"),
    )
    found = index.search(requests, same_label=False, n=negatives)
    return found.select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
