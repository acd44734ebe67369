"""Hard negatives: vectors of another label that score nearly as high as a positive.

The vectors are indexed by a multiway hyperplane tree: a vector goes to the
branch of its nearest split point, and there to the leaf of the nearest one
again. Every split point knows the least and greatest distance to the vectors
under each of its siblings. A score is an inner product, so a window of scores
is an annulus around the query. With the query's distance to a split point and
the ranges that this point keeps, the triangle inequality says which siblings
can't hold anything in the annulus; those are left out. Leaves are searched
exactly. Branches are worked on in blocks of bounded size, each by one task.

The split points come from a sample of fixed size; the ranges are taken over
all vectors, so the result does not depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.common import map_batches, read_table, stored
from clicklens.llm.vectors import sound_vectors, usual_length

BLOCK = 20_000
ANY = 2**62  # no score is as large


@dataclass
class Node:
    """Split points and, for each of them (rows) and each sibling subtree
    (columns), the range of distances; of each subtree the range of lengths."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    short: np.ndarray
    long: np.ndarray

    @staticmethod
    def at(points: np.ndarray) -> Node:
        m = len(points)
        return Node(points, np.full((m, m), np.inf), np.full((m, m), -np.inf), np.full(m, np.inf), np.full(m, -np.inf))

    def widen(self, x: np.ndarray, child: np.ndarray) -> None:
        """Take the vectors ``x``, which belong to the subtrees ``child``, into the ranges."""
        away, length = distances(x, self.points), np.sqrt((x * x).sum(1))
        for j in np.unique(child):
            mine = child == j
            self.near[:, j] = np.minimum(self.near[:, j], away[mine].min(0))
            self.far[:, j] = np.maximum(self.far[:, j], away[mine].max(0))
            self.short[j], self.long[j] = min(self.short[j], length[mine].min()), max(self.long[j], length[mine].max())

    def may_hold(self, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query (rows) whether a subtree (columns) may hold scores from ``low`` to ``high``."""
        away, length = distances(q, self.points)[:, :, None], (q * q).sum(1)[:, None]
        with np.errstate(invalid="ignore"):
            closest = np.maximum(np.maximum(away - self.far, self.near - away), 0).max(1)
            farthest = (away + self.far).min(1)
            best = (length + self.long**2 - closest**2) / 2
            worst = (length + self.short**2 - farthest**2) / 2
            slack = 1 + 1e-9 * (length + self.long**2)
            return (self.long >= 0) & (best + slack >= low[:, None]) & (worst - slack <= high[:, None])


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] - 2 * x @ points.T + (points * points).sum(1), 0))


def spread_points(x: np.ndarray, m: int) -> np.ndarray:
    """``m`` distinct rows far from each other, beginning with the first (fewer, if there are no more)."""
    chosen, away = [0], distances(x, x[:1])[:, 0]
    while len(chosen) < m and away.max() > 1e-6:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


@dataclass
class Tree:
    """A root and one node below each of its split points."""

    root: Node
    branches: list[Node]

    @staticmethod
    def of(sample: np.ndarray, degree: int) -> Tree:
        root = Node.at(spread_points(sample, degree))
        branch = distances(sample, root.points).argmin(1)
        return Tree(root, [Node.at(spread_points(sample[branch == b], degree)) for b in range(len(root.points))])

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Branch and leaf of each vector."""
        branch, leaf = distances(x, self.root.points).argmin(1), np.zeros(len(x), int)
        for b in np.unique(branch):
            leaf[branch == b] = distances(x[branch == b], self.branches[b].points).argmin(1)
        return branch, leaf


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(values).astype(float)


def labelled_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, label, v) with components as ``floor(scale * x)``. Rows take no part
    without id or label, or with a vector that is null, holds a null or
    non-finite component (or one of 2**20 or more in size), or differs in length
    from most. Of rows that repeat an id one counts, the smallest."""
    length = usual_length(vectors, vector_col)

    def whole(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            at, x = sound_vectors(b.column(2), length, 2.0**20)
            kept = b.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(list(np.floor(x * scale).astype(np.int32)), pa.list_(pa.int32()))],
                                             names=["vec_id", "label", "v"])

    known = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = map_batches(known.select(F.col(id_col).cast("long"), F.col(label_col).cast("long"), vector_col), whole, "vec_id long, label long, v array<int>")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", "r.v")


def build(vectors: DataFrame, degree: int = 8, sample: int = 4096) -> tuple[Tree, DataFrame] | None:
    """The tree over all ``vectors`` (vec_id, label, v), and the vectors with
    their branch and leaf; None without vectors. Split points come from
    ``sample`` vectors."""
    seen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").collect()
    if not seen:
        return None
    tree = Tree.of(np.array([r.v for r in seen], float), degree)

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            if b.num_rows:
                branch, leaf = tree.place(_matrix(b.column(2)))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(branch, pa.int32()), pa.array(leaf, pa.int32())], names=["vec_id", "label", "v", "branch", "leaf"])

    placed = stored(map_batches(vectors.select("vec_id", "label", "v"), place, "vec_id long, label long, v array<int>, branch int, leaf int"), "placed-vectors")

    def ranges(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = [Node.at(n.points) for n in (tree.root, *tree.branches)]
        for b in parts:
            if b.num_rows:
                x, branch, leaf = _matrix(b.column(0)), b.column(1).to_numpy(), b.column(2).to_numpy()
                nodes[0].widen(x, branch)
                for i in np.unique(branch):
                    nodes[1 + i].widen(x[branch == i], leaf[branch == i])
        for i, n in enumerate(nodes):
            low, high = np.r_[n.near, n.short[None]], np.r_[n.far, n.long[None]]
            at = np.arange(low.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(low.size, i, np.int32)), pa.array(at), pa.array(low.ravel()), pa.array(high.ravel())],
                                             names=["node", "at", "low", "high"])

    found = map_batches(placed.select("v", "branch", "leaf"), ranges, "node int, at int, low double, high double").groupBy("node", "at").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).collect()
    nodes = [tree.root, *tree.branches]
    for r in found:
        n, (i, j) = nodes[r.node], divmod(r.at, len(nodes[r.node].points))
        if i < len(n.points):
            n.near[i, j], n.far[i, j] = r.low, r.high
        else:
            n.short[j], n.long[j] = r.low, r.high
    return tree, placed


def best_in_windows(tree: Tree, placed: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(query_id, window_id, vec_id, score): the ``k`` highest scores from ``low``
    to ``high`` for each window of each query, ties to the smaller id.

    ``asked`` has one row (query_id, label, v, windows, only) for each query;
    ``windows`` are (window_id, low, high), and ``only`` names the one branch to
    search, or as -1 - b the one to leave out, or is null. With ``same_label``
    the vectors of the query's label count, else all others, never the query."""

    def visits(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            if b.num_rows:
                q, windows = _matrix(b.column(2)), b.column(3).to_pylist()
                needed = tree.root.may_hold(q, *_hull(windows))
                branches, only = np.arange(needed.shape[1]), b.column(4).to_pylist()
                for i, o in enumerate(only):
                    if o is not None:
                        needed[i] &= branches == o if o >= 0 else branches != -1 - o
                row, branch = np.nonzero(needed)
                taken = b.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns[:4], pa.array(branch, pa.int32())], names=["query_id", "label", "v", "windows", "branch"])

    window = "array<struct<window_id: long, low: long, high: long>>"
    left = map_batches(asked.select("query_id", "label", "v", "windows", "only"), visits, f"query_id long, label long, v array<int>, windows {window}, branch int")
    # Blocks of bounded size on either side: a query visits all blocks of a branch, a vector meets all parts of the queries.
    count = {r.branch: r.n for r in placed.groupBy("branch").agg(F.count("*").alias("n")).collect()}
    blocks, parts = [-(-count.get(b, 1) // BLOCK) for b in range(len(tree.branches))], -(-asked.count() // BLOCK) or 1
    blocks_of = F.element_at(F.array(*map(F.lit, blocks)), F.col("branch") + 1)
    left = left.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
    right = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks_of).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def solve(key: tuple, q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        found = {c: [] for c in ("query_id", "window_id", "vec_id", "score")}
        if len(q) and len(d):
            node, d = tree.branches[key[0]], d.sort_values("vec_id")
            ids, labels, leaf, x = d.vec_id.to_numpy(), d.label.to_numpy(), d.leaf.to_numpy(), _matrix(d.v)
            for i in range(0, len(q), 256):
                some = q.iloc[i:i + 256]
                asked_v = _matrix(some.v)
                needed = node.may_hold(asked_v, *_hull(some.windows))
                at = np.flatnonzero(needed.any(0)[leaf])
                scores = (asked_v @ x[at].T).astype(np.int64)
                for query, label, windows, row in zip(some.query_id, some.label, some.windows, scores):
                    fits = np.flatnonzero(((labels[at] == label) == same_label) & (ids[at] != query))
                    values = row[fits]
                    for w in windows:
                        inside = np.flatnonzero((values >= w["low"]) & (values <= w["high"]))
                        if len(inside) > k:
                            least = np.partition(values[inside], len(inside) - k)[len(inside) - k]
                            inside = inside[values[inside] >= least]
                        inside = inside[np.argsort(-values[inside], kind="stable")][:k]
                        for name, column in zip(found, ([query] * len(inside), [w["window_id"]] * len(inside), ids[at[fits[inside]]], values[inside])):
                            found[name].extend(column)
        return pd.DataFrame(found, dtype="int64")

    keys = ["branch", "block", "part"]
    local = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(solve, "query_id long, window_id long, vec_id long, score long")
    return ranked(local, k).drop("rank")


def _hull(windows) -> tuple[np.ndarray, np.ndarray]:
    """The least ``low`` and greatest ``high`` of each query's windows."""
    return np.array([min(w["low"] for w in ws) for ws in windows], float), np.array([max(w["high"] for w in ws) for ws in windows], float)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each window with their ``rank``."""
    order = Window.partitionBy("query_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the
    best ``negatives`` of other labels that score from ``low_percent`` to
    ``high_percent`` of the positive: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score). Ties go to the smaller id.

    Both tables are (vec_id, label, v) as from ``labelled_vectors``. An anchor
    without positives, or a positive without such negatives, gives no rows; so
    does a negative positive_score, as its window is empty.
    """
    built = build(vectors)
    if built is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    tree, placed = built
    query = anchors.join(placed.select("vec_id", "branch"), "vec_id").select(F.col("vec_id").alias("query_id"), "label", "v", "branch")
    window = lambda name, low, high: F.struct(name.cast("long").alias("window_id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    whole = lambda low: F.array(window(F.lit(0), low, F.lit(ANY)))
    # The anchor's own branch first: its positives set the score that others have to reach.
    own = stored(best_in_windows(tree, placed, query.select("query_id", "label", "v", whole(F.lit(-ANY)).alias("windows"), F.col("branch").alias("only")), positives, True), "near-positives")
    reached = own.groupBy("query_id").agg(F.when(F.count("*") >= positives, F.min("score")).alias("least"))
    rest = query.join(reached, "query_id", "left").select(
        "query_id", "label", "v", whole(F.coalesce("least", F.lit(-ANY))).alias("windows"), (-1 - F.col("branch")).alias("only"))
    best = stored(ranked(own.union(best_in_windows(tree, placed, rest, positives, True)), positives).select(
        "query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    bounds = window(F.col("positive_id"), F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100))
    windows = best.where(score * low_percent <= score * high_percent).groupBy("query_id").agg(F.collect_list(bounds).alias("windows"))
    asked = query.join(windows, "query_id").select("query_id", "label", "v", "windows", F.lit(None).cast("int").alias("only"))
    found = ranked(best_in_windows(tree, placed, asked, negatives, False), negatives)
    return found.withColumnRenamed("window_id", "positive_id").join(best, ["query_id", "positive_id"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. The labels of every seventh
    are moved on by one first, as a share of wrong labels for the search to meet."""
    vectors = labelled_vectors(read_table(spark, folder, "embeddings"), "vec_id", "label", "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    vectors = stored(vectors.withColumn("label", label), "labelled-vectors")
    return mine(vectors, vectors.where(F.col("vec_id") % 100 == 0))
