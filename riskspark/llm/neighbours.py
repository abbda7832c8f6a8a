"""Nearest neighbours by inner product, from vantage-point trees.

Vectors are dealt to shards, and each shard gets a tree of its own: a vantage
point splits the vectors of a node into a near and a far half, and the triangle
inequality tells which half can't hold anything nearer than what a query has
found.  Blocks of queries meet every shard, and the best answers of all shards
are merged.

An inner product is no distance.  One more coordinate brings every vector of a
tree to the length of the longest; after that the nearest points are those of
the largest inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.session import ship_package
from riskspark.sources.tables import read_table

NEIGHBOURS = 20
#: A half is passed over when its bound exceeds this share of the distance reached: 1 loses nothing, less looks at fewer vectors.
FACTOR = 1.0
LEAF = 256
#: A table of n vectors has the square root of n / SHARD_UNIT shards, so shards grow in number and size alike.
SHARD_UNIT = 1_000
#: Queries that walk through a tree together.
TOGETHER = 4096
#: How far rounding may move an inner product or a distance, as a share of the lengths.
SLACK, DISTANCE_SLACK = 1e-12, 1e-7


@dataclass
class Node:
    """Points ``start`` to ``stop`` of a tree.  Inner nodes have a vantage point and its least and largest distance to either half."""

    start: int
    stop: int
    vantage: np.ndarray | None = None
    halves: tuple[tuple[Node, float, float], ...] = ()


class VantageTree:
    """A tree over distinct vectors, each with the ids that share it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        distinct, place = np.unique(_as_bytes(vectors), return_inverse=True)
        order = np.lexsort((ids, place))
        first = np.searchsorted(place[order], np.arange(len(distinct)))
        # Of equal vectors only the ``most`` smallest ids can be among a query's answers.
        order = order[np.arange(len(order)) - first[place[order]] < most]
        self.ids, self.counts = ids[order], np.bincount(place[order], minlength=len(distinct))
        self.vectors = vectors[order][np.cumsum(self.counts) - self.counts].astype(np.float64)
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(squares.max() - squares)])
        self.order = np.arange(len(distinct))
        self.root = self._node(0, len(distinct))
        self.starts = (np.cumsum(self.counts) - self.counts)[self.order]
        self.counts, self.vectors = self.counts[self.order], self.vectors[self.order]

    def _node(self, start: int, stop: int) -> Node:
        if stop - start <= LEAF:
            return Node(start, stop)
        members = self.order[start:stop]
        points = self.points[members]
        vantage = points[((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        distance = np.sqrt(((points - vantage) ** 2).sum(axis=1))
        middle = len(members) // 2
        ranked = np.argpartition(distance, middle)
        self.order[start:stop] = members[ranked]
        near, far = distance[ranked[:middle]], distance[ranked[middle:]]
        return Node(start, stop, vantage, ((self._node(start, start + middle), near.min(), near.max()),
                                           (self._node(start + middle, stop), far.min(), far.max())))


class Search:
    """The best answers so far of queries that walk through a tree together."""

    def __init__(self, tree: VantageTree, queries: np.ndarray, most: int, factor: float):
        self.tree, self.queries, self.most, self.factor = tree, queries, most, factor
        self.lengths = np.sqrt((queries ** 2).sum(axis=1))
        self.scores = np.full((len(queries), most), -np.inf)
        self.ids = np.full((len(queries), most), np.iinfo(np.int64).max)
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self._settle(tree.root, everyone)
        self._visit(tree.root, everyone)

    def _distance(self, rows: np.ndarray, products: np.ndarray) -> np.ndarray:
        square = self.lengths[rows] ** 2 + self.tree.length ** 2 - 2 * products
        return np.sqrt(np.maximum(square, 0))

    def _settle(self, node: Node, rows: np.ndarray) -> None:
        """First answers for each query, from the leaf where it would lie itself."""
        if not len(rows):
            return
        if node.vantage is None:
            self._scan(node, rows)
            self.home[rows] = node.start
            return
        (near, _, inner), (far, outer, _) = node.halves
        is_near = self._distance(rows, self.queries[rows] @ node.vantage[:-1]) <= (inner + outer) / 2
        self._settle(near, rows[is_near])
        self._settle(far, rows[~is_near])

    def _visit(self, node: Node, rows: np.ndarray) -> None:
        """Every leaf that may hold something better."""
        if node.vantage is None:
            self._scan(node, rows[self.home[rows] != node.start])
            return
        distance = self._distance(rows, self.queries[rows] @ node.vantage[:-1])
        slack = DISTANCE_SLACK * (self.lengths[rows] + self.tree.length)
        for half, least, largest in node.halves:
            bound = np.maximum(least - distance, distance - largest) - slack
            reached = self._distance(rows, self.scores[rows, -1])
            self._visit(half, rows[bound <= self.factor * reached])

    def _scan(self, leaf: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        tree, most = self.tree, self.most
        products = self.queries[rows] @ tree.vectors[leaf.start:leaf.stop].T
        bar = self.scores[rows, -1]
        if products.shape[1] > most:
            bar = np.maximum(bar, np.partition(products, -most, axis=1)[:, -most])
        row, column = np.nonzero(products >= (bar - SLACK * self.lengths[rows] * tree.length)[:, None])
        if not len(row):
            return
        column += leaf.start
        # Summed pair by pair, so that equal vectors have equal scores wherever they lie.
        score = (self.queries[rows[row]] * tree.vectors[column]).sum(axis=1)
        count = tree.counts[column]
        member = np.repeat(tree.starts[column] - np.cumsum(count) + count, count) + np.arange(count.sum())
        changed = np.unique(row)
        owner = np.concatenate([np.repeat(changed, most), np.repeat(row, count)])
        scores = np.concatenate([self.scores[rows[changed]].ravel(), np.repeat(score, count)])
        ids = np.concatenate([self.ids[rows[changed]].ravel(), tree.ids[member]])
        order = np.lexsort((ids, -scores, owner))
        begins = np.searchsorted(owner[order], changed)
        best = order[begins[:, None] + np.arange(most)]
        self.scores[rows[changed]], self.ids[rows[changed]] = scores[best], ids[best]


def _as_bytes(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors).view(f"V{vectors.dtype.itemsize * vectors.shape[1]}").ravel()


def _one_each(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, a repeated id with the first of its vectors in the order of their bytes."""
    ids = table["id"].to_numpy()
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(ids), -1)
    order = np.lexsort((np.unique(_as_bytes(vectors), return_inverse=True)[1], ids))
    first = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    return ids[first], vectors[first]


def search_shard(vectors: pa.Table, queries: pa.Table, most: int, factor: float) -> pa.Table:
    """The ``most`` best of a shard for each query, but not the query itself."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if vectors.num_rows and queries.num_rows:
        tree = VantageTree(*_one_each(vectors), most + 1)
        names, wanted = _one_each(queries)
        for start in range(0, len(names), TOGETHER):
            name = names[start:start + TOGETHER]
            search = Search(tree, wanted[start:start + TOGETHER].astype(np.float64), most + 1, factor)
            row, rank = np.nonzero((search.scores > -np.inf) & (search.ids != name[:, None]))
            found.append((name[row], search.ids[row, rank], search.scores[row, rank]))
    query, vec, score = (np.concatenate(column) for column in zip(*found))
    return pa.table({"query_id": query, "vec_id": vec, "score": score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, factor: float = FACTOR,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the vectors of the largest inner product: ``query_id, rank, vec_id, score``.

    Equal scores go by the smaller id.  A query isn't its own neighbour; with fewer
    candidates than ``neighbours`` all are returned.  With ``factor`` 1 nothing is
    lost; less is faster and may miss some.

    Vectors that are NULL, empty or zero or hold NULL or non-finite components take
    no part, nor do rows without an id.  Vectors of different lengths never meet.
    Rows that repeat an id count once.  Empty tables give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    total = vectors.count()
    shards = max(1, math.ceil(math.sqrt(total / SHARD_UNIT)))
    blocks = max(1, math.ceil(queries.count() * shards / max(1, total)))

    def dealt(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        usable = frame.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
        return usable.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"),
            F.pmod(F.xxhash64(id_col), F.lit(own_parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    keys = ["length", "shard", "block"]
    found = dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(
        lambda left, right: search_shard(left, right, neighbours, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
