"""Exact top-k search by inner product with M-trees.

Vectors are packed into *shards*, one M-tree each. A tree's nodes are pages of
bounded size. Every entry of a page stores a routing vector, the covering radius
of what lies below it, and its distance to the routing vector above.

A query visits the entry with the highest possible score first. For a vector x
within distance r of a routing vector c, the triangle inequality gives
``q.x <= q.c + |q| r``. Before q.c is even computed, the stored distance to the
parent p bounds it: ``q.c <= q.p + |q| d(c, p)``. Entries whose bound can't reach
the k-th best score so far are passed over, and the search ends when no entry is left
that could.

The queries are packed into blocks, and each block meets each shard once.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repopulse.llm.tables import map_batches, prepare, read_table

TOP = 5
#: Components are turned into integers: floor(SCALE * x).
SCALE = 256
QUERY_STEP = 50
#: Vectors of one tree, queries of one block, and entries of one page.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 1_000
PAGE_ENTRIES = 128


class MetricTree:
    """An M-tree over integer vectors. Nodes are dicts of arrays, so a tree can be stored as bytes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        self.longest = float(np.linalg.norm(vectors, axis=1).max(initial=0))
        self.root = self._page(ids, vectors, None)

    def _page(self, ids: np.ndarray, vectors: np.ndarray, parent: np.ndarray | None) -> dict:
        def to_parent(points: np.ndarray) -> np.ndarray:
            return np.zeros(len(points)) if parent is None else np.linalg.norm(points - parent, axis=1)

        if len(ids) <= PAGE_ENTRIES:
            return {"ids": ids, "vectors": vectors, "to_parent": to_parent(vectors)}
        # Routing vectors are spread evenly over the rows; equal vectors are dealt out by position.
        count = min(PAGE_ENTRIES, -(-len(ids) // (PAGE_ENTRIES // 2)))
        routes = vectors[np.linspace(0, len(ids) - 1, count).astype(int)]
        distances = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ routes.T + (routes ** 2).sum(1)
        nearest = distances.argmin(1)
        if np.bincount(nearest).max() > 0.9 * len(ids):
            nearest = np.arange(len(ids)) * count // len(ids)
        used = np.unique(nearest)
        routes = routes[used]
        below = [np.flatnonzero(nearest == i) for i in used]
        return {
            "vectors": routes,
            "to_parent": to_parent(routes),
            "radius": np.array([np.linalg.norm(vectors[b] - r, axis=1).max() for b, r in zip(below, routes)]),
            "pages": [self._page(ids[b], vectors[b], r) for b, r in zip(below, routes)],
        }

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best different (score, -id) of all vectors but those with id ``own``."""
        query = query.astype(np.float64)
        norm = float(np.linalg.norm(query))
        largest = norm * self.longest
        # Scores are whole numbers. Half a point of slack covers the rounding of small bounds, the rest that of large ones.
        slack = 0.5 + largest * (len(query) + 8) * 2.0 ** -50
        # Doubles hold whole numbers up to 2^53 exactly; beyond, the rows' own scores are computed in integers.
        exact = query.astype(np.int64) if largest >= 2 ** 52 else None
        best: list[tuple[int, int]] = []
        queue = [(-np.inf, 0, self.root, None)]
        pushed = 1
        while queue:
            bound, _, page, score_above = heapq.heappop(queue)
            worst = best[0][0] if len(best) == k else -np.inf
            if -bound + slack < worst:
                break
            vectors, radius = page["vectors"], page.get("radius", 0.0)
            entries = np.arange(len(vectors))
            if score_above is not None:
                entries = np.flatnonzero(score_above + norm * (page["to_parent"] + radius) + slack >= worst)
            scores = vectors[entries] @ query
            if "ids" in page:
                if exact is not None:
                    scores = vectors[entries].astype(np.int64) @ exact
                good = scores >= worst
                for score, i in zip(scores[good].tolist(), page["ids"][entries[good]].tolist()):
                    found = (int(score), -i)
                    if i == own or found in best:  # a repeated row takes one place only
                        continue
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                continue
            bounds = scores + norm * page["radius"][entries]
            for at in np.flatnonzero(bounds + slack >= worst).tolist():
                heapq.heappush(queue, (-bounds[at], pushed, page["pages"][entries[at]], scores[at]))
                pushed += 1
        return best


def _packed(size: int, build, name: str):
    """A task that packs its rows ``vec_id, vector`` into blobs of up to ``size`` rows of equal width."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def pack(width: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(width)
            blob = pickle.dumps(build(np.array(ids, np.int64), np.array(vectors, np.float64).reshape(len(ids), width)))
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([blob], pa.binary())], ["width", name])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, vectors = waiting.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                vectors.append(vector)
                if len(ids) == size:
                    yield pack(len(vector))
        for width in list(waiting):
            yield pack(width)

    return task


def _search(k: int):
    """A task over pairs of a tree and a block of queries that returns each query's best matches there."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tree, (ids, queries) = pickle.loads(tree), pickle.loads(block)
                rows = [
                    (own, -negative, score)
                    for own, query in zip(ids.tolist(), queries)
                    for score, negative in tree.search(query, own, k)
                ]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return task


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, ties to smaller ids.

    Both inputs have ``vec_id`` and ``embedding``. Components become integers,
    floor(256 x). Vectors that are null, or hold a null or a component that isn't
    finite, take no part, nor do rows without an id. A query isn't matched with
    rows of its own id, and vectors of different lengths don't match. Repeated
    rows count once. Scores are exact as long as they fit into 64 bits.
    """
    prepare(vectors.sparkSession)

    def whole(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
            F.col("vec_id").cast("long"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        )

    trees = map_batches(whole(vectors), _packed(SHARD_VECTORS, MetricTree, "tree"), "width int, tree binary")
    # Queries are dealt into few blocks, however many files they come from.
    blocks = map_batches(
        whole(queries).coalesce(max(1, vectors.sparkSession.sparkContext.defaultParallelism // 2)),
        _packed(BLOCK_QUERIES, lambda ids, rows: (ids, rows), "block"), "width int, block binary",
    )
    # Trees are dealt into slots, and every slot gets a copy of each block.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = trees.withColumn("slot", F.pmod(F.xxhash64("tree"), F.lit(slots)).cast("int"))
    copied = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    pairs = placed.join(copied, ["slot", "width"]).select("tree", "block")
    found = map_batches(pairs, _search(k), "query_id long, vec_id long, score long").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
