"""Centroid clustering (Lloyd's algorithm) in exact integer arithmetic, sharded by dimension.

Vectors are cut into blocks of columns. A record holds one block of a group of vectors,
so no task ever needs all columns, neither of the vectors nor of the centroids:

1. **Distances.** Each record's task computes exact partial distances between its columns
   and the same columns of the centroids.
2. **Assignment.** ``reduceByKey`` adds up the partial distances of a group of vectors,
   partly before the shuffle, and each vector takes its nearest centroid.
3. **Update.** The assignments return to the records of all blocks, and each block's
   centroid columns become the exact rounded means of its own columns.

Blocks are dealt out once and keep their partitioning, so a round shuffles partial
distances and assignments, but no vectors. Centroids are the only thing that passes
through the driver; their size is the number of clusters times the number of dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import prepare, read_table, store

CLUSTERS, ROUNDS = 40, 5
#: Columns of one block, and vectors of one group.
BLOCK_COLUMNS = 16
GROUP_VECTORS = 2048
#: Components are this many times the vectors' own, rounded down.
SCALE = 256
#: Doubles hold all integers below this exactly.
EXACT_DOUBLE = 1 << 53


def exact(values: np.ndarray, *others: np.ndarray) -> type:
    """The fastest type in which sums of products of these columns are exact."""
    largest = max((int(abs(v).max()) if v.size else 0) for v in (values, *others))
    return np.float64 if 4 * max(values.shape[-1], 1) * (largest + 1) ** 2 < EXACT_DOUBLE else object


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid over some columns, as exact integers."""
    kind = exact(vectors, centroids)
    a, b = vectors.astype(kind), centroids.astype(kind)
    found = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    return found.astype(np.int64) if kind is np.float64 else found


def cluster_sums(vectors: np.ndarray, nearest: np.ndarray, clusters: int) -> np.ndarray:
    """Sums of some columns over each cluster's vectors, and their number in one more column, as integers."""
    with_one = np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)])
    sums = np.zeros((clusters, with_one.shape[1]), object)
    order = np.argsort(nearest, kind="stable")
    found, first = np.unique(nearest[order], return_index=True)
    kind = np.int64 if exact(vectors) is np.float64 else object
    sums[found] = np.add.reduceat(with_one[order].astype(kind), first, axis=0)
    return sums


def _blocks(part: int, rows: Iterator, columns: int) -> Iterator[tuple]:
    """((group, block), (ids, block of columns)) of a partition's vectors; only block 0 carries the ids."""
    number = 0
    while group := list(islice(rows, GROUP_VECTORS)):
        values = np.array([r[1] for r in group], np.float64) * SCALE
        floors = np.floor(values)
        whole = floors.astype(np.int64) if (abs(floors) < EXACT_DOUBLE).all() else np.vectorize(int, otypes=[object])(floors)
        for block, at in enumerate(range(0, whole.shape[1], columns)):
            yield ((part, number), block), ([r[0] for r in group] if block == 0 else None, whole[:, at:at + columns])
        number += 1


def _nearest(blocks: RDD, centroids: np.ndarray, columns: int) -> RDD:
    """For every group of vectors: each one's nearest centroid, and its squared distance."""

    def partial(record):
        (group, block), (_, vectors) = record
        return group, squared_distances(vectors, centroids[:, block * columns:(block + 1) * columns])

    def choose(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = distances.argmin(axis=1)
        return nearest.astype(np.int32), distances[np.arange(len(nearest)), nearest]

    return blocks.map(partial).reduceByKey(np.add, blocks.getNumPartitions()).mapValues(choose)


def _moved(blocks: RDD, nearest: RDD, centroids: np.ndarray, columns: int) -> np.ndarray:
    """The centroids after their move to the rounded means of their vectors; those without vectors stay."""
    count = -(-centroids.shape[1] // columns)
    labels = nearest.flatMap(lambda row: [((row[0], block), row[1][0]) for block in range(count)])

    def sums(record):
        (_, block), ((_, vectors), own) = record
        return block, cluster_sums(vectors, own, len(centroids))

    found = blocks.join(labels, blocks.getNumPartitions()).map(sums).reduceByKey(np.add, count)
    means = found.mapValues(lambda s: [[int(v) // int(row[-1]) for v in row[:-1]] if row[-1] else None for row in s])
    moved = centroids.astype(object)
    for block, rows in means.collect():  # as large as the centroids
        for cluster, mean in enumerate(rows):
            if mean is not None:
                moved[cluster, block * columns:(block + 1) * columns] = mean
    return _compact(moved)


def _compact(values: np.ndarray) -> np.ndarray:
    """Integers as 64-bit numbers where all of them fit."""
    return values.astype(np.int64) if not values.size or abs(values).max() < EXACT_DOUBLE else values


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "2",
    block_columns: int = BLOCK_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Clusters of the vectors in ``vec_id, embedding``, and the centroids.

    The first frame has ``vec_id``, ``cluster`` and ``distance`` (squared, in 256ths). The
    second has ``cluster`` and ``centroid`` (its components as decimal text). The first
    centroids are the vectors whose ids have the smallest SHA-256 after ``seed`` and a colon.
    Equally near centroids rank by number.

    Null vectors, those of another length than ``dimensions``, and those holding a null or a
    non-finite number are left out. Other columns are ignored. Repeated rows are vectors of
    their own. With fewer vectors than ``clusters``, each is a centroid; with none, both
    frames are empty. Sums and comparisons are exact at any magnitude. A distance beyond
    the range of a long is null.
    """
    spark = prepare(vectors.sparkSession)
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == dimensions)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(key, "embedding").limit(clusters).collect()
    if not first:
        return (
            spark.createDataFrame([], "vec_id long, cluster int, distance long"),
            spark.createDataFrame([], "cluster int, centroid string"),
        )
    centroids = _compact(np.array([[int(np.floor(x * SCALE)) for x in row["embedding"]] for row in first], object))
    rows = whole.rdd.mapPartitionsWithIndex(lambda part, rows: _blocks(part, rows, block_columns))
    blocks = rows.partitionBy(max(whole.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism))
    for _ in range(rounds):
        centroids = _moved(blocks, _nearest(blocks, centroids, block_columns), centroids, block_columns)
    ids = blocks.filter(lambda record: record[0][1] == 0).map(lambda record: (record[0][0], record[1][0]))
    found = ids.join(_nearest(blocks, centroids, block_columns)).flatMap(lambda row: [
        (vec_id, int(cluster), int(distance) if distance < 1 << 63 else None)
        for vec_id, cluster, distance in zip(row[1][0], *row[1][1])
    ])
    texts = [(i, ",".join(str(int(v)) for v in row)) for i, row in enumerate(centroids)]
    return (
        store(spark.createDataFrame(found, "vec_id long, cluster int, distance long"), "clusters"),
        spark.createDataFrame(texts, "cluster int, centroid string"),
    )


def cluster_embeddings(spark: SparkSession, folder: str, dimensions: int = 64) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), dimensions)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    clusters = inertia.join(centroids, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )  # one broadcast row for each cluster
