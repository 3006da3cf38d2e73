"""Quality classifier: nearest labelled neighbours vote in a latent-semantic space.

A text is a vector of how often each pair of character classes occurs. The largest
singular directions of a labelled sample span a small space. Labelled vectors are
broadcast, cosines with all of them are computed in blocks, and the most similar ones
vote for their label with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.symbols import CLASSES, class_grams, text_classes
from repopulse.llm.tables import map_batches, prepare, read_table

#: Labelled documents of each label that are learned from at most.
SAMPLE_ROWS = 1500
DIMENSIONS = 40
NEIGHBOURS = 15
#: Similarities are raised to this power, so close neighbours outvote distant ones.
SHARPNESS = 8


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: tuple[int, int]) -> DataFrame:
    """``text, label`` of at most ``rows[0]`` and ``rows[1]`` documents with label 0 and 1, chosen by a hash of their ids.

    The chosen ids are broadcast; their number is bounded by ``rows``. Repeated rows count once.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("_id"), F.col("_id")]
    chosen = known.where("label = 0").orderBy(*order).limit(rows[0]).union(known.where("label = 1").orderBy(*order).limit(rows[1]))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "text", "label").distinct().drop("_id")


def pair_features(texts: list[bytes]) -> np.ndarray:
    """Damped counts of all pairs of character classes, scaled to length one."""
    classes, starts = text_classes(texts, 1)
    pairs, ends = class_grams(classes, 2), np.r_[starts[1:], len(classes)] - 1
    rows = np.zeros((len(texts), CLASSES ** 2), np.float32)
    for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
        if b > a:
            rows[i] = np.sqrt(np.bincount(pairs[a:b], minlength=CLASSES ** 2))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pair_features(batch.column(0).to_pylist()).astype(np.float16)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], ["features", "label"])


class NeighbourVote:
    """Labelled documents in latent-semantic space."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.mean = features.mean(0)
        centred = features - self.mean
        _, directions = np.linalg.eigh(centred @ centred.T)
        basis, _ = np.linalg.qr(centred.T @ directions[:, -min(DIMENSIONS, len(labels)):])
        self.basis = basis.astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.points = self._place(features)
        # Labels are seldom equally frequent: each gets the same total weight.
        self.weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)).astype(np.float32)

    def _place(self, features: np.ndarray) -> np.ndarray:
        points = (features - self.mean) @ self.basis
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The weighted share of each text's neighbours with label 1."""
        found = []
        for at in range(0, len(texts), 250):
            cosines = self._place(pair_features(texts[at:at + 250])) @ self.points.T
            near = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            votes = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3) ** SHARPNESS * self.weights[near]
            found.append((votes * self.labels[near]).sum(1) / votes.sum(1))
        return np.clip(np.concatenate(found), 0, 1) if found else np.zeros(0)


def train_vote(docs: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourVote | None:
    """Learn from a bounded sample of ``labels``; None if no labelled document is there."""
    sample = labelled_sample(docs, labels, label, (SAMPLE_ROWS, SAMPLE_ROWS))
    rows = map_batches(sample, _features, "features binary, label int").toPandas()
    if not len(rows):
        return None
    features = np.stack([np.frombuffer(f, np.float16) for f in rows["features"]]).astype(np.float32)
    return NeighbourVote(features, rows["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``_score``: how likely the text is of good quality, from 0 to 1.

    Only texts are looked at. Null texts count as empty. Without any labelled
    document every score is 0.5. Repeated rows get equal scores; all columns stay.
    """
    spark = prepare(docs.sparkSession)
    vote = spark.sparkContext.broadcast(train_vote(docs, labels))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if vote.value is None:
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(vote.value.scores(texts.tolist()).astype(np.float64))

    return docs.withColumn("_score", scores(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def score_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document; a third of the labelled documents is kept out of learning."""
    out = held_out(F.col("doc_id"), 3, 1)
    labels = read_table(spark, folder, "labels").where(~out)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", out.alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted")
    )
