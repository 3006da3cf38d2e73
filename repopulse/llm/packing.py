"""Pack tokenised documents into training sequences by reciprocal-capacity classes.

A sequence holds ``capacity`` tokens. Every document is cut into pieces whose
lengths are exactly ``capacity / k`` for k = 1, 2, 4, ... (its length written in
binary), so the pieces of class k fill a sequence with exactly k of them and
leave nothing to pad. Each Spark task fills its own sequences: no piece is
shuffled, and a task holds at most one open sequence per class. When a task
ends, the pieces of an open sequence are split into groups whose number is a
power of two. Those sequences are shorter, have a power of two as length, and
need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import keep_in_worker, map_batches, prepare, read_table, tokenizer_path
from repopulse.llm.word_ids import WordEncoder

SEQUENCE_TOKENS = 2048
#: Id appended to every document.
END_ID = 1
#: Bits of a sequence id that number the sequences of one task.
TASK_SEQUENCE_BITS = 40

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class HarmonicBins:
    """The open sequences of one task, one per class of piece lengths."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut one document into pieces and put each into its class."""
        start, total, size = 0, len(ids), self.capacity
        while start < total:
            while size > total - start:
                size //= 2
            piece = (doc_id, start, size, zlib.crc32(ids[start:start + size]), total)
            start += size
            waiting = self.open.setdefault(size, [])
            waiting.append(piece)
            if len(waiting) * size == self.capacity:
                self._close(self.open.pop(size))

    def finish(self) -> None:
        """Close what is still open, as sequences with a power of two of tokens."""
        for size in sorted(self.open, reverse=True):
            waiting = self.open.pop(size)
            while waiting:
                count = 1 << (len(waiting).bit_length() - 1)
                self._close(waiting[:count])
                waiting = waiting[count:]

    def take(self) -> list[tuple]:
        rows, self.done = self.done, []
        return rows

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is one piece holding the end id alone. Repeated rows are packed
    once each, and a null ``doc_id`` stays null. ``capacity`` is a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    prepare(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_in_worker(f"words of {tokenizer_file}", lambda: WordEncoder(tokenizer_file))
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << TASK_SEQUENCE_BITS)
        end = np.array([END_ID], "<u4")
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_batch(texts)):
                bins.add(doc_id, np.concatenate([ids, end]))
            yield _to_batch(bins.take())
        bins.finish()
        yield _to_batch(bins.take())

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, pack, PIECE_SCHEMA, keeps=True)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus, packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
