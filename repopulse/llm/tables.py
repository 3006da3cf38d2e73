"""Reading the corpus tables and running Arrow functions over whole texts."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repopulse.session import configure, new_work_dir, shared_dir

#: Rows and bytes in one Arrow batch. Texts run to megabytes, so a batch holds few of them.
BATCH_ROWS = 1000
BATCH_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` of ``folder``, read by Spark from any store it knows."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for work on whole texts, and the shared checkpoint folder."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    shared_dir(spark)
    return spark


#: Makes Spark delete shuffle files as soon as the query that wrote them ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(frame: DataFrame, label: str, frees: bool = False) -> DataFrame:
    """``frame`` written as a compressed table to the cluster's shared folder, and read from there.

    Like a checkpoint, it survives lost executors, and it takes far less disk. With
    ``frees``, the disk space of its shuffles is free again afterwards.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, str(frees or before == "true").lower())
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


#: What this Python worker keeps from task to task.
_kept: dict[str, object] = {}
#: Gives freed memory back to the system, where the C library can do so.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda spare: 0)


def keep_in_worker(name: str, build: Callable[[], object]) -> object:
    """An object that takes long to build, such as a tokenizer with the words it has seen.

    Spark uses its workers again for other jobs, so a worker keeps only the object
    used last.
    """
    if name not in _kept:
        free_worker()
        _kept[name] = build()
    return _kept[name]


def map_batches(
    frame: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
    keeps: bool = False,
) -> DataFrame:
    """Run ``task`` once per partition over its Arrow batches.

    Tasks that use :func:`keep_in_worker` say so with ``keeps``. Others first free
    what earlier jobs have left in their worker, and leave nothing themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if keeps:
            yield from task(batches)
            trim_worker()
            return
        free_worker()
        yield from task(batches)
        free_worker()

    return frame.mapInArrow(run, schema)


def free_worker() -> None:
    """Forget what this worker keeps, and give back the memory it no longer uses.

    Several workers share an executor's memory, idle ones included.
    """
    _kept.clear()
    trim_worker()


def trim_worker() -> None:
    """Give back the memory that this worker no longer uses."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
