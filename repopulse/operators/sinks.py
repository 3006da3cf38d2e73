"""Writing loaded, staging and mart tables as plain Parquet datasets.

Plain Parquet has no transactions, so every write here is idempotent. A rerun
of the same input rewrites the same partitions with the same rows and adds
nothing.

* Event tables are partitioned by the period of their run (``_load_period``,
  the month of ``load_id`` by default). Each write replaces exactly the
  periods it covers with their complete content (dynamic partition
  overwrite), so a retried or repeated load rewrites the same rows.
* Current-state tables are replaced per repository. They are stored in a
  fixed number of hash buckets of ``repo_id``, and a replacement rewrites only
  the buckets it touches. Other repositories' rows in those buckets are
  carried over unchanged.
* Marts are rebuilt in full.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Warehouse:
    """Root folder holding the raw namespace (loaded tables) and the mart namespace.

    ``run_grain`` is the storage period of event tables: ``month`` suits
    backfills of many small runs. ``day`` or ``run`` suit an hourly stream,
    whose triggers then rewrite only the day or run they add.
    """

    root: str
    raw_namespace: str = "raw"
    mart_namespace: str = "mart"
    run_grain: str = "month"

    def raw(self, name: str) -> str:
        return f"{self.root}/{self.raw_namespace}/{name}"

    def mart(self, name: str) -> str:
        return f"{self.root}/{self.mart_namespace}/{name}"


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


#: Characters of ``ld-YYYYMMDDHH`` run ids that name a storage period.
RUN_PERIOD_LENGTH = {"month": 6, "day": 8, "run": 10}


def run_period(run_col: str = "_load_id", grain: str = "month"):
    """Storage period of a run id: ``YYYYMM`` (month), ``YYYYMMDD`` (day) or the hour."""
    return F.substring(F.col(run_col), 4, RUN_PERIOD_LENGTH[grain])


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    """Range-partition on the partition columns plus a tie-breaker.

    A hot period or repository spans several tasks, and each task writes files
    for only a few partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in cols])


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def _spread_runs(df: DataFrame, run_col: str) -> DataFrame:
    """Range-partition on storage period and run; a hash of the row splits a run that is too large for one task."""
    row_hash = F.xxhash64(*[column(c) for c in df.columns if c != "_load_period"])
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col("_load_period"), F.col(run_col), row_hash)


def append_runs(df: DataFrame, path: str, run_col: str = "_load_id", grain: str = "month") -> None:
    """Write a set of complete runs into their run-period partitions.

    ``df`` must hold every row of the periods it touches. A streaming trigger
    passes the rows already stored for those periods plus its own (see
    :func:`merge_runs`).
    """
    out = df.withColumn("_load_period", run_period(run_col, grain))
    _dynamic(_spread_runs(out, run_col)).partitionBy("_load_period").parquet(path)


def rewrite_runs(df: DataFrame, path: str, run_col: str = "_load_id", grain: str = "month") -> None:
    """Replace a whole event table, periods without new rows included."""
    out = df.withColumn("_load_period", run_period(run_col, grain))
    rewrite_partitioned(_spread_runs(out, run_col), path, "_load_period")


def rewrite_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace a whole partitioned table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)


def merge_runs(spark: SparkSession, new_rows: DataFrame, path: str, run_col: str = "_load_id",
               grain: str = "month", identity: list[str] | None = None, evolving: bool = False) -> None:
    """Add runs to an event table, rewriting only the periods they fall in.

    Stored rows of those periods from other runs are kept. With ``identity``,
    stored rows of the same runs are kept too, and only rows that the run
    doesn't hold yet, judged by these columns, are added: a run may arrive in
    several files, and a retry adds nothing. Without it, ``new_rows`` hold all
    rows of their runs and replace what is stored of them. The merged rows are
    checkpointed before the overwrite, which cuts the plan's dependence on the
    files being replaced. The columns of an ``evolving`` table differ between its files.
    """
    if not table_exists(spark, path):
        append_runs(new_rows, path, run_col, grain)
        return
    new = new_rows.withColumn("_load_period", run_period(run_col, grain))
    periods = new.select("_load_period").distinct()
    stored = read_table(spark, path, merge_schema=evolving).join(periods, "_load_period", "left_semi")
    if identity is None:
        stored = stored.join(new.select(run_col).distinct(), run_col, "left_anti")
    else:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in dict.fromkeys([run_col, *identity])]
        new = new.alias("new").join(stored.alias("old"), same, "left_anti")
    merged = stored.unionByName(new, allowMissingColumns=True).checkpoint()
    _dynamic(_spread_runs(merged, run_col)).partitionBy("_load_period").parquet(path)


#: Hash buckets of a replaced table; bounds its folder count whatever the number of repositories.
REPO_BUCKETS = 64


def without_outdated(df: DataFrame, path: str, repo_col: str = "repo_id", run_col: str = "_load_id") -> DataFrame:
    """``df`` without repositories whose stored rows come from a later run."""
    if not table_exists(df.sparkSession, path):
        return df
    stored = df.sparkSession.read.parquet(path).groupBy(F.col(repo_col).alias("_stored_repo")).agg(
        F.max(run_col).alias("_stored_run")
    )
    later = (F.col(repo_col) == F.col("_stored_repo")) & (F.col("_stored_run") > F.col(run_col))
    return df.join(stored, later, "left_anti")


def replace_per_repository(
    df: DataFrame, path: str, repo_col: str = "repo_id", buckets: int = REPO_BUCKETS,
    repositories: DataFrame | None = None,
) -> None:
    """Replace the rows of the repositories present in ``df``; other repositories keep theirs.

    ``repositories`` names the repositories to replace if some of them may have no
    row in ``df``, as in a child table. Their stored rows go all the same.

    Rows live in ``_repo_bucket`` partitions. The touched buckets are rebuilt
    from their stored rows of other repositories plus the new rows. That
    merge is checkpointed before the overwrite, so the write never reads the
    files it replaces.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(repo_col)), F.lit(buckets))
    new = df.withColumn("_repo_bucket", bucket)
    emptied = []
    if table_exists(spark, path):
        replaced = (df if repositories is None else repositories).select(repo_col).distinct()
        touched = replaced.select(bucket.alias("_repo_bucket")).distinct()
        others = (
            spark.read.parquet(path)
            .join(touched, "_repo_bucket", "left_semi")
            .join(replaced, repo_col, "left_anti")
        )
        new = others.unionByName(new, allowMissingColumns=True).checkpoint()
        # A dynamic overwrite leaves buckets alone that have no row any more: at most ``buckets`` numbers.
        stored = spark.read.parquet(path).select("_repo_bucket").distinct()
        emptied = stored.join(touched, "_repo_bucket", "left_semi").join(new, "_repo_bucket", "left_anti").collect()
    _dynamic(_spread(new, "_repo_bucket", repo_col)).partitionBy("_repo_bucket").parquet(path)
    for row in emptied:
        overwrite_table(new.drop("_repo_bucket").limit(0), f"{path}/_repo_bucket={row['_repo_bucket']}")


def overwrite_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, *spread_by: str) -> None:
    """Write with one storage partition per value, rewriting only the partitions written."""
    _dynamic(_spread(df, partition_col, *spread_by)).partitionBy(partition_col).parquet(path)


def merge_partitions(new_rows: DataFrame, path: str, partition_col: str, identity: list[str], *spread_by: str) -> None:
    """Add the rows that a partitioned table lacks, judged by ``identity``; rewrite only partitions that gain rows."""
    spark = new_rows.sparkSession
    if not table_exists(spark, path):
        write_partitioned(new_rows, path, partition_col, *spread_by)
        return
    stored = spark.read.parquet(path).withColumn(partition_col, F.col(partition_col).cast("string"))
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in identity]
    added = new_rows.alias("new").join(stored.alias("old"), same, "left_anti").checkpoint()
    grown = added.select(F.col(partition_col).alias("_grown")).distinct()
    kept = stored.join(grown, F.col(partition_col).eqNullSafe(F.col("_grown")), "left_semi")
    merged = kept.unionByName(added, allowMissingColumns=True).checkpoint()
    write_partitioned(merged, path, partition_col, *spread_by)


def write_clustered(df: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Write rows range-partitioned and sorted by ``key``.

    Each file then covers a narrow key range and Parquet min/max statistics let
    a lookup by key skip all other files and row groups.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .parquet(path)
    )


def write_clustered_on_both(df: DataFrame, path: str, first: str, second: str, files: int | None = None) -> None:
    """Write rows so that lookups by either of two numeric keys read few files.

    Each key is cut into ranges of about equally many rows, and the files follow a winding path
    through the grid of both: along all ranges of ``second``, one step in ``first``, and back. A file
    that reaches into a neighbouring cell thus still covers a narrow range of both keys. A lookup reads
    about the square root of the number of ``files``. Rows without a key lie with the smallest keys,
    and a cell with very many rows is split over several files.
    """
    n = files or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    side = math.ceil(math.sqrt(n))
    shares = [i / side for i in range(1, side)]
    cuts = df.agg(*[F.percentile_approx(key, shares) for key in (first, second)]).first()

    def position(key: str, bounds: list | None) -> Column:
        return F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds or [0]))]), lambda bound: bound < F.col(key)))

    row, along = position(first, cuts[0]), position(second, cuts[1])
    cell = row * side + F.when(row % 2 == 0, along).otherwise(side - 1 - along)
    placed = df.withColumn("_cell", cell)
    placed = placed.repartitionByRange(n, F.col("_cell"), F.xxhash64(*[column(c) for c in df.columns]))
    placed.sortWithinPartitions("_cell", first, second).drop("_cell").write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a session view and return it."""
    df.createOrReplaceTempView(name)
    return df


#: Names of JSON-ish kinds used in side-column suffixes.
SIDE_COLUMN_KIND = {"string": "text", "boolean": "bool"}


def reconcile_types(batch: DataFrame, stored: T.StructType | None) -> DataFrame:
    """Align a batch with a stored schema before appending.

    New columns are kept, so the table widens. A column whose type clashes
    with the stored one keeps the values that the stored type holds without loss,
    and the others go unchanged to a side column ``<name>__v_<type>``.
    """
    if stored is None:
        return batch
    stored_types = {f.name: f.dataType for f in stored.fields}
    out = []
    for field in batch.schema.fields:
        want = stored_types.get(field.name)
        if want is None or want == field.dataType or isinstance(field.dataType, T.NullType):
            out.append(F.col(field.name))
            continue
        casted = F.col(field.name).try_cast(want)
        if isinstance(field.dataType, (T.NumericType, T.TimestampType)):  # 3.7 would become 3
            casted = F.when(casted.try_cast(field.dataType) == F.col(field.name), casted)
        kind = field.dataType.simpleString()
        side = f"{field.name}__v_{SIDE_COLUMN_KIND.get(kind, kind)}"
        out.append(casted.alias(field.name))
        out.append(F.when(casted.isNull() & F.col(field.name).isNotNull(), F.col(field.name)).alias(side))
    return batch.select(*out)


def append_evolving(spark: SparkSession, batch: DataFrame, path: str, identity: list[str] | None = None) -> DataFrame:
    """Append a batch whose schema may have drifted, widening the stored schema.

    With ``identity``, rows that the table already holds, judged by these columns, are left out.

    Returns the table read back with all files' columns merged; rows of older
    files read null in columns they never had.
    """
    stored = None
    if table_exists(spark, path):
        table = read_table(spark, path, merge_schema=True)
        stored = table.schema
        if identity:
            batch = batch.join(table.select(*identity), identity, "left_anti").select(*batch.columns)
    reconcile_types(batch, stored).write.mode("append").parquet(path)
    return read_table(spark, path, merge_schema=True)
