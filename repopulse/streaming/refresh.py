"""The hourly refresh as one Structured Streaming job.

All six landed tables feed one stream. Each trigger takes every run landed
since the last one: a missed hour simply makes the next trigger larger.
``foreachBatch`` then loads those runs into the raw tables, with the same
code as the batch loads, and rebuilds the seven marts.

Exactly-once without a transactional table format:

* The checkpoint records which landed files each trigger consumed, so a
  restart neither skips nor repeats files.
* A trigger recovers cursors and boundary rows from the loaded tables,
  excluding its own runs, and rewrites only the run periods it touches.
  Replaying an interrupted trigger therefore writes the same rows again.

Runs are the unit of landing: the loader lands each run's rows of a table in
one file, so a trigger sees whole runs. That is what makes replacing a
trigger's runs on replay exact.

Run it with ``trigger(availableNow=True)`` from whatever scheduler starts the
hourly job, or with a processing-time trigger as a long-running stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.plans import loads, marts, reports
from repopulse.session import configure, new_work_dir
from repopulse.streaming.sources import enveloped_streams

#: Landed table of each resource.
LANDED_BY_RESOURCE = {
    "stargazers": "stargazer_records",
    "forks": "fork_records",
    "commits": "commit_records",
    "contributors": "contributor_fetches",
    "commit_activity": "commit_week_fetches",
    "repo_overview": "repo_snapshots",
}

RAW_TABLES = ("stargazers", "forks", "commits", "contributors", "commit_activity", "commit_activity__days")


#: Settings under which a trigger's rows are kept: their partitions are cut to this size, however large the trigger is.
KEPT_ROWS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def record_month_deltas(spark: SparkSession, wh: sinks.Warehouse, name: str, runs: DataFrame) -> None:
    """Monthly counts of the rows each of this trigger's runs added, stored per run.

    The rows are read back from the raw table after the load, and the counts
    replace the same runs' earlier counts. A replayed or regrouped trigger
    therefore writes the same deltas. Runs that the table got from other loads, and
    that have no counts yet, are counted along with them.
    """
    prefix, ts, counted = marts.COUNTED[name]
    uncounted = spark.read.parquet(wh.raw(name)).select("_load_id").distinct()
    if sinks.table_exists(spark, wh.raw(f"{name}__month_deltas")):
        done = spark.read.parquet(wh.raw(f"{name}__month_deltas")).select("_load_id").distinct()
        uncounted = uncounted.join(done, "_load_id", "left_anti")
    runs = runs.union(uncounted).distinct().checkpoint()
    # Joining on the storage period as well lets Spark prune to the periods these runs fall in.
    runs = runs.withColumn("_load_period", sinks.run_period("_load_id", wh.run_grain))
    added = spark.read.parquet(wh.raw(name)).join(runs, ["_load_period", "_load_id"], "left_semi")
    delta = marts.period_counts(added, ts, counted, prefix, keys=("repo_id", "_load_id"))
    sinks.merge_runs(spark, delta, wh.raw(f"{name}__month_deltas"), grain=wh.run_grain)


def month_counts(spark: SparkSession, wh: sinks.Warehouse) -> dict[str, DataFrame] | None:
    """Monthly star and fork counts summed over all triggers' deltas, if both exist."""
    paths = {name: wh.raw(f"{name}__month_deltas") for name in marts.COUNTED}
    if not all(sinks.table_exists(spark, p) for p in paths.values()):
        return None
    return {marts.COUNTED[name][0]: spark.read.parquet(p).drop("_load_id", "_load_period") for name, p in paths.items()}


def keep_in_even_parts(batch: DataFrame) -> DataFrame:
    """Persist a trigger's rows for all of its loads, in partitions of bounded size.

    One landed file can unpack to more than a task should read. Within a partition the
    rows of a resource lie together, so that other resources' loads skip them.
    """
    for key, value in KEPT_ROWS_SETTINGS.items():
        batch.sparkSession.conf.set(key, value)
    return batch.hint("rebalance").sortWithinPartitions("resource").persist()


def load_trigger(
    spark: SparkSession, batch: DataFrame, wh: sinks.Warehouse, initial_cursor=inc.DEFAULT_INITIAL_CURSOR
) -> None:
    """Load the runs of one trigger into the raw tables, then rebuild the marts.

    Growth marts are rebuilt from maintained monthly counts: each trigger adds
    the counts of its own rows, so the marts never recount the full event
    tables. The current-state marts (weeks, contributors) come from their
    small replaced tables.
    """
    batch = keep_in_even_parts(batch)
    try:
        reports.run_together([
            lambda name=name: _load_event_resource(spark, batch, wh, name, initial_cursor)
            for name in ("stargazers", "forks", "commits")
        ] + [
            lambda: _replace_contributors(spark, batch, wh),
            lambda: _replace_weeks(batch, wh),
        ])
        snaps = batch.where(F.col("resource") == "repo_overview").select("repo_overview.*")
        if _has_rows(snaps):
            rows = loads.overview_rows(snaps, loads.list_totals(spark, wh))
            sinks.merge_runs(spark, rows, wh.raw("repo_overview"), grain=wh.run_grain, identity=loads.SNAPSHOT_IDENTITY)
        if all(sinks.table_exists(spark, wh.raw(t)) for t in RAW_TABLES):
            reports.rebuild_marts(spark, wh, month_counts(spark, wh)).collect()
    finally:
        batch.unpersist()


def _load_event_resource(spark: SparkSession, batch: DataFrame, wh: sinks.Warehouse, name: str, initial_cursor) -> None:
    rows = batch.where(F.col("resource") == name).select(f"{name}.*")
    if _has_rows(rows):
        loads.load_events(spark, rows, inc.EVENT_RESOURCES[name], wh, initial_cursor, incremental=True)
        if name in marts.COUNTED:
            record_month_deltas(spark, wh, name, rows.select(F.col("load_id").alias("_load_id")).distinct())


def _replace_contributors(spark: SparkSession, batch: DataFrame, wh: sinks.Warehouse) -> None:
    lists = batch.where(F.col("resource") == "contributors").select("contributors.*")
    if _has_rows(lists):
        loads.replace_contributors(lists, wh)
        loads.store_list_totals(spark, lists, wh)


def _replace_weeks(batch: DataFrame, wh: sinks.Warehouse) -> None:
    weeks = batch.where(F.col("resource") == "commit_activity").select("commit_activity.*")
    if _has_rows(weeks):
        loads.replace_weeks(weeks, wh)


def start_refresh(
    spark: SparkSession,
    landed_dir: str,
    wh: sinks.Warehouse,
    checkpoint: str,
    initial_cursor=inc.DEFAULT_INITIAL_CURSOR,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 hour",
):
    """Start the refresh stream; returns the running ``StreamingQuery``."""
    configure(spark)
    stream = enveloped_streams(spark, landed_dir, LANDED_BY_RESOURCE, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: load_trigger(spark, batch, wh, initial_cursor)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def loaded_state(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    """Per resource and repository: loaded rows and largest cursor (null for replaced resources)."""
    frames = []
    for name, res in inc.EVENT_RESOURCES.items():
        frames.append(spark.read.parquet(wh.raw(name)).groupBy("repo_id").agg(
            F.count(F.lit(1)).alias("rows"), F.max(res.cursor_name).alias("cursor")
        ).select(F.lit(name).alias("resource"), "repo_id", "rows", "cursor"))
    for name in ("contributors", "commit_activity", "repo_overview"):
        frames.append(spark.read.parquet(wh.raw(name)).groupBy("repo_id").agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("resource"), "repo_id", "rows", F.lit(None).cast("timestamp").alias("cursor")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def hourly_refresh(
    spark: SparkSession,
    landed_dir: str,
    initial_cursor=inc.DEFAULT_INITIAL_CURSOR,
    warehouse: sinks.Warehouse | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream everything landed so far into the raw tables and marts; report the loaded state."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "hourly_refresh"))
    query = start_refresh(
        spark, landed_dir, wh, checkpoint or f"{wh.root}/_checkpoint", initial_cursor, max_files_per_trigger
    )
    query.awaitTermination()
    return loaded_state(spark, wh)
