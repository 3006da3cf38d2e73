"""Physical layouts of loaded tables and the scans that profit from them.

* Commits partitioned by committer month. A start-time scan then reads only
  the months at or after the start, because the time predicate is paired with
  a predicate on the partition column, which Spark prunes on.
* Stars clustered by user id: range-partitioned and sorted before the write,
  so each file covers a narrow id range and its Parquet min/max statistics let
  a lookup by user skip every other file.
* All activity in one fact table, clustered by user and by repository at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.calendar import year_month_label
from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.plans import loads
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

INITIAL = inc.DEFAULT_INITIAL_CURSOR


def add_commits_by_month(spark: SparkSession, landed_commits: DataFrame, path: str, initial_cursor=INITIAL) -> None:
    """Load landed commits into a table with one partition per committer month (``commit_month``).

    The load continues what the table holds, and rewrites only the months that gain commits.
    """
    stored = spark.read.parquet(path) if sinks.table_exists(spark, path) else None
    kept = loads.continued_rows(landed_commits, inc.COMMITS, stored, initial_cursor)
    sinks.merge_partitions(
        kept.withColumn("commit_month", year_month_label("committer_date")), path, "commit_month",
        ["repo_id", "sha", "author_date"], "repo_id", "sha",
    )


def read_commit_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("commit_month", F.col("commit_month").cast("string"))


def partitioned_commits(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Write the loaded commits partitioned by committer month; read back per-partition counts."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "sink_partitioned_commits"))
    add_commits_by_month(spark, landed.commits(spark, landed_dir), wh.raw("commits_by_month"), initial_cursor)
    return read_commit_months(spark, wh.raw("commits_by_month")).groupBy("commit_month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("committer_date").alias("first_committed"),
        F.max("committer_date").alias("last_committed"),
    )


def commits_committed_since(table: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Stored commits committed at or after ``since``, pruning older month partitions.

    The month predicate lets Spark skip whole partitions. The exact timestamp
    predicate then trims the first month and is pushed into the Parquet scan.
    """
    start = inc.timestamp_literal(since)
    return table.where(
        (F.col("commit_month") >= year_month_label(start)) & (F.col("committer_date") >= start)
    ).select("sha", "repo_id", "committer_date")


def pruned_incremental_scan(
    spark: SparkSession, landed_dir: str, since: str | dt.datetime = INITIAL,
    initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None,
) -> DataFrame:
    """Read only the stored commits committed at or after ``since`` from the month-partitioned table.

    The table is built from the landed commits only where the warehouse has none.
    """
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "pruned_incremental_scan"))
    path = wh.raw("commits_by_month")
    if not sinks.table_exists(spark, path):
        add_commits_by_month(spark, landed.commits(spark, landed_dir), path, initial_cursor)
    return commits_committed_since(read_commit_months(spark, path), since)


def clustered_stargazers(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Write the loaded stars clustered by user id and read the rows back."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "sink_clustered_stargazers"))
    path = wh.raw("stargazers_by_user")
    kept = loads.stargazer_rows(landed.stars(spark, landed_dir), initial_cursor)
    sinks.write_clustered(kept, path, "user_id")
    return spark.read.parquet(path).select("repo_id", "user_id", "starred_at")


def activity_rows(landed_stars: DataFrame, landed_forks: DataFrame, landed_commits: DataFrame, initial_cursor=INITIAL) -> DataFrame:
    """Every loaded star, fork and commit in common columns; events without an account have no ``user_id``."""

    def facts(kept: DataFrame, activity: str, user: str, at: str, key: str) -> DataFrame:
        return kept.select(
            F.lit(activity).alias("activity"), "repo_id", F.col(user).alias("user_id"), F.col(at).alias("event_at"),
            F.col(key).cast("string").alias("event_key"),
        )

    stars = loads.stargazer_rows(landed_stars, initial_cursor, ["repo_id", "user_id", "starred_at"])
    forks = loads.fork_rows(landed_forks, initial_cursor, ["id", "repo_id", "created_at", "owner__id"])
    commits = loads.commit_rows(landed_commits, initial_cursor, ["sha", "repo_id", "author_date", "author_id"])
    return (
        facts(stars, "star", "user_id", "starred_at", "user_id")
        .unionByName(facts(forks, "fork", "owner__id", "created_at", "id"))
        .unionByName(facts(commits, "commit", "author_id", "author_date", "sha"))
    )


def activity_facts(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Write the fact table of all stars, forks and commits for lookups by user or repository, and read it back."""
    configure(spark)
    path = (warehouse or sinks.Warehouse(new_work_dir(spark, "fct_activity_events"))).mart("fct_activity_events")
    tables = landed.stars(spark, landed_dir), landed.forks(spark, landed_dir), landed.commits(spark, landed_dir)
    # Kept once, since cutting the keys into ranges, sampling them and writing each read the rows.
    sinks.write_clustered_on_both(activity_rows(*tables, initial_cursor).checkpoint(), path, "repo_id", "user_id")
    return spark.read.parquet(path)
