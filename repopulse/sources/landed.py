"""Readers for the landed tables an hourly loader produces.

Each landed table is a Parquet dataset named after the resource. Readers only
name the table; Catalyst prunes the columns a job actually uses and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.session import configure

#: Landed tables and the resources they feed.
LANDED_TABLES = (
    "commit_records",
    "stargazer_records",
    "fork_records",
    "contributor_fetches",
    "commit_week_fetches",
    "repo_snapshots",
    "landed_pages",
)


def table_path(landed_dir: str, name: str) -> str:
    """Location of a landed table inside a landing folder."""
    return f"{landed_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """Read one landed table (or a loaded raw table stored the same way)."""
    configure(spark)
    return spark.read.parquet(table_path(landed_dir, name))


def commits(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "commit_records")


def stars(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "stargazer_records")


def forks(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "fork_records")


def contributor_lists(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "contributor_fetches")


def week_stats(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "commit_week_fetches")


def snapshots(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "repo_snapshots")


def pages(spark: SparkSession, landed_dir: str) -> DataFrame:
    return read_landed(spark, landed_dir, "landed_pages")
