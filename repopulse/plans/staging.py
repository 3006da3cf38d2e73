"""Staging models: select-and-rename views over the loaded raw tables.

They change no values: no cast, filter, trimming or de-duplication. Each
takes the loaded table as a DataFrame. The ``*_view`` jobs load from the
landing folder, publish the view in the session and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.sinks import publish_view
from repopulse.plans import loads
from repopulse.session import configure
from repopulse.sources import landed


def stg_stargazers(loaded_stars: DataFrame) -> DataFrame:
    return loaded_stars.select("repo_id", "starred_at", "user_id", "user_login", "user_html_url")


def stg_forks(loaded_forks: DataFrame) -> DataFrame:
    return loaded_forks.select(
        F.col("id").alias("fork_id"), "repo_id",
        F.col("owner__login").alias("owner_login"), F.col("owner__id").alias("owner_id"), "created_at",
    )


def stg_commits(loaded_commits: DataFrame) -> DataFrame:
    return loaded_commits.select(
        "repo_id", "author_id", "author_name", "author_email", "login", "committer_date"
    )


def stg_contributors(current_contributors: DataFrame) -> DataFrame:
    return current_contributors.select(
        "repo_id",
        F.col("id").alias("contributor_id"),
        F.col("login").alias("name"),
        "avatar_url",
        F.col("html_url").alias("github_link"),
        F.col("contributions").alias("number_contributions"),
    )


def stg_commit_activity(current_weeks: DataFrame) -> DataFrame:
    return current_weeks.select(
        "repo_id", "_row_id", "week_start", F.col("total").alias("weekly_commits"), "week"
    )


def stg_commit_activity_days(day_rows: DataFrame) -> DataFrame:
    return day_rows.select(
        "_parent_id", F.col("_list_idx").alias("day_index"), F.col("value").alias("commits")
    )


# ---------------------------------------------------------------- jobs over a landing folder

#: Columns of the loaded event tables that the staging models select; no others are read.
STAGED_STARS = ["repo_id", "starred_at", "user_id", "user_login", "user_html_url"]
STAGED_FORKS = ["id", "repo_id", "owner__login", "owner__id", "created_at"]
STAGED_COMMITS = ["repo_id", "author_id", "author_name", "author_email", "login", "committer_date"]


def staged_stargazers(spark: SparkSession, landed_dir: str, initial_cursor=loads.INITIAL) -> DataFrame:
    return stg_stargazers(loads.stargazer_rows(landed.stars(spark, landed_dir), initial_cursor, STAGED_STARS))


def staged_forks(spark: SparkSession, landed_dir: str, initial_cursor=loads.INITIAL) -> DataFrame:
    return stg_forks(loads.fork_rows(landed.forks(spark, landed_dir), initial_cursor, STAGED_FORKS))


def staged_commits(spark: SparkSession, landed_dir: str, initial_cursor=loads.INITIAL) -> DataFrame:
    return stg_commits(loads.commit_rows(landed.commits(spark, landed_dir), initial_cursor, STAGED_COMMITS))


def stargazers_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return publish_view(staged_stargazers(spark, landed_dir), "stg_stargazers")


def forks_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return publish_view(staged_forks(spark, landed_dir), "stg_forks")


def commits_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    return publish_view(staged_commits(spark, landed_dir), "stg_commits")


def contributors_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    rows = loads.contributor_rows(landed.contributor_lists(spark, landed_dir))
    return publish_view(stg_contributors(rows), "stg_contributors")


def commit_activity_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    weeks = loads.week_rows(landed.week_stats(spark, landed_dir))
    return publish_view(stg_commit_activity(weeks), "stg_commit_activity")


def commit_activity_days_view(spark: SparkSession, landed_dir: str) -> DataFrame:
    configure(spark)
    weeks = loads.week_rows(landed.week_stats(spark, landed_dir), with_days=True)
    return publish_view(stg_commit_activity_days(loads.week_day_rows(weeks)), "stg_commit_activity_days")
