"""The seven mart tables: growth series, commit trends, weekday activity, leaderboard.

Growth marts aggregate before they window. A partial hash aggregate shrinks
the events to one row per (repository, period) before any shuffle, and the
running total then runs over those few rows, partitioned by repository. The
window never sees raw events, so a hot repository costs one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.calendar import weekday_name, year_month_label, year_of
from repopulse.operators import sinks
from repopulse.plans import loads, staging
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

MONTH = "month"
YEAR = "year"

#: Growth-mart prefix, staging columns and raw columns of the event resources counted per month.
COUNTED = {
    "stargazers": ("star", "starred_at", "user_id"),
    "forks": ("fork", "created_at", "owner__id"),
}


def running_total(value: str, order: list[str], keys: tuple[str, ...] = ("repo_id",)):
    """Running sum of ``value`` within ``keys`` in ``order``, current row included (ROWS frame)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def period_counts(
    events: DataFrame, ts: str, counted: str, prefix: str, keys: tuple[str, ...] = ("repo_id",)
) -> DataFrame:
    """Per (keys, year, month): how many events carry a non-null ``counted`` value.

    A month whose values are all null still has a row, with 0. Months are
    additive, so counts of separate batches of events can be summed.
    """
    return events.groupBy(
        *keys, year_of(ts).alias(f"{prefix}_year"), year_month_label(ts).alias(f"{prefix}_year_month")
    ).agg(F.count(counted).alias("total"))


def growth_from_counts(
    counts: DataFrame, grain: str, prefix: str, keys: tuple[str, ...] = ("repo_id",)
) -> DataFrame:
    """New and cumulative counts per period from monthly counts (summed when counts repeat a month)."""
    year_col, month_col = f"{prefix}_year", f"{prefix}_year_month"
    period = [year_col, month_col] if grain == MONTH else [year_col]
    order = [month_col] if grain == MONTH else [year_col]
    total, cumulative = f"total_{prefix}s", f"cumulative_{prefix}s"
    per_period = counts.groupBy(*keys, *period).agg(F.sum("total").cast("bigint").alias(total))
    return per_period.withColumn(cumulative, running_total(total, order, keys).cast("bigint")).orderBy(
        *keys, *order
    )


def growth(
    events: DataFrame, ts: str, counted: str, grain: str, prefix: str, keys: tuple[str, ...] = ("repo_id",)
) -> DataFrame:
    """New and cumulative event counts per period.

    Counts non-null ``counted`` values (not distinct). Periods with no events
    have no row, and a period whose values are all null shows 0.
    """
    return growth_from_counts(period_counts(events, ts, counted, prefix, keys), grain, prefix, keys)


def star_growth(stg_stars: DataFrame, grain: str) -> DataFrame:
    return growth(stg_stars, "starred_at", "user_id", grain, "star")


def fork_growth(stg_forks_df: DataFrame, grain: str) -> DataFrame:
    return growth(stg_forks_df, "created_at", "owner_id", grain, "fork")


def commit_trend(stg_weeks: DataFrame) -> DataFrame:
    """Weekly commits and their running total per repository, zero weeks included."""
    return stg_weeks.select(
        "repo_id", "week_start", "weekly_commits",
        running_total("weekly_commits", ["week_start"]).cast("bigint").alias("cumulative_commits"),
    ).orderBy("repo_id", "week_start")


def commit_activity_daily(stg_weeks: DataFrame, stg_days: DataFrame) -> DataFrame:
    """Commits per week and weekday, active days only, newest week first.

    Both sides are merged. Their files are tiny for the rows they hold, and Spark would
    take one side for small enough to send to every task.
    """
    days = stg_days.where(F.col("commits") > 0)
    joined = stg_weeks.hint("merge").join(days, stg_weeks["_row_id"] == days["_parent_id"], "inner")
    return joined.select(
        "repo_id", "week_start", "day_index", weekday_name("day_index").alias("day_name"), "commits"
    ).orderBy("repo_id", F.desc("week_start"), "day_index")


def contributor_activity(stg_contrib: DataFrame) -> DataFrame:
    """Contributor leaderboard per repository, most contributions first, no rank or limit."""
    return stg_contrib.select(
        "repo_id", "contributor_id", "name", "github_link", "number_contributions"
    ).orderBy("repo_id", F.desc_nulls_last("number_contributions"), "contributor_id")


# ---------------------------------------------------------------- jobs over a landing folder

def mart_order(name: str) -> list:
    """Row order of each mart."""
    return {
        "fct_star_growth_monthly": ["repo_id", "star_year_month"],
        "fct_star_growth_yearly": ["repo_id", "star_year"],
        "fct_fork_growth_monthly": ["repo_id", "fork_year_month"],
        "fct_fork_growth_yearly": ["repo_id", "fork_year"],
        "fct_commit_trend": ["repo_id", "week_start"],
        "fct_commit_activity_daily": ["repo_id", F.desc("week_start"), "day_index"],
        "fct_contributor_activity": ["repo_id", F.desc_nulls_last("number_contributions"), "contributor_id"],
    }[name]


def publish_mart(spark: SparkSession, df: DataFrame, name: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    """Overwrite a mart table in the mart namespace and return it, read back in mart order."""
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, name))
    sinks.overwrite_table(df, wh.mart(name))
    return spark.read.parquet(wh.mart(name)).orderBy(*mart_order(name))


def star_growth_monthly(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = star_growth(staging.stargazers_view(spark, landed_dir), MONTH)
    return publish_mart(spark, df, "fct_star_growth_monthly", warehouse)


def star_growth_yearly(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = star_growth(staging.stargazers_view(spark, landed_dir), YEAR)
    return publish_mart(spark, df, "fct_star_growth_yearly", warehouse)


def fork_growth_monthly(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = fork_growth(staging.forks_view(spark, landed_dir), MONTH)
    return publish_mart(spark, df, "fct_fork_growth_monthly", warehouse)


def fork_growth_yearly(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = fork_growth(staging.forks_view(spark, landed_dir), YEAR)
    return publish_mart(spark, df, "fct_fork_growth_yearly", warehouse)


def commit_trend_weekly(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = commit_trend(staging.commit_activity_view(spark, landed_dir))
    return publish_mart(spark, df, "fct_commit_trend", warehouse)


def commit_activity_by_weekday(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    configure(spark)
    weeks = loads.week_rows(landed.week_stats(spark, landed_dir), with_days=True)
    df = commit_activity_daily(
        staging.stg_commit_activity(weeks), staging.stg_commit_activity_days(loads.week_day_rows(weeks))
    )
    return publish_mart(spark, df, "fct_commit_activity_daily", warehouse)


def contributor_leaderboard(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    df = contributor_activity(staging.contributors_view(spark, landed_dir))
    return publish_mart(spark, df, "fct_contributor_activity", warehouse)


#: Timestamp and counted column of each growth mart's staging model.
GROWTH_INPUTS = {"star": ("starred_at", "user_id"), "fork": ("created_at", "owner_id")}


def build_marts(stg: dict[str, DataFrame], counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All seven marts from the six staging models.

    ``counts`` may give monthly counts for ``star`` and ``fork`` (see
    :func:`period_counts`), which then replace a recount of the staging rows.
    """
    if counts is None:
        counts = {
            "star": period_counts(stg["stg_stargazers"], *GROWTH_INPUTS["star"], "star"),
            "fork": period_counts(stg["stg_forks"], *GROWTH_INPUTS["fork"], "fork"),
        }
    return {
        "fct_star_growth_monthly": growth_from_counts(counts["star"], MONTH, "star"),
        "fct_star_growth_yearly": growth_from_counts(counts["star"], YEAR, "star"),
        "fct_fork_growth_monthly": growth_from_counts(counts["fork"], MONTH, "fork"),
        "fct_fork_growth_yearly": growth_from_counts(counts["fork"], YEAR, "fork"),
        "fct_commit_trend": commit_trend(stg["stg_commit_activity"]),
        "fct_commit_activity_daily": commit_activity_daily(
            stg["stg_commit_activity"], stg["stg_commit_activity_days"]
        ),
        "fct_contributor_activity": contributor_activity(stg["stg_contributors"]),
    }
