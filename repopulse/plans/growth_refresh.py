"""Keeping the growth marts up to date by change.

New and late records are added to the raw tables, and their runs are counted per month.
The marts' figures come from these counts, so no event is read twice. The new figures are
compared with the stored ones, and only the periods in which one differs are written. A
refresh that was stopped is therefore completed by the next one.

Marts are stored with one partition per period (``_period``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.plans import loads, marts, reports
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed
from repopulse.streaming.refresh import record_month_deltas

#: Event resource and period length of each growth mart.
GROWTH_MARTS = {
    "fct_star_growth_monthly": ("stargazers", marts.MONTH),
    "fct_star_growth_yearly": ("stargazers", marts.YEAR),
    "fct_fork_growth_monthly": ("forks", marts.MONTH),
    "fct_fork_growth_yearly": ("forks", marts.YEAR),
}
CHANGE_SCHEMA = (
    "mart string, repo_id bigint, period string, total_before bigint, total bigint, cumulative_before bigint, cumulative bigint"
)

#: What the second of two fillings, from ``refresh_from`` on, changes in the marts.
CHANGED_FIGURES_SQL = """
WITH stars AS (
    SELECT repo_id, starred_at AS happened_at, "user".id AS counted, min(load_id) AS load_id
    FROM stargazer_records
    WHERE "user".id IS NOT NULL AND starred_at >= TIMESTAMPTZ '2021-10-01 00:00:00+00'
    GROUP BY ALL
), forks AS (
    SELECT repo_id, created_at AS happened_at, owner.id AS counted, load_id
    FROM fork_records
    WHERE id IS NOT NULL AND created_at >= TIMESTAMPTZ '2021-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY repo_id, id, created_at ORDER BY load_id, fetched_at) = 1
), periods AS (
    SELECT 'fct_star_growth_monthly' AS mart, repo_id, strftime(happened_at, '%Y-%m') AS period, counted, load_id FROM stars
    UNION ALL SELECT 'fct_star_growth_yearly', repo_id, strftime(happened_at, '%Y'), counted, load_id FROM stars
    UNION ALL SELECT 'fct_fork_growth_monthly', repo_id, strftime(happened_at, '%Y-%m'), counted, load_id FROM forks
    UNION ALL SELECT 'fct_fork_growth_yearly', repo_id, strftime(happened_at, '%Y'), counted, load_id FROM forks
), totals AS (
    SELECT mart, repo_id, period, count(counted) AS total,
           count(counted) FILTER (load_id < '{refresh_from}') AS old, bool_or(load_id < '{refresh_from}') AS known
    FROM periods GROUP BY ALL
), series AS (
    SELECT *, sum(total) OVER w AS cumulative, sum(old) OVER w AS old_cumulative
    FROM totals WINDOW w AS (PARTITION BY mart, repo_id ORDER BY period)
)
SELECT mart, repo_id, period, CASE WHEN known THEN old END AS total_before, total,
       CASE WHEN known THEN old_cumulative END AS cumulative_before, cumulative
FROM series WHERE NOT known OR old_cumulative <> cumulative OR old <> total
"""


def add_missing_events(
    spark: SparkSession, landed_rows: DataFrame, resource: inc.EventResource, wh: sinks.Warehouse, initial_cursor
) -> None:
    """Add the valid landed events that the raw table lacks, late ones included, and count their runs per month.

    Landings must arrive in the order of their runs: the first stored copy of an event stays.
    """
    if landed_rows.isEmpty():
        return
    path, key = wh.raw(resource.name), ["repo_id", "_key", "_cursor"]
    rows = reports.backfill_rows(resource.keyed(landed_rows), initial_cursor)
    if sinks.table_exists(spark, path):
        earliest = landed_rows.agg(F.min(resource.cursor())).first()[0]
        known = spark.read.parquet(path).where(F.col(resource.cursor_name) >= F.lit(earliest)).select(
            "repo_id", F.col(resource.key_name).alias("_key"), F.col(resource.cursor_name).alias("_cursor")
        )
        rows = rows.join(known, key, "left_anti")
    rows = rows.checkpoint()
    if not rows.isEmpty():
        run = F.col("load_id").alias("_load_id")
        identity = ["repo_id", resource.key_name, resource.cursor_name]
        if resource is inc.FORKS:
            table, topics = loads.forks_and_topics(rows.select(*loads.fork_columns(), run))
            sinks.merge_runs(spark, topics, wh.raw("forks__topics"), grain=wh.run_grain, identity=["_parent_id", "_list_idx"])
        else:
            table = rows.select(*resource.columns(), run)
        sinks.merge_runs(spark, table, path, grain=wh.run_grain, identity=identity)
        last_run = spark.read.parquet(path).select("_load_id").union(landed_rows.select("load_id")).agg(F.max("_load_id"))
        reports.save_load_state(spark, wh, resource, last_run.first()[0])
    if sinks.table_exists(spark, path):
        record_month_deltas(spark, wh, resource.name, landed_rows.select(F.col("load_id").alias("_load_id")).distinct())


def stored_mart(spark: SparkSession, path: str, period: str) -> DataFrame | None:
    """A stored growth mart, or None. One that a full rebuild wrote is first split into periods."""
    if not sinks.table_exists(spark, path):
        return None
    stored = spark.read.parquet(path)
    if "_period" not in stored.columns:
        whole = stored.withColumn("_period", F.col(period).cast("string")).checkpoint()
        sinks.rewrite_partitioned(whole, path, "_period")
        stored = spark.read.parquet(path)
    return stored.drop("_period")


def refresh_growth_mart(spark: SparkSession, wh: sinks.Warehouse, name: str) -> DataFrame:
    """Bring one mart up to date with the monthly counts; returns its added and changed figures."""
    resource, grain = GROWTH_MARTS[name]
    counts_path = wh.raw(f"{resource}__month_deltas")
    if not sinks.table_exists(spark, counts_path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    prefix = marts.COUNTED[resource][0]
    period = f"{prefix}_year_month" if grain == marts.MONTH else f"{prefix}_year"
    total, cumulative = f"total_{prefix}s", f"cumulative_{prefix}s"
    now = marts.growth_from_counts(spark.read.parquet(counts_path), grain, prefix)
    stored = stored_mart(spark, wh.mart(name), period)
    before = (now.limit(0) if stored is None else stored).select(
        "repo_id", period, F.col(total).alias("total_before"), F.col(cumulative).alias("cumulative_before")
    )
    same = F.col(total).eqNullSafe(F.col("total_before")) & F.col(cumulative).eqNullSafe(F.col("cumulative_before"))
    # Checkpointed, since the files it was compared with are about to be replaced.
    changed = now.join(before, ["repo_id", period], "left").where(~same).checkpoint()
    now = now.join(changed.select(period).distinct(), period, "left_semi").select(*now.columns)
    sinks.write_partitioned(now.withColumn("_period", F.col(period).cast("string")), wh.mart(name), "_period", "repo_id")
    return changed.select(
        F.lit(name).alias("mart"), "repo_id", F.col(period).cast("string").alias("period"), "total_before",
        F.col(total).alias("total"), "cumulative_before", F.col(cumulative).alias("cumulative"),
    )


def refresh_growth(
    spark: SparkSession, landed_stars: DataFrame, landed_forks: DataFrame, wh: sinks.Warehouse, initial_cursor=inc.DEFAULT_INITIAL_CURSOR
) -> DataFrame:
    """Add landed stars and forks to a warehouse and refresh its growth marts; returns every figure that changed."""
    reports.run_together([
        lambda: add_missing_events(spark, landed_stars, inc.STARGAZERS, wh, initial_cursor),
        lambda: add_missing_events(spark, landed_forks, inc.FORKS, wh, initial_cursor),
    ])
    changes = reports.run_together([lambda name=name: refresh_growth_mart(spark, wh, name) for name in GROWTH_MARTS])
    return reduce(DataFrame.unionByName, changes)


def refresh_changed_marts(
    spark: SparkSession, landed_dir: str, refresh_from: str = "ld-2026010100", initial_cursor=inc.DEFAULT_INITIAL_CURSOR,
    warehouse: sinks.Warehouse | None = None,
) -> DataFrame:
    """Load the runs before ``refresh_from``, then the later ones; list the published figures that the later ones change."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "refresh_changed_marts"))
    stars, forks = landed.stars(spark, landed_dir), landed.forks(spark, landed_dir)
    earlier, later = F.col("load_id") < refresh_from, F.col("load_id") >= refresh_from
    refresh_growth(spark, stars.where(earlier), forks.where(earlier), wh, initial_cursor)
    return refresh_growth(spark, stars.where(later), forks.where(later), wh, initial_cursor)
