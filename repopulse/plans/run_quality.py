"""The column checks, kept up to date run by run.

A run's rows change a check's failures by an amount that depends on these rows and on few
earlier figures: nulls simply add up, and a value fails ``unique`` from its second row on.
So three small tables are kept beside the raw ones:

* ``quality__changes``: by how much each run changed the failures of a repository's check,
* ``quality__seen``: the values of unique columns, in hash buckets, of which a new run reads
  only those that its own values fall in,
* ``quality__lists``: when each repository's lists were fetched, since a newer list replaces
  an older one together with its failures.

Runs must be checked in ascending order. Checking a run again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.calendar import epoch_day_label
from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.plans import loads
from repopulse.plans.reports import run_together
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

#: Checked columns by source: the models and columns that show them, and whether they must be unique.
CHECKED = {
    "stargazers": {"user_id": (["stg_stargazers.user_id"], True), "starred_at": (["stg_stargazers.starred_at"], False)},
    "commits": {"author_name": (["stg_commits.author_name"], False)},
    "forks": {"id": (["stg_forks.fork_id"], True)},
    "contributors": {
        "id": (["stg_contributors.contributor_id", "fct_contributor_activity.contributor_id"], True),
        "contributions": (["stg_contributors.number_contributions"], False),
    },
    "weeks": {"week_start": (["fct_commit_trend.week_start"], False)},
}
#: Hash buckets of the values seen so far.
VALUE_BUCKETS = 64
#: Rows of a source up to a run: all of it for events, those of the newest ``_version`` for lists.
VERSION = ["repo_id", "_version"]


def null_changes(rows: DataFrame, source: str) -> list[DataFrame]:
    """How many nulls each run adds to the checked columns. Runs that add none count too, as they may bring a new list."""
    counts = rows.groupBy(*VERSION, "_load_id").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CHECKED[source]])
    return [
        counts.select(*VERSION, "_load_id", F.lit(c).alias("column"), F.lit("not_null").alias("test"), F.col(c).alias("delta"))
        for c in CHECKED[source]
    ]


def repeat_changes(spark: SparkSession, rows: DataFrame, source: str, column: str, wh: sinks.Warehouse, first_run: str) -> DataFrame:
    """How many values of ``column`` each run repeats for the first time; remembers the runs' values."""
    path = wh.raw(f"quality__seen/{source}")
    value = [*VERSION, "_value"]
    new = rows.where(F.col(column).isNotNull()).groupBy(
        *VERSION, F.col(column).cast("string").alias("_value"), "_load_id"
    ).agg(F.count("*").alias("times")).withColumn(
        "_bucket", F.pmod(F.xxhash64("repo_id", "_value"), F.lit(VALUE_BUCKETS)).cast("int")
    ).checkpoint()
    known = new
    if sinks.table_exists(spark, path):
        # At most VALUE_BUCKETS numbers; as literals they keep other buckets from being listed or read.
        touched = [r["_bucket"] for r in new.select("_bucket").distinct().collect()]
        seen = spark.read.parquet(path).where(F.col("_bucket").isin(touched) & (F.col("_load_id") < first_run))
        # A run that was checked twice left its values twice.
        seen = seen.join(new.select(*value).distinct(), value, "left_semi").groupBy(*value, "_load_id", "_bucket").agg(
            F.max("times").alias("times")
        )
        known = new.unionByName(seen).checkpoint()
    so_far = F.sum("times").over(Window.partitionBy(*value).orderBy("_load_id"))
    repeated = known.withColumn("_so_far", so_far).where(
        (F.col("_so_far") > 1) & (F.col("_so_far") - F.col("times") < 2) & (F.col("_load_id") >= first_run)
    )
    new.repartitionByRange("_bucket", "_value").write.mode("append").partitionBy("_bucket").parquet(path)
    counts = repeated.groupBy(*VERSION, "_load_id").agg(F.count("*").alias("delta"))
    runs = rows.select(*VERSION, "_load_id").distinct().join(counts, [*VERSION, "_load_id"], "left")
    return runs.select(
        *VERSION, "_load_id", F.lit(column).alias("column"), F.lit("unique").alias("test"), F.coalesce("delta", F.lit(0)).alias("delta")
    )


def check_source(spark: SparkSession, rows: DataFrame, source: str, wh: sinks.Warehouse) -> DataFrame | None:
    """By how much each new run changes the failures of a source's checks; None without rows.

    ``rows`` have ``repo_id``, ``_load_id``, ``_version`` and the checked columns.
    """
    rows = rows.select(*VERSION, "_load_id", *CHECKED[source]).checkpoint()
    first_run = rows.agg(F.min("_load_id")).first()[0]
    if first_run is None:
        return None
    deltas = null_changes(rows, source)
    deltas += [repeat_changes(spark, rows, source, c, wh, first_run) for c, (_, unique) in CHECKED[source].items() if unique]
    found = reduce(DataFrame.unionByName, deltas)
    check = ["repo_id", "column", "test"]
    lists_path, changes_path = wh.raw(f"quality__lists/{source}"), wh.raw(f"quality__changes/{source}")
    if sinks.table_exists(spark, lists_path):
        # The newest earlier list starts with the failures that the earlier runs left.
        newest = spark.read.parquet(lists_path).where(F.col("_load_id") < first_run).groupBy("repo_id").agg(
            F.max("_version").alias("_version")
        )
        before = newest.join(found.select(*check).distinct(), "repo_id")
        if sinks.table_exists(spark, changes_path):
            left = spark.read.parquet(changes_path).where(F.col("_load_id") < first_run).groupBy(*check).agg(F.sum("change").alias("delta"))
            before = before.join(left, check, "left")
        else:
            before = before.withColumn("delta", F.lit(0))
        found = found.unionByName(before.select(
            *VERSION, F.lit("").alias("_load_id"), "column", "test", F.coalesce("delta", F.lit(0)).alias("delta")
        ))
    by_run = Window.partitionBy(*check).orderBy("_load_id")
    states = found.withColumns({
        "failures": F.sum("delta").over(Window.partitionBy(*check, "_version").orderBy("_load_id")),
        "_newest": F.max("_version").over(by_run),
    }).where(F.col("_version") == F.col("_newest"))
    changes = states.withColumn("change", F.col("failures") - F.lag("failures", 1, 0).over(by_run)).where(
        "change <> 0 AND _load_id <> ''"
    ).select("_load_id", *check, "change").checkpoint()
    sinks.merge_runs(spark, changes, changes_path, grain=wh.run_grain)
    sinks.merge_runs(spark, rows.select(*VERSION, "_load_id").distinct(), lists_path, grain=wh.run_grain)
    return changes


def failures_by_run(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    """Every change of a check's failures so far, with the failures after it."""
    found = spark.createDataFrame([], "_load_id string, repo_id bigint, model string, column string, test string, change bigint")
    for source, columns in CHECKED.items():
        path = wh.raw(f"quality__changes/{source}")
        if sinks.table_exists(spark, path):
            shown = F.create_map(*[
                part for c, (places, _) in columns.items() for part in (F.lit(c), F.array(*[F.lit(p) for p in places]))
            ])
            found = found.unionByName(spark.read.parquet(path).withColumn("_place", F.explode(shown[F.col("column")])).select(
                "_load_id", "repo_id", F.substring_index("_place", ".", 1).alias("model"),
                F.substring_index("_place", ".", -1).alias("column"), "test", F.col("change").cast("bigint").alias("change"),
            ))
    so_far = Window.partitionBy("repo_id", "model", "column", "test").orderBy("_load_id")
    return found.select(
        F.col("_load_id").alias("load_id"), "repo_id", "model", "column", "test", F.sum("change").over(so_far).alias("failures"), "change"
    )


def quality_by_run(
    spark: SparkSession, landed_dir: str, initial_cursor=inc.DEFAULT_INITIAL_CURSOR, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Load the landed runs, check what they add, and list which run broke or mended which repository's data."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "quality_by_run"))

    def events(resource: inc.EventResource, landed_rows: DataFrame) -> None:
        loaded = loads.load_events(spark, landed_rows, resource, wh, initial_cursor)
        runs = landed_rows.select(F.col("load_id").alias("_load_id")).distinct()
        if "_load_period" in loaded.columns:  # lets Spark read only the periods these runs fall in
            runs = runs.withColumn("_load_period", sinks.run_period("_load_id", wh.run_grain))
        added = loaded.join(runs, runs.columns, "left_semi")
        check_source(spark, added.withColumn("_version", F.lit(0)), resource.name, wh)

    def lists(source: str, landed_rows: DataFrame) -> None:
        rows = landed_rows.withColumns({"_load_id": F.col("load_id"), "_version": F.col("fetched_at")})
        check_source(spark, rows, source, wh)

    weeks = landed.week_stats(spark, landed_dir).withColumn("week_start", epoch_day_label("week"))
    run_together([
        lambda: events(inc.STARGAZERS, landed.stars(spark, landed_dir)),
        lambda: events(inc.FORKS, landed.forks(spark, landed_dir)),
        lambda: events(inc.COMMITS, landed.commits(spark, landed_dir)),
        lambda: lists("contributors", landed.contributor_lists(spark, landed_dir)),
        lambda: lists("weeks", weeks),
    ])
    return failures_by_run(spark, wh)
