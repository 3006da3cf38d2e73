"""Loading landed records into the raw tables.

Three event resources (stargazers, forks, commits) are appended run by run
with a per-repository cursor; see :mod:`repopulse.operators.incremental` for
how all runs are resolved in one set-based pass. Two current-state resources
(contributors, weekly commit statistics) are replaced per repository by their
latest fetch. Repository snapshots are appended one row per fetch.

Each ``load_*`` job writes its tables into a :class:`Warehouse` and returns
the loaded rows. The ``*_rows`` functions are the pure DataFrame parts that
staging views, marts and reports build on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.calendar import epoch_day_label
from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.operators.normalize import row_id, unnest_child_table, week_row_id
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

INITIAL = inc.DEFAULT_INITIAL_CURSOR

#: Output columns of each loaded table, in order.
STARGAZER_COLUMNS = [
    "repo_id", "starred_at", "user_id", "user_login", "user_avatar_url", "user_html_url", "_load_id",
]
FORK_COLUMNS = [
    "id", "repo_id", "full_name", "created_at", "owner__id", "owner__login", "owner__type",
    "license__key", "license__name", "mirror_url", "_load_id",
]
COMMIT_COLUMNS = [
    "sha", "repo_id", "author_date", "author_name", "author_email", "message", "committer_date",
    "committer_name", "html_url", "login", "author_id", "_load_id",
]
CONTRIBUTOR_COLUMNS = [
    "repo_id", "id", "login", "avatar_url", "html_url", "type", "contributions", "_load_id",
]
WEEK_COLUMNS = ["repo_id", "week", "total", "week_start", "_load_id", "_row_id"]
OVERVIEW_COLUMNS = [
    "repo_id", "snapshot_date", "stars", "forks", "watchers", "open_issues", "size_kb", "total_commits",
]

#: How many contributors of a list the repository snapshot sums (one page of the host API).
SNAPSHOT_CONTRIBUTOR_PAGE = 100


# ---------------------------------------------------------------- event resources


#: What decides a landed row's outcome.
DECIDING_COLUMNS = ["repo_id", "load_id", "fetched_at", "_key", "_cursor"]


def annotated(landed_rows: DataFrame, resource: inc.EventResource, initial_cursor=INITIAL) -> DataFrame:
    """The keys, cursors and runs of an event resource's landed rows, with each row's start value and outcome."""
    return inc.annotate_runs(resource.keyed(landed_rows).select(*DECIDING_COLUMNS), initial_cursor)


def event_rows(
    landed_rows: DataFrame, resource: inc.EventResource, initial_cursor=INITIAL, names: list[str] | None = None
) -> DataFrame:
    """Rows the run-by-run load of ``resource`` keeps, with all of its columns or those in ``names``."""
    return inc.kept_rows(resource.keyed(landed_rows), resource.columns(), names, initial_cursor)


def stargazer_rows(landed_rows: DataFrame, initial_cursor=INITIAL, names: list[str] | None = None) -> DataFrame:
    """Rows the run-by-run stargazer load keeps."""
    return event_rows(landed_rows, inc.STARGAZERS, initial_cursor, names)


def fork_rows(landed_rows: DataFrame, initial_cursor=INITIAL, names: list[str] | None = None) -> DataFrame:
    """Rows the run-by-run fork load keeps."""
    return event_rows(landed_rows, inc.FORKS, initial_cursor, names)


def commit_rows(landed_rows: DataFrame, initial_cursor=INITIAL, names: list[str] | None = None) -> DataFrame:
    """Rows the run-by-run commit load keeps."""
    return event_rows(landed_rows, inc.COMMITS, initial_cursor, names)


def load_events(
    spark: SparkSession,
    landed_rows: DataFrame,
    resource: inc.EventResource,
    warehouse: sinks.Warehouse,
    initial_cursor,
    incremental: bool = False,
) -> DataFrame:
    """Write kept rows, the quarantine and the saved cursors of one event resource.

    Rejected rows are a filter on
    the landed rows, and the saved cursors are an aggregate over the written
    table. The cursor each repository holds after each run is kept as
    ``<resource>__cursor_history``, from the small per-run start values.

    A load into a table that exists continues it, and so does every stream
    trigger (``incremental``). Start values and boundary rows come from the small
    ``<resource>__stream_state`` table if all of its loads ended before this
    load's first run, else from the loaded rows of earlier runs. Stored rows are
    never removed: rows are added that their run doesn't hold yet. A run can
    therefore arrive in several files, and a retried load adds nothing. Only the
    run periods these runs fall in are rewritten.
    """
    path = warehouse.raw(resource.name)
    if landed_rows.isEmpty():
        return stored_events(spark, resource, warehouse, landed_rows)
    incremental = incremental or sinks.table_exists(spark, path)

    def write(df, target, identity=None):
        sinks.append_runs(df, target, grain=warehouse.run_grain)

    prior_cursors = prior_boundary = None
    state_path = warehouse.raw(f"{resource.name}__stream_state")
    if incremental:
        # The trigger's first and last run: two values, read once.
        bounds = landed_rows.agg(F.min("load_id").alias("lo"), F.max("load_id").alias("hi")).first()
    recorded = incremental and sinks.table_exists(spark, state_path)
    # State that reaches into these runs, as after a retry, can't tell what earlier runs had loaded.
    has_state = recorded and spark.read.parquet(state_path).where(F.col("_until_run") >= bounds["lo"]).isEmpty()
    if has_state:
        earlier = spark.read.parquet(state_path).where(F.col("_until_run") < bounds["lo"])
        prior_cursors, prior_boundary = inc.boundary_state(earlier)
        prior_cursors, prior_boundary = prior_cursors.checkpoint(), prior_boundary.checkpoint()
    elif incremental and sinks.table_exists(spark, path):
        loaded = spark.read.parquet(path).where(F.col("_load_id") < bounds["lo"])
        prior_cursors, prior_boundary = inc.prior_state(loaded, resource)
        prior_cursors, prior_boundary = prior_cursors.checkpoint(), prior_boundary.checkpoint()
    if incremental and sinks.table_exists(spark, path):

        def write(df, target, identity=None):
            sinks.merge_runs(spark, df, target, grain=warehouse.run_grain, identity=identity or df.columns)

    keyed = resource.keyed(landed_rows)
    # One small row per (repository, run), shared by the kept rows and the cursor history.
    starts = inc.run_start_values(keyed, initial_cursor, prior_cursors).checkpoint()

    def kept(*columns) -> DataFrame:
        return inc.kept_rows(keyed, list(columns), prior_boundary=prior_boundary, starts=starts)

    if resource is inc.FORKS:
        forks, topics = forks_and_topics(kept(*fork_columns()))
        write(forks, path, ["_row_id"])
        write(topics, warehouse.raw("forks__topics"))
    else:
        write(kept(*resource.columns()), path, ["repo_id", resource.key_name, resource.cursor_name])
    invalid = F.col("_key").isNull() | F.col("_cursor").isNull()
    rejected = keyed.where(invalid).select(
        "repo_id",
        F.when(F.col("_key").isNull(), F.lit(inc.NULL_KEY)).otherwise(F.lit(inc.NULL_CURSOR)).alias("reason"),
        F.to_json(F.struct(*landed_rows.columns)).alias("record"),
        F.col("load_id").alias("_load_id"),
    )
    write(rejected, warehouse.raw(f"{resource.name}__quarantine"))
    loaded_now = stored_events(spark, resource, warehouse, landed_rows)
    per_repo = loaded_now.groupBy("repo_id").agg(
        F.max(resource.cursor_name).alias("cursor"), F.count(F.lit(1)).alias("loaded_rows")
    )
    landed_repos = keyed.where(~invalid).select("repo_id").distinct()
    cursors = landed_repos.join(per_repo, "repo_id", "full").select(
        "repo_id",
        F.coalesce("cursor", inc.timestamp_literal(initial_cursor)).alias("cursor"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
    )
    sinks.overwrite_table(cursors, warehouse.raw(f"{resource.name}__cursor"))
    history = starts.select(
        "repo_id", F.col("load_id").alias("_load_id"),
        F.greatest("_start_value", "_run_max").alias("cursor_after_run"),
    )
    write(history, warehouse.raw(f"{resource.name}__cursor_history"), ["repo_id"])
    if incremental:
        kept_now = kept(*map(F.col, ["repo_id", "_key", "_cursor"])).drop("_load_id")
        if recorded:  # the last run's earlier files
            same = spark.read.parquet(state_path).where(F.col("_until_run") == bounds["hi"])
            kept_now = kept_now.unionByName(same.select("repo_id", "_key", "_cursor")).checkpoint()
        state = inc.next_boundary_state(prior_boundary, kept_now, touched_only=has_state).withColumn(
            "_until_run", F.lit(bounds["hi"])
        )
        sinks.write_partitioned(state, state_path, "_until_run", "repo_id", "_key")
    return loaded_now


def continued_rows(
    landed_rows: DataFrame, resource: inc.EventResource, stored: DataFrame | None, initial_cursor=INITIAL
) -> DataFrame:
    """Rows that a load keeps if ``stored`` holds what earlier loads kept, in the columns of the raw table."""
    if stored is None:
        return event_rows(landed_rows, resource, initial_cursor)
    first_run = landed_rows.agg(F.min("load_id")).first()[0]
    cursors, boundary = inc.prior_state(stored.where(F.col("_load_id") < first_run), resource)
    return inc.kept_rows(
        resource.keyed(landed_rows), resource.columns(), initial_cursor=initial_cursor, prior_cursors=cursors, prior_boundary=boundary
    )


def stored_events(
    spark: SparkSession, resource: inc.EventResource, warehouse: sinks.Warehouse, landed_rows: DataFrame
) -> DataFrame:
    """The loaded table of an event resource; without rows if no load has kept any yet."""
    path = warehouse.raw(resource.name)
    if sinks.table_exists(spark, path):
        return spark.read.parquet(path)
    return resource.keyed(landed_rows).select(*resource.columns(), F.col("load_id").alias("_load_id")).limit(0)


def fork_columns() -> list[Column]:
    """Columns of the forks table with the row id and the topics, from keyed landed rows."""
    return [*inc.FORKS.columns(), row_id("id", "_cursor").alias("_row_id"), F.col("topics")]


def forks_and_topics(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the forks table and of its child table, from the same materialised rows."""
    rows = kept.select(*FORK_COLUMNS, "_row_id", "topics").checkpoint()
    topics = unnest_child_table(rows, "topics", ["_row_id", "_load_id"]).withColumnRenamed("_row_id", "_parent_id")
    return rows.drop("topics"), topics


def _warehouse(spark: SparkSession, warehouse: sinks.Warehouse | None, label: str) -> sinks.Warehouse:
    return warehouse or sinks.Warehouse(new_work_dir(spark, label))


def load_stargazers(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Append landed stars run by run; returns the loaded stargazers table."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_stargazers")
    out = load_events(spark, landed.stars(spark, landed_dir), inc.STARGAZERS, wh, initial_cursor)
    return out.select(*STARGAZER_COLUMNS)


def load_forks(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Append landed forks run by run, topics to ``forks__topics``; returns the loaded forks."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_forks")
    out = load_events(spark, landed.forks(spark, landed_dir), inc.FORKS, wh, initial_cursor)
    return out.select(*FORK_COLUMNS)


def load_commits(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Append landed commits run by run; returns the loaded commits."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_commits")
    out = load_events(spark, landed.commits(spark, landed_dir), inc.COMMITS, wh, initial_cursor)
    return out.select(*COMMIT_COLUMNS)


# ---------------------------------------------------------------- current-state resources


def latest_fetch(rows: DataFrame, by: str = "repo_id", at: str = "fetched_at") -> DataFrame:
    """Rows of each repository's latest fetch.

    The latest time per repository is a partial-then-final aggregate. The rows
    are then matched to it with an equi-join on (repository, time), which AQE
    broadcasts when the small side fits. No task ever holds a whole repository.
    """
    latest = rows.groupBy(by).agg(F.max(at).alias(at))
    return rows.join(latest, [by, at], "left_semi")


def contributor_rows(lists: DataFrame) -> DataFrame:
    """Current contributor rows: each repository's latest list, every row as landed."""
    return latest_fetch(lists).select(
        "repo_id", "id", "login", "avatar_url", "html_url", "type", "contributions",
        F.col("load_id").alias("_load_id"),
    )


def week_rows(weeks: DataFrame, with_days: bool = False) -> DataFrame:
    """Current weekly statistics: the weeks of each repository's latest fetch, labelled."""
    cols = [
        "repo_id", "week", "total", epoch_day_label("week").alias("week_start"),
        F.col("load_id").alias("_load_id"), week_row_id().alias("_row_id"),
    ]
    if with_days:
        cols.append("days")
    return latest_fetch(weeks).select(*cols)


def week_day_rows(current_weeks: DataFrame) -> DataFrame:
    """Child rows of current weeks: (_parent_id, _list_idx 0..6, value)."""
    return unnest_child_table(current_weeks, "days", ["_row_id", "repo_id", "_load_id"]).select(
        F.col("_row_id").alias("_parent_id"), "_list_idx", "value", "repo_id", "_load_id"
    )


def replace_contributors(lists: DataFrame, wh: sinks.Warehouse) -> None:
    """Replace contributors by each repository's latest list, unless a later run's list is stored."""
    path = wh.raw("contributors")
    sinks.replace_per_repository(sinks.without_outdated(contributor_rows(lists), path), path)


def replace_weeks(weeks: DataFrame, wh: sinks.Warehouse) -> None:
    """Replace weekly statistics and their daily child rows together, unless later ones are stored.

    Both tables are written from the same materialised rows. Weeks without daily
    counts still remove the stored daily rows of their repository.
    """
    path = wh.raw("commit_activity")
    current = sinks.without_outdated(week_rows(weeks, with_days=True), path).checkpoint()
    sinks.replace_per_repository(week_day_rows(current), wh.raw("commit_activity__days"), repositories=current)
    sinks.replace_per_repository(current.drop("days"), path)


def load_contributors(
    spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Replace each repository's contributors with its latest list; returns the table."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_contributors")
    replace_contributors(landed.contributor_lists(spark, landed_dir), wh)
    return spark.read.parquet(wh.raw("contributors")).select(*CONTRIBUTOR_COLUMNS)


def load_commit_activity(
    spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Replace each repository's weekly statistics and their daily child rows together."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_commit_activity")
    replace_weeks(landed.week_stats(spark, landed_dir), wh)
    return spark.read.parquet(wh.raw("commit_activity")).select(*WEEK_COLUMNS)


# ---------------------------------------------------------------- repository snapshots


def list_top_sums(lists: DataFrame, page: int = SNAPSHOT_CONTRIBUTOR_PAGE) -> DataFrame:
    """Per contributor list (repo_id, fetched_at): sum of its ``page`` largest contributions.

    Missing contributions count as 0 and repeated rows count each time. The
    rank filter becomes a per-partition group limit before the shuffle, so a
    long list never travels whole.
    """
    contrib = F.coalesce(F.col("contributions"), F.lit(0))
    ranked = lists.select("repo_id", "fetched_at", contrib.alias("c")).withColumn(
        "rn", F.row_number().over(Window.partitionBy("repo_id", "fetched_at").orderBy(F.desc("c")))
    )
    return ranked.where(F.col("rn") <= page).groupBy("repo_id", "fetched_at").agg(
        F.sum("c").alias("list_total")
    )


def overview_rows(snaps: DataFrame, sums: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One counter row per snapshot with total commits of the latest list at or before it.

    ``also`` names text columns of ``snaps`` to carry along.

    The "latest list at or before" is an as-of lookup. Snapshots and list totals
    go on one timeline per repository, and ``last(..., ignorenulls)`` over it
    carries the latest total forward. At equal times a list sorts before a
    snapshot. The timeline has one row per fetch, not per event, so no pair of
    snapshot and list is ever formed.
    """
    snap_side = snaps.select(
        "repo_id", "fetched_at", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("list_total"),
        "stargazers_count", "forks_count", "watchers_count", "open_issues_count", "size",
        F.col("load_id").alias("_load_id"), *also,
    )
    list_side = sums.select(
        "repo_id", "fetched_at", F.lit(0).alias("_kind"), "list_total",
        *[F.lit(None).cast("bigint").alias(c) for c in
          ("stargazers_count", "forks_count", "watchers_count", "open_issues_count", "size")],
        *[F.lit(None).cast("string").alias(c) for c in ("_load_id", *also)],
    )
    timeline = Window.partitionBy("repo_id").orderBy("fetched_at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = snap_side.unionByName(list_side).withColumn(
        "_total", F.last("list_total", ignorenulls=True).over(timeline)
    )
    zero = F.lit(0).cast("bigint")
    return carried.where(F.col("_kind") == 1).select(
        "repo_id",
        F.date_trunc("second", "fetched_at").alias("snapshot_date"),
        F.coalesce("stargazers_count", zero).alias("stars"),
        F.coalesce("forks_count", zero).alias("forks"),
        F.coalesce("watchers_count", zero).alias("watchers"),
        F.coalesce("open_issues_count", zero).alias("open_issues"),
        F.coalesce("size", zero).alias("size_kb"),
        F.coalesce("_total", zero).cast("bigint").alias("total_commits"),
        "_load_id", *also,
    )


def store_list_totals(spark: SparkSession, lists: DataFrame, wh: sinks.Warehouse) -> None:
    """Keep the total of every contributor list, which later snapshots may need."""
    runs = lists.select("repo_id", "fetched_at", F.col("load_id").alias("_load_id")).distinct()
    totals = list_top_sums(lists).join(runs, ["repo_id", "fetched_at"])
    sinks.merge_runs(spark, totals, wh.raw("contributor_list_totals"), grain=wh.run_grain, identity=["repo_id", "fetched_at"])


def list_totals(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    """All totals stored so far: ``repo_id, fetched_at, list_total``."""
    if not sinks.table_exists(spark, wh.raw("contributor_list_totals")):
        return spark.createDataFrame([], "repo_id bigint, fetched_at timestamp, list_total bigint")
    return spark.read.parquet(wh.raw("contributor_list_totals")).select("repo_id", "fetched_at", "list_total")


#: What tells snapshots of one run apart.
SNAPSHOT_IDENTITY = ["repo_id", "snapshot_date"]


def load_repo_overview(
    spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Append one counter snapshot per repository fetch; returns the snapshot rows."""
    configure(spark)
    wh = _warehouse(spark, warehouse, "load_repo_overview")
    snaps = landed.snapshots(spark, landed_dir)
    store_list_totals(spark, landed.contributor_lists(spark, landed_dir), wh)
    rows = overview_rows(snaps, list_totals(spark, wh))
    sinks.merge_runs(spark, rows, wh.raw("repo_overview"), grain=wh.run_grain, identity=SNAPSHOT_IDENTITY)
    return spark.read.parquet(wh.raw("repo_overview")).select(*OVERVIEW_COLUMNS)
