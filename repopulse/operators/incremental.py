"""Cursor-based incremental loading, computed for many runs at once.

A landed event table holds the rows of many hourly runs (``load_id``). Loading
them one run at a time works like this. For each repository, a run's start
value is the largest cursor loaded by earlier runs, or the initial cursor. The
run keeps rows at or after that start value. It drops rows already loaded with
the same key and cursor, and keeps one row per key and cursor.

Replaying that loop run by run would be a driver-side loop over thousands of
runs. The same result comes from two set-based steps:

1. The cursor after a run is the running maximum of the per-run maxima of valid
   cursors. That holds because the row carrying a run's maximum is either kept,
   or was already loaded and so is not above the cursor. The start value of each
   (repository, run) is therefore an exclusive running ``max`` over one small
   aggregate row per run, in a window partitioned by repository.
2. Start values never decrease, so a row at or after its run's start value
   could only have been loaded before at exactly that value. Among the
   surviving candidates, the first landing of each (repository, key, cursor) is
   kept and every later landing is a duplicate.

Both steps shuffle on fine-grained keys: (repository, run) and (repository,
key, cursor). A hot repository spreads over its many runs and keys, so no task
holds a whole repository.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Initial cursor used when a repository has loaded nothing yet (UTC).
DEFAULT_INITIAL_CURSOR = "2021-10-01 00:00:00"

KEPT = "kept"
DUPLICATE = "duplicate"
LATE = "late"
NULL_KEY = "null_key"
NULL_CURSOR = "null_cursor"


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ``YYYY-MM-DD HH:MM:SS`` text or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


@dataclass(frozen=True)
class EventResource:
    """An append-only landed resource with a key and a cursor.

    ``key`` and ``cursor`` are expressions over the landed rows; ``columns``
    projects a kept landed row to the loaded table's columns.
    """

    name: str
    key: Callable[[], Column]
    cursor: Callable[[], Column]
    key_name: str
    cursor_name: str
    columns: Callable[[], list[Column]]

    def keyed(self, landed: DataFrame) -> DataFrame:
        """Landed rows with ``_key`` and ``_cursor`` attached."""
        return landed.withColumn("_key", self.key()).withColumn("_cursor", self.cursor())


def _star_columns() -> list[Column]:
    return [
        F.col("repo_id"),
        F.col("starred_at"),
        F.col("user.id").alias("user_id"),
        F.col("user.login").alias("user_login"),
        F.col("user.avatar_url").alias("user_avatar_url"),
        F.col("user.html_url").alias("user_html_url"),
    ]


def _fork_columns() -> list[Column]:
    return [
        F.col("id"),
        F.col("repo_id"),
        F.col("full_name"),
        F.col("created_at"),
        F.col("owner.id").alias("owner__id"),
        F.col("owner.login").alias("owner__login"),
        F.col("owner.type").alias("owner__type"),
        F.col("license.key").cast("string").alias("license__key"),
        F.col("license.name").cast("string").alias("license__name"),
        F.col("mirror_url").cast("string").alias("mirror_url"),
    ]


def _commit_columns() -> list[Column]:
    return [
        F.col("sha"),
        F.col("repo_id"),
        F.col("commit.author.date").alias("author_date"),
        F.col("commit.author.name").alias("author_name"),
        F.col("commit.author.email").alias("author_email"),
        F.col("commit.message").alias("message"),
        F.col("commit.committer.date").alias("committer_date"),
        F.col("commit.committer.name").alias("committer_name"),
        F.col("html_url"),
        F.col("author.login").alias("login"),
        F.col("author.id").alias("author_id"),
    ]


STARGAZERS = EventResource(
    name="stargazers",
    key=lambda: F.col("user.id"),
    cursor=lambda: F.col("starred_at"),
    key_name="user_id",
    cursor_name="starred_at",
    columns=_star_columns,
)

FORKS = EventResource(
    name="forks",
    key=lambda: F.col("id"),
    cursor=lambda: F.col("created_at"),
    key_name="id",
    cursor_name="created_at",
    columns=_fork_columns,
)

COMMITS = EventResource(
    name="commits",
    key=lambda: F.col("sha"),
    cursor=lambda: F.col("commit.author.date"),
    key_name="sha",
    cursor_name="author_date",
    columns=_commit_columns,
)

EVENT_RESOURCES = {r.name: r for r in (STARGAZERS, FORKS, COMMITS)}


def run_start_values(
    keyed: DataFrame,
    initial_cursor: str | dt.datetime = DEFAULT_INITIAL_CURSOR,
    prior_cursors: DataFrame | None = None,
) -> DataFrame:
    """Start value of every (repo_id, load_id) run that landed a valid row.

    ``prior_cursors`` (repo_id, cursor) carries cursors saved by loads outside
    ``keyed``, as an hourly stream does between triggers.
    """
    initial = timestamp_literal(initial_cursor)
    valid = F.col("_key").isNotNull() & F.col("_cursor").isNotNull()
    per_run = keyed.where(valid).groupBy("repo_id", "load_id").agg(F.max("_cursor").alias("_run_max"))
    earlier = Window.partitionBy("repo_id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("_run_max").over(earlier), initial)
    if prior_cursors is not None:
        per_run = per_run.join(
            prior_cursors.select("repo_id", F.col("cursor").alias("_prior")), "repo_id", "left"
        )
        start = F.greatest(start, F.coalesce(F.col("_prior"), initial))
    return per_run.select(
        "repo_id",
        "load_id",
        F.greatest(start, initial).alias("_start_value"),
        "_run_max",
    )


def annotate_runs(
    keyed: DataFrame,
    initial_cursor: str | dt.datetime = DEFAULT_INITIAL_CURSOR,
    prior_cursors: DataFrame | None = None,
    prior_boundary: DataFrame | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Every landed row with its run's ``_start_value`` and its ``_outcome``.

    ``_outcome`` is kept, duplicate, late, null_key or null_cursor.
    Rows at or after their start value come one per (repo, key, cursor, run),
    with ``_copies`` counting that run's copies (see :func:`collapse_copies`).
    Other rows come one per landed row with ``_copies`` 1. ``_kept_load_id``
    is the run that kept the row's (repo, key, cursor), for candidates.
    ``prior_boundary`` (repo_id, _key, _cursor) lists rows loaded outside
    ``keyed`` at the prior cursor, which are duplicates here. ``starts`` may
    pass start values already computed by :func:`run_start_values`.
    """
    if starts is None:
        starts = run_start_values(keyed, initial_cursor, prior_cursors)
    starts = starts.select("repo_id", "load_id", "_start_value")
    joined = keyed.join(starts, ["repo_id", "load_id"], "left")
    status = (
        F.when(F.col("_key").isNull(), F.lit(NULL_KEY))
        .when(F.col("_cursor").isNull(), F.lit(NULL_CURSOR))
        .when(F.col("_cursor") < F.col("_start_value"), F.lit(LATE))
    )
    joined = joined.withColumn("_outcome", status)
    candidates = collapse_copies(joined.where(F.col("_outcome").isNull()))
    first_landing = Window.partitionBy("repo_id", "_key", "_cursor").orderBy("load_id")
    candidates = candidates.withColumn("_copy", F.row_number().over(first_landing)).withColumn(
        "_kept_load_id", F.first("load_id").over(first_landing)
    )
    if prior_boundary is not None:
        seen = prior_boundary.select("repo_id", "_key", "_cursor").distinct().withColumn("_seen", F.lit(True))
        candidates = candidates.join(seen, ["repo_id", "_key", "_cursor"], "left")
        already = F.coalesce(F.col("_seen"), F.lit(False))
    else:
        candidates = candidates.withColumn("_seen", F.lit(False))
        already = F.col("_seen")
    candidates = (
        candidates.withColumn("_outcome", F.when((F.col("_copy") == 1) & ~already, F.lit(KEPT)).otherwise(F.lit(DUPLICATE)))
        .withColumn("_kept_load_id", F.when(already, F.lit("")).otherwise(F.col("_kept_load_id")))
        .drop("_copy", "_seen")
    )
    others = joined.where(F.col("_outcome").isNotNull()).withColumn(
        "_kept_load_id", F.lit(None).cast("string")
    ).withColumn("_copies", F.lit(1).cast("bigint"))
    return candidates.unionByName(others)


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per landing: copies of a (repo, key, cursor) within one run become one row.

    The row keeps its earliest landed copy and counts the copies in
    ``_copies``. It is a partial-then-final aggregate, so a record landed a
    huge number of times shrinks on the map side. Ordering landings across
    runs then sees at most one row per run.
    """
    group = ["repo_id", "_key", "_cursor", "load_id"]
    payload = [c for c in rows.columns if c not in group and c != "fetched_at"]
    return rows.groupBy(*group).agg(
        F.min_by(F.struct(*payload), "fetched_at").alias("_row"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("_copies"),
    ).select(*group, "fetched_at", "_row.*", "_copies")


def kept_rows(
    keyed: DataFrame,
    columns: list[Column],
    names: list[str] | None = None,
    initial_cursor: str | dt.datetime = DEFAULT_INITIAL_CURSOR,
    prior_cursors: DataFrame | None = None,
    prior_boundary: DataFrame | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Loaded-table rows: ``columns`` of the landings that are kept, and their run as ``_load_id``.

    These are the rows :func:`annotate_runs` calls kept, without the fate of the
    others: the first landing of each (repo, key, cursor) among the rows at or after
    their run's start value. One partial-then-final aggregate finds them. ``names``
    picks some of the columns, and only their fields are read and shuffled.
    ``prior_cursors``, ``prior_boundary`` and ``starts`` are those of :func:`annotate_runs`.
    """
    if starts is None:
        starts = run_start_values(keyed, initial_cursor, prior_cursors)
    group = ["repo_id", "_key", "_cursor"]
    wanted = keyed.select(*columns)
    wanted_columns = [c for c, name in zip(columns, wanted.columns) if names is None or name in names]
    landings = keyed.where(F.col("_key").isNotNull() & F.col("_cursor").isNotNull()).select(
        *group, "load_id", "fetched_at", F.struct(*wanted_columns).alias("_row")
    )
    on_time = landings.join(starts.select("repo_id", "load_id", "_start_value"), ["repo_id", "load_id"], "left").where(
        F.coalesce(F.col("_cursor") >= F.col("_start_value"), F.lit(True))
    )
    landed_order = F.struct("load_id", F.col("fetched_at").isNull(), "fetched_at")
    kept = on_time.groupBy(*group).agg(F.min("load_id").alias("_load_id"), F.min_by("_row", landed_order).alias("_row"))
    if prior_boundary is not None:
        kept = kept.join(prior_boundary.select(*group), group, "left_anti")
    return kept.select("_row.*", "_load_id")


def prior_state(loaded: DataFrame, resource: EventResource) -> tuple[DataFrame, DataFrame]:
    """Saved cursors and boundary rows recovered from an already loaded table.

    The cursor of each repository is the largest loaded cursor, one aggregate
    over the loaded table, so no state lives outside the destination. Boundary
    rows are the loaded (repo, key, cursor) at that cursor, which a new run
    must not load again.
    """
    rows = loaded.select("repo_id", F.col(resource.key_name).alias("_key"), F.col(resource.cursor_name).alias("_cursor"))
    cursors = rows.groupBy("repo_id").agg(F.max("_cursor").alias("cursor"))
    boundary = rows.join(cursors.withColumnRenamed("cursor", "_cursor"), ["repo_id", "_cursor"]).select(
        "repo_id", "_key", "_cursor"
    )
    return cursors, boundary


def boundary_state(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cursors and boundary rows from stream-state rows (repo_id, _key, _cursor) of earlier triggers.

    Cursors only grow, so a repository's cursor is its largest recorded
    cursor, and its boundary rows are the recorded rows at that cursor.
    """
    cursors = state.groupBy("repo_id").agg(F.max("_cursor").alias("cursor"))
    boundary = state.join(cursors.withColumnRenamed("cursor", "_cursor"), ["repo_id", "_cursor"]).select(
        "repo_id", "_key", "_cursor"
    ).distinct()
    return cursors, boundary


def next_boundary_state(prior_boundary: DataFrame | None, kept: DataFrame, touched_only: bool = True) -> DataFrame:
    """Stream-state rows a trigger records: per repository, the rows at its new cursor.

    With ``touched_only`` only repositories this trigger loaded rows for are
    recorded, since earlier state keeps the rest. The first state written
    over an already loaded table records every repository instead.
    """
    touched = kept.select("repo_id").distinct()
    rows = kept
    if prior_boundary is not None:
        carried = prior_boundary.join(touched, "repo_id", "left_semi") if touched_only else prior_boundary
        rows = carried.unionByName(kept)
    newest = rows.groupBy("repo_id").agg(F.max("_cursor").alias("_cursor"))
    return rows.join(newest, ["repo_id", "_cursor"]).select("repo_id", "_key", "_cursor").distinct()


def incremental_filter(rows: DataFrame, cursor: Column, since: str | dt.datetime) -> DataFrame:
    """Rows whose cursor is at or after ``since``; null cursors are dropped."""
    return rows.where(cursor >= timestamp_literal(since))
