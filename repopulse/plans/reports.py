"""Load reports and data-quality checks.

Every report is one or two aggregations over the annotated load (see
:func:`repopulse.plans.loads.annotated`), the loaded tables, or the landed
tables. They run as partial-then-final hash aggregates. Nothing is
collected to the driver except the schema, which names the columns to
profile.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.operators.normalize import flatten_structs, path_column, struct_paths, unnest_child_table, week_row_id
from repopulse.plans import loads, marts, staging
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed

INITIAL = inc.DEFAULT_INITIAL_CURSOR


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_together(tasks: list) -> list:
    """Run independent Spark jobs from separate driver threads so their stages share the cluster.

    Each task is a zero-argument callable. The results come back in order,
    and the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _event_tables(spark: SparkSession, landed_dir: str) -> dict[str, DataFrame]:
    return {
        "stargazers": landed.stars(spark, landed_dir),
        "forks": landed.forks(spark, landed_dir),
        "commits": landed.commits(spark, landed_dir),
    }


# ---------------------------------------------------------------- column checks


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column and nested field path, in one pass.

    A leaf counts as null when any struct above it is null. ``rows`` is the
    table's row count.
    """
    paths = [p for p, _ in struct_paths(df.schema)]
    aggs = [F.count_if(path_column(p).isNull()).alias(f"c{i}") for i, p in enumerate(paths)]
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[
        F.struct(F.lit(".".join(p)).alias("column"), F.col(f"c{i}").alias("nulls"))
        for i, p in enumerate(paths)
    ])
    return counts.select(F.inline(entries), "rows").select(
        "column", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")
    )


def repeated_values(df: DataFrame, column: str, within: str | None = "repo_id") -> DataFrame:
    """Distinct non-null values of ``column`` occurring in more than one row (per ``within``)."""
    keys = [within, column] if within else [column]
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys).count().where(F.col("count") > 1)
        .select(column).distinct()
    )


def _check_rows(model: str, df: DataFrame, not_null: list[str], unique: list[str]) -> list[DataFrame]:
    out = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        for c in not_null:
            out.append(counts.select(
                F.lit(model).alias("model"), F.lit(c).alias("column"), F.lit("not_null").alias("test"),
                F.col(c).cast("bigint").alias("failures"),
            ))
    for c in unique:
        out.append(repeated_values(df, c).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(model).alias("model"), F.lit(c).alias("column"), F.lit("unique").alias("test"), "failures",
        ))
    return out


def quality_checks(stg: dict[str, DataFrame], mart: dict[str, DataFrame]) -> DataFrame:
    """The twelve declared column checks over staging models and marts."""
    checks = [
        ("stg_stargazers", stg["stg_stargazers"], ["user_id", "starred_at"], ["user_id"]),
        ("stg_commits", stg["stg_commits"], ["author_name"], []),
        ("stg_contributors", stg["stg_contributors"], ["contributor_id", "number_contributions"], ["contributor_id"]),
        ("stg_forks", stg["stg_forks"], ["fork_id"], ["fork_id"]),
        ("fct_contributor_activity", mart["fct_contributor_activity"], ["contributor_id"], ["contributor_id"]),
        ("fct_commit_trend", mart["fct_commit_trend"], ["week_start"], []),
    ]
    frames = []
    for model, df, nn, uq in checks:
        frames.extend(_check_rows(model, df, nn, uq))
    return _union(frames)


def staging_from_landed(spark: SparkSession, landed_dir: str, initial_cursor=INITIAL) -> dict[str, DataFrame]:
    """The six staging models computed straight from a landing folder."""
    weeks = loads.week_rows(landed.week_stats(spark, landed_dir), with_days=True)
    return {
        "stg_stargazers": staging.staged_stargazers(spark, landed_dir, initial_cursor),
        "stg_forks": staging.staged_forks(spark, landed_dir, initial_cursor),
        "stg_commits": staging.staged_commits(spark, landed_dir, initial_cursor),
        "stg_contributors": staging.stg_contributors(loads.contributor_rows(landed.contributor_lists(spark, landed_dir))),
        "stg_commit_activity": staging.stg_commit_activity(weeks),
        "stg_commit_activity_days": staging.stg_commit_activity_days(loads.week_day_rows(weeks)),
    }


#: Marts that the column checks read.
CHECKED_MARTS = ("fct_contributor_activity", "fct_commit_trend")


def quality_report(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    """Rebuild the marts that have checks, then run the twelve column checks on them and the staging models."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "quality_report"))
    stg = staging_from_landed(spark, landed_dir)
    built = marts.build_marts(stg)
    run_together([lambda name=name: sinks.overwrite_table(built[name], wh.mart(name)) for name in CHECKED_MARTS])
    return quality_checks(stg, {name: spark.read.parquet(wh.mart(name)) for name in CHECKED_MARTS})


def commit_null_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Null profile of every column and nested field of the landed commits."""
    return null_profile(landed.commits(spark, landed_dir))


def repeated_commit_shas(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Shas landed in more than one row, with their row count and number of runs."""
    return (
        landed.commits(spark, landed_dir)
        .groupBy("sha")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("load_id").alias("runs"))
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- load outcomes


def rejected_records(
    spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Landed event rows a load must reject (null key or cursor), counted per run and repository.

    The rejected rows themselves are kept, whole and with their run, in a
    quarantine table per resource.
    """
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "quarantine_bad_records"))
    frames = []
    for name, rows in _event_tables(spark, landed_dir).items():
        res = inc.EVENT_RESOURCES[name]
        reason = F.when(res.key().isNull(), F.lit(inc.NULL_KEY)).when(res.cursor().isNull(), F.lit(inc.NULL_CURSOR))
        rejected = rows.select(
            "repo_id", reason.alias("reason"), F.to_json(F.struct(*rows.columns)).alias("record"),
            F.col("load_id").alias("_load_id"),
        ).where(F.col("reason").isNotNull())
        path = wh.raw(f"{name}__quarantine")
        sinks.merge_runs(spark, rejected, path, grain=wh.run_grain, identity=["repo_id", "reason", "record"])
        frames.append(
            rejected.groupBy(F.col("_load_id").alias("load_id"), "repo_id", "reason").count()
            .select(F.lit(name).alias("resource"), "load_id", "repo_id", "reason", F.col("count").alias("rows"))
        )
    return _union(frames)


def lost_late_records(spark: SparkSession, landed_dir: str, initial_cursor=INITIAL) -> DataFrame:
    """Records dropped as late by every run that landed them and never kept by any run."""
    configure(spark)
    frames = []
    for name, rows in _event_tables(spark, landed_dir).items():
        ann = loads.annotated(rows, inc.EVENT_RESOURCES[name], initial_cursor)
        kept = ann.where(F.col("_outcome") == inc.KEPT).select("repo_id", "_key", "_cursor")
        late = ann.where(F.col("_outcome") == inc.LATE).join(kept, ["repo_id", "_key", "_cursor"], "left_anti")
        first = F.min(F.struct("load_id", "_start_value"))
        frames.append(
            late.groupBy("repo_id", "_key", "_cursor").agg(first.alias("f")).select(
                F.lit(name).alias("resource"), "repo_id", F.col("_key").cast("string").alias("record_key"),
                F.col("_cursor").alias("cursor"), F.col("f.load_id").alias("first_load_id"),
                F.col("f._start_value").alias("start_value"),
            )
        )
    return _union(frames)


def restar_report(spark: SparkSession, landed_dir: str, initial_cursor=INITIAL) -> DataFrame:
    """Users with more than one loaded star on the same repository."""
    configure(spark)
    kept = loads.stargazer_rows(landed.stars(spark, landed_dir), initial_cursor, ["repo_id", "user_id", "starred_at"])
    return (
        kept.groupBy("repo_id", "user_id")
        .agg(F.count(F.lit(1)).alias("stars"), F.min("starred_at").alias("first_starred_at"),
             F.max("starred_at").alias("last_starred_at"))
        .where(F.col("stars") > 1)
    )


def cursor_state(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Each repository's saved cursor per incremental resource, with its loaded row count.

    Both come from the loaded tables of ``warehouse``, or else from the rows that a load of the
    landing folder keeps. Repositories that landed valid rows but loaded none have the initial cursor.
    """
    configure(spark)
    frames = []
    for name, rows in _event_tables(spark, landed_dir).items():
        res = inc.EVENT_RESOURCES[name]
        path = warehouse.raw(name) if warehouse else None
        if path and sinks.table_exists(spark, path):
            loaded = spark.read.parquet(path)
        else:
            loaded = loads.event_rows(rows, res, initial_cursor, ["repo_id", res.cursor_name])
        saved = loaded.groupBy("repo_id").agg(F.max(res.cursor_name).alias("cursor"), F.count("*").alias("loaded_rows"))
        valid = rows.where(res.key().isNotNull() & res.cursor().isNotNull()).select("repo_id").distinct()
        frames.append(valid.join(saved, "repo_id", "full").select(
            F.lit(name).alias("resource"), "repo_id", F.coalesce("cursor", inc.timestamp_literal(initial_cursor)).alias("cursor"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        ))
    return _union(frames)


def boundary_duplicates(spark: SparkSession, landed_dir: str, initial_cursor=INITIAL) -> DataFrame:
    """Stars landing exactly at their repository's start value that an earlier run already loaded."""
    configure(spark)
    ann = loads.annotated(landed.stars(spark, landed_dir), inc.STARGAZERS, initial_cursor)
    at_boundary = ann.where(
        (F.col("_outcome").isin(inc.KEPT, inc.DUPLICATE))
        & (F.col("_cursor") == F.col("_start_value"))
        & (F.col("_kept_load_id") < F.col("load_id"))
    )
    return at_boundary.groupBy("load_id", "repo_id", F.col("_key").alias("user_id"), F.col("_cursor").alias("starred_at")).agg(
        F.sum("_copies").cast("bigint").alias("copies")
    )


def backfill_rows(keyed: DataFrame, initial_cursor=INITIAL) -> DataFrame:
    """All valid landings at or after the initial cursor, one per (repo, key, cursor), as one run.

    Each (repo, key, cursor) keeps its first landing through a
    partial-then-final ``min_by``, so many copies of one record shrink before
    the shuffle.
    """
    valid = (
        F.col("_key").isNotNull() & F.col("_cursor").isNotNull()
        & (F.col("_cursor") >= inc.timestamp_literal(initial_cursor))
    )
    group = ["repo_id", "_key", "_cursor"]
    payload = [c for c in keyed.columns if c not in group]
    return keyed.where(valid).groupBy(*group).agg(
        F.min_by(F.struct(*payload), F.struct("load_id", "fetched_at")).alias("_row")
    ).select(*group, "_row.*")


def save_load_state(spark: SparkSession, wh: sinks.Warehouse, resource: inc.EventResource, last_run: str) -> DataFrame:
    """Save what later loads continue from: the cursors and boundary rows of a raw table filled up to ``last_run``.

    Returns each repository's number of ``rows`` and ``cursor``.
    """
    stored = spark.read.parquet(wh.raw(resource.name))
    boundary = inc.prior_state(stored, resource)[1].withColumn("_until_run", F.lit(last_run))
    sinks.rewrite_partitioned(boundary, wh.raw(f"{resource.name}__stream_state"), "_until_run")
    per_repo = stored.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(resource.cursor_name).alias("cursor")
    )
    sinks.overwrite_table(
        per_repo.select("repo_id", "cursor", F.col("rows").alias("loaded_rows")), wh.raw(f"{resource.name}__cursor")
    )
    return per_repo


def full_backfill(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Rebuild the event tables from every landed record as one run; report recovered rows.

    Replaces the event tables as a whole, with everything later loads continue from:
    cursors, boundary rows and monthly counts. Then reports per resource and
    repository how many rows the rebuild holds and how many of them the
    run-by-run load had lost.
    """
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "full_backfill"))

    def rebuild(name: str, rows: DataFrame) -> DataFrame:
        res = inc.EVENT_RESOURCES[name]
        keyed = res.keyed(rows)
        rebuilt = backfill_rows(keyed, initial_cursor)
        if res is inc.FORKS:
            table, topics = loads.forks_and_topics(
                rebuilt.select(*loads.fork_columns(), F.col("load_id").alias("_load_id"))
            )
            sinks.rewrite_runs(topics, wh.raw("forks__topics"), grain=wh.run_grain)
        else:
            table = rebuilt.select(*res.columns(), F.col("load_id").alias("_load_id"))
        sinks.rewrite_runs(table, wh.raw(name), grain=wh.run_grain)
        stored = spark.read.parquet(wh.raw(name))
        per_repo = save_load_state(spark, wh, res, rows.agg(F.max("load_id")).first()[0])
        if name in marts.COUNTED:
            prefix, ts, counted = marts.COUNTED[name]
            counts = marts.period_counts(stored, ts, counted, prefix, keys=("repo_id", "_load_id"))
            sinks.rewrite_runs(counts, wh.raw(f"{name}__month_deltas"), grain=wh.run_grain)
        kept = inc.kept_rows(keyed, [F.col("repo_id")], initial_cursor=initial_cursor)
        kept_per_repo = kept.groupBy("repo_id").agg(F.count(F.lit(1)).alias("kept"))
        return per_repo.join(kept_per_repo, "repo_id", "left").select(
            F.lit(name).alias("resource"), "repo_id", "rows",
            (F.col("rows") - F.coalesce(F.col("kept"), F.lit(0))).alias("recovered"),
        )

    # The three resources write disjoint tables, so they are rebuilt together.
    return _union(run_together([
        lambda name=name, rows=rows: rebuild(name, rows) for name, rows in _event_tables(spark, landed_dir).items()
    ]))


# ---------------------------------------------------------------- whole loads


def replaced_load_report(replaced: dict[str, DataFrame]) -> DataFrame:
    """Load report rows of replaced resources: everything landed is kept, nothing rejected or late."""
    frames = []
    for name, rows in replaced.items():
        frames.append(rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("landed")).select(
            "load_id", F.lit(name).alias("resource"), "landed", F.col("landed").alias("kept"),
            F.lit(0).cast("bigint").alias("rejected"), F.lit(0).cast("bigint").alias("late"),
        ))
    return _union(frames)


def event_load_report(
    landed_rows: DataFrame, resource: inc.EventResource, loaded: DataFrame, initial_cursor=INITIAL
) -> DataFrame:
    """Landed, kept, rejected and late rows per run of one event resource.

    Kept rows are counted in the written table. Late rows need only the
    per-run start values, a small table, not the full de-duplicating
    annotation.
    """
    keyed = resource.keyed(landed_rows)
    invalid = F.col("_key").isNull() | F.col("_cursor").isNull()
    starts = inc.run_start_values(keyed, initial_cursor).select("repo_id", "load_id", "_start_value")
    landed_counts = keyed.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(invalid).alias("rejected")
    )
    late = (
        keyed.where(~invalid).join(starts, ["repo_id", "load_id"])
        .where(F.col("_cursor") < F.col("_start_value"))
        .groupBy("load_id").agg(F.count(F.lit(1)).alias("late"))
    )
    kept = loaded.groupBy(F.col("_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("kept"))
    return (
        landed_counts.join(kept, "load_id", "left").join(late, "load_id", "left")
        .select("load_id", F.lit(resource.name).alias("resource"), "landed",
                F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"), "rejected",
                F.coalesce("late", F.lit(0)).cast("bigint").alias("late"))
    )


def load_all(
    spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse, initial_cursor=INITIAL
) -> DataFrame:
    """Load all six resources into ``warehouse`` and return the load report (unwritten).

    The six loads read and write disjoint tables, so they run together.
    """
    run_together([
        lambda: loads.load_stargazers(spark, landed_dir, initial_cursor, warehouse),
        lambda: loads.load_forks(spark, landed_dir, initial_cursor, warehouse),
        lambda: loads.load_commits(spark, landed_dir, initial_cursor, warehouse),
        lambda: loads.load_contributors(spark, landed_dir, warehouse),
        lambda: loads.load_commit_activity(spark, landed_dir, warehouse),
        lambda: loads.load_repo_overview(spark, landed_dir, warehouse),
    ])
    frames = [
        event_load_report(rows, inc.EVENT_RESOURCES[name], spark.read.parquet(warehouse.raw(name)), initial_cursor)
        for name, rows in _event_tables(spark, landed_dir).items()
    ]
    replaced = {
        "contributors": landed.contributor_lists(spark, landed_dir),
        "commit_activity": landed.week_stats(spark, landed_dir),
        "repo_overview": landed.snapshots(spark, landed_dir),
    }
    return _union(frames).unionByName(replaced_load_report(replaced))


def load_all_resources(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Load all six resources run by run and return the per-run load report of all loads, kept as ``loads``."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "load_all_resources"))
    report = load_all(spark, landed_dir, wh, initial_cursor)
    sinks.merge_runs(spark, report, wh.raw("loads"), "load_id", wh.run_grain, identity=["resource"])
    return spark.read.parquet(wh.raw("loads")).select(*report.columns)


def resume_event_loads(
    spark: SparkSession, landed_dir: str, resume_from: str = "ld-2026010100", initial_cursor=INITIAL,
    warehouse: sinks.Warehouse | None = None,
) -> DataFrame:
    """Load events in two steps, runs before ``resume_from`` and the rest, and report what the second step added.

    The second load finds its start values in the warehouse alone. One row per resource and
    repository with stored rows: its rows and largest cursor after the first load, the rows the
    second one added, and its largest cursor at the end.
    """
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "resume_event_loads"))

    def resume(name: str, rows: DataFrame) -> DataFrame:
        resource = inc.EVENT_RESOURCES[name]

        def load(part: DataFrame, *columns: str) -> DataFrame:
            """Stored rows and largest cursor of every repository; one small row each, kept as they are now."""
            stored = loads.load_events(spark, part, resource, wh, initial_cursor)
            return stored.groupBy("repo_id").agg(
                F.count("*").alias(columns[0]), F.max(resource.cursor_name).alias(columns[1])
            ).checkpoint()

        before = load(rows.where(F.col("load_id") < resume_from), "stored_before", "start_value")
        after = load(rows.where(F.col("load_id") >= resume_from), "stored", "cursor")
        stored_before = F.coalesce("stored_before", F.lit(0)).cast("bigint")
        return after.join(before, "repo_id", "left").select(
            F.lit(name).alias("resource"), "repo_id", stored_before.alias("stored_before"),
            F.coalesce("start_value", inc.timestamp_literal(initial_cursor)).alias("start_value"),
            (F.col("stored") - stored_before).alias("added"), "cursor",
        )

    return _union(run_together([
        lambda name=name, rows=rows: resume(name, rows) for name, rows in _event_tables(spark, landed_dir).items()
    ]))


def staging_from_warehouse(spark: SparkSession, wh: sinks.Warehouse) -> dict[str, DataFrame]:
    """The six staging models over the loaded raw tables, published as views."""
    weeks = spark.read.parquet(wh.raw("commit_activity"))
    days = spark.read.parquet(wh.raw("commit_activity__days"))
    models = {
        "stg_stargazers": staging.stg_stargazers(spark.read.parquet(wh.raw("stargazers"))),
        "stg_forks": staging.stg_forks(spark.read.parquet(wh.raw("forks"))),
        "stg_commits": staging.stg_commits(spark.read.parquet(wh.raw("commits"))),
        "stg_contributors": staging.stg_contributors(spark.read.parquet(wh.raw("contributors"))),
        "stg_commit_activity": staging.stg_commit_activity(weeks),
        "stg_commit_activity_days": staging.stg_commit_activity_days(days),
    }
    for name, df in models.items():
        sinks.publish_view(df, name)
    return models


def rebuild_marts(spark: SparkSession, wh: sinks.Warehouse, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish staging views over the raw tables, overwrite the seven marts, report row counts.

    ``counts`` may supply maintained monthly star and fork counts for the
    growth marts (see :func:`repopulse.plans.marts.build_marts`).
    """
    built = marts.build_marts(staging_from_warehouse(spark, wh), counts)
    run_together([lambda df=df, name=name: sinks.overwrite_table(df, wh.mart(name)) for name, df in built.items()])
    return _union([
        spark.read.parquet(wh.mart(name)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name in built
    ])


def refresh_marts(
    spark: SparkSession, landed_dir: str, initial_cursor=INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Load the raw tables, rebuild staging views and all seven marts, report each mart's rows."""
    configure(spark)
    wh = warehouse or sinks.Warehouse(new_work_dir(spark, "refresh_marts"))
    load_all(spark, landed_dir, wh, initial_cursor)
    return rebuild_marts(spark, wh)


# ---------------------------------------------------------------- normalisation jobs


def flatten_commits(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed commits with every nested field as a ``a__b`` column."""
    return flatten_structs(landed.commits(spark, landed_dir))


def week_day_children(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Daily counts of every weekly statistics row as child rows."""
    weeks = landed.week_stats(spark, landed_dir)
    return unnest_child_table(weeks, "days", ["repo_id", "fetched_at", "week"])


def week_row_ids(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Stable row id of every weekly statistics row."""
    return landed.week_stats(spark, landed_dir).select(
        "repo_id", "fetched_at", "week", F.col("load_id").alias("_load_id"), week_row_id().alias("_row_id")
    )


def commits_since(spark: SparkSession, landed_dir: str, since: str | dt.datetime = INITIAL) -> DataFrame:
    """Landed commits whose author date is at or after ``since``."""
    rows = landed.commits(spark, landed_dir).select(
        "sha", "repo_id", F.col("commit.author.date").alias("author_date"), "load_id"
    )
    return inc.incremental_filter(rows, F.col("author_date"), since)

