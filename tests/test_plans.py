"""Physical plans keep the work in the JVM, prune and push down, and limit before shuffling."""

from __future__ import annotations

from repopulse.plans import commit_analytics, marts, repo_analytics, reports, staging, storage


def plan_text(df) -> str:
    """The physical plan with whole schemas; Spark cuts them at 100 characters otherwise."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_in_the_plan(spark, small_dir):
    stg = reports.staging_from_landed(spark, small_dir)
    for df in marts.build_marts(stg).values():
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_growth_aggregates_before_the_shuffle(spark, small_dir):
    stg = reports.staging_from_landed(spark, small_dir)
    text = plan_text(marts.star_growth(stg["stg_stargazers"], marts.MONTH))
    assert "partial_count" in text


def test_start_time_scan_prunes_month_partitions(spark, small_dir):
    df = storage.pruned_incremental_scan(spark, small_dir, since="2024-03-15 00:00:00")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(commit_month" in text and "2024-03" in text
    assert "PushedFilters" in text and "committer_date" in text


def test_nested_cursor_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(reports.commits_since(spark, small_dir, "2024-01-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(commit.author.date), GreaterThanOrEqual(commit.author.date" in text


def test_column_pruning_reads_only_needed_fields(spark, small_dir):
    text = plan_text(commit_analytics.commit_hour_weekday_heatmap(spark, small_dir))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "message" not in read_schema and "html_url" not in read_schema


def test_loaded_commits_shuffle_once_and_read_only_staged_columns(spark, small_dir):
    text = plan_text(staging.commits_view(spark, small_dir))
    assert "committer_date" in text and "message" not in text and "html_url" not in text
    shuffles = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("_key" in line for line in shuffles) == 1


def test_top_k_limits_each_group_before_the_shuffle(spark, small_dir):
    for df in (repo_analytics.top_growing_repos_monthly(spark, small_dir),
               commit_analytics.sample_commits_per_repo(spark, small_dir)):
        assert "WindowGroupLimit" in plan_text(df)


def test_clustered_files_cover_disjoint_user_ranges(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from repopulse.operators.sinks import Warehouse

    wh = Warehouse(str(tmp_path / "wh"))
    storage.clustered_stargazers(spark, small_dir, warehouse=wh)
    stored = spark.read.parquet(wh.raw("stargazers_by_user"))
    ranges = sorted(
        (r["lo"], r["hi"])
        for r in stored.groupBy(F.input_file_name().alias("f")).agg(
            F.min("user_id").alias("lo"), F.max("user_id").alias("hi")
        ).where(F.col("lo").isNotNull()).collect()
    )
    assert len(ranges) > 1
    assert all(hi < next_lo for (_, hi), (next_lo, _) in zip(ranges, ranges[1:]))


def test_commits_are_stored_one_partition_per_month(spark, small_dir, tmp_path):
    import os

    from repopulse.operators.sinks import Warehouse

    wh = Warehouse(str(tmp_path / "wh"))
    counts = storage.partitioned_commits(spark, small_dir, warehouse=wh)
    folders = {d for d in os.listdir(wh.raw("commits_by_month")) if d.startswith("commit_month=")}
    months = {r["commit_month"] for r in counts.collect()}
    assert folders == {f"commit_month={m}" for m in months if m is not None} | (
        {"commit_month=__HIVE_DEFAULT_PARTITION__"} if None in months else set()
    )


def single_partition_feeds(text: str) -> list[str]:
    """The operator directly below every single-partition exchange in a plan."""
    lines = text.split("\n")
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_daily_counts_are_never_broadcast_to_their_weeks(spark, small_dir):
    stg = reports.staging_from_landed(spark, small_dir)
    text = plan_text(marts.commit_activity_daily(stg["stg_commit_activity"], stg["stg_commit_activity_days"]))
    assert any("SortMergeJoin [_row_id" in line for line in text.split("\n"))


def test_weekly_statistics_are_never_broadcast_to_commits(spark, small_dir):
    text = plan_text(commit_analytics.reconcile_weekly_commits(spark, small_dir))
    assert any("SortMergeJoin [repo_id" in line and "day" in line for line in text.split("\n"))
