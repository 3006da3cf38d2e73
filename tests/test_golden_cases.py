"""Hand-built cases: year boundaries, ties, gaps, null owners, bad pages, incremental loads, drift.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.plans import loads, marts, reports, staging

STAR_DDL = (
    "repo_id bigint, starred_at timestamp, user struct<id: bigint, login: string, avatar_url: string, "
    "html_url: string, type: string>, fetched_at timestamp, load_id string"
)
FORK_DDL = (
    "id bigint, repo_id bigint, full_name string, created_at timestamp, owner struct<id: bigint, login: string, "
    "type: string>, license struct<key: string, name: string>, mirror_url string, topics array<string>, "
    "fetched_at timestamp, load_id string"
)
T = dt.datetime


def stars(spark, rows, load_id="ld-2022010100", fetched=T(2022, 1, 2)):
    data = [(1, ts, (uid, f"u{uid}", None, None, "User"), fetched, load_id) for uid, ts in rows]
    return spark.createDataFrame(data, STAR_DDL)


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_star_growth_year_boundary_tie_and_gap(spark):
    rows = [(2, T(2021, 10, 1)), (3, T(2021, 10, 31, 23, 59, 59)), (4, T(2021, 12, 31, 23, 59, 59)),
            (5, T(2022, 1, 1)), (6, T(2022, 1, 1))]
    stg = staging.stg_stargazers(loads.stargazer_rows(stars(spark, rows)))
    monthly = marts.star_growth(stg, marts.MONTH)
    assert collect(monthly, "star_year", "star_year_month", "total_stars", "cumulative_stars") == [
        (2021, "2021-10", 2, 2), (2021, "2021-12", 1, 3), (2022, "2022-01", 2, 5)]
    yearly = marts.star_growth(stg, marts.YEAR)
    assert collect(yearly, "star_year", "total_stars", "cumulative_stars") == [(2021, 3, 3), (2022, 2, 5)]


def test_fork_growth_counts_owners_not_forks(spark):
    data = [
        (101, 1, "a/x", T(2021, 10, 5), (11, "o11", "User"), None, None, None, T(2022, 3, 1), "ld-2022030100"),
        (102, 1, "b/x", T(2021, 10, 20), (11, "o11", "User"), None, None, None, T(2022, 3, 1), "ld-2022030100"),
        (103, 1, "c/x", T(2021, 11, 2), None, None, None, None, T(2022, 3, 1), "ld-2022030100"),
        (104, 1, "d/x", T(2022, 2, 1), (12, "o12", "User"), None, None, None, T(2022, 3, 1), "ld-2022030100"),
    ]
    stg = staging.stg_forks(loads.fork_rows(spark.createDataFrame(data, FORK_DDL)))
    assert collect(marts.fork_growth(stg, marts.MONTH), "fork_year_month", "total_forks", "cumulative_forks") == [
        ("2021-10", 2, 2), ("2021-11", 0, 2), ("2022-02", 1, 3)]
    assert collect(marts.fork_growth(stg, marts.YEAR), "fork_year", "total_forks", "cumulative_forks") == [
        (2021, 2, 2), (2022, 1, 3)]


def test_commit_activity_zero_week_sunday_and_saturday(spark):
    weeks = spark.createDataFrame(
        [(1, T(2024, 1, 10), "ld-2024011000", 1703376000, 3, [0, 2, 0, 1, 0, 0, 0]),
         (1, T(2024, 1, 10), "ld-2024011000", 1703980800, 0, [0, 0, 0, 0, 0, 0, 0]),
         (1, T(2024, 1, 10), "ld-2024011000", 1704585600, 5, [4, 0, 0, 0, 0, 0, 1])],
        "repo_id bigint, fetched_at timestamp, load_id string, week bigint, total bigint, days array<bigint>",
    )
    current = loads.week_rows(weeks, with_days=True)
    assert loads.week_day_rows(current).count() == 21
    trend = marts.commit_trend(staging.stg_commit_activity(current))
    assert collect(trend, "week_start", "weekly_commits", "cumulative_commits") == [
        ("2023-12-24", 3, 3), ("2023-12-31", 0, 3), ("2024-01-07", 5, 8)]
    daily = marts.commit_activity_daily(
        staging.stg_commit_activity(current), staging.stg_commit_activity_days(loads.week_day_rows(current))
    )
    assert collect(daily, "week_start", "day_index", "day_name", "commits") == [
        ("2024-01-07", 0, "Sunday", 4), ("2024-01-07", 6, "Saturday", 1),
        ("2023-12-24", 1, "Monday", 2), ("2023-12-24", 3, "Wednesday", 1)]


def contributors(spark, rows, fetched=T(2024, 1, 1)):
    return spark.createDataFrame(
        [(1, fetched, "ld-2024010100", i, login, None, None, "User", c) for i, login, c in rows],
        "repo_id bigint, fetched_at timestamp, load_id string, id bigint, login string, avatar_url string, "
        "html_url string, type string, contributions bigint",
    )


def test_leaderboard_breaks_ties_by_id(spark):
    lists = contributors(spark, [(23, "cy", 7), (21, "ada", 50), (22, "bo", 7)])
    board = marts.contributor_activity(staging.stg_contributors(loads.contributor_rows(lists)))
    assert [r["contributor_id"] for r in board.collect()] == [21, 22, 23]


def test_snapshot_defaults_and_contributor_total(spark):
    snaps = spark.createDataFrame(
        [(1, "o/r", T(2024, 1, 2, 3, 4, 5, 678900), "ld-2024010203", 5, 4, None, None, None, None)],
        "repo_id bigint, full_name string, fetched_at timestamp, load_id string, stargazers_count bigint, "
        "forks_count bigint, watchers_count bigint, open_issues_count bigint, size bigint, archived boolean",
    )
    lists = contributors(spark, [(23, "cy", 7), (21, "ada", 50), (22, "bo", 7)])
    row = loads.overview_rows(snaps, loads.list_top_sums(lists)).first()
    assert (row["stars"], row["forks"], row["watchers"], row["open_issues"], row["size_kb"], row["total_commits"]) == (
        5, 4, 0, 0, 0, 64)
    assert row["snapshot_date"] == T(2024, 1, 2, 3, 4, 5)
    empty = lists.limit(0)
    assert loads.overview_rows(snaps, loads.list_top_sums(empty)).first()["total_commits"] == 0


def test_commit_without_account_is_kept(spark):
    data = [("a" * 40, 1, "https://code.example/c/1", None,
             ("msg", ("Ann", "ann@example.test", T(2022, 5, 1)), ("Ann", "ann@example.test", T(2022, 5, 1))),
             T(2022, 5, 2), "ld-2022050200")]
    ddl = (
        "sha string, repo_id bigint, html_url string, author struct<id: bigint, login: string, type: string>, "
        "commit struct<message: string, author: struct<name: string, email: string, date: timestamp>, "
        "committer: struct<name: string, email: string, date: timestamp>>, fetched_at timestamp, load_id string"
    )
    row = loads.commit_rows(spark.createDataFrame(data, ddl)).first()
    assert row["login"] is None and row["author_id"] is None and row["author_name"] == "Ann"


def test_incremental_loads_in_sequence(spark):
    g1 = [(2, T(2021, 10, 1)), (3, T(2021, 10, 31, 23, 59, 59)), (4, T(2021, 12, 31, 23, 59, 59)),
          (5, T(2022, 1, 1)), (6, T(2022, 1, 1))]
    load1 = g1 + [(1, T(2021, 9, 30, 23, 59, 59))]
    load2 = load1 + [(7, T(2022, 1, 1)), (8, T(2021, 11, 15)), (3, T(2022, 3, 5))]
    landed_rows = (
        stars(spark, load1, "ld-2022010100")
        .unionByName(stars(spark, load2, "ld-2022030600"))
        .unionByName(stars(spark, load2, "ld-2022030700"))
    )
    kept = loads.stargazer_rows(landed_rows)
    per_run = {r["_load_id"]: r["n"] for r in kept.groupBy("_load_id").agg(F.count("*").alias("n")).collect()}
    assert per_run == {"ld-2022010100": 5, "ld-2022030600": 2}
    assert sorted(collect(kept.where(F.col("_load_id") == "ld-2022030600"), "user_id")) == [(3,), (7,)]
    restars = kept.groupBy("user_id").count().where("count > 1")
    assert collect(restars, "user_id", "count") == [(3, 2)]
    yearly = marts.star_growth(staging.stg_stargazers(kept), marts.YEAR)
    assert collect(yearly, "star_year", "total_stars", "cumulative_stars") == [(2021, 3, 3), (2022, 4, 7)]
    ann = loads.annotated(landed_rows, loads.inc.STARGAZERS)
    assert ann.where("_outcome = 'kept'").agg(F.max("_cursor")).first()[0] == T(2022, 3, 5)


def test_schema_drift_widens_and_splits_clashes(spark, tmp_path):
    path = str(tmp_path / "drift")
    sinks.append_evolving(spark, spark.createDataFrame([(1, 10)], "id bigint, size bigint"), path)
    out = sinks.append_evolving(
        spark, spark.createDataFrame([(2, "big", True)], "id bigint, size string, archived boolean"), path
    )
    rows = sorted(collect(out, "id", "size", "size__v_text", "archived"))
    assert rows == [(1, 10, None, None), (2, None, "big", True)]


def test_quality_checks_flag_repeats_per_repository(spark):
    lists = contributors(spark, [(21, "ada", 50), (21, "ada", 50), (None, None, None)])
    stg = {
        "stg_stargazers": staging.stg_stargazers(loads.stargazer_rows(stars(spark, [(2, T(2022, 1, 1))]))),
        "stg_commits": spark.createDataFrame([(1, 1, "Ann", "a@x", "ann", T(2022, 1, 1))],
                                             "repo_id bigint, author_id bigint, author_name string, "
                                             "author_email string, login string, committer_date timestamp"),
        "stg_contributors": staging.stg_contributors(loads.contributor_rows(lists)),
        "stg_forks": spark.createDataFrame([], "fork_id bigint, repo_id bigint, owner_login string, "
                                               "owner_id bigint, created_at timestamp"),
    }
    mart = {
        "fct_contributor_activity": marts.contributor_activity(stg["stg_contributors"]),
        "fct_commit_trend": spark.createDataFrame([(1, None, 0, 0)], "repo_id bigint, week_start string, "
                                                  "weekly_commits bigint, cumulative_commits bigint"),
    }
    found = {(r["model"], r["column"], r["test"]): r["failures"] for r in reports.quality_checks(stg, mart).collect()}
    assert len(found) == 12
    assert found[("stg_contributors", "contributor_id", "unique")] == 1
    assert found[("stg_contributors", "contributor_id", "not_null")] == 1
    assert found[("stg_contributors", "number_contributions", "not_null")] == 1
    assert found[("fct_commit_trend", "week_start", "not_null")] == 1
    assert found[("stg_stargazers", "user_id", "unique")] == 0


def test_replacing_a_repository_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "lists")
    ddl = "repo_id bigint, id bigint, contributions bigint"
    sinks.replace_per_repository(spark.createDataFrame([(1, 10, 5), (2, 20, 6), (3, 30, 7)], ddl), path, buckets=2)
    newer = spark.createDataFrame([(2, 21, 9)], ddl)
    sinks.replace_per_repository(newer, path, buckets=2)
    sinks.replace_per_repository(newer, path, buckets=2)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("repo_id", "id", "contributions").collect())
    assert rows == [(1, 10, 5), (2, 21, 9), (3, 30, 7)]


def test_merging_runs_replaces_only_their_rows(spark, tmp_path):
    path = str(tmp_path / "events")
    ddl = "repo_id bigint, v bigint, _load_id string"
    sinks.append_runs(spark.createDataFrame([(1, 1, "ld-2024010100"), (1, 2, "ld-2024010200")], ddl), path)
    retry = spark.createDataFrame([(1, 3, "ld-2024010200"), (1, 4, "ld-2024010300")], ddl)
    sinks.merge_runs(spark, retry, path)
    sinks.merge_runs(spark, retry, path)
    rows = sorted((r["v"], r["_load_id"]) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "ld-2024010100"), (3, "ld-2024010200"), (4, "ld-2024010300")]


def test_bus_factor_matches_direct_ranking(spark, tmp_path):
    import math
    import os

    # Made-up contributor lists: ties, a repeated id, zero counts and a repository whose counts are all zero.
    lists = {
        1: [(1, 50), (2, 30), (3, 30), (4, 10), (4, 10), (5, 0)],
        2: [(7, 3), (8, 3), (9, 3), (10, 3)],
        3: [(11, 0), (12, 0)],
        4: [(13, 1)],
    }
    rows = [(repo, T(2024, 1, 1), "ld-2024010100", i, f"u{i}", None, None, "User", c)
            for repo, people in lists.items() for i, c in people]
    landing = tmp_path / "landing"
    os.makedirs(landing)
    spark.createDataFrame(
        rows, "repo_id bigint, fetched_at timestamp, load_id string, id bigint, login string, avatar_url string, "
              "html_url string, type string, contributions bigint",
    ).write.parquet(str(landing / "contributor_fetches.parquet"))
    from repopulse.plans import repo_analytics

    got = {r["repo_id"]: (r["contributors"], r["total_contributions"], r["bus_factor"], r["top_share"])
           for r in repo_analytics.contributor_bus_factor(spark, str(landing)).collect()}
    for repo, people in lists.items():
        counts = sorted({i: c for i, c in people}.values(), reverse=True)
        total = sum(counts)
        running, factor = 0, None
        for rank, c in enumerate(counts, 1):
            running += c
            if running >= 0.5 * total:
                factor = rank
                break
        share = counts[0] / total if total else None
        assert got[repo][:3] == (len(counts), total, factor)
        assert (got[repo][3] is None and share is None) or math.isclose(got[repo][3], share)
