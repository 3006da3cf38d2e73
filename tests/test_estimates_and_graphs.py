"""Jobs whose output is an estimate, a sample or a graph, checked against exact brute-force answers."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.plans import bot_classifier, commit_analytics, repo_analytics, reports
from repopulse.sources import landed

FOLDERS = ["small_dir", "odd_dir"]


def commit_rows(spark, folder):
    return landed.commits(spark, folder).select(
        "sha", "repo_id", "load_id", "fetched_at",
        F.col("author.id").alias("author_id"), F.col("commit.author.email").alias("email"),
        F.col("commit.committer.date").alias("committed"),
    ).collect()


def first_landing(rows):
    best = {}
    for r in rows:
        if r["sha"] not in best or (r["load_id"], r["fetched_at"]) < (best[r["sha"]]["load_id"], best[r["sha"]]["fetched_at"]):
            best[r["sha"]] = r
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_stargazer_estimates_within_bounds(spark, request, folder):
    landing = request.getfixturevalue(folder)
    exact = {
        (r["repo_id"], r["m"]): r["n"]
        for r in repo_analytics.distinct_stars(landed.stars(spark, landing))
        .groupBy("repo_id", F.date_format("starred_at", "yyyy-MM").alias("m"))
        .agg(F.countDistinct("user_id").alias("n")).collect()
    }
    approx = {(r["repo_id"], r["star_month"]): r["approx_users"]
              for r in repo_analytics.approx_distinct_stargazers_monthly(spark, landing).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_lag_quantiles_within_rank_bounds(spark, request, folder):
    landing = request.getfixturevalue(folder)
    lags = defaultdict(list)
    for r in landed.commits(spark, landing).select(
        "repo_id", ((F.unix_micros("fetched_at") - F.unix_micros("commit.committer.date")) / 1e6).alias("lag")
    ).collect():
        lags[r["repo_id"]].append(r["lag"])
    got = {r["repo_id"]: r for r in commit_analytics.approx_landing_lag_quantiles(spark, landing).collect()}
    for repo, values in lags.items():
        present = sorted(v for v in values if v is not None)
        assert got[repo]["n"] == len(values)
        n = len(present)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert present[lo - 1] <= got[repo][col] <= present[hi - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_committers_bounds(spark, request, folder):
    landing = request.getfixturevalue(folder)
    firsts = first_landing(commit_rows(spark, landing))
    n = len(firsts)
    exact = Counter(r["author_id"] for r in firsts.values() if r["author_id"] is not None)
    got = {r["author_id"]: r["approx_commits"] for r in commit_analytics.approx_top_committers(spark, landing).collect()}
    for author, c in exact.items():
        if c >= n / 1000:
            assert author in got
    for author, est in got.items():
        assert exact[author] >= n / 2000
        assert abs(est - exact[author]) <= n / 4000


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_sizes_membership_and_repeatability(spark, request, folder):
    landing = request.getfixturevalue(folder)
    firsts = first_landing(commit_rows(spark, landing))
    per_repo = Counter(r["repo_id"] for r in firsts.values())
    sample = commit_analytics.sample_commits_per_repo(spark, landing, seed=3).collect()
    shas = [r["sha"] for r in sample]
    assert len(shas) == len(set(shas))
    assert Counter(r["repo_id"] for r in sample) == {repo: min(100, c) for repo, c in per_repo.items()}
    assert all(firsts[r["sha"]]["repo_id"] == r["repo_id"] for r in sample)
    again = commit_analytics.sample_commits_per_repo(spark, landing, seed=3).collect()
    assert sorted(shas) == sorted(r["sha"] for r in again)
    other = commit_analytics.sample_commits_per_repo(spark, landing, seed=4).collect()
    assert sorted(shas) != sorted(r["sha"] for r in other)


def union_find_people(firsts):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in firsts.values():
        nodes = []
        if r["author_id"] is not None:
            nodes.append(("id", r["author_id"]))
        if r["email"] is not None:
            nodes.append(("email", unicodedata.normalize("NFC", r["email"].strip(" ").lower())))
        for node in nodes:
            find(node)
        if len(nodes) == 2:
            a, b = find(nodes[0]), find(nodes[1])
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        ids = sorted(v for k, v in members if k == "id")
        person = str(ids[0]) if ids else min(v for k, v in members if k == "email")
        for kind, value in members:
            out[(kind, str(value))] = person
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_resolution_matches_union_find(spark, request, folder):
    landing = request.getfixturevalue(folder)
    expected = union_find_people(first_landing(commit_rows(spark, landing)))
    got = {(r["identity_kind"], r["identity"]): r["person"]
           for r in commit_analytics.contributor_identity_resolution(spark, landing).collect()}
    assert got == expected


def test_forecast_matches_least_squares(spark, small_dir):
    per_month = Counter()
    for r in repo_analytics.distinct_stars(landed.stars(spark, small_dir)).select(
        "repo_id", F.trunc(F.to_date("starred_at"), "month").alias("m")
    ).collect():
        per_month[(r["repo_id"], r["m"])] += 1
    got = {(r["repo_id"], r["target_month"]): r["predicted_cumulative"]
           for r in repo_analytics.forecast_star_growth(spark, small_dir).collect()}
    repos = {repo for repo, _ in per_month}
    checked = 0
    for repo in repos:
        months = sorted(m for rp, m in per_month if rp == repo)
        first, last = months[0], months[-1]
        index = (last.year - first.year) * 12 + last.month - first.month
        series, total = [], 0
        for i in range(index + 1):
            y, mo = divmod(first.month - 1 + i, 12)
            total += per_month.get((repo, first.replace(year=first.year + y, month=mo + 1)), 0)
            series.append(total)
        tail = series[-12:]
        if len(tail) < 3:
            assert not any(k[0] == repo for k in got)
            continue
        xs = np.arange(len(tail)) - (len(tail) - 1)
        b, a = np.polyfit(xs, np.array(tail, dtype=float), 1)
        for h in (1, 2, 3):
            y, mo = divmod(last.month - 1 + h, 12)
            key = (repo, f"{last.year + y:04d}-{mo + 1:02d}")
            assert got[key] == pytest.approx(a + b * h, rel=1e-6, abs=1e-6)
            checked += 1
    assert checked > 0


def test_bot_classifier_holds_out_well(spark, small_dir, medium_dir):
    result = bot_classifier.holdout_accuracy(spark, medium_dir)
    assert result["accuracy"] >= 0.95
    assert result["test_bots"] == 0 or result["bot_recall"] >= 0.75
    flagged = bot_classifier.classify_bot_committers(spark, small_dir)
    assert set(flagged.columns) == {"email", "commits", "bot_score", "is_bot"}


def test_row_ids_are_stable_and_distinct(spark, small_dir):
    first = {(r["repo_id"], r["fetched_at"], r["week"]): r["_row_id"]
             for r in reports.week_row_ids(spark, small_dir).collect()}
    assert len(set(first.values())) == len(first)
    subset = landed.week_stats(spark, small_dir).limit(50)
    from repopulse.operators.normalize import week_row_id
    for r in subset.select("repo_id", "fetched_at", "week", week_row_id().alias("_row_id")).collect():
        assert first[(r["repo_id"], r["fetched_at"], r["week"])] == r["_row_id"]


def test_child_rows_point_to_their_week(spark, small_dir, tmp_path):
    from repopulse.operators.sinks import Warehouse
    from repopulse.plans import loads

    wh = Warehouse(str(tmp_path / "wh"))
    weeks = loads.load_commit_activity(spark, small_dir, warehouse=wh)
    days = spark.read.parquet(wh.raw("commit_activity__days"))
    assert weeks.select("repo_id", "week").distinct().count() == weeks.count()
    assert days.join(weeks, days["_parent_id"] == weeks["_row_id"], "left_anti").count() == 0
    non_null = landed.week_stats(spark, small_dir).join(
        loads.latest_fetch(landed.week_stats(spark, small_dir)).select("repo_id", "fetched_at").distinct(),
        ["repo_id", "fetched_at"], "left_semi",
    ).where(F.col("days").isNotNull()).select(F.sum(F.size("days"))).first()[0]
    assert days.count() == non_null


def _leaves(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}__{k}" if prefix else k
        if isinstance(v, dict):
            yield from _leaves(v, path)
        elif not isinstance(v, list):
            yield path, v


@pytest.mark.parametrize("folder", FOLDERS)
def test_star_growth_percentiles_within_rank_bounds(spark, request, folder):
    landing = request.getfixturevalue(folder)
    per_month = defaultdict(Counter)
    for r in repo_analytics.distinct_stars(landed.stars(spark, landing)).select(
        "repo_id", F.date_format("starred_at", "yyyy-MM").alias("m")
    ).collect():
        per_month[r["m"]][r["repo_id"]] += 1
    got = {r["star_month"]: r for r in repo_analytics.star_growth_percentiles_monthly(spark, landing).collect()}
    assert got.keys() == per_month.keys()
    for month, gains in per_month.items():
        values = sorted(gains.values())
        n = len(values)
        assert got[month]["repos"] == n and got[month]["max_new_stars"] == values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[month][col] <= values[hi - 1]
