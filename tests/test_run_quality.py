"""Failures kept up to date run by run equal checks of everything landed up to each run."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from repopulse.operators import sinks
from repopulse.plans import loads, run_quality
from repopulse.session import new_work_dir
from repopulse.sources import landed


def failures(rows, column: str, test: str) -> int:
    values = [r[column] for r in rows]
    if test == "not_null":
        return values.count(None)
    return sum(1 for value, times in Counter(values).items() if value is not None and times > 1)


def replay(spark, folder) -> set[tuple]:
    """Check every repository's rows anew after each of its runs."""
    sources = {
        "stargazers": loads.stargazer_rows(landed.stars(spark, folder)), "forks": loads.fork_rows(landed.forks(spark, folder)),
        "commits": loads.commit_rows(landed.commits(spark, folder)),
        "contributors": landed.contributor_lists(spark, folder).withColumnRenamed("load_id", "_load_id"),
        "weeks": landed.week_stats(spark, folder).selectExpr("repo_id", "fetched_at", "load_id AS _load_id", "week AS week_start"),
    }
    found = set()
    for source, columns in run_quality.CHECKED.items():
        per_repo = defaultdict(list)
        for row in sources[source].collect():
            per_repo[row["repo_id"]].append(row)
        for repo, rows in per_repo.items():
            before = Counter()
            for run in sorted({r["_load_id"] for r in rows}):
                now = [r for r in rows if r["_load_id"] <= run]
                if source in ("contributors", "weeks"):
                    newest = max(r["fetched_at"] for r in now)
                    now = [r for r in now if r["fetched_at"] == newest]
                for column, (places, unique) in columns.items():
                    for test in ("not_null", "unique")[:1 + unique]:
                        count = failures(now, column, test)
                        if count != before[column, test]:
                            found |= {(run, repo, *place.split("."), test, count, count - before[column, test]) for place in places}
                        before[column, test] = count
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_checks_after_each_run(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in run_quality.quality_by_run(spark, folder).collect()]
    assert len(rows) == len(set(rows)) > 0
    assert set(rows) == replay(spark, folder)


def test_later_runs_extend_the_stored_counts(spark, odd_dir, tmp_path):
    """Runs checked in three portions, one of them twice, give the figures of a single check."""
    runs = sorted({r[0] for name in landed.LANDED_TABLES if name != "landed_pages"
                   for r in spark.read.parquet(landed.table_path(odd_dir, name)).select("load_id").distinct().collect()})
    cuts = ["", runs[len(runs) // 3], runs[2 * len(runs) // 3], "~"]
    wh = sinks.Warehouse(new_work_dir(spark, "quality"))
    for part in (0, 1, 1, 2):
        folder = tmp_path / f"part{part}"
        if not folder.exists():
            for name in landed.LANDED_TABLES:
                rows = spark.read.parquet(landed.table_path(odd_dir, name))
                rows.where((rows.load_id >= cuts[part]) & (rows.load_id < cuts[part + 1])).write.parquet(landed.table_path(str(folder), name))
        found = run_quality.quality_by_run(spark, str(folder), warehouse=wh)
    assert {tuple(r) for r in found.collect()} == replay(spark, odd_dir)
