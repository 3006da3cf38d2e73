"""A second load into the same warehouse keeps what the first one stored, and an empty one changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.operators.incremental import COMMITS, FORKS, STARGAZERS
from repopulse.plans import contributor_versions, loads, reports, storage
from repopulse.session import new_work_dir
from repopulse.sources import landed


@pytest.fixture
def warehouse(spark):
    return sinks.Warehouse(new_work_dir(spark, "second"))


@pytest.fixture(scope="module")
def halves(spark, small_dir, tmp_path_factory):
    """Two landing folders: runs up to the middle run of the commits, and later ones."""
    runs = sorted(r["load_id"] for r in spark.read.parquet(f"{small_dir}/commit_records.parquet").select("load_id").collect())
    run = runs[len(runs) // 2]
    folders = []
    for sign in ("<=", ">"):
        folder = str(tmp_path_factory.mktemp("landing"))
        for table in landed.LANDED_TABLES:
            rows = spark.read.parquet(f"{small_dir}/{table}.parquet").where(f"load_id {sign} '{run}'")
            if table == "stargazer_records":  # made-up faults: some stars lose their time
                rows = rows.withColumn("starred_at", F.expr("if(day(fetched_at) < 6, NULL, starred_at)"))
            rows.write.parquet(f"{folder}/{table}.parquet")
        folders.append(folder)
    return folders


@pytest.mark.parametrize("resource", [STARGAZERS, FORKS, COMMITS], ids=lambda r: r.name)
def test_empty_landing_adds_nothing(spark, small_dir, warehouse, resource):
    rows = {"stargazers": landed.stars, "forks": landed.forks, "commits": landed.commits}[resource.name](spark, small_dir)
    assert loads.load_events(spark, rows.limit(0), resource, warehouse, loads.INITIAL).count() == 0
    stored = loads.load_events(spark, rows, resource, warehouse, loads.INITIAL).count()
    again = loads.load_events(spark, rows.limit(0), resource, warehouse, loads.INITIAL)
    assert again.count() == stored > 0 and set(again.columns) >= {"repo_id", "_load_id"}


def test_one_large_run_is_written_by_many_tasks(spark, warehouse):
    path = warehouse.raw("events")
    sinks.append_runs(spark.range(20_000).selectExpr("id", "'ld-2024010100' AS _load_id"), path)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 2 * 20_000 / len(sizes)


def test_quarantine_keeps_earlier_rows(spark, halves, warehouse):
    expected = [reports.rejected_records(spark, folder).agg({"rows": "sum"}).first()[0] for folder in halves]
    for folder in (*halves, halves[1]):
        reports.rejected_records(spark, folder, warehouse).count()
    stored = [spark.read.parquet(warehouse.raw(f"{name}__quarantine")).count() for name in ("stargazers", "forks", "commits")
              if sinks.table_exists(spark, warehouse.raw(f"{name}__quarantine"))]
    assert min(expected) > 0 and sum(stored) == sum(expected)


def test_commit_months_grow(spark, small_dir, halves, warehouse):
    for folder in (*halves, halves[1]):
        months = storage.partitioned_commits(spark, folder, warehouse=warehouse)
    assert Counter(map(tuple, months.collect())) == Counter(map(tuple, storage.partitioned_commits(spark, small_dir).collect()))


@pytest.mark.parametrize("resume_from", ["ld-2019010100", "ld-2024060100", "ld-2030010100"])
def test_resumed_loads_equal_one_load(spark, small_dir, warehouse, resume_from):
    rows = [r.asDict() for r in reports.resume_event_loads(spark, small_dir, resume_from, warehouse=warehouse).collect()]
    whole = {(r["resource"], r["repo_id"]): r for r in reports.cursor_state(spark, small_dir).collect() if r["loaded_rows"]}
    assert {(r["resource"], r["repo_id"]): (r["stored_before"] + r["added"], r["cursor"]) for r in rows} == {
        key: (r["loaded_rows"], r["cursor"]) for key, r in whole.items()
    }
    for r in rows:
        assert r["start_value"] <= r["cursor"] and (r["stored_before"] or r["start_value"] == dt.datetime(2021, 10, 1))
    again = reports.resume_event_loads(spark, small_dir, resume_from, warehouse=warehouse)
    assert again.agg({"added": "sum"}).first()[0] == 0
    saved = reports.cursor_state(spark, small_dir, warehouse=warehouse).where("loaded_rows > 0")
    assert {(r["resource"], r["repo_id"]): r for r in saved.collect()} == whole


def history(rows: list) -> Counter:
    """Versions found by walking through each repository's lists."""
    out = []
    for repo, group in groupby(sorted(rows, key=lambda r: (r["repo_id"], r["fetched_at"])), key=lambda r: r["repo_id"]):
        current: dict[int, tuple] = {}
        for at, members in groupby(group, key=lambda r: r["fetched_at"]):
            new: dict[int, int | None] = {}
            for m in members:
                if m["id"] is not None:
                    known = new.get(m["id"])
                    new[m["id"]] = max((c for c in (known, m["contributions"]) if c is not None), default=None)
            for person in [p for p, (count, _) in current.items() if p not in new or new[p] != count]:
                count, since = current.pop(person)
                out.append((repo, person, count, since, at))
            for person, count in new.items():
                current.setdefault(person, (count, at))
        out += [(repo, person, count, since, None) for person, (count, since) in current.items()]
    return Counter(out)


def test_contributor_history_list_by_list(spark, warehouse):
    """Made-up lists: people come, change, leave and return; one list is anonymous, one changes nothing."""
    lists = [
        {1: [3], 2: [None]}, {1: [3], 2: [None], 3: [1, 4, None]}, {1: [5], 3: [4]}, {None: [9]}, {1: [5], 2: [7]}, {1: [5], 2: [7]}, {2: [7], 3: [4]},
    ]
    rows = [
        (repo, person, count, dt.datetime(2024, 1, 1 + n), f"ld-202401{1 + n:02}00")
        for repo in (7, 8) for n, members in enumerate(lists[repo - 7:]) for person, counts in members.items() for count in counts
    ]
    table = spark.createDataFrame(rows, "repo_id bigint, id bigint, contributions bigint, fetched_at timestamp, load_id string")
    expected = history([r.asDict() for r in table.collect()])
    whole = contributor_versions.extend_history(spark, table, sinks.Warehouse(new_work_dir(spark, "whole")))
    assert Counter(map(tuple, whole.collect())) == expected
    for low, high in ((0, 2), (2, 3), (3, 5), (3, 5), (5, 9)):
        part = table.where(f"day(fetched_at) > {low} AND day(fetched_at) <= {high}")
        found = contributor_versions.extend_history(spark, part, warehouse)
    assert Counter(map(tuple, found.collect())) == expected


def test_contributor_history_of_landed_lists(spark, small_dir):
    rows = [r.asDict() for r in landed.contributor_lists(spark, small_dir).collect()]
    assert Counter(map(tuple, contributor_versions.contributor_history(spark, small_dir).collect())) == history(rows)
