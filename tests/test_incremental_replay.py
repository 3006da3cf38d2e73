"""The set-based load equals a literal run-by-run replay of the load rule.

The replay below walks the runs of each repository in order, keeps a cursor
and a set of loaded (key, cursor) pairs, and applies the rule row by row. The
set-based Spark load must keep exactly the same (repository, key, cursor, run)
rows.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from repopulse.operators import incremental as inc
from repopulse.plans import loads
from repopulse.sources import landed

INITIAL = pd.Timestamp("2021-10-01 00:00:00")


def replay(rows: pd.DataFrame, initial: pd.Timestamp = INITIAL) -> set[tuple]:
    """Kept (repo_id, key, cursor, load_id) by applying the load rule one run at a time."""
    kept: set[tuple] = set()
    for repo, repo_rows in rows.groupby("repo_id"):
        cursor = None
        loaded: set[tuple] = set()
        for run, run_rows in sorted(repo_rows.groupby("load_id"), key=lambda kv: kv[0]):
            start = max(cursor, initial) if cursor is not None else initial
            in_run: set[tuple] = set()
            for key, cur in zip(run_rows["key"], run_rows["cursor"]):
                if pd.isna(key) or pd.isna(cur) or cur < start:
                    continue
                if (key, cur) in loaded or (key, cur) in in_run:
                    continue
                in_run.add((key, cur))
                kept.add((repo, key, cur, run))
            loaded |= in_run
            if loaded:
                cursor = max(c for _, c in loaded)
    return kept


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


RESOURCES = {
    "stargazers": ("stargazer_records", inc.STARGAZERS),
    "forks": ("fork_records", inc.FORKS),
    "commits": ("commit_records", inc.COMMITS),
}


@pytest.mark.parametrize("resource", sorted(RESOURCES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_set_based_load_equals_replay(spark, request, resource, folder):
    landing = request.getfixturevalue(folder)
    table, res = RESOURCES[resource]
    rows = landed.read_landed(spark, landing, table)
    keyed = res.keyed(rows).select("repo_id", "load_id", F.col("_key").alias("key"), F.col("_cursor").alias("cursor"))
    frame = pd.DataFrame([r.asDict() for r in keyed.collect()], columns=["repo_id", "load_id", "key", "cursor"])
    frame["cursor"] = frame["cursor"].map(_naive)
    expected = replay(frame)

    ann = inc.annotate_runs(res.keyed(rows))
    got = {
        (r["repo_id"], r["_key"], _naive(r["_cursor"]), r["load_id"])
        for r in ann.where(F.col("_outcome") == inc.KEPT).select("repo_id", "_key", "_cursor", "load_id").collect()
    }
    assert got == expected
    kept = inc.kept_rows(res.keyed(rows), [F.col("repo_id"), F.col("_key"), F.col("_cursor")]).collect()
    assert len(kept) == len(expected)
    assert {(r["repo_id"], r["_key"], _naive(r["_cursor"]), r["_load_id"]) for r in kept} == expected


def test_replaying_a_load_adds_nothing(spark, small_dir, tmp_path):
    from repopulse.operators.sinks import Warehouse

    wh = Warehouse(str(tmp_path / "wh"))
    first = loads.load_stargazers(spark, small_dir, warehouse=wh).count()
    again = loads.load_stargazers(spark, small_dir, warehouse=wh).count()
    assert first == again > 0


def test_initial_cursor_parameter(spark, small_dir):
    rows = landed.stars(spark, small_dir)
    early = loads.stargazer_rows(rows, dt.datetime(2015, 1, 1)).count()
    late = loads.stargazer_rows(rows, "2030-01-01 00:00:00").count()
    assert late == 0 and early >= loads.stargazer_rows(rows).count()


def replay_cursors(rows: pd.DataFrame, initial: pd.Timestamp = INITIAL) -> dict[tuple, pd.Timestamp]:
    """Cursor each repository holds after each of its runs that landed a valid row."""
    out = {}
    for repo, repo_rows in rows.groupby("repo_id"):
        cursor = initial
        for run, run_rows in sorted(repo_rows.groupby("load_id"), key=lambda kv: kv[0]):
            valid = run_rows.dropna(subset=["key", "cursor"])
            if valid.empty:
                continue
            kept = valid[valid["cursor"] >= cursor]
            if not kept.empty:
                cursor = max(cursor, kept["cursor"].max())
            out[(repo, run)] = cursor
    return out


def test_cursor_history_equals_replay(spark, odd_dir, tmp_path):
    from repopulse.operators.sinks import Warehouse

    wh = Warehouse(str(tmp_path / "wh"))
    loads.load_stargazers(spark, odd_dir, warehouse=wh)
    rows = inc.STARGAZERS.keyed(landed.stars(spark, odd_dir)).select(
        "repo_id", "load_id", F.col("_key").alias("key"), F.col("_cursor").alias("cursor")
    )
    frame = pd.DataFrame([r.asDict() for r in rows.collect()], columns=["repo_id", "load_id", "key", "cursor"])
    frame["cursor"] = frame["cursor"].map(_naive)
    expected = replay_cursors(frame)
    got = {
        (r["repo_id"], r["_load_id"]): _naive(r["cursor_after_run"])
        for r in spark.read.parquet(wh.raw("stargazers__cursor_history")).collect()
    }
    assert got == expected
