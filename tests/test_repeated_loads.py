"""Loads that continue an existing warehouse equal one load of everything."""

from __future__ import annotations

import pytest

from conftest import spark_rows
from repopulse.operators.sinks import Warehouse
from repopulse.plans import loads, marts, reports
from repopulse.streaming import refresh
from test_streaming import land_where

#: Runs before and after a cut, and one run's rows in two files.
BY_RUN = ["load_id < 'ld-2023'", "load_id >= 'ld-2023'"]
BY_ROW = ["repo_id % 2 = 0", "repo_id % 2 = 1"]


def land_apart(source: str, root, predicates: list[str]) -> list[str]:
    folders = [str(root / f"part-{i}") for i in range(len(predicates))]
    for folder, predicate in zip(folders, predicates):
        land_where(source, folder, "part", predicate)
    return folders


@pytest.mark.parametrize("load", [
    loads.load_stargazers, loads.load_forks, loads.load_commits, loads.load_repo_overview,
])
@pytest.mark.parametrize("predicates", [BY_RUN, BY_ROW], ids=["later runs", "split runs"])
def test_loads_into_one_warehouse_add_up(spark, small_dir, tmp_path, load, predicates):
    together = spark_rows(load(spark, small_dir, warehouse=Warehouse(str(tmp_path / "all"))))
    wh = Warehouse(str(tmp_path / "parts"))
    folders = land_apart(small_dir, tmp_path, predicates)
    for folder in folders:
        loaded = load(spark, folder, warehouse=wh)
    assert spark_rows(loaded) == together
    assert spark_rows(load(spark, folders[-1], warehouse=wh)) == together  # a retry adds nothing


def test_growth_marts_keep_bulk_loaded_history(spark, small_dir, tmp_path):
    early, late = land_apart(small_dir, tmp_path, BY_RUN)
    wh = Warehouse(str(tmp_path / "wh"))
    loads.load_stargazers(spark, early, warehouse=wh)
    loads.load_forks(spark, early, warehouse=wh)
    refresh.hourly_refresh(spark, late, warehouse=wh, checkpoint=str(tmp_path / "checkpoint"))
    for mart, whole in (
        ("fct_star_growth_monthly", marts.star_growth_monthly), ("fct_fork_growth_yearly", marts.fork_growth_yearly)
    ):
        assert spark_rows(spark.read.parquet(wh.mart(mart))) == spark_rows(whole(spark, small_dir))


def test_stream_continues_a_backfill(spark, small_dir, tmp_path):
    early, late = land_apart(small_dir, tmp_path, BY_RUN)
    wh = Warehouse(str(tmp_path / "wh"))
    loads.load_stargazers(spark, small_dir, warehouse=wh)  # later months that the backfill has to remove
    reports.full_backfill(spark, early, warehouse=wh).collect()
    assert spark.read.parquet(wh.raw("stargazers")).where("_load_id >= 'ld-2023'").isEmpty()
    forks, topics = (spark.read.parquet(wh.raw(t)) for t in ("forks", "forks__topics"))
    assert forks.where("_row_id is null").isEmpty()
    assert not topics.isEmpty() and topics.join(forks, topics["_parent_id"] == forks["_row_id"], "left_anti").isEmpty()
    refresh.hourly_refresh(spark, late, warehouse=wh, checkpoint=str(tmp_path / "checkpoint"))
    stars = spark.read.parquet(wh.raw("stargazers"))
    assert not stars.where("_load_id >= 'ld-2023'").isEmpty()
    assert spark_rows(spark.read.parquet(wh.mart("fct_star_growth_monthly"))) == spark_rows(
        marts.growth(stars, "starred_at", "user_id", marts.MONTH, "star")
    )
