"""Response bodies that parse only in part, and replacements that leave nothing behind."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import spark_rows
from repopulse.operators import sinks
from repopulse.plans import loads
from repopulse.session import configure

PAGE = "page_id bigint, load_id string, page_no int, resource string, status int, body string"
WEEKS = "repo_id bigint, fetched_at timestamp, load_id string, week bigint, total bigint, days array<bigint>"
SUNDAY = 1704585600


def week_fetch(spark, repo: int, day: int, total: int, days: list[int] | None):
    return spark.createDataFrame([(repo, dt.datetime(2024, 1, day), f"ld-202401{day:02}00", SUNDAY, total, days)], WEEKS)


def test_weeks_replace_their_daily_rows_and_never_newer_ones(spark, tmp_path):
    configure(spark)
    wh = sinks.Warehouse(str(tmp_path))

    def stored() -> tuple[list, int]:
        weeks = spark.read.parquet(wh.raw("commit_activity")).select("repo_id", "total")
        return spark_rows(weeks)[1], spark.read.parquet(wh.raw("commit_activity__days")).count()

    loads.replace_weeks(week_fetch(spark, 1, 10, 7, [1] * 7).union(week_fetch(spark, 2, 10, 7, [1] * 7)), wh)
    assert stored() == ([(1, 7), (2, 7)], 14)
    loads.replace_weeks(week_fetch(spark, 1, 12, 9, None), wh)
    assert stored() == ([(1, 9), (2, 7)], 7)
    loads.replace_weeks(week_fetch(spark, 1, 11, 8, [1] * 7), wh)  # arrives late
    assert stored() == ([(1, 9), (2, 7)], 7)


def test_numbers_survive_a_narrower_column(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.append_evolving(spark, spark.createDataFrame([(1, 10)], "id bigint, size bigint"), path)
    out = sinks.append_evolving(spark, spark.createDataFrame([(2, 3.7), (3, 4.0)], "id bigint, size double"), path)
    assert spark_rows(out.select("id", "size", "size__v_double"))[1] == [(1, 10, None), (2, None, 3.7), (3, 4, None)]
