"""Streams equal the batch result, over one trigger or many, and across a stop and restart.

Each landed table is split into three files by run, landed one after another
into a folder the streams watch. The split is made up for the test; the rows
are the real landed rows.
"""

from __future__ import annotations

import os
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for
from repopulse.operators.sinks import Warehouse
from repopulse.plans.reference_sql import REFERENCE_SQL
from repopulse.sources.landed import LANDED_TABLES
from repopulse.streaming import refresh

CUTS = ("ld-2022", "ld-2024")


def land_part(source_dir: str, target_dir: str, part: int) -> None:
    bounds = ("",) + CUTS + ("ld-9999",)
    lo, hi = bounds[part], bounds[part + 1]
    for table in LANDED_TABLES:
        folder = f"{target_dir}/{table}.parquet"
        os.makedirs(folder, exist_ok=True)
        duckdb.sql(
            f"COPY (SELECT * FROM read_parquet('{source_dir}/{table}.parquet') "
            f"WHERE load_id >= '{lo}' AND load_id < '{hi}') TO '{folder}/part-{part}.parquet' (FORMAT parquet)"
        )
    time.sleep(1.1)


@pytest.fixture()
def landing(tmp_path, small_dir):
    target = str(tmp_path / "landing")
    land_part(small_dir, target, 0)
    land_part(small_dir, target, 1)
    return target


def test_hourly_refresh_restarts_and_equals_batch(spark, small_dir, landing, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "checkpoint")
    refresh.hourly_refresh(spark, landing, warehouse=wh, checkpoint=checkpoint, max_files_per_trigger=1)
    land_part(small_dir, landing, 2)
    state = refresh.hourly_refresh(spark, landing, warehouse=wh, checkpoint=checkpoint, max_files_per_trigger=1)
    assert_same(state, duck_for(small_dir), REFERENCE_SQL["hourly_refresh"])
    for mart in ("fct_star_growth_monthly", "fct_commit_trend", "fct_contributor_activity"):
        assert_same(spark.read.parquet(wh.mart(mart)), duck_for(small_dir), REFERENCE_SQL[mart])


def test_hourly_refresh_rerun_adds_nothing(spark, small_dir, landing, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    first = refresh.hourly_refresh(spark, landing, warehouse=wh, checkpoint=str(tmp_path / "a"))
    rows = sorted(tuple(r) for r in first.collect())
    again = refresh.hourly_refresh(spark, landing, warehouse=wh, checkpoint=str(tmp_path / "b"))
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_refresh_cuts_one_large_file_into_even_parts(spark):
    texts = spark.newSession().range(0, 400_000, 1, 1).select(F.lit("commits").alias("resource"), F.sha2(F.col("id").cast("string"), 512).alias("row"))
    kept = refresh.keep_in_even_parts(texts)
    largest = kept.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    kept.unpersist()
    assert largest < 200_000


def land_where(source_dir: str, target_dir: str, name: str, predicate: str) -> None:
    for table in LANDED_TABLES:
        folder = f"{target_dir}/{table}.parquet"
        os.makedirs(folder, exist_ok=True)
        duckdb.sql(
            f"COPY (SELECT * FROM read_parquet('{source_dir}/{table}.parquet') WHERE {predicate}) "
            f"TO '{folder}/{name}.parquet' (FORMAT parquet)"
        )
    time.sleep(1.1)


def test_stream_continues_a_bulk_load(spark, tmp_path):
    """Stars re-landed or late after the cut must meet the cursors of the bulk load, not the initial cursor."""
    from conftest import data_root
    from repopulse.plans import loads

    source = f"{data_root()}/sf0.1"
    cut = "ld-2024"
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    land_where(source, early, "part-0", f"load_id < '{cut}'")
    wh = Warehouse(str(tmp_path / "wh"))
    loads.load_stargazers(spark, early, warehouse=wh)
    # The first streamed trigger is a single run, which touches few repositories. Every other
    # repository's cursor must then reach the second trigger through the stream's own state.
    first_run = duckdb.sql(
        f"SELECT min(load_id) FROM read_parquet('{source}/stargazer_records.parquet') WHERE load_id >= '{cut}'"
    ).fetchall()[0][0]
    land_where(source, late, "part-1", f"load_id = '{first_run}'")
    land_where(source, late, "part-2", f"load_id > '{first_run}'")
    state = refresh.hourly_refresh(spark, late, warehouse=wh, checkpoint=str(tmp_path / "cp"), max_files_per_trigger=1)
    events = state.where("resource = 'stargazers'")
    expected = f"SELECT * FROM ({REFERENCE_SQL['hourly_refresh']}) WHERE resource = 'stargazers'"
    assert_same(events, duck_for(source), expected)
