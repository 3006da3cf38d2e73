"""Growth marts refreshed by change equal a full rebuild and leave untouched periods alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import assert_same, duck_for
from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.plans import growth_refresh, marts, reports
from repopulse.session import new_work_dir
from repopulse.sources import landed


@pytest.fixture
def warehouse(spark):
    return sinks.Warehouse(new_work_dir(spark, "growth"))


def stored_figures(spark, warehouse, name):
    return Counter(map(tuple, spark.read.parquet(warehouse.mart(name)).drop("_period").collect()))


@pytest.mark.parametrize("refresh_from", ["ld-2023060100", "ld-2026010100", "ld-2030010100"])
def test_changed_figures_equal_reference(spark, small_dir, warehouse, refresh_from):
    changed = growth_refresh.refresh_changed_marts(spark, small_dir, refresh_from, warehouse=warehouse)
    assert_same(changed, duck_for(small_dir), growth_refresh.CHANGED_FIGURES_SQL.format(refresh_from=refresh_from))
    assert growth_refresh.refresh_changed_marts(spark, small_dir, warehouse=warehouse).isEmpty()
    rebuilt = sinks.Warehouse(new_work_dir(spark, "rebuilt"))
    reports.full_backfill(spark, small_dir, warehouse=rebuilt)
    for name, (resource, grain) in growth_refresh.GROWTH_MARTS.items():
        prefix, at, counted = marts.COUNTED[resource]
        whole = marts.growth(spark.read.parquet(rebuilt.raw(resource)), at, counted, grain, prefix)
        assert stored_figures(spark, warehouse, name) == Counter(map(tuple, whole.collect()))


def star(run: str, user: int, at: str) -> str:
    return f"SELECT 'ld-{run}' load_id, timestamp'{at}' fetched_at, 1L repo_id, {user}L u, timestamp'{at}' starred_at"


def test_only_periods_from_the_change_on_are_written(spark, small_dir, warehouse):
    def stars(*rows):  # made-up stars in the landed columns
        user = landed.stars(spark, small_dir).schema["user"].dataType
        made = spark.sql(" UNION ALL ".join(rows))
        return made.withColumn("user", F.from_json(F.to_json(F.struct(F.col("u").alias("id"))), user)).drop("u")

    forks = landed.forks(spark, small_dir).limit(0)
    first = stars(*[star("2024060100", n, f"2024-0{n}-05") for n in range(1, 6)])
    assert growth_refresh.refresh_growth(spark, first, forks, warehouse).count() == 6
    path = warehouse.mart("fct_star_growth_monthly")

    def files():
        return {name: sorted(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if name.startswith("_period")}

    before = files()
    late = stars(star("2024070100", 9, "2024-03-20"), star("2024070100", 1, "2024-01-05"))
    changed = growth_refresh.refresh_growth(spark, late, forks, warehouse).where("mart LIKE '%monthly'").orderBy("period").collect()
    assert [tuple(r)[2:] for r in changed] == [
        ("2024-03", 1, 2, 3, 4), ("2024-04", 1, 1, 4, 5), ("2024-05", 1, 1, 5, 6),
    ]
    after = files()
    assert {name for name in before if before[name] != after[name]} == {f"_period=2024-0{n}" for n in (3, 4, 5)}


def test_a_stopped_refresh_is_completed(spark, small_dir, warehouse):
    stars, forks = landed.stars(spark, small_dir), landed.forks(spark, small_dir)
    growth_refresh.refresh_growth(spark, stars, forks, warehouse)
    name = "fct_star_growth_yearly"
    # A mart as a full rebuild leaves it, from before the last events came in.
    whole = spark.read.parquet(warehouse.mart(name)).drop("_period").checkpoint()
    sinks.overwrite_table(whole.withColumn("cumulative_stars", F.expr("if(star_year > 2023, 0L, cumulative_stars)")), warehouse.mart(name))
    changed = growth_refresh.refresh_growth(spark, stars, forks, warehouse)
    assert changed.count() == whole.where("star_year > 2023").count() > 0
    assert stored_figures(spark, warehouse, name) == Counter(map(tuple, whole.collect()))
