"""The fact table holds every loaded event, and lookups by either key skip most of its files."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck_for
from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.plans import storage
from repopulse.plans.reference_sql import REFERENCE_SQL

ACTIVITY_SQL = f"""
SELECT 'star' AS activity, repo_id, user_id, starred_at AS event_at, user_id::VARCHAR AS event_key
FROM ({REFERENCE_SQL["load_stargazers"]})
UNION ALL SELECT 'fork', repo_id, owner__id, created_at, id::VARCHAR FROM ({REFERENCE_SQL["load_forks"]})
UNION ALL SELECT 'commit', repo_id, author_id, author_date, sha FROM ({REFERENCE_SQL["load_commits"]})
"""


def share_of_files_read(table, key: str) -> float:
    """The mean share of files whose range of ``key`` includes a row's key."""
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    values = [r[0] for r in table.where(F.col(key).isNotNull()).select(key).distinct().collect()]
    hits = sum(r["lo"] is not None and r["lo"] <= v <= r["hi"] for v in values for r in ranges)
    return hits / len(values) / len(ranges)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_loaded_event_is_a_fact(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(storage.activity_facts(spark, folder), duck_for(folder), ACTIVITY_SQL)


def test_lookups_by_either_key_skip_most_files(spark, medium_dir):
    facts = storage.activity_facts(spark, medium_dir)
    assert share_of_files_read(facts, "user_id") < 0.3
    assert share_of_files_read(facts, "repo_id") < 0.3


def test_a_hot_repository_and_missing_keys(spark, tmp_path):
    path = str(tmp_path / "hot")
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 7L, id % 500) AS repo", "if(id % 5 = 0, NULL, id * 7919 % 10007) AS user")
    sinks.write_clustered_on_both(rows, path, "repo", "user")
    stored = spark.read.parquet(path)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 20_000
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < 2_000
    assert share_of_files_read(stored, "user") < 0.3
    sinks.write_clustered_on_both(rows.limit(0), path, "repo", "user")
    assert spark.read.parquet(path).count() == 0
