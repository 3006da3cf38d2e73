"""Property check: on random small landings, the set-based load equals the run-by-run replay.

The generated rows are made up for the test. They mix null keys and
cursors, copies within a run, re-landings in later runs, late rows and ties at
the cursor.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repopulse.operators import incremental as inc
from test_incremental_replay import INITIAL, replay

BASE = dt.datetime(2021, 9, 28)
ROW = st.tuples(
    st.integers(1, 2),                                   # repository
    st.integers(0, 4),                                   # run index
    st.one_of(st.none(), st.integers(1, 4)),             # key
    st.one_of(st.none(), st.integers(0, 8)),             # cursor, in days after BASE
)

DDL = "repo_id bigint, load_id string, fetched_at timestamp, key bigint, cursor timestamp"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_random_landings_match_replay(spark, rows):
    data = [
        (repo, f"ld-20211{run}0100", BASE + dt.timedelta(days=20 + run),
         key, None if day is None else BASE + dt.timedelta(days=day))
        for repo, run, key, day in rows
    ]
    df = spark.createDataFrame(data, DDL)
    keyed = df.withColumn("_key", F.col("key")).withColumn("_cursor", F.col("cursor"))
    got = {
        (r["repo_id"], r["_key"], r["_cursor"], r["load_id"])
        for r in inc.annotate_runs(keyed).where(F.col("_outcome") == inc.KEPT).collect()
    }
    frame = pd.DataFrame([(repo, run, key, cur) for repo, run, _, key, cur in data],
                         columns=["repo_id", "load_id", "key", "cursor"])
    expected = {
        (repo, key, None if pd.isna(cur) else pd.Timestamp(cur).to_pydatetime(), run)
        for repo, key, cur, run in replay(frame, INITIAL)
    }
    assert got == expected
