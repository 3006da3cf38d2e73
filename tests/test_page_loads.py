"""Loading response pages, against a literal replay run by run."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from repopulse.operators.sinks import Warehouse
from repopulse.plans import page_loads
from repopulse.session import new_work_dir

START = dt.datetime(2021, 10, 1)
KEYS = {"forks": ("id",), "stargazers": ("user", "id"), "commits": ("sha",)}
CURSORS = {"forks": ("created_at",), "stargazers": ("starred_at",), "commits": ("commit", "author", "date")}
STATE_KEYS = {"contributors": "id", "commit_activity": "week", "repository": "id"}
PAGE_SCHEMA = (
    "page_id bigint, repo_id bigint, resource string, page_no int, status int, fetched_at timestamp, load_id string, body string"
)


def parse(page) -> list | None:
    """Records of a page; None if it must be rejected."""
    try:
        body = json.loads(page["body"])
    except (TypeError, ValueError):
        return None
    if page["status"] != 200:
        return None
    if isinstance(body, list):
        return [r for r in body if isinstance(r, dict)]
    return [body] if page["resource"] == "repository" and isinstance(body, dict) and "message" not in body else None


def reach(record, path):
    for name in path:
        record = record.get(name) if isinstance(record, dict) else None
    return record


def moment(text) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def replay(pages: list) -> Counter:
    """Load the pages one run at a time and return what is stored in the end."""
    stored: dict[tuple, list] = {}
    runs: dict[tuple, list] = {}
    for page in pages:
        runs.setdefault((page["load_id"], page["resource"], page["repo_id"]), []).append(parse(page))
    for (load, resource, repo), parsed in sorted(runs.items()):
        if None in parsed:
            continue
        records = [r for page in parsed for r in page]
        table = stored.setdefault((resource, repo), [])
        if resource in KEYS:
            start = max([row[2] for row in table], default=START)
            for record in records:
                key, cursor = reach(record, KEYS[resource]), moment(reach(record, CURSORS[resource]))
                if key is None or cursor is None or cursor < start:
                    continue
                if not any((str(key), cursor) == row[1:] for row in table):
                    table.append((load, str(key), cursor))
        elif records:
            if resource != "repository":
                table.clear()
            keys = [r.get(STATE_KEYS[resource]) for r in records]
            table += [(load, None if k is None else str(k), None) for k in keys]
    return Counter((resource, repo, *row) for (resource, repo), table in stored.items() for row in table)


def stored(frame) -> Counter:
    return Counter(map(tuple, frame.select("resource", "repo_id", "load_id", "record_key", "cursor").collect()))


def star(user, day) -> dict:
    return {"starred_at": day and f"2024-01-{day:02}T00:00:00Z", "user": user and {"id": user, "login": f"u{user}"}}


def page_rows() -> list[tuple]:
    """Made-up pages of one repository: runs of several pages, with rejected ones in between."""
    person, week = {"id": 5, "login": "p", "contributions": 3}, {"week": 1704067200, "total": 2, "days": [0, 2, 0, 0, 0, 0, 0]}
    bodies = [
        (1, "stargazers", 200, [star(1, 5), star(2, 6), star(2, 6), star(None, 6), star(3, None)]),
        (2, "stargazers", 200, [star(4, 20)]), (2, "stargazers", 502, None),  # the whole run is void
        (3, "stargazers", 200, [star(2, 6), star(5, 7), star(6, 5)]), (3, "stargazers", 200, [star(7, 8), "text", 7]),
        (4, "stargazers", 200, []), (5, "stargazers", 200, {"message": "slow down"}), (6, "stargazers", 200, [star(4, 20), star(8, 7)]),
        (1, "contributors", 200, [person, person]), (2, "contributors", 200, [{"login": "anonymous"}]),
        (2, "contributors", 200, [person]), (3, "contributors", 200, []), (4, "contributors", 403, [person]),
        (1, "commit_activity", 200, [week]), (2, "commit_activity", 202, {}),
        (1, "repository", 200, {"id": 7, "size": 1}), (2, "repository", 200, {"full_name": "a/b"}), (3, "repository", 200, {"message": "gone"}),
        (1, "forks", 200, [{"id": 70, "created_at": "2024-01-05T00:00:00Z", "owner": None, "topics": ["x"]}, {"id": "many", "created_at": "soon"}]),
        (2, "commits", 200, [{"sha": "ab", "commit": {"author": {"date": "2024-01-05T00:00:00Z"}}}, {"sha": "cd", "commit": None}]),
    ]
    return [
        (i, 7, resource, i, status, dt.datetime(2024, 2, 1, run, i), f"ld-20240201{run:02}", body if body is None else json.dumps(body))
        for i, (run, resource, status, body) in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(page_rows(), PAGE_SCHEMA)


def test_equals_a_replay_and_repeats_add_nothing(spark, made_up):
    expected = replay([r.asDict() for r in made_up.collect()])
    warehouse = Warehouse(new_work_dir(spark, "pages"))
    assert stored(page_loads.load_pages(spark, made_up, warehouse)) == expected
    assert stored(page_loads.load_pages(spark, made_up, warehouse)) == expected
    assert stored(page_loads.load_pages(spark, made_up.limit(0), warehouse)) == expected
    rejected = spark.read.parquet(warehouse.raw("rejected_pages"))
    assert rejected.count() == sum(parse(r.asDict()) is None for r in made_up.collect())
    quarantine = spark.read.parquet(warehouse.raw("stargazers__quarantine"))
    assert {r["reason"] for r in quarantine.collect()} == {"null_key", "null_cursor"}
    days = spark.read.parquet(warehouse.raw("commit_activity__days"))
    assert [r["value"] for r in days.orderBy("_list_idx").collect()] == [0, 2, 0, 0, 0, 0, 0]


def test_two_loads_equal_one(spark, made_up):
    warehouse = Warehouse(new_work_dir(spark, "pages"))
    page_loads.load_pages(spark, made_up.where("load_id < 'ld-2024020103'"), warehouse)
    found = page_loads.load_pages(spark, made_up.where("load_id >= 'ld-2024020103'"), warehouse)
    assert stored(found) == replay([r.asDict() for r in made_up.collect()])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_landed_pages_equal_a_replay(spark, folder, request):
    landed_dir = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{landed_dir}/landed_pages.parquet").collect()
    assert stored(page_loads.load_from_pages(spark, landed_dir)) == replay([p.asDict() for p in pages])
