"""Records with unlisted fields and nested arrays, against a plain walk over the same JSON."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
from test_page_loads import PAGE_SCHEMA, parse

from repopulse.operators.sinks import Warehouse
from repopulse.plans import whole_records
from repopulse.session import new_work_dir

TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)")

#: Made-up bodies of three runs, whose fields drift, clash, nest and differ in letter case only.
BODIES = [
    (1, "forks", '[{"id": 1, "size": 10, "owner": {"id": 5, "tags": ["a", "b"]}, "at": "2024-01-05T00:00:00Z", "ratio": 1}, {"id": 2, "size": null, "ratio": 2.5}]'),
    (2, "forks", '[{"id": 3.7, "size": "12k", "Size": true, "owner": {"id": 6}, "at": "soon", "ratio": 3, "owner__id": 9}, 4, null]'),
    (3, "forks", '[{"a b.c": 1, "it\\"s?": {"": "x"}, "flag": false, "matrix": [[1, [2, null]], [], "t"], "owner": "gone"}]'),
    (3, "commits", '[[{"deep": [{"er": [{"est": ["é"]}]}]}]]'), (3, "stargazers", "[]"), (3, "forks", '{"message": "slow down"}'),
    (1, "repository", '{"id": 7, "license": {"key": "mit"}, "topics": ["x"], "size": 9223372036854775808}'),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [
        (i, 7, resource, i, 200, dt.datetime(2024, 2, 1, run), f"ld-20240201{run:02}", body)
        for i, (run, resource, body) in enumerate(BODIES)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def value_class(value) -> str:
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int) and -(2**63) <= value < 2**63:
        return "BIGINT"
    if isinstance(value, (int, float)):
        return "DOUBLE"
    return "TIMESTAMP" if TIME.fullmatch(value) else "STRING"


def leaves(record: dict, path: tuple = ()):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from leaves(value, (*path, name))
        elif value is not None and not isinstance(value, list):
            yield "__".join((*path, name)), value_class(value)


def columns_of(pages: list[dict]) -> set[tuple]:
    found = defaultdict(lambda: defaultdict(Counter))
    for page in pages:
        for record in parse(page) or ():
            for column, kind in leaves(record):
                found[page["resource"], column][page["load_id"]][kind] += 1
    out = set()
    for (resource, column), runs in found.items():
        first = set(runs[min(runs)])
        kind = first.pop() if len(first) == 1 else "DOUBLE" if first == {"BIGINT", "DOUBLE"} else "STRING"
        total = sum(runs.values(), Counter())
        stored = sum(n for k, n in total.items() if kind in (k, "STRING") or (kind, k) == ("DOUBLE", "BIGINT"))
        out.add((resource, column, kind, min(runs), stored, total.total() - stored))
    return out


def children(value, table: str, path: tuple = ()):
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from children(inner, f"{table}__{name}", path)
    if isinstance(value, list):
        for i, element in enumerate(value):
            text = None if isinstance(element, (dict, list, type(None))) else element if isinstance(element, str) else json.dumps(element)
            yield table, ".".join(map(str, path)), i, text
            yield from children(element, f"{table}__list" if isinstance(element, list) else table, (*path, i))


def children_of(pages: list[dict]) -> Counter:
    return Counter(
        (table, page["page_id"], *rest) for page in pages if parse(page) is not None and page["status"] == 200
        for table, *rest in children(json.loads(page["body"]), page["resource"])
    )


def test_unlisted_fields_become_columns(spark, made_up):
    expected = columns_of([r.asDict() for r in made_up.collect()])
    warehouse = Warehouse(new_work_dir(spark, "evolve"))
    order = ["resource", "column", "column_type", "first_load_id", "stored", "clashed"]
    early = whole_records.evolve_tables(spark, made_up.where("load_id < 'ld-2024020102'"), warehouse)
    assert early.where("column = 'size' AND resource = 'forks'").first()["clashed"] == 0
    for _ in range(2):  # the second load brings the other runs, the third nothing new
        assert set(map(tuple, whole_records.evolve_tables(spark, made_up, warehouse).select(*order).collect())) == expected
    forks = spark.read.option("mergeSchema", "true").parquet(warehouse.raw("records__forks")).orderBy("_page_id", "_record_index").collect()
    assert [r["size"] for r in forks] == [10, None, None, None] and [r["ratio"] for r in forks] == [1.0, 2.5, 3.0, None]
    assert {(o["column"], o["value"]) for o in forks[2]["_other_values"]} == {("id", "3.7"), ("size", '"12k"'), ("at", '"soon"'), ("owner__id", "9")}
    assert forks[2]["Size__2"] is True and forks[3]["a b.c"] == 1


def test_arrays_become_child_tables(spark, made_up):
    warehouse = Warehouse(new_work_dir(spark, "children"))
    order = ["child_table", "page_id", "parent_path", "_list_idx", "value"]
    found = whole_records.unnest_pages(spark, made_up, warehouse).select(*order)
    assert Counter(map(tuple, found.collect())) == children_of([r.asDict() for r in made_up.collect()])
    whole_records.unnest_pages(spark, made_up, warehouse)  # again, which adds nothing
    forks = spark.read.parquet(warehouse.raw("children__forks"))
    tags = spark.read.parquet(warehouse.raw("children__forks__owner__tags"))
    joined = tags.join(forks, tags["_parent_id"] == forks["_row_id"]).select(tags["value"], forks["owner__id"])
    assert sorted(map(tuple, joined.collect())) == [("a", 5), ("b", 5)]


def test_landed_pages_equal_a_walk(spark, medium_dir):
    pages = [p.asDict() for p in spark.read.parquet(f"{medium_dir}/landed_pages.parquet").collect()]
    assert Counter(map(tuple, whole_records.nested_child_tables(spark, medium_dir).collect())) == children_of(pages)
    order = ["resource", "column", "column_type", "first_load_id", "stored", "clashed"]
    assert set(map(tuple, whole_records.evolve_raw_tables(spark, medium_dir).select(*order).collect())) == columns_of(pages)
