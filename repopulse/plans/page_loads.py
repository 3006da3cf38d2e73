"""Loading whole response pages into the raw tables of all six resources.

A run of a repository's resource may arrive in several pages, and it counts as a whole: if one of
its pages was rejected, the run changes neither the table nor the cursor, and the next run
starts where the last good one ended. Blocked runs are found by one small aggregate over
the pages' outcomes and are left out before the runs' start values are computed, so all
good runs still load in one pass.

Pages are parsed once. Their records are stored as variants, and each resource reads the
fields it needs into the shape of its landed table. From there on, the loads are those
of :mod:`repopulse.plans.loads`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.operators import incremental as inc
from repopulse.operators import sinks
from repopulse.plans import loads
from repopulse.plans.reports import run_together
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed, pages

#: Fields of each resource's records, by their path, in the nested shape of its landed table.
RECORD_FIELDS = {
    "stargazers": "starred_at timestamp, user struct<id: bigint, login: string, avatar_url: string, html_url: string>",
    "forks": (
        "id bigint, full_name string, created_at timestamp, owner struct<id: bigint, login: string, type: string>, "
        "license struct<key: string, name: string>, mirror_url string, topics array<string>"
    ),
    "commits": (
        "sha string, html_url string, author struct<id: bigint, login: string>, commit struct<message: string, "
        "author: struct<name: string, email: string, date: timestamp>, committer: struct<name: string, email: string, date: timestamp>>"
    ),
    "contributors": "id bigint, login string, avatar_url string, html_url string, type string, contributions bigint",
    "commit_activity": "week bigint, total bigint, days array<bigint>",
    "repository": (
        "id string, full_name string, stargazers_count bigint, forks_count bigint, watchers_count bigint, "
        "open_issues_count bigint, size bigint"
    ),
}


def read_fields(record: Column, schema: T.StructType, path: str = "$") -> list[Column]:
    """Typed fields of a variant record; a field that is absent or of another kind is null."""
    fields = []
    for f in schema.fields:
        place = f"{path}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            inner = F.struct(*read_fields(record, f.dataType, place))
            value = F.when(pages.kind(pages.field(record, place)) == "OBJECT", inner)
        elif isinstance(f.dataType, T.TimestampType):  # as text, so that no number passes for a time
            value = pages.text_of(pages.field(record, place)).try_cast("timestamp")
        else:
            value = F.try_variant_get(record, place, f.dataType.simpleString())
        fields.append(value.alias(f.name))
    return fields


def blocked_runs(outcomes: DataFrame) -> DataFrame:
    """The (resource, repo_id, load_id) that hold a rejected page."""
    rejected = F.max(F.col("outcome") == pages.REJECTED)
    return outcomes.groupBy("resource", "repo_id", "load_id").agg(rejected.alias("_blocked")).where("_blocked").drop("_blocked")


def records_of_good_runs(spark: SparkSession, landed_pages: DataFrame, warehouse: sinks.Warehouse) -> DataFrame:
    """The object records of all runs without a rejected page; rejected pages are kept with their run."""
    outcomes = pages.classified(landed_pages)
    rejected = outcomes.where(F.col("outcome") == pages.REJECTED).select(
        *landed_pages.columns, F.col("load_id").alias("_load_id")
    )
    sinks.merge_runs(spark, rejected, warehouse.raw("rejected_pages"), grain=warehouse.run_grain, identity=["page_id"])
    work = new_work_dir(spark, "page_records")
    pages.object_records(outcomes).write.partitionBy("resource").parquet(work)
    schema = pages.object_records(outcomes).schema
    stored = spark.read.schema(schema).parquet(work)
    return stored.join(blocked_runs(rejected.withColumn("outcome", F.lit(pages.REJECTED))), ["resource", "repo_id", "load_id"], "left_anti")


def landed_shape(records: DataFrame, resource: str) -> DataFrame:
    """Records of one resource as rows of its landed table.

    The records of one list may come from several pages. They share the time of their
    run, so that a list is replaced as a whole. Snapshots keep the time of their page.
    """
    at = F.col("fetched_at")
    if resource in ("contributors", "commit_activity"):
        at = F.coalesce(F.try_to_timestamp(F.substring("load_id", 4, 10), F.lit("yyyyMMddHH")), at)
    fields = read_fields(F.col("rec"), T.StructType.fromDDL(RECORD_FIELDS[resource]))
    return records.where(F.col("resource") == resource).select("repo_id", "load_id", at.alias("fetched_at"), *fields)


def load_pages(
    spark: SparkSession, landed_pages: DataFrame, warehouse: sinks.Warehouse, initial_cursor=loads.INITIAL
) -> DataFrame:
    """Load pages of any resource into ``warehouse`` and return every record stored there.

    Columns: resource, repo_id, load_id, record_key and cursor (null where a resource has none).
    Records without a readable key or cursor go to the quarantine of their resource. A
    repeated load adds nothing, and no pages change nothing.
    """
    records = records_of_good_runs(spark, landed_pages, warehouse)
    lists = landed_shape(records, "contributors")

    def append(resource: inc.EventResource) -> DataFrame:
        stored = loads.load_events(spark, landed_shape(records, resource.name), resource, warehouse, initial_cursor)
        return stored.select(
            F.lit(resource.name).alias("resource"), "repo_id", "_load_id", F.col(resource.key_name).cast("string").alias("record_key"),
            F.col(resource.cursor_name).alias("cursor"),
        )

    def snapshots() -> None:
        loads.store_list_totals(spark, lists, warehouse)
        snaps = landed_shape(records, "repository").withColumnRenamed("id", "_record_id")
        rows = loads.overview_rows(snaps, loads.list_totals(spark, warehouse), ("_record_id",))
        sinks.merge_runs(
            spark, rows, warehouse.raw("repo_overview"), grain=warehouse.run_grain, identity=loads.SNAPSHOT_IDENTITY
        )

    events = run_together([lambda r=r: append(r) for r in inc.EVENT_RESOURCES.values()])
    run_together([
        lambda: loads.replace_contributors(lists, warehouse),
        lambda: loads.replace_weeks(landed_shape(records, "commit_activity"), warehouse),
        snapshots,
    ])
    others = [
        spark.read.parquet(warehouse.raw(table)).select(
            F.lit(resource).alias("resource"), "repo_id", "_load_id", F.col(key).cast("string").alias("record_key"),
            F.lit(None).cast("timestamp").alias("cursor"),
        )
        for resource, table, key in (
            ("contributors", "contributors", "id"), ("commit_activity", "commit_activity", "week"), ("repository", "repo_overview", "_record_id"),
        )
        if sinks.table_exists(spark, warehouse.raw(table))
    ]
    return reduce(DataFrame.unionByName, events + others).withColumnRenamed("_load_id", "load_id")


def load_from_pages(
    spark: SparkSession, landed_dir: str, initial_cursor=loads.INITIAL, warehouse: sinks.Warehouse | None = None
) -> DataFrame:
    """Load the landed pages of all six resources, run by run; returns the stored records."""
    configure(spark)
    target = warehouse or sinks.Warehouse(new_work_dir(spark, "load_from_pages"))
    return load_pages(spark, landed.pages(spark, landed_dir), target, initial_cursor)
