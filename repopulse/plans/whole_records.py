"""Loading page records with every field they carry, and every array as a child table.

**Columns.** A field becomes a column named by its path. The run that brings it first fixes the
column's type, in a small registry beside the tables. Later values that don't fit are kept
unchanged in the side column ``_other_values``. Column counts are kept for each page, so
the report needs no scan of the tables, and a repeated load changes nothing.

**Child tables.** Arrays are unnested level by level, at any depth. Only values that hold an
array somewhere go on to the next level, which ``schema_of_variant`` tells without unpacking them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import sinks
from repopulse.operators.normalize import row_id
from repopulse.operators.variants import FlatColumn, fields_of, fits, leaf_classes, stored_level, typed_columns
from repopulse.plans.reports import run_together
from repopulse.session import configure, new_work_dir
from repopulse.sources import landed, pages

REGISTRY_SCHEMA = (
    "table string, column string, column_type string, first_load_id string, stored_as string, paths array<array<string>>"
)


def column_name() -> Column:
    return F.array_join("names", "__")


def new_columns(counts: DataFrame, known: DataFrame) -> DataFrame:
    """Columns that the registry lacks, or lacks a path of, with the type that their first run gives them."""
    columns = counts.withColumn("column", column_name())
    paths = columns.groupBy("table", "column").agg(F.array_sort(F.collect_set("names")).alias("paths"))
    runs = columns.groupBy("table", "column", "_load_id").agg(F.array_sort(F.collect_set("value_class")).alias("classes"))
    first = runs.groupBy("table", "column").agg(F.min("_load_id").alias("first_load_id"), F.min_by("classes", "_load_id").alias("c"))
    kind = F.when(F.size("c") == 1, F.col("c")[0]).when(F.col("c") == F.array(F.lit("BIGINT"), F.lit("DOUBLE")), "DOUBLE")
    typed = first.select("table", "column", "first_load_id", kind.alias("t")).fillna("STRING", ["t"])
    old = known.select("table", "column", F.struct("column_type", "first_load_id", "stored_as", "paths").alias("old"))
    found = typed.join(paths, ["table", "column"]).join(old, ["table", "column"], "left")
    return found.where("old IS NULL OR size(array_except(paths, old.paths)) > 0").select(
        "table", "column", F.coalesce("old.column_type", "t").alias("column_type"),
        F.coalesce("old.first_load_id", "first_load_id").alias("first_load_id"), F.col("old.stored_as").alias("stored_as"),
        F.when(F.col("old").isNull(), F.col("paths")).otherwise(F.array_union("old.paths", "paths")).alias("paths"),
    )


def register(spark: SparkSession, counts: DataFrame, path: str, reserved: list[str]) -> dict[str, list[FlatColumn]]:
    """Add new columns to the registry and return all columns of each table.

    The registry has one row for each column, as few as the tables' own schemas, so it is
    read whole. Column names that differ in letter case only are stored under numbered names.
    """
    known = spark.read.parquet(path) if sinks.table_exists(spark, path) else spark.createDataFrame([], REGISTRY_SCHEMA)
    rows = {(r["table"], r["column"]): r.asDict() for r in known.collect()}
    added = new_columns(counts, known).orderBy("table", "column").collect()
    taken = {(r["table"], r["stored_as"].lower()) for r in rows.values()}
    for row in map(lambda r: r.asDict(), added):
        name, number = row["column"] or "_", 1
        while row["stored_as"] is None:
            candidate = name if number == 1 else f"{name}__{number}"
            if candidate.lower() not in reserved and (row["table"], candidate.lower()) not in taken:
                row["stored_as"] = candidate
                taken.add((row["table"], candidate.lower()))
            number += 1
        rows[row["table"], row["column"]] = row
    if added:
        sinks.overwrite_table(spark.createDataFrame(list(rows.values()), REGISTRY_SCHEMA).coalesce(1), path)
    tables: dict[str, list[FlatColumn]] = {}
    for row in rows.values():
        tables.setdefault(row["table"], []).append(FlatColumn(row["column"], row["stored_as"], row["column_type"], row["paths"]))
    return tables


def store_records(
    spark: SparkSession, records: DataFrame, warehouse: sinks.Warehouse, prefix: str, own: list[str], identity: list[str]
) -> DataFrame:
    """Write records to one table for each value of ``table``, with a column for every field they carry.

    ``records`` has ``table``, ``_load_id``, ``_page_id``, the columns ``own`` and the variant ``rec``, which
    is null where a row has no fields. Returns the registry joined to the counts of all loads:
    table, column, column_type, first_load_id, stored, clashed.
    """
    counts_path, registry_path = warehouse.raw(f"{prefix}__column_counts"), warehouse.raw(f"{prefix}__columns")
    counts = stored_level(leaf_classes(records, ["table", "_load_id", "_page_id"]), "counts")
    reserved = ["_load_id", "_page_id", "_load_period", "_other_values", *own]
    tables = register(spark, counts, registry_path, reserved)
    names = [r["table"] for r in records.select("table").distinct().collect()]

    def write(name: str) -> None:
        rows = records.where(F.col("table") == name).select(
            "_load_id", "_page_id", *own, *typed_columns(F.col("rec"), tables.get(name, []))
        )
        sinks.merge_runs(
            spark, rows, warehouse.raw(f"{prefix}__{name}"), grain=warehouse.run_grain, identity=identity, evolving=True
        )

    run_together([lambda name=name: write(name) for name in names])
    sinks.merge_runs(
        spark, counts, counts_path, grain=warehouse.run_grain, identity=["table", "_page_id", "names", "value_class"]
    )
    if not tables:
        return spark.createDataFrame([], "table string, column string, column_type string, first_load_id string, stored long, clashed long")
    per_class = spark.read.parquet(counts_path).groupBy("table", column_name().alias("column"), "value_class").agg(
        F.sum("values").alias("n")
    )
    fitting = fits(F.col("column_type"), F.col("value_class"))
    return spark.read.parquet(registry_path).join(per_class, ["table", "column"]).groupBy(
        "table", "column", "column_type", "first_load_id"
    ).agg(
        F.sum(F.when(fitting, F.col("n")).otherwise(0)).alias("stored"), F.sum(F.when(fitting, 0).otherwise(F.col("n"))).alias("clashed")
    )


def evolve_tables(spark: SparkSession, landed_pages: DataFrame, warehouse: sinks.Warehouse) -> DataFrame:
    """Load all records of good pages with all their fields; returns every column's type and counts.

    Objects are flattened and arrays are left out. A record without a field reads null. One
    table is written for each resource: ``records__<resource>``.
    """
    records = stored_level(pages.object_records(pages.classified(landed_pages)).select(
        F.col("resource").alias("table"), F.col("load_id").alias("_load_id"), F.col("page_id").alias("_page_id"),
        F.col("repo_id").alias("_repo_id"), F.col("record_index").alias("_record_index"), "rec",
    ), "records")
    found = store_records(spark, records, warehouse, "records", ["_repo_id", "_record_index"], ["_page_id", "_record_index"])
    return found.withColumnRenamed("table", "resource")


def child_rows(landed_pages: DataFrame) -> DataFrame:
    """Every element of every array in good pages, as a row that knows its parent row.

    Columns: table, _load_id, _page_id, parent_path, _list_idx, value, _row_id, _parent_id and rec, the
    element where it is an object. The parent of an array outside all others is the page.
    """
    holds_array = F.schema_of_variant("value").contains("ARRAY<")
    level = pages.classified(landed_pages).where(F.col("outcome") == pages.RECORDS).select(
        F.col("load_id").alias("_load_id"), F.col("page_id").alias("_page_id"), F.col("resource").alias("table"),
        F.lit("").alias("parent_path"), row_id("page_id").alias("_parent_id"), F.col("_doc").alias("value"),
    )
    here = ["_load_id", "_page_id", "table", "parent_path", "_parent_id"]
    found = []
    while True:
        level = stored_level(level, "arrays")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found) if found else _elements(level, here)
        elements = stored_level(_elements(level, here), "children")
        found.append(elements.select(
            "table", "_load_id", "_page_id", "parent_path", "_list_idx", "_row_id", "_parent_id",
            F.when(~pages.kind(F.col("value")).isin("OBJECT", "ARRAY", "VOID"), F.try_variant_get("value", "$", "string")).alias("value"),
            F.when(pages.kind(F.col("value")) == "OBJECT", F.col("value")).alias("rec"),
        ))
        inside = elements.select(
            "_load_id", "_page_id", F.when(pages.kind(F.col("value")) == "ARRAY", F.concat("table", F.lit("__list"))).otherwise(F.col("table")).alias("table"),
            F.concat_ws(".", F.when(F.col("parent_path") != "", F.col("parent_path")), "_list_idx").alias("parent_path"),
            F.col("_row_id").alias("_parent_id"), "value",
        )
        fields = level.unionByName(inside.where(pages.kind(F.col("value")) == "OBJECT")).select(
            *here, F.explode(fields_of(F.col("value"))).alias("name", "value")
        ).withColumn("table", F.concat_ws("__", "table", "name")).drop("name")
        level = inside.where(pages.kind(F.col("value")) == "ARRAY").unionByName(fields).where(holds_array)


def _elements(level: DataFrame, here: list[str]) -> DataFrame:
    """The elements of a level's arrays."""
    elements = F.when(pages.kind(F.col("value")) == "ARRAY", F.try_variant_get("value", "$", "array<variant>"))
    return level.select(*here, F.posexplode(elements).alias("_list_idx", "value")).withColumns({
        "_list_idx": F.col("_list_idx").cast("long"), "_row_id": row_id("_page_id", "table", "parent_path", "_list_idx"),
    })


def unnest_pages(spark: SparkSession, landed_pages: DataFrame, warehouse: sinks.Warehouse) -> DataFrame:
    """Write every array in good pages as a child table ``children__<table>``; returns all child rows.

    Elements that are objects keep their own fields as flattened columns.
    """
    rows = stored_level(child_rows(landed_pages), "child_rows")
    own = ["parent_path", "_list_idx", "value", "_row_id", "_parent_id"]
    store_records(spark, rows, warehouse, "children", own, ["_row_id"])
    return rows.select(F.col("table").alias("child_table"), F.col("_page_id").alias("page_id"), "parent_path", "_list_idx", "value")


def evolve_raw_tables(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    """Load the landed page records with every field, and report each column."""
    configure(spark)
    target = warehouse or sinks.Warehouse(new_work_dir(spark, "evolve_raw_tables"))
    return evolve_tables(spark, landed.pages(spark, landed_dir), target)


def nested_child_tables(spark: SparkSession, landed_dir: str, warehouse: sinks.Warehouse | None = None) -> DataFrame:
    """Unnest all arrays of the landed pages into child tables, and return their rows."""
    configure(spark)
    target = warehouse or sinks.Warehouse(new_work_dir(spark, "nested_child_tables"))
    return unnest_pages(spark, landed.pages(spark, landed_dir), target)
