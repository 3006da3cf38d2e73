"""Flattening variant records whose fields nobody has listed.

:func:`leaf_classes` walks records level by level and says which scalar fields occur, by their
names from the outside in. Each level is stored before the next one is read, so no record is
walked twice however deep it is. With the columns found, :func:`typed_columns` reads a record
in one ``select``: records are neither exploded nor shuffled to be written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.session import new_work_dir
from repopulse.sources import pages

#: Side column of values that don't fit their column: an array of column name, value as JSON text, and whether
#: the value fits but found its place taken.
OTHER_VALUES = "_other_values"


def fields_of(v: Column) -> Column:
    """The fields of a variant object as a map; null for other values."""
    return F.when(pages.kind(v) == "OBJECT", F.try_variant_get(v, "$", "map<string,variant>"))


def at(v: Column, names: list[str]) -> Column:
    """The variant that lies under these field names."""
    if not any(c in name for name in names for c in '"?') and all(names):
        return pages.field(v, "$" + "".join(f'["{name}"]' for name in names))
    return reduce(lambda inner, name: fields_of(inner)[name], names, v)


def leaf_class(v: Column) -> Column:
    """What a scalar value is: BIGINT, DOUBLE, BOOLEAN, TIMESTAMP or STRING; null for JSON null, objects and arrays."""
    kind = pages.value_type(v)
    is_time = F.try_variant_get(v, "$", "string").try_cast("timestamp").isNotNull()
    return F.when((kind == "TIMESTAMP") & ~is_time, "STRING").otherwise(kind)


def fits(column_type: str | Column, value_class: Column) -> Column:
    """Whether a value can be stored in a column of this type unchanged."""
    wanted = F.lit(column_type) if isinstance(column_type, str) else column_type
    return (wanted == value_class) | (wanted == "STRING") | ((wanted == "DOUBLE") & (value_class == "BIGINT"))


def stored_level(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared folder and read from there."""
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def leaf_classes(records: DataFrame, by: list[str]) -> DataFrame:
    """How many values of each class every scalar field has: ``by``, ``names``, ``value_class``, ``values``.

    ``records`` holds the variant objects ``rec``. Counts are taken before the shuffle.
    """
    found, level = [], records.select(*by, F.array().cast("array<string>").alias("names"), F.col("rec").alias("value"))
    while True:
        inner = level.select(*by, "names", F.explode(fields_of(F.col("value"))).alias("name", "value")).select(
            *by, F.array_append("names", F.col("name")).alias("names"), "value"
        )
        leaves = inner.select(*by, "names", leaf_class(F.col("value")).alias("value_class")).where("value_class IS NOT NULL")
        found.append(leaves.groupBy(*by, "names", "value_class").agg(F.count("*").alias("values")))
        level = stored_level(inner.where(pages.kind(F.col("value")) == "OBJECT"), "nested")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)


@dataclass(frozen=True)
class FlatColumn:
    """A column of a flattened table: its name, the name it is stored under, its type, and where its values lie."""

    name: str
    stored_as: str
    type: str
    paths: list[list[str]]


def typed_columns(record: Column, columns: list[FlatColumn]) -> list[Column]:
    """The columns of a variant record, and all values that have no place in them in ``_other_values``."""
    out, others = [], []
    for column in columns:
        values = [at(record, path) for path in column.paths]
        typed = [_typed(v, column.type) for v in values]
        out.append(F.coalesce(*typed).alias(column.stored_as))
        for i, (value, own) in enumerate(zip(values, typed)):
            taken = F.coalesce(*typed[:i]).isNotNull() if i else F.lit(False)
            other = F.struct(F.lit(column.name).alias("column"), F.to_json(value).alias("value"), own.isNotNull().alias("fits"))
            others.append(F.when(leaf_class(value).isNotNull() & (own.isNull() | taken), other))
    nothing = F.array().cast("array<struct<column: string, value: string, fits: boolean>>")
    return [*out, (F.array_compact(F.array(*others)) if others else nothing).alias(OTHER_VALUES)]


def _typed(v: Column, column_type: str) -> Column:
    text = F.try_variant_get(v, "$", "string")
    value = text.try_cast("timestamp") if column_type == "TIMESTAMP" else F.try_variant_get(v, "$", column_type.lower())
    return F.when(fits(column_type, leaf_class(v)), value)
