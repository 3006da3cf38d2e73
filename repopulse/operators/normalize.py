"""Turning nested records into relational tables.

* :func:`flatten_structs` turns nested structs into plain columns named by
  their path joined with ``__``. It is one ``select`` with no shuffle.
* :func:`unnest_child_table` turns an array column into child rows of
  (parent key, zero-based position, value) with ``posexplode``.
* :func:`row_id` gives each row a stable text id computed from its natural key,
  so a child can point to its parent even when a task is retried or the
  input is read again. Random or position-based ids would not survive that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every field path of a schema, struct fields before their leaves, depth first."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        out.append((path, field.dataType))
        if isinstance(field.dataType, T.StructType):
            out.extend(struct_paths(field.dataType, path))
    return out


def path_column(path: tuple[str, ...]) -> Column:
    """Column for a nested path; null when any struct above it is null."""
    col = F.col(f"`{path[0]}`")
    for part in path[1:]:
        col = col.getField(part)
    return col


def flatten_structs(df: DataFrame, sep: str = "__") -> DataFrame:
    """Replace every struct column by its leaves, named ``a__b__c``."""
    leaves = [
        path_column(path).alias(sep.join(path))
        for path, dtype in struct_paths(df.schema)
        if not isinstance(dtype, T.StructType)
    ]
    return df.select(*leaves)


def unnest_child_table(
    df: DataFrame, array_col: str, parent_cols: list[str], index_name: str = "_list_idx", value_name: str = "value"
) -> DataFrame:
    """One row per array element: parent columns, zero-based position, element.

    Null and empty arrays give no rows; a null element gives a null value.
    """
    return df.select(
        *parent_cols, F.posexplode(F.col(array_col)).alias(index_name, value_name)
    ).select(*parent_cols, F.col(index_name).cast("bigint").alias(index_name), F.col(value_name))


def row_id(*key_cols: Column | str) -> Column:
    """Stable text id from natural-key columns (SHA-256 of their JSON form).

    Hashing the JSON form keeps (1, null) and (null, 1) apart, unlike hashing the
    values side by side.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def week_row_id(repo_id: str = "repo_id", fetched_at: str = "fetched_at", week: str = "week") -> Column:
    """Row id of a weekly statistics row, from repository, fetch time and week."""
    return row_id(
        F.col(repo_id).alias("r"), F.unix_micros(F.col(fetched_at)).alias("f"), F.col(week).alias("w")
    )
