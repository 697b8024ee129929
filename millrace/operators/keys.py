"""Primary key deduplication and schema enforcement for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from millrace.schemas import TableSchema


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order``.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def conform_to_schema(df: DataFrame, layout: TableSchema) -> DataFrame:
    """Select and cast columns to match the table schema, then append its partition columns.

    Any job that computes the result fails on a null in a required column.
    """

    def with_null_check(name: str) -> str:
        error_expr = f"raise_error('{name} must not be null')"
        return f"coalesce({name}, {error_expr})" if name in layout.required else name

    cast_exprs = [
        f"CAST({with_null_check(name)} AS {dtype}) AS {name}"
        for name, dtype in layout.columns.items()
    ]
    partition_exprs = [f"{expr} AS {name}" for name, expr in layout.partitions.items()]
    return df.selectExpr(*cast_exprs).selectExpr("*", *partition_exprs)
