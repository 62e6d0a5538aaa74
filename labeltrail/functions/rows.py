"""Helpers for aliasing columns and for generating, unioning, sorting and deduplicating rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into ``rows``, whose values are columns or literals."""
    return inline(
        array(
            *[
                struct(*[lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def nulls_last_sort_fields(*names: str) -> list[Column]:
    """Return struct fields that sort by the named columns in ascending order with nulls last."""
    return [
        field
        for name in names
        for field in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
