"""Diff two exports of a table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    when,
)

from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.operators.joins import semi_join
from labeltrail.sources.loads import row_hash
from labeltrail.sources.scratch import stage_if_large
from labeltrail.sources.sizes import is_small

COPIES = "copies"


def _sum_row_deltas(deltas: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        deltas.groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) != 0)
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose count changed, with the signed difference in ``copies``.

    An edited row appears in both its old and new versions. For large tables, row hashes are compared
    first, so full rows are shuffled only for hashes with a non-zero net count.
    """
    deltas = union_by_name(
        before.withColumn(COPIES, lit(-1)), after.withColumn(COPIES, lit(1))
    )
    if not is_small(deltas):
        hashed = deltas.withColumn("_hash", row_hash(before.columns))
        deltas = semi_join(
            hashed, stage_if_large(_sum_row_deltas(hashed, ["_hash"])), ["_hash"]
        )
    return _sum_row_deltas(deltas, before.columns)


def classify_key_changes(
    diffs: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Summarise each table's ``diff_rows`` output as one row per table and key value, including null keys.

    A key is ``ADDED`` if it only gained rows, ``REMOVED`` if it only lost rows, and otherwise ``EDITED``.
    For an edit, ``changed_columns`` lists the columns with a value found only in removed or only in added rows.
    """

    def unpivot_diff(table: str) -> DataFrame:
        diff, copies = diffs[table], col(COPIES)
        values = explode_rows(
            {"column": name, "value": col(name).cast("string")}
            for name in diff.drop(COPIES).columns
        )
        row_counts = alias_columns(
            rows_removed=greatest(-copies, lit(0)), rows_added=greatest(copies, lit(0))
        )
        return diff.select(
            *alias_columns(source_table=lit(table), row_key=col(keys[table])),
            values,
            *row_counts
        )

    def aggregate_counts(agg_func: Callable[[str], Column] = F.sum) -> list[Column]:
        return [agg_func(name).alias(name) for name in ("rows_removed", "rows_added")]

    group_keys = ("source_table", "row_key")
    only_added = col("rows_removed") == 0
    only_removed = col("rows_added") == 0
    changed_columns = array_join(
        sort_array(collect_list(when(col("differs"), col("column")))), ","
    )
    return (
        union_by_name(*map(unpivot_diff, diffs))
        .groupBy(*group_keys, "column", "value")
        .agg(*aggregate_counts())
        .groupBy(*group_keys, "column")
        .agg(*aggregate_counts(), bool_or(only_added | only_removed).alias("differs"))
        .groupBy(*group_keys)
        .agg(*aggregate_counts(F.max), changed_columns.alias("changed_columns"))
        .withColumn(
            "changed_columns", when(~only_added & ~only_removed, col("changed_columns"))
        )
        .withColumn(
            "change_type",
            when(only_added, "ADDED").when(only_removed, "REMOVED").otherwise("EDITED"),
        )
    )
