"""Data quality checks on the source tables, to run before a rebuild."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.sources.reader import Sources


@dataclass(frozen=True)
class Relation:
    """A foreign key: every value of ``table.column`` should exist in ``target_table.target_column``."""

    table: str
    column: str
    target_table: str
    target_column: str


RELATIONS = (
    Relation("action_steps", "action_id", "movements", "money_movement_id"),
    Relation("incumbent_metric", "money_movement_id", "movements", "money_movement_id"),
    Relation(
        "direct_debits",
        "balance_transaction_id",
        "action_steps",
        "balance_transaction_id",
    ),
    Relation("case_subjects", "case_id_inv", "case_base", "case_id_inv"),
    Relation("case_bridge", "label_id", "current_labels", "id"),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table.

    Columns of the same data type are unpivoted into (column ID, value) rows and counted together.
    """
    columns = [
        (name, column, dtype)
        for name, table in tables.items()
        for column, dtype in table.dtypes
    ]
    unpivot_specs: dict[str, dict[str, list[dict]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for column_id, (name, column, dtype) in enumerate(columns):
        unpivot_specs[dtype][name].append({"id": column_id, "value": col(column)})
    value_counts = [
        union_by_name(
            *[
                tables[name].select(explode_rows(specs))
                for name, specs in specs_by_table.items()
            ]
        )
        .groupBy("id", "value")
        .count()
        .select("id", "count", isnull("value").alias("is_null"))
        for specs_by_table in unpivot_specs.values()
    ]
    # Add a zero count per column so that the columns of empty tables still appear in the result.
    zero_counts = (
        value_counts[0]
        .sparkSession.range(0, len(columns), numPartitions=1)
        .withColumn("count", lit(0))
    )
    table_names, column_names, _ = (
        lit(list(names)) for names in zip(*columns, strict=True)
    )
    return (
        union_by_name(*value_counts, zero_counts)
        .groupBy("id")
        .agg(
            *alias_columns(
                table_name=table_names[col("id")],
                column_name=column_names[col("id")],
                row_count=F.sum("count"),
                null_count=F.sum(when(col("is_null"), col("count")).otherwise(0)),
                distinct_count=count_if(~col("is_null")),
            )
        )
        .drop("id")
    )


def count_dangling_references(
    tables: Sources | Mapping[str, DataFrame], relations: Sequence[Relation] = RELATIONS
) -> DataFrame:
    """Count each relation's rows and keys with no match in the target table. The models drop such rows silently.

    Both sides are counted per key in one aggregation, so duplicate keys are cheap and cause no join fan-out.
    """
    key_dfs = []
    for relation_id, relation in enumerate(relations):
        source_columns = alias_columns(
            id=lit(relation_id),
            key=col(relation.column),
            pointers=lit(1),
            targets=lit(0),
        )
        target_columns = alias_columns(
            id=lit(relation_id),
            key=col(relation.target_column),
            pointers=lit(0),
            targets=lit(1),
        )
        key_dfs += [
            tables[relation.table].select(source_columns),
            tables[relation.target_table].select(target_columns),
        ]
    key_counts = (
        union_by_name(*key_dfs)
        .groupBy("id", "key")
        .agg(*alias_columns(pointers=F.sum("pointers"), targets=F.sum("targets")))
    )
    zero_counts = key_counts.sparkSession.range(
        0, len(relations), numPartitions=1
    ).withColumn("pointers", lit(0))
    is_dangling = col("key").isNotNull() & (col("targets") == 0)
    return (
        union_by_name(key_counts, zero_counts)
        .groupBy("id")
        .agg(
            *alias_columns(
                relation=lit(
                    [f"{relation.table}.{relation.column}" for relation in relations]
                )[col("id")],
                row_count=F.sum("pointers"),
                null_count=F.sum(when(isnull("key"), col("pointers"))),
                dangling_count=F.sum(when(is_dangling, col("pointers")).otherwise(0)),
                dangling_key_count=count_if(is_dangling),
            )
        )
        .drop("id")
    )
