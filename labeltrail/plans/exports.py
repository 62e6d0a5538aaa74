"""Jobs that diff two exports of the source tables, so that a correction can be reviewed before it is merged.

They write no output tables and do not depend on a previous run.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, sort_array

from labeltrail.operators.changes import value_changes
from labeltrail.operators.corrections import diff_rows, classify_key_changes
from labeltrail.sources.reader import Sources
from labeltrail.sources.schemas import KEY_COLUMN_BY_TABLE
from labeltrail.sources.scratch import stage, stage_if_large
from labeltrail.storage import impact
from labeltrail.storage.capture import LOG


def _diff_tables(
    before: Sources, after: Sources, tables: Collection[str]
) -> dict[str, DataFrame]:
    before.open(*tables)
    after.open(*tables)
    return {
        table: stage_if_large(diff_rows(before[table], after[table]))
        for table in tables
    }


def export_changes(spark: SparkSession, source: str, earlier: str) -> DataFrame:
    """Return each key with rows inserted, deleted or updated since the ``earlier`` export, and the changed columns."""
    return classify_key_changes(
        _diff_tables(
            Sources(spark, earlier), Sources(spark, source), KEY_COLUMN_BY_TABLE
        ),
        KEY_COLUMN_BY_TABLE,
    )


def correction_impact(spark: SparkSession, source: str, earlier: str) -> DataFrame:
    """Return the payments in the fact table that are restated by changes since the ``earlier`` export.

    Only payments linked to a changed row are recomputed, once per export. ``changed_sources`` lists every
    source table with such a row; if it lists several, not all of them necessarily affected the result.
    """
    before = Sources(spark, earlier)
    after = Sources(spark, source)
    affected_by_source = impact.reached_movements(
        after, _diff_tables(before, after, (LOG, *impact.TRACKED))
    )
    changed_sources = array_join(sort_array(collect_set("source_table")), ",").alias(
        "changed_sources"
    )
    affected_movements = stage(
        affected_by_source.groupBy(impact.MOVEMENT).agg(changed_sources)
    )
    old_fact, new_fact = (
        impact.fact_of(export, affected_movements.select(impact.MOVEMENT))
        for export in (before, after)
    )
    affected_with_string_ids = affected_movements.withColumn(
        "money_movement_id", col("money_movement_id").cast("string")
    )
    return value_changes(old_fact, new_fact).join(
        affected_with_string_ids, impact.MOVEMENT
    )
