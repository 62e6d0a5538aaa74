"""Data quality checks for the evidence table. They report violations without failing the job or modifying data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    inline,
    struct,
    when,
)

from labeltrail.functions.money import percent
from labeltrail.functions.rows import explode_rows, alias_columns, union_by_name
from labeltrail.operators.skew import repartition_by_row_count
from labeltrail.sources.sizes import is_small
from labeltrail.vocabulary import TOTAL, TRANSACTION_COLUMNS

# Validation report categories, mapped to the column each one groups by, followed by the fixed quality checks.
STATUS_CATEGORIES = {
    "RECONSTRUCTION_STATUS": "reconstruction_status",
    "CASE_ATTRIBUTION_STATUS": "case_attribution_status",
}
QUALITY_CHECK = "QUALITY_CHECK"
DUPLICATE_KEYS = "DUPLICATE_NON_NULL_INTERVAL_KEYS"
MULTIPLE_ACTIVE = "LIFECYCLES_WITH_MULTIPLE_ACTIVE_INTERVALS"
WITH_LABEL_ID = "ROWS_WITH_LABEL_ID"
WITH_ORIGIN_CASE = "ROWS_WITH_CANDIDATE_ORIGIN_CASE"
QUALITY_CHECKS = (
    TOTAL,
    DUPLICATE_KEYS,
    MULTIPLE_ACTIVE,
    WITH_LABEL_ID,
    WITH_ORIGIN_CASE,
)


def _explode_report_rows(
    report_rows: Sequence[tuple[str, Column | str, Column | int]],
) -> Column:
    return explode_rows(
        {"category": category, "status": status, "rows": count}
        for category, status, count in report_rows
    )


def _count_by_lifecycle(evidence: DataFrame) -> DataFrame:
    """Count evidence rows by lifecycle, report category and status."""
    status_counts = evidence.groupBy(
        "label_lifecycle_key", *STATUS_CATEGORIES.values()
    ).agg(
        *alias_columns(
            all_rows=F.count("*"),
            active=count_if("is_currently_active"),
            identified=F.count("label_id"),
            attributed=F.count("candidate_origin_case_id"),
        )
    )
    report_rows = [
        *[
            (category, col(column), col("all_rows"))
            for category, column in STATUS_CATEGORIES.items()
        ],
        (QUALITY_CHECK, TOTAL, col("all_rows")),
        (QUALITY_CHECK, MULTIPLE_ACTIVE, col("active")),
        (QUALITY_CHECK, WITH_LABEL_ID, col("identified")),
        (QUALITY_CHECK, WITH_ORIGIN_CASE, col("attributed")),
    ]
    # An audit cannot assume one status per lifecycle. Repartitioning by lifecycle before the explode
    # shuffles a sixth of the rows, so shuffle bytes underestimate task size; size partitions by row count.
    return (
        repartition_by_row_count(
            status_counts,
            ["label_lifecycle_key"],
            0 if is_small(evidence) else evidence.count(),
        )
        .select("label_lifecycle_key", _explode_report_rows(report_rows))
        .groupBy("label_lifecycle_key", "category", "status")
        .agg(F.sum("rows").alias("rows"))
        .filter((col("status") != MULTIPLE_ACTIVE) | (col("rows") > 1))
    )


def validation_report(evidence: DataFrame) -> DataFrame:
    """Report status distributions, duplicate interval keys, multiple active intervals, and label id and origin case coverage."""
    interval_key = col("label_value_interval_key")
    duplicate_keys = (
        evidence.filter(interval_key.isNotNull())
        .groupBy(interval_key)
        .count()
        .filter(col("count") > 1)
    )
    counts = union_by_name(
        _count_by_lifecycle(evidence),
        duplicate_keys.select(
            _explode_report_rows([(QUALITY_CHECK, DUPLICATE_KEYS, col("count"))])
        ),
        evidence.sparkSession.range(0, 1, numPartitions=1).select(
            _explode_report_rows(
                [(QUALITY_CHECK, check, 0) for check in QUALITY_CHECKS]
            )
        ),
    )
    report = counts.groupBy("category", "status").agg(
        *alias_columns(
            row_count=F.sum("rows"), lifecycle_count=count_if(col("rows") > 0)
        )
    )
    # The report has only one row per status and check, so it can be collected into a single row to attach the total.
    is_total = (col("category") == QUALITY_CHECK) & (col("status") == TOTAL)
    report_with_total = report.agg(
        *alias_columns(
            lines=collect_list(struct("*")),
            lifecycles=F.max(when(is_total, col("lifecycle_count"))),
        )
    )
    pct = percent(col("lifecycle_count"), col("lifecycles"), places=2).cast(
        "decimal(18,2)"
    )
    return (
        report_with_total.select(inline("lines"), "lifecycles")
        .select(*report.columns, pct.alias("pct_of_lifecycles"))
        .orderBy("category", desc("lifecycle_count"), "status")
    )


def find_evidence_violations(evidence: DataFrame) -> DataFrame:
    """Return duplicate interval keys and lifecycles with multiple active intervals, with their transaction for tracing."""
    uniqueness_checks = explode_rows(
        [
            {
                "violation": "DUPLICATE_INTERVAL_KEY",
                "offending_key": col("label_value_interval_key"),
            },
            {
                "violation": "MULTIPLE_ACTIVE_INTERVALS",
                "offending_key": when(
                    col("is_currently_active"), col("label_lifecycle_key")
                ),
            },
        ]
    )
    return (
        evidence.select(uniqueness_checks, *TRANSACTION_COLUMNS, "label_id")
        .filter(col("offending_key").isNotNull())
        .groupBy("violation", "offending_key", *TRANSACTION_COLUMNS)
        .agg(
            *alias_columns(
                row_count=F.count("*"), label_id_count=count_distinct("label_id")
            )
        )
        .filter(col("row_count") > 1)
    )
