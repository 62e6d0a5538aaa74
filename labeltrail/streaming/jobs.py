"""Jobs that run a streaming query on all available source data and return the output table.

When rerun with the same ``target``, a job resumes from its checkpoint, whether after an interruption
or after new files have arrived in a source directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labeltrail.operators.intervals import STRICT_COLUMNS, cast_interval_ends_to_string
from labeltrail.plans.lineage import LINK_SOURCES, Lineage
from labeltrail.sources.reader import Sources
from labeltrail.sources.scratch import discarding_scratch
from labeltrail.storage.warehouse import Warehouse
from labeltrail.streaming import writers
from labeltrail.streaming.feeds import read_stream
from labeltrail.streaming.live import LiveTable


@discarding_scratch()
def _run_stream(
    build: Callable[..., LiveTable],
    sources: Sources,
    target: str | None,
    streamed: tuple[str, ...] = ("change_log",),
    **fixed: DataFrame | str,
) -> DataFrame:
    warehouse = Warehouse(sources.spark, target)
    return build(
        *[read_stream(sources, table, warehouse) for table in streamed],
        warehouse,
        **fixed,
    ).catch_up()


def stream_label_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the lenient intervals from an event stream, handling late and duplicate events."""
    return cast_interval_ends_to_string(
        _run_stream(writers.label_intervals, Sources(spark, source), target).drop(
            "last_load"
        )
    )


def stream_strict_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the strict intervals from an event stream, retracting those whose history becomes unresolved."""
    return cast_interval_ends_to_string(
        _run_stream(writers.strict_intervals, Sources(spark, source), target).select(
            *STRICT_COLUMNS
        )
    )


def stream_history_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Monitor which label histories are exact, left-censored, ambiguous or incomplete as events arrive."""
    return _run_stream(writers.history_status, Sources(spark, source), target)


def stream_action_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the SAR-value fact table from an event stream joined to static payments and cases."""
    lineage = Lineage(spark, source)
    static_inputs = {
        "payments": lineage.payments,
        "cases": lineage.cases,
        "state": lineage.sources.describe(*LINK_SOURCES),
    }
    return _run_stream(writers.action_fact, lineage.sources, target, **static_inputs)


def stream_label_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count label inserts, updates and deletes per team and event date, including late events."""
    return _run_stream(writers.label_activity, Sources(spark, source), target)


def stream_owner_bursts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Alert when a customer receives five or more new labels within an hour."""
    return _run_stream(writers.owner_bursts, Sources(spark, source), target)


def stream_labelled_movement_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Enrich each new non-fraud label with its payment's owner, amount and 90-day flag."""
    lineage = Lineage(spark, source)
    return _run_stream(
        writers.movement_alerts,
        lineage.sources,
        target,
        routes=lineage.routes,
        eligible=lineage.eligible,
    )


def stream_same_day_cases(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join new labels to case associations created on the same day to find candidate originating cases."""
    return _run_stream(
        writers.same_day_cases,
        Sources(spark, source),
        target,
        streamed=("current_labels", "case_bridge"),
    )


def stream_actor_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize each analyst's label changes to detect bulk relabelling or removal."""
    return _run_stream(writers.actor_sessions, Sources(spark, source), target)
