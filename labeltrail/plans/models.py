"""Materialized models and the reports built on them.

Each model job overwrites its own table in ``target``. Jobs read upstream tables from the same
location, building them first only if they are missing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.operators import (
    attribution,
    audit,
    fact,
    intervals,
    linking,
    reconcile,
    sampling,
)
from labeltrail.operators.intervals import cast_interval_ends_to_string
from labeltrail.operators.skew import find_hot_keys
from labeltrail.parameters import MaturePeriod, Sample
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.schemas import SCHEMAS
from labeltrail.sources.scratch import discarding_scratch, stage, stage_if_large
from labeltrail.storage.warehouse import ResumableRun, Warehouse

EVIDENCE_SOURCES = ("change_log", "current_labels", "case_bridge")


class Models:
    """Builds each table from the sources and upstream tables. Builder method names are used as table names."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        sample: Sample = Sample(),
        period: MaturePeriod = MaturePeriod(),
    ) -> None:
        self.lineage = Lineage(spark, source)
        self.sources = self.lineage.sources
        self.warehouse = Warehouse(spark, target)
        self.sample = sample
        self.period = period

    @discarding_scratch()
    def replace(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Rebuild a table and overwrite the stored version."""
        return self.warehouse.table(build_fn.__name__).replace(build_fn())

    def stored(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stored table, building it first if it does not exist."""
        table = self.warehouse.table(build_fn.__name__)
        return table.read() if table.numbers() else self.replace(build_fn)

    def label_intervals(self) -> DataFrame:
        """Build one row per period in which a label value was active."""
        return self.lineage.lenient_intervals

    def investigation_base(self) -> DataFrame:
        """Build one row per interval, payment and case."""
        stored_intervals = self.stored(self.label_intervals)
        # Ranking deduplicates within its own shuffle, so an extra shuffle only pays off when there are hot keys.
        input_intervals = (
            stored_intervals.distinct()
            if find_hot_keys(stored_intervals, ["label_start_event_id"])
            else stored_intervals
        )
        labelled = linking.labelled_movements(
            input_intervals, self.lineage.payments_of(stored_intervals)
        )
        return linking.rank_case_links(
            stage_if_large(self.lineage.every_link(labelled))
        )

    def action_fact(self) -> DataFrame:
        """Build one row per qualifying payment."""
        return fact.action_fact(self.stored(self.investigation_base))

    def strict_action_fact(self) -> DataFrame:
        """Build one row per qualifying payment, using strict intervals only."""
        return self.lineage.strict_fact

    def label_evidence_sample(self) -> DataFrame:
        """Build label evidence for the sampled scopes."""
        snapshots = self.lineage.current_labels, self.sources["case_bridge"]
        sampled_events = stage_if_large(
            sampling.get_sampled_histories(self.lineage.events, self.sample)
        )
        return attribution.label_evidence(
            stage(intervals.strict_histories(sampled_events)), *snapshots
        )

    def value_comparison(self) -> DataFrame:
        """Compare the incumbent metric with the stored fact table."""
        incumbent = reconcile.filter_counted_by_incumbent(
            self.sources["incumbent_metric"]
        )
        return reconcile.compare_values(
            reconcile.reconcile(incumbent, self.stored(self.action_fact), self.period)
        )

    def sample_validation_report(self) -> DataFrame:
        """Run validation checks on the stored evidence sample."""
        return audit.validation_report(self.stored(self.label_evidence_sample))

    def store_label_evidence(self) -> DataFrame:
        """Build evidence for the full log in four checkpointed stages, skipping those an interrupted run completed."""
        run = ResumableRun(
            self.warehouse, "label_evidence", self.sources.describe(*EVIDENCE_SOURCES)
        )
        current_labels = self.lineage.current_labels
        case_bridge = self.sources["case_bridge"]
        histories = run.step("strict_histories", lambda: self.lineage.strict_histories)
        resolved_intervals = intervals.filter_resolved_intervals(histories)
        label_ids = run.step(
            "lifecycle_label_ids",
            lambda: attribution.recover_label_ids(resolved_intervals, current_labels),
        )
        case_attribution = run.step(
            "lifecycle_case_attribution",
            lambda: attribution.attribute_cases(label_ids, case_bridge),
        )
        return run.step(
            "label_evidence",
            lambda: attribution.assemble_evidence(histories, case_attribution),
        )


def label_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and write every period in which a label value was active, using lenient event pairing."""
    models = Models(spark, source, target)
    return cast_interval_ends_to_string(models.replace(models.label_intervals))


def investigation_base(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join the stored non-fraud intervals to payments and the owner's cases, and write the links."""
    models = Models(spark, source, target)
    return cast_interval_ends_to_string(models.replace(models.investigation_base))


def action_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SAR-value numerator, with one row per qualifying payment."""
    models = Models(spark, source, target)
    return models.replace(models.action_fact)


def strict_action_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SAR-value numerator, using strict intervals only."""
    models = Models(spark, source, target)
    return models.replace(models.strict_action_fact)


def label_evidence_sample(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sample: Sample = Sample(),
) -> DataFrame:
    """Write strict intervals, label ids and origin cases for a deterministic sample of complete histories."""
    models = Models(spark, source, target, sample=sample)
    return cast_interval_ends_to_string(models.replace(models.label_evidence_sample))


def label_evidence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write strict intervals, label ids and origin cases for the full log, in resumable stages."""
    return cast_interval_ends_to_string(
        Models(spark, source, target).store_label_evidence()
    )


def value_comparison(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: MaturePeriod = MaturePeriod(),
) -> DataFrame:
    """Reconcile the stored fact table with the incumbent metric over a mature period."""
    return Models(spark, source, target, period=period).value_comparison()


def sample_validation_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the stored evidence sample: status distribution, duplicate keys, active intervals and coverage."""
    return Models(spark, source, target).sample_validation_report()


def validation_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the full evidence table: status distribution, duplicate keys, active intervals and coverage."""
    models = Models(spark, source, target)
    table = models.warehouse.table("label_evidence")
    return audit.validation_report(
        table.read() if table.numbers() else models.store_label_evidence()
    )


def rebuild_all_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sample: Sample = Sample(),
    period: MaturePeriod = MaturePeriod(),
) -> DataFrame:
    """Rebuild the four models and both reports in order, and return the row count of each.

    All sources are validated before anything is written. Rerunning with the same target after an
    interruption resumes from the first unfinished job.
    """
    models = Models(spark, source, target, sample, period)
    jobs = [
        models.label_intervals,
        models.investigation_base,
        models.action_fact,
        models.label_evidence_sample,
        models.value_comparison,
        models.sample_validation_report,
    ]
    run = ResumableRun(
        models.warehouse,
        jobs[-1].__name__,
        f"{models.sources.describe(*SCHEMAS)} {sample} {period}",
    )
    return union_by_name(
        *[
            run.step(job.__name__, job).select(
                alias_columns(
                    step=lit(step), job=lit(job.__name__), row_count=count("*")
                )
            )
            for step, job in enumerate(jobs, start=1)
        ]
    )
