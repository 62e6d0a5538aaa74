"""Jobs that train a model on older data and score newer data, or infer what the event log leaves ambiguous.

Each fitted model is saved in ``target`` under the job's name, and scoring uses the saved
copy. Evaluation metrics on held-out data are logged and saved as ``<name>_quality``.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from labeltrail.functions.times import timestamp_literal
from labeltrail.learning import ambiguity, examples, naive_bayes, origins, segments
from labeltrail.learning.classifiers import Classifier, evaluate_predictions
from labeltrail.operators.intervals import cast_interval_ends_to_string
from labeltrail.parameters import TRAINING_CUTOFF, MaturePeriod
from labeltrail.plans.lineage import Lineage
from labeltrail.sources.scratch import stage
from labeltrail.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _fit_and_save(
    warehouse: Warehouse,
    name: str,
    training: DataFrame,
    outcome: str,
    feature_cols: Sequence[str],
) -> Classifier:
    Classifier.fit(training, outcome, feature_cols).save(warehouse, name)
    return Classifier.load(warehouse, name)


def _report_metrics(warehouse: Warehouse, name: str, metrics_df: DataFrame) -> None:
    saved_df = warehouse.table(f"{name}_quality").replace(metrics_df)
    logger.info("%s on held-out rows: %s", name, saved_df.first().asDict())


def case_report_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score the subjects of cases opened since ``cutoff`` by their probability of being reported, for triage."""
    lineage = Lineage(spark, source)
    warehouse = Warehouse(spark, target)
    name = "case_report_model"
    outcome = "is_externally_reported"
    cases_df = stage(examples.build_case_examples(lineage.cases, lineage.eligible))
    is_training = col("investigation_case_creation_date") < timestamp_literal(cutoff)
    classifier = _fit_and_save(
        warehouse, name, cases_df.filter(is_training), outcome, examples.CASE_FEATURES
    )
    predictions_df = classifier.chance_of_true(
        cases_df.filter(~is_training), "report_probability"
    )
    _report_metrics(
        warehouse,
        name,
        evaluate_predictions(predictions_df, outcome, "report_probability"),
    )
    return predictions_df.select(
        "profile_id", "case_id_inv", "report_probability", outcome
    )


def movement_label_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    period: MaturePeriod = MaturePeriod(),
) -> DataFrame:
    """Score payments since ``cutoff`` by their probability of receiving a non-fraud label within 90 days."""
    lineage = Lineage(spark, source)
    warehouse = Warehouse(spark, target)
    name = "movement_label_model"
    outcome = "was_labelled"
    payments_df = stage(
        examples.build_payment_examples(lineage.eligible, lineage.labelled)
    )
    completed_at = col("action_completed_at_timestamp")
    is_training = completed_at < timestamp_literal(cutoff)
    is_mature = completed_at < timestamp_literal(period.cutoff)
    classifier = _fit_and_save(
        warehouse,
        name,
        payments_df.filter(is_training),
        outcome,
        examples.PAYMENT_FEATURES,
    )
    predictions_df = classifier.chance_of_true(
        payments_df.filter(~is_training), "label_probability"
    )
    _report_metrics(
        warehouse,
        name,
        evaluate_predictions(
            predictions_df.filter(is_mature), outcome, "label_probability"
        ),
    )
    return predictions_df.select(
        "money_movement_id", "label_probability", outcome, is_mature.alias("is_mature")
    )


def typology_suggestions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest a typology group for labelled payments since ``cutoff``, and for older ones that lack one."""
    lineage = Lineage(spark, source)
    warehouse = Warehouse(spark, target)
    name = "typology_suggestions"
    known_group = col("known_group")
    payments_df = stage(
        examples.build_typology_examples(lineage.eligible, lineage.labelled)
    )
    is_training = (
        col("action_completed_at_timestamp") < timestamp_literal(cutoff)
    ) & known_group.isNotNull()
    feature_cols = examples.TYPOLOGY_FEATURES
    model_df = warehouse.table(name).replace(
        naive_bayes.fit(payments_df.filter(is_training), "known_group", feature_cols)
    )
    predictions_df = stage(
        naive_bayes.predict_most_likely(
            payments_df.filter(~is_training),
            model_df,
            feature_cols,
            "suggested_group",
            "confidence",
        )
    )
    accuracy = avg((known_group == col("suggested_group")).cast("double"))
    metrics_df = predictions_df.select(
        count(known_group).alias("row_count"), accuracy.alias("accuracy")
    )
    _report_metrics(warehouse, name, metrics_df)
    return predictions_df.select(
        "money_movement_id", known_group, "suggested_group", "confidence"
    )


def profile_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into peer groups by payment behaviour and compute each one's distance from its group."""
    return segments.segment_profiles(
        examples.build_behaviour_features(Lineage(spark, source).eligible)
    )


def ambiguous_history_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Propose likely intervals, with confidence scores, for histories that the strict rules classify as ambiguous."""
    lineage = Lineage(spark, source)
    return cast_interval_ends_to_string(
        ambiguity.propose_intervals(lineage.events, lineage.current_labels)
    )


def origin_case_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank candidate origin cases for labels with multiple same-day cases, or with cases from other days only."""
    lineage = Lineage(spark, source)
    return origins.rank_origin_cases(
        lineage.label_matches, lineage.sources["case_bridge"]
    )
