"""Tests for the fitted models, evaluated on held-out data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from labeltrail.definitions import definition
from labeltrail.learning import examples, jobs, naive_bayes
from labeltrail.learning.classifiers import Classifier
from labeltrail.operators.routes import eligible_movements
from labeltrail.storage.warehouse import Warehouse
from tests.builders import day, make_source_df, movement, write_sources
from tests.compare import assert_same_rows, open_duckdb


def table(source, name):
    with open_duckdb(source) as connection:
        return connection.sql(definition(name)).df()


def area_under_roc(outcomes, scores):
    outcomes = np.array(outcomes, dtype=bool)
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (
        pd.Series(scores).rank().to_numpy()[outcomes].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_case_scores_rank_reported_subjects_higher(spark, supplied, tmp_path):
    scored_pdf = jobs.case_report_model(spark, supplied, tmp_path).toPandas()
    holdout_pdf = table(supplied, "case_link_times").query(
        "investigation_case_creation_date >= '2026-01-01'"
    )
    key_columns = ["profile_id", "case_id_inv"]
    assert_same_rows(
        scored_pdf[key_columns].to_numpy(), holdout_pdf[key_columns].to_numpy()
    )
    assert scored_pdf.report_probability.between(0, 1).all()
    decided_pdf = scored_pdf.dropna()
    auc = area_under_roc(
        decided_pdf.is_externally_reported, decided_pdf.report_probability
    )
    assert auc >= 0.65
    metrics = (
        Warehouse(spark, tmp_path).table("case_report_model_quality").read().first()
    )
    assert (metrics.row_count, metrics.area_under_roc) == (
        len(decided_pdf),
        pytest.approx(auc, abs=0.01),
    )


def test_payment_scores_are_discriminative_and_calibrated(spark, supplied):
    scored_pdf = jobs.movement_label_model(spark, supplied).toPandas()
    positive_ids = (
        table(supplied, "labelled_movements")
        .query("action_to_label_days <= 90")
        .money_movement_id
    )
    holdout_pdf = table(supplied, "eligible_movements").query(
        "action_completed_at_timestamp >= '2026-01-01'"
    )
    ids = holdout_pdf.money_movement_id
    is_mature = holdout_pdf.action_completed_at_timestamp < "2026-05-03"
    assert_same_rows(
        scored_pdf.drop(columns="label_probability").to_numpy(),
        zip(ids, ids.isin(positive_ids), is_mature),
    )
    mature_pdf = scored_pdf[scored_pdf.is_mature]
    assert scored_pdf.label_probability.between(0, 1).all()
    assert area_under_roc(mature_pdf.was_labelled, mature_pdf.label_probability) >= 0.66
    assert mature_pdf.label_probability.mean() == pytest.approx(
        mature_pdf.was_labelled.mean(), abs=0.04
    )


def test_typology_suggestions_beat_majority_class_baseline(spark, supplied):
    scored_rows = jobs.typology_suggestions(spark, supplied).collect()
    labelled_pdf = table(supplied, "labelled_movements").sort_values(
        ["label_value_active_from", "label_start_event_id"]
    )
    first_labels_pdf = (
        labelled_pdf.query("typology_group_raw not in ('', 'OTHER')")
        .groupby("money_movement_id")
        .first()
    )
    group_by_movement = first_labels_pdf.typology_group_raw.to_dict()
    assert all(
        row.known_group == group_by_movement.get(row.money_movement_id)
        and 0 < row.confidence <= 1
        for row in scored_rows
    )
    labelled_rows = [row for row in scored_rows if row.known_group]
    majority_count = Counter(row.known_group for row in labelled_rows).most_common(1)[
        0
    ][1]
    assert sum(
        row.known_group == row.suggested_group for row in labelled_rows
    ) >= majority_count + 0.05 * len(labelled_rows)


def test_case_features_use_only_payments_from_earlier_days(spark):
    cases = [
        {"profile_id": 1, "investigation_case_creation_date": day(day_number)}
        for day_number in (1, 2, 3)
    ]
    timestamps = [day(1), day(2), day(2), None]
    payments = [
        movement(i, profile_id=1, action_completed_at_timestamp=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    eligible_df = eligible_movements(make_source_df(spark, "movements", payments))
    examples_df = examples.build_case_examples(
        make_source_df(spark, "case_subjects", cases), eligible_df
    )
    counts = (
        examples_df.orderBy("investigation_case_creation_date")
        .selectExpr("round(expm1(log_count))")
        .collect()
    )
    assert counts == [(0,), (1,), (3,)]


def test_classifier_scores_are_unchanged_after_save_and_load(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "id", "nullif(string(id % 4), '3') AS kind", "id % 4 = 0 OR id = 1 AS outcome"
    )
    classifier = Classifier.fit(df, "outcome", ["kind"])
    warehouse = Warehouse(spark, tmp_path)
    classifier.save(warehouse, "model")
    scores = classifier.chance_of_true(df, "chance").collect()
    assert (
        Classifier.load(warehouse, "model").chance_of_true(df, "chance").collect()
        == scores
    )
    assert scores[0].chance > 0.5 > scores[2].chance


@pytest.mark.parametrize(
    ("outcome", "chance", "name"),
    [("true", 1, True), ("false", 0, False), ("null", 0.5, None)],
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, tmp_path, outcome, chance, name
):
    df = spark.range(3).selectExpr("id", f"boolean({outcome}) AS outcome")
    warehouse = Warehouse(spark, tmp_path)
    Classifier.fit(df, "outcome", ["id"]).save(warehouse, "model")
    probabilities_df = Classifier.load(warehouse, "model").chance_of_true(df, "chance")
    scored_df = naive_bayes.predict_most_likely(
        probabilities_df,
        naive_bayes.fit(df, "outcome", ["id"]),
        ["id"],
        "name",
        "confidence",
    )
    assert {row[2:] for row in scored_df.collect()} == {
        (chance, name, None if name is None else 1)
    }


def test_naive_bayes_predicts_every_class_of_high_cardinality_target(spark):
    train_df = spark.range(7_000).selectExpr(
        "string(least(id % 350, 299)) AS known", "known AS clue", "id % 3 AS noise"
    )
    feature_columns = ["clue", "noise"]
    unseen_df = spark.createDataFrame(
        [("299", "new", None)], "known string, clue string, noise long"
    )
    model = naive_bayes.fit(train_df, "known", feature_columns)
    scored_df = naive_bayes.predict_most_likely(
        train_df.union(unseen_df), model, feature_columns, "guess", "chance"
    )
    assert scored_df.where("guess = known AND chance > 0.5").count() == 7_001


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, supplied):
    segments_pdf = (
        jobs.profile_segments(spark, supplied)
        .toPandas()
        .set_index("profile_id")
        .sort_index()
    )
    payments_pdf = table(supplied, "eligible_movements")
    per_profile = payments_pdf.assign(
        amount=payments_pdf.action_amount_gbp.astype(float).fillna(0).abs(),
        cross=payments_pdf.aggregation_type == "cross_ccy",
        card=payments_pdf.product_type == "CARD",
    ).groupby("profile_id")
    means = per_profile[["amount", "cross", "card"]].mean()
    features = np.column_stack(
        [np.log1p(per_profile.size()), np.log1p(means.amount), means.cross, means.card]
    )
    assert segments_pdf[list(examples.BEHAVIOUR_FEATURES)].to_numpy() == pytest.approx(
        features
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[segments_pdf.segment == segment].mean(axis=0)
            for segment in range(6)
        ]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assert segments_pdf.peer_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(scaled_features)), segments_pdf.segment]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (segments_pdf.peer_distance**2).sum() <= 0.4 * (scaled_features**2).sum()


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_share_a_segment(spark, tmp_path, customers):
    source = write_sources(tmp_path, movements=[movement(i) for i in range(customers)])
    assert [row[-2:] for row in jobs.profile_segments(spark, source).collect()] == [
        (0, 0)
    ] * customers


@pytest.mark.parametrize(
    "job",
    [
        jobs.case_report_model,
        jobs.movement_label_model,
        jobs.typology_suggestions,
        jobs.profile_segments,
    ],
)
def test_models_handle_messy_and_empty_tables(spark, messy, empty, job):
    scored_df = job(spark, messy)
    empty_df = job(spark, empty)
    score_columns = [name for name, dtype in scored_df.dtypes if dtype == "double"]
    assert scored_df.dropna(subset=score_columns).count() == scored_df.count() > 0
    assert (empty_df.dtypes, empty_df.count()) == (scored_df.dtypes, 0)
