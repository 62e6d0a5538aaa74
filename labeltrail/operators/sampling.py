"""Reproducible sampling of complete label histories for audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt

from labeltrail.functions.keys import scope_bucket
from labeltrail.functions.times import in_time_range
from labeltrail.operators.history import (
    classify_histories,
    get_full_history,
    get_distinct_scopes,
)
from labeltrail.operators.joins import lookup
from labeltrail.parameters import Sample
from labeltrail.sources.scratch import stage_if_large
from labeltrail.vocabulary import SCOPE_COLUMNS


def _in_period(sample: Sample) -> Column:
    return in_time_range(col("created_at"), sample.start, sample.end)


def _in_bucket(sample: Sample) -> Column:
    return scope_bucket(sample.buckets) == 0


def sample_scopes(events: DataFrame, sample: Sample) -> DataFrame:
    """Return the scopes that have events in the sample period and hash to the sampled bucket."""
    return get_distinct_scopes(events.filter(_in_period(sample) & _in_bucket(sample)))


def get_sampled_histories(events: DataFrame, sample: Sample) -> DataFrame:
    """Return all events for the sampled scopes, so that no interval is truncated at the period boundaries."""
    return lookup(
        events.filter(_in_bucket(sample)),
        sample_scopes(events, sample),
        SCOPE_COLUMNS,
        "left_semi",
    )


def estimate_status_counts(events: DataFrame, sample: Sample) -> DataFrame:
    """Estimate the scope count per reconstruction status from the sample and compare it with the actual count."""
    population = stage_if_large(
        get_full_history(events, events.filter(_in_period(sample)))
    )
    counts = (
        classify_histories(population)
        .groupBy("reconstruction_status")
        .agg(
            count_if(_in_bucket(sample)).alias("sampled_count"),
            count("*").alias("actual_count"),
        )
    )
    estimate = col("sampled_count") * sample.buckets
    standard_error = sqrt(estimate * (sample.buckets - 1))
    return counts.select(
        "reconstruction_status",
        "sampled_count",
        estimate.alias("estimated_count"),
        standard_error.alias("standard_error"),
        "actual_count",
        (F.abs(estimate - col("actual_count")) <= 2 * standard_error).alias(
            "within_two_errors"
        ),
    )
