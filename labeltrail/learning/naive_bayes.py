"""Multiclass Naive Bayes with the model stored as a DataFrame, so the number of classes is unbounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
)

from labeltrail.functions.rows import alias_columns, union_by_name
from labeltrail.operators.joins import lookup
from labeltrail.sources.scratch import stage

# Smoothing: each class gets this many pseudo-examples, which follow the overall feature distribution.
PRIOR_EXAMPLES = 10.0

# Amounts are discretized into bins of this width.
AMOUNT_BIN_WIDTH = 0.5

# Added to every row, so that a row with only unseen features still gets a prediction.
_BIAS_FEATURE = ""


def _encode_features(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Encode each feature column as ``name=value``, or just the name if the value is null."""
    dtypes = dict(df.dtypes)
    values = {
        name: (
            F.round(col(name) / AMOUNT_BIN_WIDTH)
            if dtypes[name] == "double"
            else col(name)
        )
        for name in feature_cols
    }
    return array(
        *[
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in values.items()
        ]
    )


def fit(train_df: DataFrame, target_col: str, feature_cols: Sequence[str]) -> DataFrame:
    """Return one row per observed feature-class pair, with the class's ``base`` log score and the additive ``weight``."""
    labeled_df = train_df.filter(isnotnull(target_col))
    pairs = labeled_df.select(
        *alias_columns(
            outcome=col(target_col),
            trait=explode(_encode_features(labeled_df, feature_cols)),
        )
    )
    counts = stage(pairs.groupBy("outcome", "trait").count())
    num_examples = F.sum("count") / len(feature_cols)
    base_score = log(num_examples) - len(feature_cols) * log(
        num_examples + PRIOR_EXAMPLES
    )
    class_scores = counts.groupBy("outcome").agg(base_score.alias("base"))
    pseudo_count = PRIOR_EXAMPLES * F.sum("count") / counts.agg(num_examples).first()[0]
    feature_priors = counts.groupBy("trait").agg(pseudo_count.alias("imagined"))
    weights = lookup(
        lookup(counts, class_scores, ["outcome"]), feature_priors, ["trait"]
    ).select(
        "trait",
        "outcome",
        "base",
        log1p(col("count") / col("imagined")).alias("weight"),
    )
    majority_class = (
        counts.groupBy("outcome")
        .agg(*alias_columns(base=base_score, size=num_examples))
        .orderBy(desc("size"), "outcome")
        .limit(1)
    )
    return union_by_name(
        weights,
        majority_class.select(
            "outcome", "base", *alias_columns(trait=lit(_BIAS_FEATURE), weight=lit(0.0))
        ),
    )


def predict_most_likely(
    df: DataFrame,
    model: DataFrame,
    feature_cols: Sequence[str],
    prediction_col: str,
    probability_col: str,
) -> DataFrame:
    """Add the most likely class and its probability; both are null if the model is empty.

    The candidates are the majority class and every class observed with any of the row's features.
    Rows with identical features are scored once, and ties go to the lexicographically first class.
    """
    encoded_df = df.withColumn("traits", _encode_features(df, feature_cols))
    exploded_feature = explode(array_append("traits", _BIAS_FEATURE)).alias("trait")
    # Decimal sums are exact, which keeps ties and results independent of summation order.
    neg_log_score = -(F.max("base") + F.sum(col("weight").cast("decimal(20,12)")))
    predictions = (
        lookup(
            encoded_df.select("traits").distinct().select("traits", exploded_feature),
            model,
            ["trait"],
        )
        .groupBy("traits", "outcome")
        .agg(neg_log_score.alias("cost"))
        .groupBy("traits")
        .agg(
            F.min(struct("cost", "outcome"))["outcome"].alias(prediction_col),
            (F.max(exp(-col("cost"))) / F.sum(exp(-col("cost")))).alias(
                probability_col
            ),
        )
    )
    return lookup(encoded_df, predictions, ["traits"], "left").drop("traits")
