"""Binary logistic regression classifiers over raw feature columns, with save and load support."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
)

from labeltrail.functions.rows import alias_columns
from labeltrail.sources.scratch import new_scratch_path
from labeltrail.storage.warehouse import Warehouse

# Feature hashing gives a fixed model size, needs no pass over the data, and handles nulls and unseen values.
NUM_HASH_FEATURES = 1024
REGULARISATION = 0.01
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A binary classifier.

    ``classes`` lists the classes seen in training, false first. ``pipeline`` is ``None`` unless both were seen.
    """

    classes: list[bool]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> "Classifier":
        """Train on rows with a non-null label. String and boolean features are categorical; numeric ones are continuous."""
        labelled_df = training_df.filter(isnotnull(label_col))
        class_index = col(label_col).cast("int")
        classes = labelled_df.agg(sort_array(collect_set(label_col))).first()[0]
        if len(classes) < 2:
            return cls(classes, None)
        stages = [
            FeatureHasher(
                inputCols=list(feature_cols),
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
            ),
            LogisticRegression(
                labelCol="class_index",
                regParam=REGULARISATION,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            ),
        ]
        # Save and reload: a newly fitted model references the Spark session, which cannot be serialised to executors.
        model_path = new_scratch_path(training_df.sparkSession)
        Pipeline(stages=stages).fit(
            labelled_df.withColumn("class_index", class_index)
        ).save(model_path)
        return cls(classes, PipelineModel.load(model_path))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the classifier as the next version of ``name``."""
        model_path = None
        if self.pipeline is not None:
            model_path = f"{name}_pipelines/{uuid.uuid4().hex}"
            self.pipeline.save(warehouse.path(model_path))
        metadata_cols = alias_columns(
            classes=lit(self.classes).cast("array<boolean>"),
            folder=lit(model_path).cast("string"),
        )
        warehouse.table(name).replace(
            warehouse.spark.range(0, 1, numPartitions=1).select(metadata_cols)
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "Classifier":
        """Load the latest saved version of ``name``."""
        metadata = warehouse.table(name).read().first()
        return cls(
            metadata.classes,
            (
                PipelineModel.load(warehouse.path(metadata.folder))
                if metadata.folder
                else None
            ),
        )

    def chance_of_true(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``.

        The probability is a constant 0 or 1 if training saw only one class, and 0.5 if it saw none.
        """
        if self.pipeline is None:
            return df.withColumn(
                output_col, lit(float(self.classes[0]) if self.classes else 0.5)
            )
        return self.pipeline.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def evaluate_predictions(
    predictions_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return a single row of binary classification metrics, computed over rows with a non-null label.

    The area under the ROC curve is null unless both classes are present.
    """
    labelled_df = predictions_df.filter(col(label_col).isNotNull()).select(
        col(label_col).cast("double"), probability_col
    )
    auc = None
    if labelled_df.select(label_col).distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, labelCol=label_col
        ).evaluate(labelled_df)
    return labelled_df.select(
        alias_columns(
            row_count=count("*"),
            true_share=avg(label_col),
            mean_probability=avg(probability_col),
            brier_score=avg((col(probability_col) - col(label_col)) ** 2),
            area_under_roc=lit(auc).cast("double"),
        )
    )
