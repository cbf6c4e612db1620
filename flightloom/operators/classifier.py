"""Logistic regression over numeric and categorical columns, as an MLlib pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.sources.scratch import job_scratch, materialize

SLOTS_PER_VALUE = 16
"""Number of hash buckets per distinct categorical value, chosen to keep collisions rare."""

MAX_WEIGHTS = 2**22
"""Upper bound on hash buckets times classes. Limits model size at the cost of more collisions."""

PROBABILITY_DECIMALS = 4
"""Task completion order adds floating-point noise to a fit. Rounding makes results reproducible."""


@dataclass(frozen=True)
class Features:
    """The numeric and categorical features of a model. Any value may be null."""

    numbers: Sequence[Column]
    categories: Sequence[Column]

    def number_inputs(self) -> dict[str, Column]:
        """Encode each numeric feature as a zero-imputed value and a missing-value indicator."""
        inputs = {}
        for i, feature in enumerate(self.numbers):
            inputs[f"_number_{i}"] = F.coalesce(feature.cast("double"), F.lit(0.0))
            inputs[f"_missing_{i}"] = feature.isNull()
        return inputs

    def category_inputs(self) -> dict[str, Column]:
        """Emit each categorical feature twice, so values colliding in one hash differ in the other."""
        return {
            f"_category_{i}_{copy}": feature.cast("string")
            for i, feature in enumerate(self.categories)
            for copy in (1, 2)
        }

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add all model input columns to ``df``."""
        return df.withColumns(self.number_inputs() | self.category_inputs())


def _classes_by_frequency(examples: DataFrame) -> list[str]:
    """Return all classes in descending order of frequency."""
    max_classes = MAX_WEIGHTS // SLOTS_PER_VALUE
    class_counts = examples.groupBy("_class").sum("count").take(max_classes + 1)
    if len(class_counts) > max_classes:
        raise ValueError(f"A model cannot tell apart more than {max_classes} classes.")
    return [name for _, name in sorted((-count, name) for name, count in class_counts)]


def _build_pipeline(
    numeric_cols: list[str],
    categorical_cols: list[str],
    num_buckets: int,
    penalty: float,
) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=categorical_cols, outputCol="_values", numFeatures=num_buckets
            ),
            VectorAssembler(inputCols=[*numeric_cols, "_values"], outputCol="features"),
            LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4),
        ]
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its classes, most frequent first. With fewer than two, ``model`` is None."""

    features: Features
    classes: list[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, features: Features, penalty: float
    ) -> Classifier:
        """Train on ``label_col`` cast to string, merging duplicate examples into one weighted row."""
        numeric_inputs = features.number_inputs()
        categorical_inputs = features.category_inputs()
        inputs = {
            "_class": F.col(label_col).cast("string"),
            **numeric_inputs,
            **categorical_inputs,
        }
        labelled = df.dropna(subset=label_col).withColumns(inputs)
        with job_scratch(df.sparkSession):
            examples = materialize(labelled.groupBy(*inputs).count(), "examples")
            classes = _classes_by_frequency(examples)
            if len(classes) < 2:
                return cls(features, classes, None)
            cardinality = sum(
                examples.agg(*map(F.approx_count_distinct, categorical_inputs)).first()
            )
            num_buckets = min(
                SLOTS_PER_VALUE * max(cardinality, 1), MAX_WEIGHTS // len(classes)
            )
            label_index = F.array_position(F.lit(classes), F.col("_class")) - 1
            pipeline = _build_pipeline(
                list(numeric_inputs), list(categorical_inputs), num_buckets, penalty
            )
            return cls(
                features,
                classes,
                pipeline.fit(examples.withColumn("label", label_index)),
            )

    def _with_chances(self, df: DataFrame) -> DataFrame:
        """Add ``_chances``, an array of class probabilities."""
        if self.model is None:
            return df.withColumn("_chances", F.lit([1.0]))
        scored = self.model.transform(self.features.added_to(df))
        probabilities = vector_to_array("probability")
        rounded = F.transform(probabilities, lambda p: F.round(p, PROBABILITY_DECIMALS))
        return scored.withColumn("_chances", rounded)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's most probable class, or null if there was no labelled training data."""
        best_index = F.array_position("_chances", F.array_max("_chances")).cast("int")
        prediction = F.try_element_at(
            F.lit(self.classes).cast("array<string>"), best_index
        )
        return self._with_chances(df).select(*df.columns, prediction.alias(output_col))

    def probability(
        self, df: DataFrame, target_class: str, output_col: str
    ) -> DataFrame:
        """Add each row's probability of ``target_class``, or 0 if it was not seen in training."""
        if target_class not in self.classes:
            return df.withColumn(output_col, F.lit(0.0))
        class_probability = F.get("_chances", self.classes.index(target_class))
        return self._with_chances(df).select(
            *df.columns, class_probability.alias(output_col)
        )
