"""A persisted logistic regression classifier and its evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from musterbook.functions.sql import listed
from musterbook.session import checkpoint
from musterbook.sinks.folders import OutputFolder

_SCORE_BUCKETS = 10_000


class StoredClassifier(OutputFolder):
    """A model persisted with its feature definitions, a mapping of names to SQL expressions."""

    def train(self, df: DataFrame, label_col: str, features: Mapping[str, str]) -> None:
        """Fit a model on the boolean ``label_col`` and publish it, replacing any previous one.

        Duplicate examples are aggregated into weighted rows, as the optimizer makes many passes.
        """
        examples = df.selectExpr(
            f"double({label_col}) AS label", f"{_feature_array(features)} AS values"
        )
        # One all-zero example per class keeps the fit defined with a missing class or empty input.
        prior = self.spark.range(2, numPartitions=1).selectExpr(
            "double(id)", f"array_repeat(0D, {len(features)})"
        )
        weighted_df = examples.union(prior).groupBy("label", "values").count()
        weighted_df = checkpoint(
            weighted_df.withColumn("features", array_to_vector("values"))
        )
        estimator = LogisticRegression(
            maxIter=30, tol=1e-4, regParam=1e-3, weightCol="count"
        )
        model = estimator.fit(weighted_df)
        staging_path = self.draft()
        model.save(staging_path)
        self.publish(staging_path, features=dict(features))

    def score(self, df: DataFrame, probability_col: str) -> DataFrame:
        """Add the published model's positive-class probability as ``probability_col``."""
        self.require()
        model = LogisticRegressionModel.load(self.path)
        vectors = array_to_vector(F.expr(_feature_array(self.notes["features"])))
        scored_df = model.transform(df.withColumn("features", vectors))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(probability_col)
        )


def _feature_array(features: Mapping[str, str]) -> str:
    return f"array({listed(f'coalesce(double({expr}), 0D)' for expr in features.values())})"


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with ``cases``, ``positives``, ``area_under_roc`` and ``brier_score``.

    The AUC is exact. Distinct probabilities are ranked in parallel within narrow buckets, then
    offset by a cumulative count over the buckets, which avoids a global sort of the predictions.
    """
    score_counts = (
        predictions.groupBy(F.expr(f"{probability_col} AS level"))
        .agg(
            F.expr(f"count_if({label_col}) AS hits"),
            F.expr(f"count_if(NOT {label_col}) AS misses"),
        )
        .selectExpr("*", f"int(level * {_SCORE_BUCKETS}) AS range")
    )
    bucket_offset = (
        "sum(sum(misses)) OVER (ORDER BY range) - sum(misses) AS in_lower_ranges"
    )
    buckets = broadcast(score_counts.groupBy("range").agg(F.expr(bucket_offset)))
    local_rank = "sum(misses) OVER (PARTITION BY range ORDER BY level) - misses / 2"
    ranked_df = score_counts.join(buckets, "range").selectExpr(
        "*", f"in_lower_ranges + {local_rank} outranked"
    )
    squared_error = "hits * pow(1 - level, 2) + misses * pow(level, 2)"
    return ranked_df.selectExpr(
        "coalesce(sum(hits + misses), 0) AS cases",
        "coalesce(sum(hits), 0) AS positives",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
        f"sum({squared_error}) / sum(hits + misses) AS brier_score",
    )
