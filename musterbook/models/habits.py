"""Cluster contracts by absence pattern: frequency, day of week and duration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from musterbook.conventions import CONTRACT_KEY
from musterbook.functions.sql import listed
from musterbook.inputs import Inputs
from musterbook.models.outcomes import SHIFT_MINUTES
from musterbook.plans.reconcile import aggregate_by_day, filter_by_period
from musterbook.session import checkpoint, new_work_folder
from musterbook.sinks.tables import Table

FEATURE_COLUMNS = ["unexcused_share", "edge_share", "short_share"]


def compute_habit_features(attendance: DataFrame) -> DataFrame:
    """Compute the clustering features for each contract with at least one unexcused day.

    The features are the fraction of recorded days that are unexcused, and the fractions of
    unexcused days that fall on a Monday or Friday and that involve less than a full shift.
    """
    days = aggregate_by_day(
        filter_by_period(attendance),
        "bool_or(unexcused) AS absent",
        f"bool_or(unexcused AND missing_minutes < {SHIFT_MINUTES}) AS short",
    )
    return (
        days.groupBy(*CONTRACT_KEY)
        .agg(
            expr("count(*) AS recorded"),
            expr("count_if(absent) AS absent"),
            expr("count_if(absent AND weekday(absence_date) IN (0, 4)) AS edge"),
            expr("count_if(short) AS short"),
        )
        .filter("absent > 0")
        .selectExpr(
            *CONTRACT_KEY,
            "absent / recorded AS unexcused_share",
            "edge / absent AS edge_share",
            "short / absent AS short_share",
        )
    )


def fit_centroids(features_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return sorted centroids; small inputs may yield fewer than requested."""
    if features_df.isEmpty():
        return []
    vectors = features_df.select(
        array_to_vector(array(*FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=1, maxIter=100, tol=1e-3).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def run_clustering(
    attendance: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each contract its nearest centroid's ``cluster_no``; write the centroids and sizes."""
    features_df = checkpoint(compute_habit_features(attendance))
    centroids = fit_centroids(features_df, num_clusters) or [
        [0.0] * len(FEATURE_COLUMNS)
    ]

    def build_candidate(cluster_no: int, centroid: list[float]) -> str:
        distance = " + ".join(
            f"pow({col} - {coord}D, 2)" for col, coord in zip(FEATURE_COLUMNS, centroid)
        )
        coordinates = listed(
            f"{coord}D AS {col}" for col, coord in zip(FEATURE_COLUMNS, centroid)
        )
        return f"struct({distance}, {cluster_no} AS cluster_no, struct({coordinates}) AS centre)"

    nearest = f"array_min(array({listed(build_candidate(*item) for item in enumerate(centroids))}))"
    assignments = features_df.selectExpr("*", f"{nearest} AS nearest")
    Table(attendance.sparkSession, f"{output_dir}/habit_clusters").replace(
        assignments.groupBy("nearest.cluster_no", "nearest.centre")
        .count()
        .selectExpr("cluster_no", "centre.*", "count AS contracts")
    )
    return assignments.selectExpr(*CONTRACT_KEY, *FEATURE_COLUMNS, "nearest.cluster_no")


def cluster_absence_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts with absences into four patterns, such as long weekends or lateness."""
    return run_clustering(
        Inputs(spark, data_dir).attendance, new_work_folder(spark, "habits")
    )
