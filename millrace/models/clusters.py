"""Cluster machines with similar sensor levels so that they can share alarm limits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, var_pop

from millrace.condition.specs import z_score, with_spec
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings, when_sensor_type
from millrace.schemas import PRESSURE, SERIES_KEY, TEMPERATURE, VIBRATION
from millrace.scratch import materialize

LEVEL_COLUMNS = {
    "temp_level": TEMPERATURE,
    "vibration_level": VIBRATION,
    "pressure_level": PRESSURE,
}
# k-means can converge to a poor local optimum, so restart it while the training cost exceeds this
# fraction of the total sum of squares.
ACCEPTABLE_COST_RATIO = 0.6
MAX_INITIALIZATIONS = 8
MACHINES_PER_TASK = 500_000


def compute_machine_levels(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the main sensors' means as z-scores against spec, for machines that have all three."""
    means = (
        filter_finite_readings(readings)
        .groupBy(*SERIES_KEY)
        .agg(avg("sensor_val").alias("mean"))
    )
    level_cols = [
        F.max(when_sensor_type(sensor, z_score("mean"))).alias(name)
        for name, sensor in LEVEL_COLUMNS.items()
    ]
    return with_spec(means, specs).groupBy("device_id").agg(*level_cols).dropna()


def cluster_machines(
    levels: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` (the cluster's lowest ``device_id``) and the distance to its centroid."""
    levels = materialize(levels)
    num_machines, variance = levels.agg(
        count("*"), sum(map(var_pop, LEVEL_COLUMNS))
    ).first()
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    features_df = (
        levels.repartition(num_machines // MACHINES_PER_TASK + 2, "device_id")
        .sortWithinPartitions("device_id")
        .withColumn("features", array_to_vector(array(*LEVEL_COLUMNS)))
    )
    if num_machines:
        model = _fit_best_kmeans(
            features_df,
            num_clusters,
            seed,
            ACCEPTABLE_COST_RATIO * num_machines * variance,
        )
        assignments = model.transform(features_df)
    else:
        assignments = levels.withColumn("prediction", lit(0))
    assignments = assignments.select(*levels.columns, "prediction")
    centroids = assignments.groupBy("prediction").agg(
        F.min("device_id").alias("cluster_id"),
        *(avg(name).alias(f"mean_{name}") for name in LEVEL_COLUMNS),
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in LEVEL_COLUMNS)
    )
    return join_lookup(assignments, centroids, ["prediction"]).select(
        *levels.columns, "cluster_id", distance.alias("centre_distance")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int, target_cost: float
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    attempts = []
    for restart in range(MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed * MAX_INITIALIZATIONS + restart,
            tol=1e-3,
            maxIter=300,
        )
        model = kmeans.fit(features_df)
        attempts.append((compute_loss(model), model))
        if attempts[-1][0] <= (0, target_cost):
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]
