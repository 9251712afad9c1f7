"""K-means clustering on Spark for standby points and driver segmentation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.concurrency import map_concurrently
from fleetlake.functions.geo import PICKUP, SERVICE_AREA, grid_cell
from fleetlake.functions.numbers import is_finite
from fleetlake.models.training import feature_vector
from fleetlake.operators.rides import select_distinct_rides
from fleetlake.operators.workload import filter_assigned_rides
from fleetlake.workspace import materialize

Centre = tuple[float, ...]

# The length of a degree of latitude and of longitude in the service area, which is small enough to treat as flat.
KM_PER_DEGREE = (111.04, 84.87)

SEGMENT_MEANS = {
    "avg_distance_km": "distance_km",
    "avg_surge": "surge_multiplier",
    "avg_rating": "driver_rating_given",
}


def nearest_centre(features: Sequence[Column], centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's `squared_distance` and 1-based `number`. Ties go to the lower number."""
    candidates = [
        F.struct(
            sum((x - c) * (x - c) for x, c in zip(features, centre, strict=True)),
            F.lit(cluster_id),
        )
        for cluster_id, centre in enumerate(centres, start=1)
    ]
    return F.array_min(
        F.array(*candidates).cast(
            "array<struct<squared_distance: double, number: int>>"
        )
    )


def _fit_k_means(
    summary_df: DataFrame,
    features: Sequence[Column],
    weight: Column,
    k: int,
    n_init: int,
) -> list[Centre]:
    """Fit up to `k` centres, keeping the best of `n_init` seeded runs because k-means can hit a poor local optimum."""
    distinct_points = summary_df.select(*features).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(tuple, distinct_points))
    train_df = summary_df.select(feature_vector(features), weight.alias("weight"))
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", tol=0.05) for seed in range(n_init)
    ]
    models = map_concurrently(
        summary_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centre.tolist()) for centre in best_model.clusterCenters())


def fit_centres(
    points: DataFrame,
    summary_df: DataFrame,
    features: Sequence[Column],
    weight: Column,
    k: int,
    n_init: int,
) -> list[Centre]:
    """Return the centres of `k` non-empty clusters of `points`, or one per distinct point if there are fewer than `k`.

    K-means is trained on `summary_df`, whose rows represent the points with the given `weight`. While fewer than `k`
    clusters are non-empty, the point farthest from its nearest centre is added as a new centre.
    """
    centres = _fit_k_means(summary_df, features, weight, k, n_init)
    while centres:
        farthest_agg = F.max(F.struct("nearest.squared_distance", F.struct(*features)))
        assigned_df = points.withColumn("nearest", nearest_centre(features, centres))
        used_ids, (squared_distance, farthest) = assigned_df.agg(
            F.collect_set("nearest.number"), farthest_agg
        ).first()
        centres = sorted(centres[cluster_id - 1] for cluster_id in used_ids)
        if len(centres) == k or not squared_distance:
            break
        centres = sorted([*centres, tuple(farthest)])
    return centres


def find_standby_points(
    rides: DataFrame, k: int = 12, cell_degrees: float = 0.0005, n_init: int = 2
) -> DataFrame:
    """Cluster pickups into `k` standby points, each with its count of `pickups` and their RMS distance `rms_km`.

    Training uses the weighted pickup centroids of grid cells about 50 m wide, so the cost of an iteration is
    independent of the number of rides. The returned metrics are computed over all rides.
    """
    pickups = select_distinct_rides(
        rides.filter(SERVICE_AREA.contains(PICKUP)), *PICKUP
    )
    points = materialize(
        pickups.groupBy(*PICKUP).agg(F.count("*").alias("rides")), "pickup-spots"
    )
    mean_pickup = [
        (F.sum(F.col(name) * F.col("rides")) / F.sum("rides")).alias(name)
        for name in PICKUP
    ]
    cells = materialize(
        points.groupBy(*grid_cell(PICKUP, cell_degrees)).agg(
            *mean_pickup, F.sum("rides").alias("rides")
        ),
        "pickup-cells",
    )
    coords_km = [
        F.col(name) * km for name, km in zip(PICKUP, KM_PER_DEGREE, strict=True)
    ]
    centres = fit_centres(points, cells, coords_km, F.col("rides"), k, n_init)

    cluster_stats = (
        points.withColumn("nearest", nearest_centre(coords_km, centres))
        .groupBy(F.col("nearest.number").alias("point_id"))
        .agg(
            F.sum("rides").alias("pickups"),
            F.sum(F.col("rides") * F.col("nearest.squared_distance")).alias("cost"),
        )
    )
    centre = F.get(
        F.lit([list(centre) for centre in centres]).cast("array<array<double>>"),
        F.col("point_id") - 1,
    )
    return cluster_stats.select(
        "point_id",
        (centre[0] / KM_PER_DEGREE[0]).alias("latitude"),
        (centre[1] / KM_PER_DEGREE[1]).alias("longitude"),
        "pickups",
        F.sqrt(F.col("cost") / F.col("pickups")).alias("rms_km"),
    )


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


def segment_drivers(
    rides: DataFrame, k: int = 5, min_rides: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster drivers with at least `min_rides` rides into `k` segments by workload, trip distance, surge and rating.

    Segments are numbered in order of their minimum driver name.
    """
    finite_means = [
        F.avg(F.when(is_finite(x), F.col(x))).alias(name)
        for name, x in SEGMENT_MEANS.items()
    ]
    drivers = (
        select_distinct_rides(
            filter_assigned_rides(rides), "driver_name", *SEGMENT_MEANS.values()
        )
        .groupBy("driver_name")
        .agg(F.count("*").alias("rides_served"), *finite_means)
    )
    drivers = materialize(
        drivers.filter(F.col("rides_served") >= min_rides).dropna(), "driver-profiles"
    )
    features = _standardize(
        drivers, [F.log("rides_served"), *map(F.col, SEGMENT_MEANS)]
    )
    centres = fit_centres(drivers, drivers, features, F.lit(1.0), k, n_init)

    cluster = nearest_centre(features, centres)["number"]
    min_names = (
        drivers.groupBy(cluster.alias("cluster"))
        .agg(F.min("driver_name").alias("name"))
        .collect()
    )
    ordered_ids = [row.cluster for row in sorted(min_names, key=lambda row: row.name)]
    return drivers.withColumn(
        "segment",
        F.array_position(F.lit(ordered_ids).cast("array<int>"), cluster).cast("int"),
    )
