"""Cluster users into segments by their mean minutes at each activity intensity.

Runs k-means, initialized from the best quartile split on a single feature. MLlib's estimator only
supports randomized initialization. This one needs no seed, and because no iteration increases the
cost, the result is never worse than the quartile split. Only centroids are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.session import checkpoint_rows

NUM_SEGMENTS = 4
# K-means has converged once at most this fraction of users is reassigned in an iteration.
CONVERGENCE_THRESHOLD = 0.005

MEAN_FEATURES = {
    "mean_very_active": "very_active_minutes",
    "mean_fairly_active": "fairly_active_minutes",
    "mean_lightly_active": "lightly_active_minutes",
    "mean_sedentary": "sedentary_minutes",
}

Centroids = list[list[float]]


def segment_users(activity: DataFrame) -> DataFrame:
    """Return each user's mean minutes on active days and `segment`, numbered by very active minutes."""
    active_days = activity.filter("total_steps > 0").dropna(
        subset=["user_id", *MEAN_FEATURES.values()]
    )
    averages = (
        F.avg(minutes).alias(feature) for feature, minutes in MEAN_FEATURES.items()
    )
    means = checkpoint_rows(active_days.groupBy("user_id").agg(*averages))
    if means.isEmpty():
        return means.withColumn("segment", F.lit(0))

    # A profile holds the means scaled to unit variance. Constant features get zero weight.
    scales = means.selectExpr(
        *(
            f"IF(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0)"
            for feature in MEAN_FEATURES
        )
    ).first()
    profile = F.array(
        *(F.col(feature) * scale for feature, scale in zip(MEAN_FEATURES, scales))
    )
    users = means.withColumn("profile", profile)
    centroids = _refine_centroids(users, _init_centroids(users))
    return users.select(
        *means.columns, _nearest_centroid(sorted(centroids)).alias("segment")
    )


def _init_centroids(users: DataFrame) -> Centroids:
    """Return the quartile centroids for the feature whose split explains the most variance."""
    quantiles = [i / NUM_SEGMENTS for i in range(1, NUM_SEGMENTS)]
    quartiles = (
        sum((F.col(feature) > boundary).cast("int") for boundary in boundaries)
        for feature, boundaries in zip(
            MEAN_FEATURES, users.approxQuantile(list(MEAN_FEATURES), quantiles, 1e-4)
        )
    )
    bucketed = users.select(
        "profile", F.posexplode(F.array(*quartiles)).alias("measure", "quartile")
    )
    splits = {}
    for bucket in (
        bucketed.groupBy("measure", "quartile").agg(*_size_and_centroid()).collect()
    ):
        splits.setdefault(bucket.measure, []).append(bucket)

    def split_score(feature_index: int) -> float:
        return sum(
            bucket.users * value**2
            for bucket in splits[feature_index]
            for value in bucket.centre
        )

    return sorted(
        bucket.centre for bucket in splits[max(sorted(splits), key=split_score)]
    )


def _refine_centroids(users: DataFrame, centroids: Centroids) -> Centroids:
    """Run Lloyd's algorithm until the segment assignments converge.

    Every iteration that reassigns a user lowers the cost, so the loop terminates.
    """
    previous = None
    while True:
        segments = sorted(_describe_segments(users, centroids, previous).collect())
        reassigned_fraction = sum(row.moved for row in segments) / sum(
            row.users for row in segments
        )
        updated = [row.centre for row in segments]
        outlier = max(row.farthest for row in segments)
        if len(updated) < NUM_SEGMENTS and outlier.distance > 1e-12:
            # Reinitialize an empty cluster at the user farthest from their centroid. Reset
            # `previous` so that the incomplete centroids are never returned as converged.
            previous = None
            centroids = [*updated, outlier.profile]
        elif reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return previous
        else:
            previous, centroids = centroids, updated


def _describe_segments(
    users: DataFrame, centroids: Centroids, previous: Centroids | None
) -> DataFrame:
    """Compute each segment's size, mean, farthest user and reassignment count since `previous`."""
    is_reassigned = (
        F.lit(True)
        if previous is None
        else F.col("segment") != _nearest_centroid(previous)
    )
    distance = F.array_min(_squared_distances(centroids)).alias("distance")
    assigned = users.withColumn("segment", _nearest_centroid(centroids))
    return assigned.groupBy("segment").agg(
        *_size_and_centroid(),
        F.max(F.struct(distance, "profile")).alias("farthest"),
        F.count_if(is_reassigned).alias("moved"),
    )


def _size_and_centroid() -> list[Column]:
    averages = ", ".join(
        f"avg(profile[{index}])" for index in range(len(MEAN_FEATURES))
    )
    return [F.expr("count(*) AS users"), F.expr(f"array({averages}) AS centre")]


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from `profile` to each centroid."""
    points = (", ".join(f"{value!r}D" for value in centroid) for centroid in centroids)
    arrays = ", ".join(f"array({point})" for point in points)
    return F.expr(f"""
        transform(array({arrays}), centre -> aggregate(
            zip_with(profile, centre, (own, other) -> (own - other) * (own - other)),
            0D,
            (total, square) -> total + square))""")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
