"""Behavioural segmentation: k-means on activity volume, frequency and recency.

Each feature is transformed with ``ln(1 + x)`` and standardised over all users. The model is a table
with one row per segment and feature, holding the scaling parameters and the cluster centre, so new
users can be assigned without retraining.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.activity import (
    collect_active_dates,
    filter_attributable_events,
    is_trade,
)
from ledgerloom.operators.calendars import with_global_max
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.parallel import run_concurrently
from ledgerloom.storage.scratch import materialize_with_metrics
from ledgerloom.storage.tables import TableSpec

SEGMENT_FEATURES = ("trades", "transfers", "active_days", "idle_days")
SEGMENT_MODEL = TableSpec("segment_model", ("segment", "measure"))
# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_KMEANS_RUNS = 4

_MODEL_SCHEMA = (
    "segment int, measure string, mean double, deviation double, centre double"
)


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Count each user's distinct trades, transfers and active dates, plus idle days.

    Idle days are measured as of the latest activity date in the data.
    """
    counts = (
        filter_attributable_events(events)
        .select("user_id", "activity", "event_id")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count_if(is_trade()).alias("trades"),
            F.count_if(~is_trade()).alias("transfers"),
        )
    )
    date_stats = collect_active_dates(events).select(
        "user_id",
        F.size("dates").alias("active_days"),
        F.array_max("dates").alias("seen"),
    )
    users = counts.join(date_stats, "user_id")
    idle_days = F.date_diff("last_seen", "seen")
    return (
        with_global_max(users, "seen")
        .withColumn("idle_days", idle_days)
        .select("user_id", *SEGMENT_FEATURES)
    )


def train(features: DataFrame, num_segments: int = 6) -> DataFrame:
    """Train the model. Segments are numbered by cluster centre, in ascending order of trades."""
    spark = features.sparkSession
    moments = [
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in SEGMENT_FEATURES
    ]
    scaling = dict(zip(SEGMENT_FEATURES, features.agg(*moments).first(), strict=True))
    if any(mean is None for mean, _ in scaling.values()):
        return create_literal_df(spark, [], _MODEL_SCHEMA)

    # There are few distinct feature vectors, so cluster those, weighted by user count.
    vector = array_to_vector(
        F.array(*[_log_standardise(name, *scaling[name]) for name in SEGMENT_FEATURES])
    )
    points = (
        features.groupBy(*SEGMENT_FEATURES)
        .count()
        .select(vector.alias("features"), "count")
    )
    centres = sorted(_fit_cluster_centres(points, num_segments))
    rows = [
        (segment, name, *scaling[name], coordinate)
        for segment, centre in enumerate(centres)
        for name, coordinate in zip(SEGMENT_FEATURES, centre, strict=True)
    ]
    return create_literal_df(spark, rows, _MODEL_SCHEMA)


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centre, breaking ties by lowest segment number."""
    rows = sorted(model.collect())
    if not rows:
        return features.withColumn("segment", F.lit(None).cast("int"))
    scaled_columns = {
        f"_{row.measure}": _log_standardise(row.measure, row.mean, row.deviation)
        for row in rows
    }
    distances: dict[int, Column] = {}
    for row in rows:
        delta = F.col(f"_{row.measure}") - row.centre
        distances[row.segment] = distances.get(row.segment, 0) + delta * delta
    candidates = [
        F.struct(distance, F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    nearest = F.array_min(F.array(*candidates))["segment"]
    return (
        features.withColumns(scaled_columns)
        .withColumn("segment", nearest)
        .drop(*scaled_columns)
    )


def _fit_cluster_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    points, metrics = materialize_with_metrics(points, points=F.count("*"))
    if metrics["points"] <= num_clusters:
        return [row.features.toArray().tolist() for row in points.collect()]
    k_means = partial(KMeans, k=num_clusters, weightCol="count", maxIter=50, tol=1e-2)
    fit_tasks = [
        partial(k_means(seed=seed).fit, points) for seed in range(NUM_KMEANS_RUNS)
    ]
    models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _log_standardise(column: str, mean: float, stddev: float) -> Column:
    return (F.log1p(column) - mean) / stddev if stddev else F.lit(0.0)
