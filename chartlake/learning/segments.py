"""Segment patients by care utilization using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.learning.features import assemble_features
from chartlake.sources.scratch import Scratch, materialize

_MAX_ATTEMPTS = 20
_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 0.005


def segment_by_counts(
    patients: DataFrame, count_cols: Sequence[str], k: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column by clustering on ``ln(1 + count)`` of each of ``count_cols``.

    Segments are numbered from 0 by increasing utilization. There are few distinct feature vectors,
    so k-means runs on those, weighted by patient count, which gives the same centroids much faster.
    """
    patients_df = materialize(patients)
    features = {f"_log_{name}": F.log1p(name) for name in count_cols}
    with Scratch(patients.sparkSession) as scratch:
        points = scratch.keep(
            patients_df.groupBy(*count_cols).agg(F.count("*").alias("_patients"))
        )
        centroids = _find_centres(
            assemble_features(points.withColumns(features), features), k, seed
        )

    distances = F.array(
        *[
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(features.values(), centroid)
            )
            for centroid in sorted(centroids, key=sum)
        ]
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return patients_df.withColumn("segment", nearest.cast("int"))


def _find_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return centroids of non-empty clusters, or the points themselves if at most ``k`` exist."""
    first_rows = points.select("features").take(k + 1)
    if len(first_rows) <= k:
        return [row.features.toArray().tolist() for row in first_rows]
    for attempt in range(_MAX_ATTEMPTS):
        # k-means|| can yield too few centroids. Random initialization samples distinct points.
        model = KMeans(
            k=k,
            weightCol="_patients",
            initMode="random" if attempt else "k-means||",
            seed=seed + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_CENTRE_TOLERANCE,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )
