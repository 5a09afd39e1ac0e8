"""k-means clustering of numeric columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.plans.models.fitting import fit_all
from shelfstream.sources.scratch import materialize

# Centroids are fitted to a weighted grid of standardized values, so iterations do not rescan the input.
# Cells widen with their distance from the mean, which keeps the grid small even with outliers.
GRID_CELLS_PER_STDDEV = 16
GRID_PARTITIONS = 4
SEEDS = (1, 2, 3)


def _squared_distance(
    point: Sequence[Column], centroid: Sequence[Column | float]
) -> Column:
    return sum((value - mean) * (value - mean) for value, mean in zip(point, centroid))


def _standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    stats = df.select(
        [
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        ]
    )
    return [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats.first())
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    """Return the lowest-cost centroids across several seeds. The grid is sorted first for reproducibility."""
    cell = F.array(
        *[
            F.sinh(
                F.round(F.asinh(value) * GRID_CELLS_PER_STDDEV) / GRID_CELLS_PER_STDDEV
            )
            for value in features
        ]
    )
    weighted_cells = df.groupBy(cell.alias("cell")).agg(F.count("*").alias("weight"))
    grid = materialize(
        weighted_cells.repartition(GRID_PARTITIONS, "cell").sortWithinPartitions("cell")
    )
    first_cells = grid.take(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        return sorted(row.cell for row in first_cells) or [[0.0] * len(features)]
    points = grid.select(array_to_vector(F.col("cell")).alias("features"), "weight")
    models = fit_all(
        [
            (KMeans(k=num_clusters, seed=seed, weightCol="weight", tol=0.01), points)
            for seed in SEEDS
        ]
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add `cluster_id` and the `distance` to the cluster's mean, with each column scaled to unit variance."""
    df = materialize(df)
    features = _standardize_columns(df, columns)
    distances = F.array(
        *[
            _squared_distance(features, centroid)
            for centroid in _fit_centroids(df, features, num_clusters)
        ]
    )
    clustered = df.withColumn(
        "cluster_id",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )
    # One row per cluster, so this is small enough to broadcast.
    means = clustered.groupBy("cluster_id").agg(
        F.array(*map(F.avg, features)).alias("mean")
    )
    distance = F.sqrt(
        _squared_distance(features, [F.col("mean")[i] for i in range(len(features))])
    )
    return clustered.join(F.broadcast(means), "cluster_id").select(
        *clustered.columns, distance.alias("distance")
    )
