"""K-means with deterministic initialization, so the same data always gets the same cluster IDs.

MLlib's estimator initializes randomly and does not accept custom centers. This implementation
starts from equal-sized buckets along the first feature, and no iteration can worsen that fit.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemill.scratch import materialize


def cluster_points(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    num_clusters: int,
    convergence_ratio: float = 0.99,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Cluster rows on their standardized ``features`` and add ``cluster_id``.

    ``key`` must be unique. Each iteration is one aggregation that returns a row per cluster. The
    algorithm converges once at least ``convergence_ratio`` of the rows are nearest to their own
    cluster's mean. Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """
    sorted_df = materialize(
        df.orderBy(features[0], key).withColumns(
            {
                "_split": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_split").agg(F.min("_serial"), F.count("*")).collect()
    )
    if not partition_stats:
        return df.withColumn("cluster_id", F.lit(0))
    total = sum(size for _, _, size in partition_stats)
    points = sorted_df.withColumn("_point", _standardize(sorted_df, features))

    initial_assignment = F.call_function(
        "div", num_clusters * _rank(partition_stats), F.lit(total)
    )
    clusters = _summarize(points, len(features), initial_assignment, initial_assignment)
    assignment = None
    for _ in range(max_iterations):
        centers = _update_centers(clusters, num_clusters)
        can_compare = assignment is not None and len(centers) == len(clusters)
        nearest = _nearest_center(centers)
        clusters = _summarize(
            points, len(features), nearest, assignment if can_compare else nearest
        )
        if (
            can_compare
            and sum(row.stayed for row in clusters) >= convergence_ratio * total
        ):
            return points.select(*df.columns, assignment.alias("cluster_id"))
        assignment = nearest
    raise RuntimeError(
        f"the clusters have not settled after {max_iterations} iterations"
    )


def _rank(partition_stats: list[Row]) -> Column:
    """Compute a zero-based global rank from each sorted partition's ID, first row ID and size."""
    partition_ids, min_ids, sizes = zip(*sorted(partition_stats))
    offsets = [
        start - min_id for start, min_id in zip(accumulate(sizes, initial=0), min_ids)
    ]
    offset_by_partition = F.map_from_arrays(F.lit(list(partition_ids)), F.lit(offsets))
    return F.col("_serial") + offset_by_partition[F.col("_split")]


def _standardize(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    stats = [F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    scaled = [
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(features, df.agg(*stats).first())
    ]
    return F.array(*scaled)


def _summarize(
    points: DataFrame, num_dims: int, assignment: Column, previous: Column
) -> list[Row]:
    point = F.col("_point")
    clusters = points.groupBy(assignment.alias("cluster")).agg(
        F.count("*").alias("rows"),
        F.count_if(assignment == previous).alias("stayed"),
        F.array(*(F.avg(point[axis]) for axis in range(num_dims))).alias("mean"),
        F.nullif(F.max(point), F.min(point)).alias("corner"),
    )
    return sorted(clusters.collect(), key=lambda row: row.cluster)


def _update_centers(clusters: list[Row], num_clusters: int) -> list[list[float]]:
    """Return the cluster means as the new centers, reseeding empty clusters.

    Seeds are the lexicographic maxima of the largest clusters with more than one distinct point.
    """
    largest_first = sorted(clusters, key=lambda row: -row.rows)
    seed_points = [row.corner for row in largest_first if row.corner is not None]
    return ([row.mean for row in clusters] + seed_points)[:num_clusters]


def _nearest_center(centers: list[list[float]]) -> Column:
    def distance_sq(center: Column) -> Column:
        squared_diffs = F.zip_with("_point", center, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(
        F.lit(centers),
        lambda center, index: F.struct(distance_sq(center), index.alias("number")),
    )
    return F.array_min(distances)["number"]
