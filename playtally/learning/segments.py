"""Segment listeners by genre mix using k-means.

Centroids are stored as a table with one row per genre and joined to the listeners' genre shares. This allows one
dimension per genre at any cardinality, whereas MLlib would hold all centroids on every executor. The shares are
partitioned by listener once, so as long as the centroids can be broadcast, each iteration shuffles and writes
only one row per listener.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.operators.partitioning import (
    estimate_shuffle_partitions,
    tasks_sized_for,
)
from playtally.operators.skew import skew_join
from playtally.workspace import cached, materialize, materialize_with_metrics

# Reassign a listener only if the improvement exceeds floating-point error, which guarantees termination.
_MIN_IMPROVEMENT = 1e-12

_SHARES_PER_TASK = 1_000_000


def cluster_listeners(
    genre_mix: DataFrame, k: int = 8, convergence_ratio: float = 0.98
) -> DataFrame:
    """Return the ``segment`` and centroid ``distance`` for each listener from ``compute_genre_mix``.

    Iterates until at least ``convergence_ratio`` of the listeners are already assigned to their nearest centroid.
    """
    with tasks_sized_for(genre_mix):
        genre_mix = genre_mix.select("user_email", "genre", "genre_plays", "share")
        genre_mix, metrics = materialize_with_metrics(
            genre_mix, "genre-mix", rows=F.count("*")
        )
    num_partitions = max(
        estimate_shuffle_partitions(genre_mix),
        math.ceil(metrics["rows"] / _SHARES_PER_TASK),
    )
    unchanged_count = F.count_if(F.col("nearest") == F.col("segment"))
    with cached(genre_mix.repartition(num_partitions, "user_email")) as shares:
        assignments = materialize(_initialize_segments(shares, k), "placed")
        while True:
            distances = _compute_centroid_distances(shares, assignments, k, genre_mix)
            assignments, metrics = materialize_with_metrics(
                distances, "placed", stay=unchanged_count, all=F.count("*")
            )
            if (
                not metrics["all"]
                or metrics["stay"] >= convergence_ratio * metrics["all"]
            ):
                return assignments.drop("nearest")
            assignments = assignments.withColumn("segment", F.col("nearest"))


def _initialize_segments(genre_mix: DataFrame, k: int) -> DataFrame:
    """Assign listeners by top genre: one segment for each of the ``k - 1`` dominant genres, the last for the rest."""
    weights = genre_mix.groupBy("genre").agg(
        F.round(F.sum(F.col("share") ** 2), 6).alias("weight")
    )
    seed_genres = [
        row.genre for row in weights.orderBy(F.desc("weight"), "genre").take(k - 1)
    ]
    top_genre = F.max(F.struct("share", "genre"))["genre"]
    position = F.array_position(F.lit(seed_genres).cast("array<string>"), top_genre)
    return genre_mix.groupBy("user_email").agg(
        F.pmod(position - 1, F.lit(k)).cast("int").alias("segment")
    )


def _compute_centroid_distances(
    shares: DataFrame, assignments: DataFrame, k: int, genre_mix: DataFrame
) -> DataFrame:
    """Compute each listener's ``distance`` to their assigned centroid, and their ``nearest`` segment."""
    assignments = shares.join(
        assignments.select("user_email", "segment").hint("shuffle_hash"), "user_email"
    )
    share, segment = F.col("share"), F.col("segment")
    total_columns = [f"total_{i}" for i in range(k)]
    sums = [
        zero_if_null(F.sum(F.when(segment == i, share))).alias(column)
        for i, column in enumerate(total_columns)
    ]
    genre_totals, metrics = materialize_with_metrics(
        assignments.groupBy("genre").agg(*sums),
        "segment-sums",
        **{f"members_{column}": F.round(F.sum(column)) for column in total_columns},
        **{f"squares_{column}": F.sum(F.col(column) ** 2) for column in total_columns},
    )

    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), which needs only the genres that the listener plays.
    squared_distances = [
        (
            metrics[f"squares_{column}"] / cluster_size**2
            + F.sum(share * (share - 2 * F.col(column) / cluster_size))
            if (cluster_size := metrics[f"members_{column}"])
            else F.lit(float("inf"))
        )
        for column in total_columns
    ]
    current = F.get("squared", segment)
    minimum = F.array_min("squared")
    nearest = F.when(
        current - minimum > _MIN_IMPROVEMENT, F.array_position("squared", minimum) - 1
    ).otherwise(segment)
    distance = F.sqrt(F.greatest(current, F.lit(0.0)))
    group_keys = ("user_email", "genre_plays", "segment")
    joined = skew_join(assignments, genre_totals, "genre", profile=genre_mix)
    listeners = joined.groupBy(*group_keys).agg(
        F.array(*squared_distances).alias("squared")
    )
    return listeners.select(
        *group_keys, nearest.cast("int").alias("nearest"), distance.alias("distance")
    )
