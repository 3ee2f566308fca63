"""Weighted PageRank by power iteration, run until every node's score has converged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.identifiers import add_unique_ids
from playtally.operators.partitioning import graph_partitions
from playtally.operators.skew import skew_join
from playtally.operators.stacking import union_by_name
from playtally.workspace import cached, materialize, materialize_with_metrics

# Iterations between convergence checks. Each check materializes the scores, which truncates the lineage.
_STEPS_PER_CHECK = 8

_NODES_PER_TASK = 4_000_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_relay: int = 200_000,
) -> DataFrame:
    """Return the ``score`` of each distinct ``node``, given edges with ``node``, ``target`` and a positive ``weight``.

    The random walk follows an edge with probability ``damping``; otherwise, and always from a dangling
    node, it teleports to a random node. Scores sum to 1, and each has a relative error below ``tolerance``.

    Teleportation is uniform, so scores are proportional to the expected visits when one walk starts at each
    node and terminates instead of teleporting. This avoids a global aggregation between iterations: edges
    are partitioned once, and each iteration is a single shuffle of partial sums.
    """
    outgoing = edges.groupBy("node").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / edges_per_relay).alias("relays"),
    )
    indexed_nodes = add_unique_ids(nodes.join(outgoing, "node", "left"))
    transitions = materialize(
        _build_transitions(edges, indexed_nodes, damping), "links"
    )
    with (
        graph_partitions(
            edges.sparkSession, indexed_nodes.count(), _NODES_PER_TASK
        ) as partitions,
        cached(
            transitions.repartition(partitions, "id").sortWithinPartitions("target")
        ) as partitioned,
    ):
        # Populate the cache first; only then can the planner use its partitioning and sort order.
        partitioned.count()
        visits, total_visits = _iterate_until_converged(partitioned, damping, tolerance)
    return indexed_nodes.join(visits, "id").select(
        "node", (F.col("visits") / total_visits).alias("score")
    )


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the converged ``visits`` for each ``id`` and their total, excluding relay nodes from the total."""
    state = transitions.groupBy("id").agg(
        F.sum("starts").alias("starts"),
        (F.sum("starts") * F.when(F.max("chance") > 0, 1 - damping).otherwise(1)).alias(
            "stop_chance"
        ),
        F.lit(0.0).alias("before"),
    )
    state, metrics = _materialize_state(
        _propagate_visits(state, transitions).withColumn(
            "first_visits", F.col("visits")
        )
    )
    while metrics["nodes"] and _error_bound(metrics, damping) > tolerance:
        # At convergence, as many walks terminate as start. Rescaling to match saves dozens of iterations.
        rescaled = F.col("visits") * metrics["nodes"] / metrics["stops"]
        state, metrics = _materialize_state(
            _propagate_visits(
                state.withColumn("before", rescaled).drop("visits"), transitions
            )
        )
    return state, metrics["total"] or 1.0


def _build_transitions(
    edges: DataFrame, indexed_nodes: DataFrame, damping: float
) -> DataFrame:
    """Build transitions that each contribute ``chance`` times the visits of ``id``, plus ``starts``, to ``target``.

    A high-degree node's edges would all fall in one partition. To avoid this skew, they are distributed across
    relays: intermediate nodes with negative ids. The extra hop takes one iteration but leaves final scores unchanged.
    """
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = skew_join(
        skew_join(edges, indexed_nodes, "node"), targets, "target", profile=edges
    ).select(
        "id",
        F.when(F.col("relays") > 1, F.pmod(F.hash("target_id"), "relays")).alias(
            "relay"
        ),
        F.col("target_id").alias("target"),
        (damping * F.col("weight") / F.col("total")).alias("chance"),
    )
    relay_index = F.explode(F.sequence(F.lit(0), F.col("relays") - 1)).alias("relay")
    relays = add_unique_ids(
        indexed_nodes.filter(F.col("relays") > 1).select("id", relay_index), "number"
    )
    relay_id = -1 - F.col("number")

    edges_with_relays = indexed_edges.join(relays, ["id", "relay"], "left")
    edge_rows = edges_with_relays.select(
        F.coalesce(relay_id, "id"), "target", "chance", F.lit(0)
    )
    relay_rows = relays.select("id", relay_id, F.lit(1.0), F.lit(0))
    start_rows = indexed_nodes.select("id", "id", F.lit(0.0), F.lit(1))
    return union_by_name(
        df.toDF("id", "target", "chance", "starts")
        for df in (edge_rows, relay_rows, start_rows)
    )


def _propagate_visits(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run ``_STEPS_PER_CHECK`` iterations starting from ``before`` and add the result as ``visits``."""
    visits = state.select("id", F.col("before").alias("visits"))
    incoming = F.sum(F.col("chance") * F.col("visits") + F.col("starts")).alias(
        "visits"
    )
    for _ in range(_STEPS_PER_CHECK):
        visits = (
            transitions.join(visits.hint("shuffle_hash"), "id")
            .groupBy("target")
            .agg(incoming)
            .toDF("id", "visits")
        )
    return visits.join(state, "id")


def _materialize_state(state: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    delta = F.abs(F.col("visits") - F.col("before"))
    return materialize_with_metrics(
        state,
        "visits",
        nodes=F.sum("starts"),
        total=F.sum(F.col("visits") * F.col("starts")),
        stops=F.sum(F.col("visits") * F.col("stop_chance")),
        largest_change=F.max(delta / F.col("first_visits")),
        total_change=F.sum(delta),
    )


def _error_bound(metrics: dict[str, float], damping: float) -> float:
    """Return an upper bound on the relative error of any score.

    Future deltas derive from the latest deltas just as the converged visits derive from ``first_visits``, so the
    maximum ratio of delta to ``first_visits`` bounds every node's error. The second term is the error of the
    normalizing total, which decays as walks terminate; with relays, following an edge takes two iterations.
    """
    decay = damping ** (_STEPS_PER_CHECK // 2)
    return (
        metrics["largest_change"]
        + metrics["total_change"] / (1 - decay) / metrics["total"]
    )
