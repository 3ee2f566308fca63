"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks nodes by a newly seeded hash. Every node picks its lowest-ranked candidate as a representative,
and nodes with the same representative are merged. This shrinks the graph by a constant factor, so even a long chain
converges in a logarithmic number of progressively cheaper iterations. Candidates include all nodes reachable within
a task's chunk of edges, not just direct neighbours, which avoids many final iterations on an already small graph.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.skew import skew_join
from playtally.workspace import materialize, materialize_with_metrics

Batches = Iterator[pa.RecordBatch]


def add_connected_components(
    nodes: DataFrame, node_column: str, edges: DataFrame, batches_per_chunk: int = 20
) -> DataFrame:
    """Add ``component``, an arbitrary representative node that identifies each connected component.

    ``edges`` has two non-null node columns; direction, duplicates and self-loops are ignored. A task holds at most
    ``batches_per_chunk`` Arrow batches at a time, and edges of high-degree nodes are distributed like any others.
    """
    mappings = []
    current_edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        mappings.append(
            materialize(
                _choose_representatives(
                    current_edges, len(mappings), batches_per_chunk
                ),
                "choices",
            )
        )
        current_edges, edge_count = _deduplicate_edges(
            _contract_edges(current_edges, mappings[-1])
        )

    labelled = nodes.withColumn("component", F.col(node_column))
    if not mappings:
        return labelled
    components = mappings.pop()
    while mappings:
        components = _propagate_labels(mappings.pop(), components)
    return materialize(_propagate_labels(labelled, components), "components")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, normalized so that ``node`` < ``neighbour``, and their count."""
    normalized = edges.select(
        F.least(*edges.columns).alias("node"),
        F.greatest(*edges.columns).alias("neighbour"),
    )
    distinct_edges = normalized.filter(F.col("node") != F.col("neighbour")).distinct()
    distinct_edges, metrics = materialize_with_metrics(
        distinct_edges, "links", size=F.count("*")
    )
    return distinct_edges, metrics["size"]


def _choose_representatives(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    ranked = edges.select(
        "*",
        *(
            F.xxhash64(F.lit(seed), name).alias(f"{name}_rank")
            for name in edges.columns
        ),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    local_labels = ranked.mapInArrow(
        _make_local_labeler(batches_per_chunk),
        f"first {node_type}, rank bigint, node {node_type}",
    )
    return local_labels.groupBy("node").agg(
        F.min_by("first", "rank").alias("component")
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``node_count`` - 1."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _make_local_labeler(batches_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a function that labels each node with the lowest-ranked node reachable within a chunk of edges."""

    def label_partition(batches: Batches) -> Batches:
        endpoint_columns = ("node", "neighbour")
        while chunk := list(islice(batches, batches_per_chunk)):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.concat_tables(
                pa.table({"node": edges[name], "rank": edges[f"{name}_rank"]})
                for name in endpoint_columns
            )
            nodes = (
                endpoints.group_by(["node", "rank"], use_threads=False)
                .aggregate([])
                .sort_by("rank")
            )
            src, dst = (
                pc.index_in(edges[name], nodes["node"]).to_numpy()
                for name in endpoint_columns
            )
            roots = nodes.take(
                find_component_roots(src, dst, len(nodes))
            ).rename_columns(["first", "rank"])
            yield from roots.append_column("node", nodes["node"]).to_batches()

    return label_partition


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    src_mapped = skew_join(edges, mapping.toDF("node", "first"), "node")
    both_mapped = skew_join(
        src_mapped, mapping.toDF("neighbour", "second"), "neighbour", profile=edges
    )
    return both_mapped.select("first", "second")


def _propagate_labels(labelled: DataFrame, next_mapping: DataFrame) -> DataFrame:
    label_updates = next_mapping.select(
        F.col("node").alias("component"), F.col("component").alias("_merged")
    )
    joined = skew_join(labelled, label_updates, "component", "left")
    return joined.withColumn("component", F.coalesce("_merged", "component")).select(
        *labelled.columns
    )
