"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each source's documents are assigned consecutive intervals with lengths equal to their expected copy counts. The
intervals are shifted by a single random offset, and a document is emitted once per integer in its interval.
Sorting documents by size bounds each source's deviation from its target word count by its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import named, row_hash, select_rows_by_key, word_count
from playtally.llm.prefix_sums import with_position, with_exclusive_prefix_sum
from playtally.operators.skew import skew_join
from playtally.workspace import materialize, materialize_with_metrics

# Fixed-point scale for expected copy counts, so that sums do not depend on summation order.
_COPY_SCALE = 10**12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    *,
    volume: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each document's id, ``row_hash``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sizes are word counts. A budget of ``volume`` times the total word count is allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence that is cycled over the
    sources in code point order, nulls last.

    Null is treated as its own source, null text has zero words, and a source with no words gets no copies. Null
    ids and duplicate rows are treated as regular documents. The result is deterministic for the same rows and seed,
    regardless of partitioning. Other columns only break ties, and empty input yields empty output.
    """
    doc_sizes = docs.select(
        named(id_column).alias("id"),
        row_hash(docs).alias("row_hash"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(named(source_column).cast("string").alias("name")).alias("source"),
        word_count(text_column).alias("size"),
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, "sizes", size=F.sum("size")
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = _allocate_budget(
        materialize(sources, "sources"), volume * (metrics["size"] or 0), max_copies
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    with_rates = skew_join(
        doc_sizes,
        targets.withColumn("expected", (rate * _COPY_SCALE).cast("decimal(20,0)")),
        "source",
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), "row_hash")]
    cumulative = with_exclusive_prefix_sum(
        with_rates, "before", F.col("expected"), sort_keys, within=["source"]
    )

    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_COPY_SCALE))
    fractional_start = F.pmod(F.col("before") + offset, F.lit(_COPY_SCALE))
    copies = F.call_function(
        "div", fractional_start + F.col("expected"), F.lit(_COPY_SCALE)
    )
    return cumulative.select(
        F.col("id").alias(id_column),
        "row_hash",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return the mixed corpus: each document the plan was built from, emitted unchanged once per planned copy."""
    join_key = F.struct(named(id_column).alias("id"), "row_hash").alias("key")
    copy_counts = plan.groupBy(join_key).agg(F.sum("copies").alias("copies"))
    return select_rows_by_key(
        docs,
        F.struct(named(id_column).alias("id"), row_hash(docs).alias("row_hash")),
        copy_counts,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(name.eqNullSafe(F.lit(source)), value)
            for source, value in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = with_position(sources, "place", [name.asc_nulls_last()])
    return ranked.withColumn(
        "weight", F.lit(values)[(F.col("place") % len(values)).cast("int")]
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no additional source reaches its cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * budget_per_weight >= cap)
        num_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * budget_per_weight).alias("target"),
            )
        budget_per_weight = (budget - (capped_total or 0)) / uncapped_weight
        prev_num_capped = num_capped
