"""Text quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and every path from a root becomes a rule: a conjunction of split
conditions. L1-regularized logistic regression then weights the rules and drops most of them. The remaining rules
are human-readable and compile to a single column expression.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.labels import sample_labelled_documents
from playtally.llm.text_statistics import Statistics, text_statistics
from playtally.workspace import cached, materialize_with_metrics

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_ROWS_PER_TASK = 8000


class SplitCondition(NamedTuple):
    """A threshold condition on one statistic, using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    value: float


Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over a struct column named ``statistics``."""
        terms = [
            f"{weight!r}D * {_build_indicator_sql(rule)}"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    max_labelled_rows: int = 40_000,
    trees: int = 16,
    depth: int = 3,
    penalty: float = 0.0003,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on a sample of at most ``max_labelled_rows`` documents labelled 0 or 1 in ``labels``.

    Null and conflicting labels are dropped. If fewer than two classes remain, or no split separates them, the
    model has no rules and predicts the smoothed positive rate for every text.
    """
    sample_df = sample_labelled_documents(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    )
    stats_df = sample_df.select("label", text_statistics("text").alias("statistics"))
    # A deterministic row order makes the forest's random sampling independent of the input partitioning.
    sorted_df = (
        stats_df.withColumn("draw", F.xxhash64("statistics", "label"))
        .orderBy("draw")
        .limit(max_labelled_rows)
    )
    train_df, class_counts = materialize_with_metrics(
        sorted_df,
        "examples",
        good=F.count_if(F.col("label") == 1),
        bad=F.count_if(F.col("label") == 0),
    )
    baseline_model = RuleEnsemble(
        math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1)), {}
    )
    if not class_counts["good"] or not class_counts["bad"]:
        return baseline_model

    with cached(
        train_df.repartition(math.ceil(sum(class_counts.values()) / _ROWS_PER_TASK))
    ) as train_df:

        def assemble_features(exprs: list[str]) -> DataFrame:
            return train_df.select(
                "label",
                array_to_vector(F.expr(f"array({', '.join(exprs)})")).alias("features"),
            )

        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            maxBins=512,
            minInstancesPerNode=2,
            seed=seed,
        )
        forest_model = forest.fit(
            assemble_features([f"statistics.{name}" for name in Statistics._fields])
        )
        rules = sorted(set(parse_tree_paths(forest_model.toDebugString)))
        if not rules:
            return baseline_model
        # Without standardization all weights are penalized equally, so a low-support rule needs a stronger effect.
        lasso = LogisticRegression(
            regParam=penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        lasso_model = lasso.fit(
            assemble_features([_build_indicator_sql(rule) for rule in rules])
        )
    weights = {
        rule: weight
        for rule, weight in zip(rules, lasso_model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(lasso_model.intercept, weights)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add ``statistics``, computed over the full text, and ``score``, the probability of good quality.

    Null text is scored as an empty string, whose statistics are all 0. All rows are returned, including
    duplicates. Input columns with the same name as an output column are overwritten.
    """
    return docs.withColumn("statistics", text_statistics(text_column)).withColumn(
        "score", model.probability()
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the path to each node in an MLlib debug string, keeping the tightest bound per statistic and operator."""
    path: list[tuple[int, SplitCondition]] = []
    for indent, feature, comparison, value in _BRANCH_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                SplitCondition(
                    Statistics._fields[int(feature)], comparison, float(value)
                ),
            )
        )
        yield tuple(
            sorted(
                {
                    (bound.statistic, bound.comparison): bound for _, bound in path
                }.values()
            )
        )


def _build_indicator_sql(rule: Rule) -> str:
    """Build a SQL expression that evaluates to 1 if the rule matches and 0 otherwise."""
    predicates = (
        f"statistics.{statistic} {comparison} {value!r}D"
        for statistic, comparison, value in rule
    )
    return f"double({' AND '.join(predicates)})"
