"""Test rule extraction from decision trees, scoring with compiled rules, and held-out accuracy."""

import math

import pytest

from playtally.llm import jobs
from playtally.llm.labels import sample_labelled_documents
from playtally.llm.quality import (
    SplitCondition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    parse_tree_paths,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_sample_table,
    count_words,
)
from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    create_df,
    collect_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_parses_one_rule_per_node_with_tightest_bounds():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 2.5E-4)
      Predict: 0.0
     Else (feature 0 > 2.5E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     Predict: 0.0
"""
    few_words = SplitCondition("words", "<=", 9.5)
    no_words = SplitCondition("words", "<=", 0.00025)
    has_words = SplitCondition("words", ">", 0.00025)
    many_words = SplitCondition("words", ">", 9.5)
    assert list(parse_tree_paths(debug_string)) == [
        (few_words,),
        (no_words,),
        (few_words, has_words),
        (many_words,),
    ]


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents(
        spark, [(1, "Buy now now!\n\nBuy now now!\n2024."), (2, None)]
    )
    scored_df = score_quality(docs_df, RuleEnsemble(0, {}))
    expected_stats = (
        7,
        25 / 7,
        7 / 3,
        18 / 25,
        2 / 18,
        4 / 25,
        2 / 25,
        1 / 7,
        4 / 7,
        2 / 7,
        4 / 7,
        0,
        12 / 29,
    )
    assert_rows_equal(
        scored_df.select("statistics.*"), [expected_stats, (0,) * len(expected_stats)]
    )


def test_edge_case_rows_are_scored_by_matching_rules(spark):
    model = RuleEnsemble(
        -1.0,
        {(SplitCondition("words", ">", 9.0), SplitCondition("words", "<=", 1e3)): 3.0},
    )
    expected = [
        (doc_id, 1 / (1 + math.exp(1 - 3 * (9 < count_words(text) <= 1000))))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        score_quality(make_documents(spark, EDGE_CASE_ROWS), model).select(
            "doc_id", "score"
        ),
        expected,
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_fit_learns_conjunction_with_few_rules(spark):
    # Only texts that are both short and uppercase are labelled low quality.
    texts = [
        (str.upper if n % 2 else str)(prose(n, 8 if n % 4 < 2 else 80))
        for n in range(400)
    ]
    docs_df = make_documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS])
    labels = [(n, int(n % 4 != 1)) for n in range(100, 500)]
    model = fit_rule_ensemble(
        docs_df,
        create_df(spark, [*labels[:300], (1, 0), (7, 1), (8, 1)], LABELS_SCHEMA),
        penalty=0.003,
    )
    held_out_df = score_quality(docs_df.where("doc_id BETWEEN 400 AND 499"), model)
    assert_rows_equal(
        held_out_df.selectExpr("doc_id", "int(score >= 0.5)"), labels[300:]
    )
    assert 0 < len(model.weights) <= 30


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = make_documents(spark, [(n, str(n)) for n in range(200)])
    labels_df = create_df(
        spark,
        [
            *((n, 1) for n in range(100)),
            *((n, 0) for n in range(10)),
            (150, None),
            (151, 2),
        ],
        LABELS_SCHEMA,
    )

    def sample_ids(input_labels_df, max_rows):
        return {
            int(text)
            for text, _ in collect_rows(
                sample_labelled_documents(
                    docs_df, input_labels_df, "quality", max_rows, "doc_id", "text"
                )
            )
        }

    assert sample_ids(labels_df, 1000) == set(range(10, 100))
    assert len(doc_ids := sample_ids(labels_df, 20)) == 20 and doc_ids == sample_ids(
        labels_df.repartition(3), 20
    )


def test_sample_deduplicates_by_doc_id(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "a"),
            (2, None),
            *[(3, "copy")] * 200,
            *((3, f"text {n}") for n in range(200)),
        ],
    )
    labels_df = create_df(spark, [(1, 1), (2, 0), (3, 1)], LABELS_SCHEMA)
    assert_rows_equal(
        sample_labelled_documents(docs_df, labels_df, "quality", 3, "doc_id", "text"),
        [("a", 1), ("", 0), ("copy", 1)],
    )


@pytest.mark.parametrize(
    ("labels", "odds"),
    [([], 1), ([(1, 1), (2, None)], 2), ([(1, 1), (2, 0), (3, 0)], 2 / 3)],
    ids=str,
)
def test_fit_falls_back_to_smoothed_prior_on_uninformative_data(spark, labels, odds):
    model = fit_rule_ensemble(
        make_documents(spark, [(1, "a"), (2, "a"), (3, "a")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert model == RuleEnsemble(pytest.approx(math.log(odds)), {})


def test_per_class_recall_on_held_out_sample_documents(spark):
    scores_pdf = (
        jobs.quality_scores(spark, get_sample_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .merge(get_sample_table("labels"))
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9
