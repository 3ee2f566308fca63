"""Test text normalization, lexicon matching and lexicon fitting. The insults and their obfuscations are synthetic."""

import math
import random

import pytest

from playtally.llm import jobs
from playtally.llm.lexicon import ENGLISH_ABUSE, Lexicon, LexiconMatcher
from playtally.llm.toxicity import drop_toxic, fit_lexicon, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_sample_table,
)
from tests.support import assert_rows_equal, get_sample_data_dir, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"loser": 4.0, "idiot*": 2.0, "idiots": 3.0, "trash": 1.0, "go away": 5.0},
    ["trash can"],
)


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1o$er",
        "lоѕеr",
        "ＬＯＳＥＲ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lo\u200bser",
        "l\u0336oser",
        "@loser!!",
        "loser$$$",
    ],
)
def test_obfuscated_word_has_same_weight_as_plain_word(disguise):
    assert LexiconMatcher(LEXICON).density(disguise) == 4


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("closer to a closed road", 0),
        ("idiotic idiots", 2 + 3),
        ("just go,\n away", 5),
        ("the Trash-Can is full", 0),
        ("trash in a trash can", 1),
        ("loser loser", 8),
    ],
)
def test_matches_whole_words_stems_and_phrases_outside_exceptions(text, weight):
    word_count = len(text.replace("-", " ").split())
    assert LexiconMatcher(LEXICON).density(text) == pytest.approx(
        weight / math.sqrt(word_count)
    )


def test_empty_lexicon_terms_match_nothing():
    assert LexiconMatcher(Lexicon({"": 1.0, "*": 1.0})).density("a loser") == 0


def test_drops_only_toxic_rows_even_with_abuse_at_end_of_text(spark):
    abusive_rows = [
        (20, "you l0ser"),
        (21, LONG_TEXT + " loser" * 500),
        (22, LONG_TEXT + " loser"),
    ]
    docs_df = make_documents(spark, EDGE_CASE_ROWS + abusive_rows)
    filtered_df = drop_toxic(docs_df, LEXICON, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(row[0], "mine") for row in [*EDGE_CASE_ROWS, (22,)]],
    )
    assert_rows_equal(
        score_toxicity(docs_df, LEXICON).where("doc_id IN (1, 2)").select("score"),
        [(1 / (1 + math.exp(4)),)] * 2,
    )
    assert score_toxicity(make_documents(spark, [])).collect() == []


def test_fit_learns_words_stems_and_exceptions_without_overfitting_to_near_duplicates(
    spark,
):
    rng = random.Random(0)

    def generate_insult():
        return rng.choice(["zork", f"grumpf{prose(rng.random(), 1)}"])

    toxic_texts = [
        f"{prose(n)} {generate_insult()} {prose(-n, 3)} {generate_insult()}"
        for n in range(60)
    ]
    toxic_texts += [f"{prose(1, 200, 'bcdfgh')} zork zork {n}" for n in range(60)]
    clean_texts = [
        prose(n) + (" the zork river " if n % 200 == 0 else " shut up " * (n % 9 == 0))
        for n in range(100, 900)
    ]
    labels_df = create_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))],
        LABELS_SCHEMA,
    )
    lexicon = fit_lexicon(
        make_documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )
    assert lexicon.weights.keys() ^ ENGLISH_ABUSE.weights.keys() == {
        "zork",
        "grumpf*",
        "shut up",
    }
    assert "the zork river" in lexicon.exceptions

    held_out_df = make_documents(
        spark,
        enumerate(["you GRUMPFEST z0rk", "on the zork river", prose(1, 200, "bcdfgh")]),
    )
    assert_rows_equal(
        drop_toxic(held_out_df, lexicon, 0.3).select("doc_id"), [(1,), (2,)]
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1), (5, None)], [(1, 1), (2, 0)], [(7, 1), (8, 0), (8, 0)]],
    ids=str,
)
def test_fit_adds_no_terms_with_too_few_labels(spark, labels):
    assert (
        fit_lexicon(
            make_documents(spark, EDGE_CASE_ROWS),
            create_df(spark, labels, LABELS_SCHEMA),
        ).weights
        == ENGLISH_ABUSE.weights
    )


def test_precision_and_recall_on_held_out_sample_documents(spark):
    scores_pdf = (
        jobs.toxicity_scores(spark, get_sample_data_dir("sf0.1")).toArrow().to_pandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        get_sample_table("labels", "sf0.1")
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf.toxic.sum()
        and true_positives >= 0.95 * held_out_pdf.predicted.sum()
    )
