"""Test language profiles and distances against a pure Python reference, and check held-out accuracy."""

import unicodedata
import zlib
from collections import Counter

import pytest

from playtally.llm import jobs
from playtally.llm.language import identify_language, fit_language_profiles
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, get_sample_table
from tests.support import assert_rows_equal, get_sample_data_dir

SIZE = 60


def reference_profile(*texts):
    letters = "".join(
        c.lower() if unicodedata.category(c)[0] in "LM" else " "
        for c in " ".join(filter(None, texts))
    )
    words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:SIZE]


def reference_prediction(text, profiles):
    if not (doc_profile := reference_profile(text)):
        return "und", 0
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else SIZE
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, 1 - distance / SIZE / len(doc_profile)


def test_profiles_and_predictions_match_reference_on_edge_case_rows(spark):
    tied_rows = [
        (20, prose(1, letters="xyzäö"), "twin b"),
        (21, prose(1, letters="xyzäö"), "twin a"),
    ]
    rows = [*EDGE_CASE_ROWS, *tied_rows, (22, "12 + 3!", "digits")]
    docs_df = make_documents(spark, rows)
    profiles = fit_language_profiles(docs_df, size=SIZE)
    languages = ("en", "fr", "twin a", "twin b")
    expected = {
        language: reference_profile(*(row[1] for row in rows if row[2] == language))
        for language in languages
    }
    assert profiles.grams == expected
    result_df = identify_language(docs_df, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *reference_prediction(text, expected)) for doc_id, text, *_ in rows],
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_documents(spark, []))
    assert_rows_equal(
        identify_language(make_documents(spark, [(1, "Hi")]), profiles).select(
            "lang_pred", "score"
        ),
        [("und", 0)],
    )
    assert identify_language(make_documents(spark, []), profiles).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            make_documents(spark, [(n, "text", str(n)) for n in range(3)]),
            max_languages=2,
        )


def test_accuracy_on_held_out_sample_documents(spark):
    result_pdf = (
        jobs.document_languages(spark, get_sample_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .merge(get_sample_table("documents"))
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98
