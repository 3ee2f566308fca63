"""Tests for loading summaries into file and database targets."""

import pytest

from playtally.summaries.batches import prepare_batch
from playtally.summaries.tables import ARTIST, LISTENING, USER_GENRE
from tests.support import assert_rows_equal, at, create_df

T0 = at("2024-01-01T00:00")
T1 = at("2024-02-01T00:00")


@pytest.fixture(params=["folder_target", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def prepare_batches(spark, reports):
    return {
        summary: prepare_batch(create_df(spark, rows, summary.report.schema), summary)
        for summary, rows in reports.items()
    }


def read_summary(target, summary):
    return target.read([summary])[summary]


def test_prepare_batch_deduplicates_filled_keys_keeping_last_in_report_order(spark):
    batches = prepare_batches(
        spark,
        {
            ARTIST: [(None, 90.0, 1, 1), ("", 10.0, 2, 2), ("0", 50.0, 3, 3)],
            LISTENING: [("", 1, 1, 1.0), ("0", 2, 2, None)],
            USER_GENRE: [
                (None, "", 1, 1.0),
                ("0", None, 2, 2.0),
                ("u", None, 3, 3.0),
                ("u", "0", 4, 4.0),
            ],
        },
    )
    assert_rows_equal(batches[ARTIST], [("0", 10, 2, 2)])
    assert_rows_equal(batches[LISTENING], [("0", 2, 2, 0)])
    assert_rows_equal(batches[USER_GENRE], [("0", "0", 1, 1), ("u", "0", 3, 3)])
