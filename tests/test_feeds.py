"""Tests for feed parsing and ingestion. All lines are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.plans.ingestion import ingest_feeds, read_ingested_lines
from playtally.sources.feeds import parse_lines
from playtally.sources.inbox import Inbox
from playtally.streaming.feeds import FEED_TABLES, QUARANTINE
from tests.support import assert_rows_equal, create_df


def assert_parsed(spark, feed, good, bad=(), skipped=()):
    lines_df = create_df(
        spark,
        [(feed, line) for line in [*good, *bad, *skipped]],
        "feed string, raw_line string",
    )
    parsed_df = parse_lines(lines_df, [feed]).drop("feed")
    null_fields = [None] * (len(parsed_df.columns) - 2)
    expected = [(line, "good", *values) for line, values in good.items()]
    expected += [(line, "bad", *null_fields) for line in bad] + [
        (line, "skipped", *null_fields) for line in skipped
    ]
    assert_rows_equal(parsed_df, expected)


def test_json_line_requires_exactly_one_object(spark):
    good = {
        '{"popularity": 57, "artist_name": " A\\u00f1a\\n", "extra": {"genres": 1}}': (
            " Aña\n",
            None,
            "57",
        ),
        ' {"artist_name": "", "genres": null, "popularity": 12345678.50}\t': (
            "",
            None,
            "12345678.50",
        ),
        '{"artist_name":true,"genres":["a","b"],"popularity":-1E+3}': (
            "true",
            '["a","b"]',
            "-1E+3",
        ),
        '{"artist_name": "{\\"popularity\\": 1.0}", "Genres": "pop"}': (
            '{"popularity": 1.0}',
            None,
            None,
        ),
        "{}": (None, None, None),
    }
    bad = [
        "{",
        "{}}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},",
        "[{}]",
        "null",
        "57",
        '"text"',
        "\t",
    ]
    bad += [
        "{'genres': 1}",
        '{"genres": NaN}',
        '{"genres": 01}',
        '{"genres": 1,}',
        '{"x": "\\q"}',
        '{"x": "\t"}',
    ]
    assert_parsed(spark, "artists", good, bad, skipped=["", "   "])


def test_non_string_json_values_are_preserved_verbatim(spark):
    nested_array = "[1.0, " * 200 + '"],}"' + "]" * 200
    good = {
        '{"genres":{"popularity":5}}': (None, '{"popularity":5}', None),
        '{"popularity":{"N":12345678.5}}': (None, None, '{"N":12345678.5}'),
        '{"genres":[1.50, 1e2]}': (None, "[1.50, 1e2]", None),
        '{"p\\u006Fpularity":12345678.5}': (None, None, "12345678.5"),
        '{"x": {"a": 1, "genres": 2.50}, "popularity" : -0 , "artist_name": "a,[b"}': (
            "a,[b",
            None,
            "-0",
        ),
        '{"genres": 1.50, "genres": "last", "popularity": "first", "popularity": 2.50}': (
            None,
            "last",
            "2.50",
        ),
        '{"genres": [ "\\u00e9\\"", {"a": [], "b": null} ]}': (
            None,
            '[ "\\u00e9\\"", {"a": [], "b": null} ]',
            None,
        ),
        f'{{"genres": {nested_array}, "artist_name": "{"x" * 100_000}", "popularity": 1.0}}': (
            "x" * 100_000,
            nested_array,
            "1.0",
        ),
    }
    assert_parsed(
        spark,
        "artists",
        good,
        bad=['{"genres": [1, }', '{"genres": 1]], "a": 2}', '{"genres": "1}'],
    )


def test_csv_line_requires_closed_quotes_and_four_fields(spark):
    long_field = '"' * 20_000 + "x" * 100_000
    good = {
        "a,b,c,d": ("a", "b", "c", "d"),
        ' a ,"b, ""x""","",': (" a ", 'b, "x"', None, None),
        'a\\,"b\\",The "Best" Of,""""': ("a\\", "b\\", 'The "Best" Of', '"'),
        ",,,": (None, None, None, None),
        '"'
        + long_field.replace('"', '""')
        + '",b,c,d\r': (long_field, "b", "c", "d\r"),
    }
    bad = [
        "a,b,c",
        "a,b,c,d,",
        'a,b,c,"d',
        '"a,b",c,d',
        '"a"x,b,c,d',
        'a,b,c,12" mix',
        "\t",
    ]
    assert_parsed(
        spark,
        "songs",
        good,
        bad,
        skipped=["", " ", "song_title,artist_name,album_name,popularity"],
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.text() | st.text('",\\ a')] * 4), min_size=20, max_size=30)
)
def test_csv_and_json_records_round_trip(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert_parsed(
        spark,
        "albums",
        {
            to_csv_line(record): [value or None for value in record]
            for record in records
        },
    )
    field_names = ("user_email", "user_name", "country", "signup_date")
    assert_parsed(
        spark,
        "users",
        {json.dumps(dict(zip(field_names, record))): record for record in records},
    )


def test_incremental_ingestion_loads_only_new_files(spark, tmp_path):
    feed_dir = tmp_path / "in box" / "feed=songs"
    feed_dir.mkdir(parents=True)
    (feed_dir / "a+b 1.csv").write_bytes(
        b"song_title,artist_name,album_name,popularity\r\nSol,Ana,Uno,9\r\ncut\r\n"
    )
    inbox = Inbox(spark, str(tmp_path / "in box"))
    ingest_feeds(inbox, str(tmp_path / "landed"))
    # Backdate the second file's modification time by decades to simulate a restore from backup.
    (feed_dir / "2.csv").write_text("Sol,Ana,Uno,9")
    os.utime(feed_dir / "2.csv", (1e9, 1e9))
    snapshot = ingest_feeds(inbox, str(tmp_path / "landed"))
    assert ingest_feeds(inbox, str(tmp_path / "landed")).number == snapshot.number

    record = ("Sol", "Ana", "Uno", "9")
    assert_rows_equal(
        snapshot.read(FEED_TABLES["songs"]).drop("feed"),
        [(*record, "a+b 1.csv"), (*record, "2.csv")],
    )
    assert_rows_equal(
        read_ingested_lines(snapshot, "songs"),
        [(*record, None)] * 2 + [(None, None, None, None, "cut")],
    )


def test_files_from_unknown_feeds_are_quarantined(spark, tmp_path):
    (tmp_path / "inbox" / "feed=lyrics").mkdir(parents=True)
    (tmp_path / "inbox" / "feed=lyrics" / "100%.txt").write_text("{}")
    (tmp_path / "inbox" / "read me.txt").write_text("a,b,c,d")
    snapshot = ingest_feeds(
        Inbox(spark, str(tmp_path / "inbox")), str(tmp_path / "landed")
    )
    assert_rows_equal(
        snapshot.read(QUARANTINE),
        [("{}", "lyrics", "100%.txt"), ("a,b,c,d", "", "read me.txt")],
    )


def test_inbox_preserves_arbitrary_file_names_and_lines(spark, tmp_path):
    file_names = [
        "a.json._COPYING_",
        "n" * 250,
        "é" * 5000,
        "_hidden",
        ".hidden",
        "",
        "a/../b%41=~",
        "007",
        "plain.json",
    ]
    lines = ["\ufeff{}", "\ufeff\ufeff", "cut\r", "a\nb + 100%"]
    feed_lines = [
        (line, feed, name)
        for feed in ("artists", "", "no/such feed")
        for name in file_names
        for line in lines
    ]
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for batch in (feed_lines[::2], feed_lines[1::2]):
        inbox.deliver(
            create_df(spark, batch, "raw_line string, feed string, file_name string")
        )
        snapshot = ingest_feeds(inbox, str(tmp_path / "landed"))
    assert_rows_equal(snapshot.read(QUARANTINE), feed_lines)
