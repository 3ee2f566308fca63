"""What the refreshes, ingestion and derived tables return, in plain DuckDB SQL. The tests compare the two."""

from playtally.functions.sql import folded
from playtally.reports.sql import CLEAN_PLAYS, MATCHED_PLAYS
from playtally.sources.feeds import CSV_FEEDS
from playtally.sources.report_files import MISSING_MARKERS
from playtally.sources.tables import TEXT_COLUMNS
from playtally.summaries.sql import (
    REPORT_ROWS,
    RUN_TIME,
    KEY_JOIN_CONDITION,
    STORED_ROWS,
    TABLE_LAYOUTS,
    strict_batch_rows_sql,
    batch_rows,
    merged_rows_sql,
)


def _json_feed_sql(feed: str) -> str:
    """DuckDB respells fractions and nested values, which the job keeps as written; hand-made tests cover those."""
    members = ", ".join(
        f"record ->> '$.{name}' AS {name}" for name in TEXT_COLUMNS[feed]
    )
    return f"""
    SELECT {members}, if(record IS NULL, raw_line, NULL) AS bad_line FROM (
        SELECT raw_line, if(json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]'), raw_line, NULL) AS record
        FROM feed_lines WHERE feed = '{feed}' AND trim(raw_line, ' ') <> ''
    )
    """


def _csv_feed_sql(feed: str) -> str:
    names = TEXT_COLUMNS[feed]
    pattern = ",".join(['("(?:[^"]|"")*"|[^",](?:[^",]|"[^",]*")*|)'] * len(names))
    values = ", ".join(
        f"""nullif(if(starts_with(cells.{name}, '"'), replace(cells.{name}[2:-2], '""', '"'), cells.{name}), '')
        AS {name}"""
        for name in names
    )
    return f"""
    SELECT {values}, if(regexp_full_match(raw_line, '{pattern}'), NULL, raw_line) AS bad_line FROM (
        SELECT raw_line, regexp_extract(raw_line, '^{pattern}$', {list(names)}) AS cells
        FROM feed_lines WHERE feed = '{feed}' AND trim(raw_line, ' ') <> '' AND raw_line <> '{",".join(names)}'
    )
    """


def ingested_feed_sql(feed: str) -> str:
    """A feed's records and, in ``bad_line``, its unreadable lines."""
    return _csv_feed_sql(feed) if feed in CSV_FEEDS else _json_feed_sql(feed)


INGESTED_USERS = ingested_feed_sql("users")
INGESTED_ARTISTS = ingested_feed_sql("artists")
INGESTED_PLAYLISTS = ingested_feed_sql("playlists")
INGESTED_SONGS = ingested_feed_sql("songs")
INGESTED_ALBUMS = ingested_feed_sql("albums")

BATCHES_WITH_FEEDS = f"""
WITH songs AS (FROM songs UNION ALL BY NAME FROM ({INGESTED_SONGS}) WHERE bad_line IS NULL),
     artists AS (FROM artists UNION ALL BY NAME FROM ({INGESTED_ARTISTS}) WHERE bad_line IS NULL),
     playlists AS (FROM playlists UNION ALL BY NAME FROM ({INGESTED_PLAYLISTS}) WHERE bad_line IS NULL)
{batch_rows()}
"""

REFRESHED_ROWS = merged_rows_sql(strict_batch_rows_sql(batch_rows()))

_NORMALIZED_KEYS = f"[{folded('key_1')}, {folded('key_2')}]"

_NORMALIZED_BATCH_ROWS = f"""
SELECT summary_table, coalesce(old.key_1, spelling[1]) AS key_1, coalesce(old.key_2, spelling[2]) AS key_2,
       batch.stored
FROM (
    SELECT summary_table, {_NORMALIZED_KEYS} AS form, arg_max([key_1, key_2], earliness) AS spelling,
           arg_min(stored, countdown) AS stored
    FROM ({strict_batch_rows_sql(batch_rows())}) GROUP BY ALL
) AS batch LEFT JOIN (SELECT *, {_NORMALIZED_KEYS} AS form FROM ({STORED_ROWS})) AS old USING (summary_table, form)
"""

ROWS_REFRESHED_WITH_NORMALIZED_KEYS = merged_rows_sql(_NORMALIZED_BATCH_ROWS)

_MEASURES_ASC = ", ".join(
    f"measures[{position}] NULLS FIRST" for position in range(1, 5)
)

ROWS_LOADED_FROM_FILES = merged_rows_sql(
    strict_batch_rows_sql(batch_rows(str(MISSING_MARKERS), _MEASURES_ASC))
)

_VALID_STORED_ROWS = f"""
SELECT * FROM ({STORED_ROWS})
WHERE greatest(length(key_1), length(key_2)) <= 255 AND (
    key_2 IS NULL
    OR key_1 IN (SELECT user_email FROM prior_listening_summary)
    AND key_2 IN (SELECT genre FROM prior_genre_summary)
)
"""

REFRESHED_DATABASE_ROWS = merged_rows_sql(
    strict_batch_rows_sql(batch_rows()), _VALID_STORED_ROWS
)

_VALIDATED_BATCH_ROWS = f"""
WITH batches AS ({BATCHES_WITH_FEEDS}), parents AS (
    SELECT summary_table, key_1 FROM batches WHERE NOT is_bad
    UNION SELECT summary_table, key_1 FROM ({STORED_ROWS})
)
SELECT *, coalesce(array_to_string(list_concat(
    list_transform(key_names, lambda name, i: if(length([key_1, key_2][i]) > 255, name || ': too_long', NULL)),
    list_transform(measure_names,
        lambda name, i: if(overflows[i], name || if(is_int[i], ': int_overflow', ': float_overflow'), NULL)),
    if(key_2 IS NULL, [], [
        if(key_1 IN (SELECT key_1 FROM parents WHERE summary_table = 'user_listening_summary'),
           NULL, 'user_email: not in user_listening_summary'),
        if(key_2 IN (SELECT key_1 FROM parents WHERE summary_table = 'genre_popularity_summary'),
           NULL, 'genre: not in genre_popularity_summary')
    ])
), ', '), '') AS reason
FROM batches
"""

LENIENT_REFRESH_ROWS = merged_rows_sql(
    f"SELECT * FROM ({_VALIDATED_BATCH_ROWS}) WHERE reason = ''"
)

QUARANTINED_ROWS = f"""
SELECT summary_table, key_1, key_2, amounts AS measures, reason, {RUN_TIME} AS run_time
FROM ({_VALIDATED_BATCH_ROWS}) WHERE reason <> ''
"""

NEW_TARGET_MERGE_COUNTS = f"""
WITH outcomes AS (
    SELECT coalesce(batch.summary_table, old.summary_table) AS summary_table,
           CASE WHEN old.key_1 IS NULL THEN 'inserted' WHEN batch.key_1 IS NULL THEN 'kept' ELSE 'updated' END
               AS outcome
    FROM ({strict_batch_rows_sql(batch_rows())}) AS batch
    FULL JOIN (FROM ({STORED_ROWS}) WHERE summary_table = 'artist_summary') AS old ON {KEY_JOIN_CONDITION}
    UNION ALL SELECT summary_table, 'reported' FROM ({REPORT_ROWS})
)
SELECT summary_table, count(*) FILTER (outcome = 'reported') AS report_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'kept') AS kept, count(*) FILTER (outcome <> 'reported') AS stored_rows
FROM ({TABLE_LAYOUTS}) LEFT JOIN outcomes USING (summary_table) GROUP BY summary_table
"""

RESTART_CONTROL_TOTALS = f"""
WITH seen AS (
    SELECT 'stopped' AS phase, summary_table, stored, last_updated FROM ({STORED_ROWS})
    UNION ALL SELECT unnest(['restarted', 'repeated']), summary_table, [m1, m2], last_updated
    FROM ({REFRESHED_ROWS})
)
SELECT phase, summary_table, count(stored) AS stored_rows,
       count(*) FILTER (last_updated = {RUN_TIME}) AS refreshed_rows,
       coalesce(sum(stored[list_position(is_int, true)]), 0)::BIGINT AS count_total
FROM (SELECT *, unnest(['stopped', 'restarted', 'repeated']) AS phase FROM ({TABLE_LAYOUTS}))
LEFT JOIN seen USING (phase, summary_table) GROUP BY phase, summary_table
"""

INGEST_AND_REFRESH_OUTCOME = f"""
WITH batches AS ({BATCHES_WITH_FEEDS}), afterwards AS ({merged_rows_sql(strict_batch_rows_sql("FROM batches"))})
SELECT summary_table, count(is_bad) AS batch_rows, count(*) FILTER (is_bad) AS bad_rows,
       NOT EXISTS (FROM batches WHERE is_bad) AS committed, count(key_1) AS stored_rows,
       count(*) FILTER (last_updated = {RUN_TIME}) AS refreshed_rows
FROM ({TABLE_LAYOUTS}) LEFT JOIN (
    SELECT summary_table, is_bad FROM batches UNION ALL BY NAME FROM afterwards
) USING (summary_table) GROUP BY summary_table
"""

PLAY_FACTS = f"""
SELECT user_email, song_title, artist_name, album_name, genre, duration, song_popularity, artist_popularity,
       played_at, date_trunc('month', played_at)::DATE AS play_month
FROM ({MATCHED_PLAYS})
"""

DAILY_LISTENING = f"""
SELECT played_at::DATE AS play_date, user_email, count(*) AS total_plays,
       count(DISTINCT song_title) AS unique_songs, avg(duration) AS avg_duration,
       count(DISTINCT coalesce(strftime(received_at, '%Y-%m'), 'last'))::INT AS deliveries
FROM ({CLEAN_PLAYS}) WHERE played_at IS NOT NULL GROUP BY ALL
"""

FAVORITE_GENRE_VERSIONS = f"""
WITH runs AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(received_at)), max(received_at) + INTERVAL 7 DAY, INTERVAL 7 DAY
    )) AS run FROM ({CLEAN_PLAYS})
), favorites AS (
    SELECT user_email, run, genre, count(*) AS play_count FROM ({MATCHED_PLAYS}) JOIN runs ON received_at < run
    WHERE user_email IS NOT NULL AND genre IS NOT NULL GROUP BY user_email, run, genre
    QUALIFY row_number() OVER (PARTITION BY user_email, run ORDER BY count(*) DESC, genre) = 1
)
SELECT user_email, (row_number() OVER by_run)::INT AS version, genre, play_count, run::DATE AS valid_from,
       (lead(run) OVER by_run)::DATE AS valid_to
FROM (FROM favorites QUALIFY genre IS DISTINCT FROM lag(genre) OVER (PARTITION BY user_email ORDER BY run))
WINDOW by_run AS (PARTITION BY user_email ORDER BY run)
"""

ACTIVE_ACCOUNT_ROWS = f"""
SELECT table_name, user_email, count(*) AS kept_rows, max(last_updated) AS last_updated FROM (
    SELECT summary_table AS table_name, key_1 AS user_email, last_updated FROM ({STORED_ROWS})
    WHERE summary_table NOT IN ('artist_summary', 'genre_popularity_summary')
    UNION ALL SELECT 'user_replays', user_email, NULL FROM user_replays
    UNION ALL SELECT 'playlists', user_email, NULL FROM playlists
)
WHERE coalesce(user_email, '') IN ('', '0')
   OR lower(trim(user_email, ' ')) IN (SELECT lower(trim(user_email, ' ')) FROM users)
GROUP BY ALL
"""
