"""DuckDB reference queries that the tests compare with each streaming job's result once all rows have arrived."""

from playtally.analytics.sql import build_sessionized_plays_sql
from playtally.plans.sql import (
    INGESTED_ALBUMS,
    INGESTED_ARTISTS,
    INGESTED_PLAYLISTS,
    INGESTED_SONGS,
    INGESTED_USERS,
)
from playtally.reports.sql import CLEAN_PLAYS, MATCHED_PLAYS

_ON_TIME = (
    "abs(epoch_us(received_at) - epoch_us(played_at)) <= 24 * 3600 * 1000000::BIGINT"
)

LINES_PER_FILE = f"""
WITH unreadable AS (
    SELECT 'users' AS feed, bad_line AS raw_line FROM ({INGESTED_USERS})
    UNION SELECT 'artists', bad_line FROM ({INGESTED_ARTISTS})
    UNION SELECT 'playlists', bad_line FROM ({INGESTED_PLAYLISTS})
    UNION SELECT 'songs', bad_line FROM ({INGESTED_SONGS})
    UNION SELECT 'albums', bad_line FROM ({INGESTED_ALBUMS})
), lines AS (
    SELECT feed, file_name, CASE
        WHEN feed NOT IN ('users', 'artists', 'playlists', 'songs', 'albums') THEN 'bad'
        WHEN unreadable.raw_line IS NOT NULL THEN 'bad'
        WHEN trim(raw_line, ' ') = '' THEN 'skipped'
        WHEN feed = 'songs' AND raw_line = 'song_title,artist_name,album_name,popularity' THEN 'skipped'
        WHEN feed = 'albums' AND raw_line = 'album_name,artist_name,release_date,songs_number' THEN 'skipped'
        ELSE 'good' END AS status
    FROM feed_lines LEFT JOIN unreadable USING (feed, raw_line)
)
SELECT feed, file_name, count(*) FILTER (status = 'good') AS good_lines,
       count(*) FILTER (status = 'bad') AS bad_lines, count(*) FILTER (status = 'skipped') AS skipped_lines
FROM lines GROUP BY ALL
"""

UNIQUE_PLAYS = f"""
SELECT DISTINCT user_email, song_title, replay_duration, played_at FROM ({CLEAN_PLAYS})
WHERE played_at IS NOT NULL
"""

HOURLY_GENRE_PLAYS = f"""
SELECT date_trunc('hour', played_at) AS hour_start, genre, count(*) AS play_count,
       avg(duration) AS avg_listen_duration
FROM ({MATCHED_PLAYS}) WHERE {_ON_TIME} GROUP BY ALL
"""

ON_TIME_SESSIONS = f"""
SELECT user_email, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays
FROM ({build_sessionized_plays_sql(f"FROM ({CLEAN_PLAYS}) WHERE user_email IS NOT NULL AND {_ON_TIME}")})
GROUP BY user_email, session_no
"""

TRENDING_SONGS = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song_title))::INT AS place,
       song_title, count(*) AS plays
FROM (
    SELECT song_title, time_bucket(INTERVAL 6 HOUR, played_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ({CLEAN_PLAYS}) WHERE song_title IS NOT NULL AND {_ON_TIME}
) GROUP BY window_start, song_title QUALIFY place <= 10
"""
