"""What the loads leave in the summary tables, stated in plain DuckDB SQL. The tests compare the two.

All five tables are handled as one listing of ``summary_table``, ``key_1``, ``key_2`` and ``m1`` to ``m4``.
"""

from playtally.functions.sql import fill_key_sql, folded, to_utc_sql
from playtally.reports import sql as reports

RUN_TIME = "TIMESTAMP '2024-07-15 00:00:00'"

TABLE_LAYOUTS = """
SELECT * FROM (VALUES
    ('artist_summary', ['artist_name'],
     ['popularity_score', 'total_songs', 'total_albums'], [false, true, true]),
    ('user_listening_summary', ['user_email'],
     ['total_plays', 'unique_songs', 'avg_duration'], [true, true, false]),
    ('playlist_summary', ['user_email'],
     ['total_playlists', 'avg_songs_per_playlist', 'total_duration'], [true, false, true]),
    ('genre_popularity_summary', ['genre'],
     ['total_songs', 'total_artists', 'avg_song_popularity', 'avg_artist_popularity'],
     [true, true, false, false]),
    ('user_favorite_genres_summary', ['user_email', 'genre'],
     ['play_count', 'avg_listen_duration'], [true, false])
) AS layouts (summary_table, key_names, measure_names, is_int)
"""

REPORT_ROWS = f"""
SELECT 'artist_summary' AS summary_table, artist_name AS name_1, NULL::VARCHAR AS name_2,
       [avg_popularity, total_songs, total_albums]::DOUBLE[] AS measures FROM ({reports.TOP_ARTISTS})
UNION ALL SELECT 'user_listening_summary', user_email, NULL, [total_plays, unique_songs, avg_duration]
FROM ({reports.USER_LISTENING_PATTERNS})
UNION ALL SELECT 'playlist_summary', user_email, NULL,
       [total_playlists, avg_songs_per_playlist, total_playlist_duration] FROM ({reports.PLAYLIST_ANALYTICS})
UNION ALL SELECT 'genre_popularity_summary', genre, NULL,
       [total_songs, total_artists, avg_song_popularity, avg_artist_popularity]
FROM ({reports.GENRE_POPULARITY})
UNION ALL SELECT 'user_favorite_genres_summary', user_email, genre, [play_count, avg_listen_duration]
FROM ({reports.USER_FAVORITE_GENRES})
"""

STORED_ROWS = f"""
SELECT * REPLACE ({to_utc_sql("last_updated")} AS last_updated) FROM (
    SELECT 'artist_summary' AS summary_table, artist_name AS key_1, NULL::VARCHAR AS key_2,
           [popularity_score::DOUBLE, total_songs, total_albums] AS stored, last_updated
    FROM prior_artist_summary
    UNION ALL SELECT 'user_listening_summary', user_email, NULL,
           [total_plays::DOUBLE, unique_songs, avg_duration], last_updated FROM prior_listening_summary
    UNION ALL SELECT 'playlist_summary', user_email, NULL,
           [total_playlists::DOUBLE, avg_songs_per_playlist, total_duration], last_updated
    FROM prior_playlist_summary
    UNION ALL SELECT 'genre_popularity_summary', genre, NULL,
           [total_songs::DOUBLE, total_artists, avg_song_popularity, avg_artist_popularity], last_updated
    FROM prior_genre_summary
    UNION ALL SELECT 'user_favorite_genres_summary', user_email, genre,
           [play_count::DOUBLE, avg_listen_duration], last_updated FROM prior_user_genre_summary
)
"""

KEY_JOIN_CONDITION = """
old.summary_table = batch.summary_table AND old.key_1 = batch.key_1
AND old.key_2 IS NOT DISTINCT FROM batch.key_2
"""

REVERSE_REPORT_ORDER = """
CASE WHEN summary_table = 'artist_summary' THEN measures[1] END NULLS FIRST,
name_1 DESC NULLS FIRST, name_2 DESC NULLS FIRST
"""


def batch_rows(missing: str = "('')", winner_first: str = REVERSE_REPORT_ORDER) -> str:
    """The five batches: unrounded ``amounts``, their ``stored`` form, and whether a row ``is_bad``."""
    return f"""
    SELECT summary_table, key_names, measure_names, is_int,
           CASE WHEN name_1 IS NULL OR name_1 IN {missing} THEN '0' ELSE name_1 END AS key_1,
           CASE WHEN len(key_names) = 1 THEN NULL
                WHEN name_2 IS NULL OR name_2 IN {missing} THEN '0' ELSE name_2 END AS key_2,
           list_transform(measures, lambda m: coalesce(m, 0)) AS amounts,
           list_transform(amounts, lambda m, i: if(is_int[i], round(m), TRY_CAST(m AS FLOAT)::DOUBLE))
               AS stored,
           list_transform(amounts, lambda m, i: if(is_int[i], round(m) > 2147483647, m > 3.4028235e38))
               AS overflows,
           greatest(length(key_1), length(key_2)) > 255 OR list_bool_or(overflows) AS is_bad,
           countdown, max(countdown) OVER (PARTITION BY summary_table, key_1, key_2) AS earliness
    FROM (SELECT *, row_number() OVER (ORDER BY {winner_first}) AS countdown FROM ({REPORT_ROWS}))
    JOIN ({TABLE_LAYOUTS}) USING (summary_table)
    QUALIFY row_number() OVER (PARTITION BY summary_table, key_1, key_2 ORDER BY countdown) = 1
    """


def strict_batch_rows_sql(batches: str) -> str:
    """The batch rows that a strict load merges."""
    return f"SELECT * FROM ({batches}) QUALIFY NOT bool_or(is_bad) OVER ()"


def merged_rows_sql(accepted: str, stored: str = STORED_ROWS) -> str:
    """The listing of the tables after the accepted batch rows are merged."""
    return f"""
    SELECT coalesce(batch.summary_table, old.summary_table) AS summary_table,
           coalesce(batch.key_1, old.key_1) AS key_1, coalesce(batch.key_2, old.key_2) AS key_2,
           coalesce(batch.stored, old.stored)[1] AS m1, coalesce(batch.stored, old.stored)[2] AS m2,
           coalesce(batch.stored, old.stored)[3] AS m3, coalesce(batch.stored, old.stored)[4] AS m4,
           if(batch.key_1 IS NULL, old.last_updated, {RUN_TIME}) AS last_updated
    FROM ({accepted}) AS batch FULL JOIN ({stored}) AS old ON {KEY_JOIN_CONDITION}
    """


def _loaded_summary_sql(table: str, columns: str, *parents: str) -> str:
    batches = (
        f"SELECT * FROM ({batch_rows()}) WHERE summary_table IN {[table, *parents]}"
    )
    return f"SELECT {columns}, last_updated FROM ({merged_rows_sql(strict_batch_rows_sql(batches))}) WHERE summary_table = '{table}'"


LOADED_ARTIST_SUMMARY = _loaded_summary_sql(
    "artist_summary",
    "key_1 AS artist_name, m1::FLOAT AS popularity_score, m2::INT AS total_songs, m3::INT AS total_albums",
)

LOADED_LISTENING_SUMMARY = _loaded_summary_sql(
    "user_listening_summary",
    "key_1 AS user_email, m1::INT AS total_plays, m2::INT AS unique_songs, m3::FLOAT AS avg_duration",
)

LOADED_PLAYLIST_SUMMARY = _loaded_summary_sql(
    "playlist_summary",
    """key_1 AS user_email, m1::INT AS total_playlists, m2::FLOAT AS avg_songs_per_playlist,
    m3::INT AS total_duration""",
)

LOADED_GENRE_SUMMARY = _loaded_summary_sql(
    "genre_popularity_summary",
    """key_1 AS genre, m1::INT AS total_songs, m2::INT AS total_artists, m3::FLOAT AS avg_song_popularity,
    m4::FLOAT AS avg_artist_popularity""",
)

LOADED_USER_GENRE_SUMMARY = _loaded_summary_sql(
    "user_favorite_genres_summary",
    "key_1 AS user_email, key_2 AS genre, m1::INT AS play_count, m2::FLOAT AS avg_listen_duration",
    "user_listening_summary",
    "genre_popularity_summary",
)

LOADED_NORMALIZED_ARTIST_SUMMARY = f"""
WITH report AS (
    SELECT {fill_key_sql("artist_name")} AS spelling, coalesce(avg_popularity, 0) AS score, total_songs,
           total_albums, row_number() OVER (ORDER BY {reports.ARTIST_ORDER}) AS place
    FROM ({reports.TOP_ARTISTS})
), collapsed AS (
    SELECT {folded("spelling")} AS form, first(spelling ORDER BY place) AS name,
           last(score ORDER BY place) AS score, last(total_songs ORDER BY place)::INT AS total_songs,
           last(total_albums ORDER BY place)::INT AS total_albums
    FROM report GROUP BY form
), batch AS (
    SELECT * FROM collapsed QUALIFY NOT bool_or(length(name) > 255 OR score > 3.4028235e38) OVER ()
)
SELECT coalesce(old.artist_name, name) AS artist_name,
       coalesce(score::FLOAT, popularity_score) AS popularity_score,
       coalesce(batch.total_songs, old.total_songs) AS total_songs,
       coalesce(batch.total_albums, old.total_albums) AS total_albums,
       if(form IS NULL, {to_utc_sql("last_updated")}, {RUN_TIME}) AS last_updated
FROM prior_artist_summary AS old FULL JOIN batch ON form = {folded("old.artist_name")}
"""
