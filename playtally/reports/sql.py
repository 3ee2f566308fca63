"""What the reports return, stated in plain DuckDB SQL with literal joins. The tests compare the two."""

from playtally.functions.sql import clean_number_sql, to_utc_sql

CLEAN_PLAYS = f"""
SELECT user_email, song_title, replay_duration, {clean_number_sql("replay_duration")} AS duration,
       {to_utc_sql("played_at")} AS played_at, {to_utc_sql("received_at")} AS received_at
FROM user_replays
"""

CLEAN_SONGS = f"SELECT song_title, artist_name, album_name, {clean_number_sql('popularity')} AS song_popularity FROM songs"

CLEAN_ARTISTS = f"SELECT artist_name, genres AS genre, {clean_number_sql('popularity')} AS artist_popularity FROM artists"

CLEAN_PLAYLISTS = f"""
SELECT user_email, playlist_name, {clean_number_sql("songs_number")} AS size, {clean_number_sql("total_time")} AS minutes
FROM playlists
"""

ARTIST_SONG_CATALOG = f"""
SELECT song_title, artist_name, album_name, genre, song_popularity, artist_popularity
FROM ({CLEAN_SONGS}) JOIN ({CLEAN_ARTISTS}) USING (artist_name)
"""

MATCHED_PLAYS = (
    f"SELECT * FROM ({CLEAN_PLAYS}) JOIN ({ARTIST_SONG_CATALOG}) USING (song_title)"
)

TITLE_GENRES = f"SELECT DISTINCT song_title, genre FROM ({ARTIST_SONG_CATALOG}) WHERE song_title IS NOT NULL"

TITLE_ARTISTS = (
    "SELECT DISTINCT song_title, artist_name FROM songs WHERE artist_name IS NOT NULL"
)

ARTIST_ORDER = "avg_popularity DESC NULLS LAST, artist_name NULLS LAST"

TOP_ARTISTS = f"""
SELECT artist_name, avg(song_popularity) AS avg_popularity,
       count(DISTINCT song_title) AS total_songs, count(DISTINCT album_name) AS total_albums
FROM ({CLEAN_SONGS}) GROUP BY ALL ORDER BY {ARTIST_ORDER}
"""

USER_LISTENING_PATTERNS = f"""
SELECT user_email, count(*) AS total_plays, count(DISTINCT song_title) AS unique_songs,
       avg(duration) AS avg_duration
FROM ({CLEAN_PLAYS}) GROUP BY ALL
"""

PLAYLIST_ANALYTICS = f"""
SELECT user_email, count(DISTINCT playlist_name) AS total_playlists,
       avg(size) AS avg_songs_per_playlist, sum(minutes) AS total_playlist_duration
FROM ({CLEAN_PLAYLISTS}) GROUP BY ALL
"""

GENRE_POPULARITY = f"""
SELECT genre, count(DISTINCT song_title) AS total_songs, count(DISTINCT artist_name) AS total_artists,
       avg(song_popularity) AS avg_song_popularity, avg(artist_popularity) AS avg_artist_popularity
FROM ({ARTIST_SONG_CATALOG}) GROUP BY ALL
"""

USER_FAVORITE_GENRES = f"""
SELECT user_email, genre, count(*) AS play_count, avg(duration) AS avg_listen_duration
FROM ({MATCHED_PLAYS}) GROUP BY ALL
"""

TOP_ARTISTS_FIRST_PAGE = f"""
SELECT (row_number() OVER (ORDER BY {ARTIST_ORDER}))::INTEGER AS place, *
FROM ({TOP_ARTISTS}) QUALIFY place <= 999
"""

TOP_ARTISTS_FROM_CSV = (
    f"SELECT * REPLACE (nullif(artist_name, '') AS artist_name) FROM ({TOP_ARTISTS})"
)

REPORT_ROW_COUNTS = f"""
SELECT 'top_artists' AS report, count(*) AS row_count FROM ({TOP_ARTISTS})
UNION ALL SELECT 'user_listening_patterns', count(*) FROM ({USER_LISTENING_PATTERNS})
UNION ALL SELECT 'playlist_analytics', count(*) FROM ({PLAYLIST_ANALYTICS})
UNION ALL SELECT 'genre_popularity', count(*) FROM ({GENRE_POPULARITY})
UNION ALL SELECT 'user_favorite_genres', count(*) FROM ({USER_FAVORITE_GENRES})
"""

PUBLISHED_REPORT_ROWS = f"""
SELECT report_file, nullif(name_1, '') AS key_1, nullif(name_2, '') AS key_2,
       measures[1] AS m1, measures[2] AS m2, measures[3] AS m3, measures[4] AS m4
FROM (
    SELECT 'top_artists.csv' AS report_file, artist_name AS name_1, NULL::VARCHAR AS name_2,
           [avg_popularity, total_songs, total_albums] AS measures FROM ({TOP_ARTISTS})
    UNION ALL SELECT 'user_patterns.csv', user_email, NULL, [total_plays, unique_songs, avg_duration]
    FROM ({USER_LISTENING_PATTERNS})
    UNION ALL SELECT 'playlist_analytics.csv', user_email, NULL,
           [total_playlists, avg_songs_per_playlist, total_playlist_duration] FROM ({PLAYLIST_ANALYTICS})
    UNION ALL SELECT 'genre_popularity.csv', genre, NULL,
           [total_songs, total_artists, avg_song_popularity, avg_artist_popularity] FROM ({GENRE_POPULARITY})
    UNION ALL SELECT 'user_favorite_genres.csv', user_email, genre, [play_count, avg_listen_duration]
    FROM ({USER_FAVORITE_GENRES})
)
"""
