"""What the exact analyses return, stated in plain DuckDB SQL. The tests compare the two."""

from playtally.functions.sql import clean_number_sql
from playtally.reports.sql import (
    CLEAN_PLAYS,
    CLEAN_SONGS,
    MATCHED_PLAYS,
    PLAYLIST_ANALYTICS,
    TITLE_ARTISTS,
    TITLE_GENRES,
    TOP_ARTISTS,
    USER_FAVORITE_GENRES,
    USER_LISTENING_PATTERNS,
)

_COUNTRIES = "SELECT user_email, min(country) FILTER (country <> '') AS country FROM users GROUP BY ALL"

_DATED_PLAYS = (
    f"FROM ({CLEAN_PLAYS}) WHERE user_email IS NOT NULL AND played_at IS NOT NULL"
)

FAIR_SHARE_PLAYS = f"""
SELECT user_email, genre, sum(1 / genres) AS plays, sum(duration / genres) AS listen_duration
FROM ({CLEAN_PLAYS})
JOIN (SELECT *, count(*) OVER (PARTITION BY song_title) AS genres FROM ({TITLE_GENRES})) USING (song_title)
GROUP BY ALL
"""

TOP_GENRES_PER_USER = f"""
SELECT user_email, (row_number() OVER (PARTITION BY user_email ORDER BY play_count DESC, genre))::INT AS place,
       genre, play_count, play_count / sum(play_count) OVER (PARTITION BY user_email) AS share
FROM ({USER_FAVORITE_GENRES}) WHERE user_email IS NOT NULL AND genre IS NOT NULL QUALIFY place <= 3
"""

TOP_SONGS_PER_GENRE = f"""
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, song_title))::INT AS place,
       song_title, count(*) AS plays, count(DISTINCT user_email) AS listeners
FROM user_replays JOIN ({TITLE_GENRES}) USING (song_title)
WHERE genre IS NOT NULL GROUP BY genre, song_title QUALIFY place <= 10
"""

TAG_POPULARITY = f"""
WITH tagged AS (
    FROM (SELECT DISTINCT artist_name, lower(trim(unnest(string_split(genres, ',')), ' ')) AS tag FROM artists)
    JOIN ({CLEAN_SONGS}) USING (artist_name) WHERE tag <> ''
), heard AS (
    SELECT tag, count(*) AS plays
    FROM (SELECT DISTINCT tag, song_title FROM tagged) JOIN user_replays USING (song_title) GROUP BY tag
)
SELECT tag, count(DISTINCT artist_name) AS total_artists, count(DISTINCT song_title) AS total_songs,
       avg(song_popularity) AS avg_song_popularity, coalesce(max(plays), 0) AS plays
FROM tagged LEFT JOIN heard USING (tag) GROUP BY tag
"""

GENRE_COUNTRY_TOTALS = f"""
SELECT ['genre_country', 'genre', 'country', 'total'][grouping(genre, country) + 1] AS grain, genre, country,
       count(*) AS play_count, count(DISTINCT user_email) AS listeners, avg(duration) AS avg_listen_duration
FROM ({MATCHED_PLAYS}) LEFT JOIN ({_COUNTRIES}) USING (user_email)
GROUP BY CUBE (genre, country) HAVING count(*) > 0
"""

ARTIST_AUDIENCES = f"""
WITH heard AS (FROM ({TITLE_ARTISTS}) JOIN ({CLEAN_PLAYS}) USING (song_title)), listeners AS (
    SELECT artist_name, user_email, count(*) AS times, sum(duration) AS duration FROM heard GROUP BY ALL
), favourites AS (
    SELECT artist_name, song_title AS top_song FROM heard GROUP BY artist_name, song_title
    QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, song_title) = 1
)
SELECT artist_name, coalesce(sum(times), 0)::BIGINT AS plays, count(user_email) AS listeners,
       count(user_email) FILTER (times > 1) AS repeat_listeners, sum(duration) AS total_duration, top_song
FROM (SELECT DISTINCT artist_name FROM ({TITLE_ARTISTS}))
LEFT JOIN listeners USING (artist_name) LEFT JOIN favourites USING (artist_name) GROUP BY ALL
"""

ALBUM_AUDIENCES = f"""
WITH tracks AS (
    SELECT DISTINCT artist_name, album_name, song_title FROM songs
    WHERE artist_name IS NOT NULL AND album_name IS NOT NULL AND song_title IS NOT NULL
), listeners AS (
    SELECT artist_name, album_name, user_email, count(*) AS times, count(DISTINCT song_title) AS titles
    FROM tracks JOIN user_replays USING (song_title) GROUP BY ALL
), declared AS (
    SELECT artist_name, album_name, max({clean_number_sql("songs_number")}) AS declared_songs FROM albums GROUP BY ALL
)
SELECT artist_name, album_name, catalog_songs, declared_songs, coalesce(sum(times), 0)::BIGINT AS plays,
       count(user_email) AS listeners, count(user_email) FILTER (titles = catalog_songs) AS complete_listeners
FROM (SELECT artist_name, album_name, count(*) AS catalog_songs FROM tracks GROUP BY ALL)
LEFT JOIN declared USING (artist_name, album_name) LEFT JOIN listeners USING (artist_name, album_name)
GROUP BY ALL
"""

ACCOUNT_PROFILES = f"""
WITH favourites AS (
    SELECT user_email, first(genre ORDER BY play_count DESC, genre) AS favorite_genre
    FROM ({USER_FAVORITE_GENRES}) WHERE genre IS NOT NULL GROUP BY ALL
), latest AS (SELECT user_email, max(played_at) AS last_played_at FROM ({CLEAN_PLAYS}) GROUP BY ALL)
SELECT user_email, accounts.user_email IS NOT NULL AS registered, country,
       coalesce(total_plays, 0) AS total_plays, coalesce(unique_songs, 0) AS unique_songs, avg_duration,
       coalesce(total_playlists, 0) AS total_playlists, total_playlist_duration, favorite_genre, last_played_at
FROM (
    SELECT user_email FROM users UNION SELECT user_email FROM user_replays UNION SELECT user_email FROM playlists
)
LEFT JOIN ({_COUNTRIES}) AS accounts USING (user_email)
LEFT JOIN ({USER_LISTENING_PATTERNS}) USING (user_email) LEFT JOIN ({PLAYLIST_ANALYTICS}) USING (user_email)
LEFT JOIN favourites USING (user_email) LEFT JOIN latest USING (user_email)
WHERE user_email IS NOT NULL
"""

ARTIST_RANK_CHANGES = f"""
SELECT artist_name, new_place, old_place, old_place - new_place AS places_gained
FROM (
    SELECT artist_name, rank() OVER (ORDER BY avg_popularity::FLOAT DESC) AS new_place
    FROM ({TOP_ARTISTS}) WHERE avg_popularity IS NOT NULL AND artist_name NOT IN ('', '0')
) FULL JOIN (
    SELECT artist_name, rank() OVER (ORDER BY popularity_score DESC) AS old_place
    FROM prior_artist_summary WHERE popularity_score IS NOT NULL AND artist_name NOT IN ('', '0')
) USING (artist_name)
"""

WEEKLY_CHART = f"""
WITH chart AS (
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_title))::INT AS place,
           song_title, plays, listeners
    FROM (
        SELECT date_trunc('week', played_at)::DATE AS week_start, song_title, count(*) AS plays,
               count(DISTINCT user_email) AS listeners
        FROM ({CLEAN_PLAYS}) WHERE song_title IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
    ) QUALIFY place <= 50
)
SELECT *,
       (SELECT place FROM chart WHERE song_title = entry.song_title AND week_start = entry.week_start - 7)
           AS previous_place,
       (SELECT count(*)::INT FROM chart WHERE song_title = entry.song_title AND week_start <= entry.week_start)
           AS weeks_on_chart
FROM chart AS entry
"""


def build_sessionized_plays_sql(plays: str) -> str:
    """The given plays with their ``session_no``."""
    return f"""
    SELECT *, (sum(starts) OVER (PARTITION BY user_email ORDER BY played_at))::INT AS session_no FROM (
        SELECT *, if(played_at - lag(played_at) OVER history <= INTERVAL 30 MINUTE, 0, 1) AS starts
        FROM ({plays}) WINDOW history AS (PARTITION BY user_email ORDER BY played_at)
    )
    """


SESSIONS = f"""
SELECT user_email, session_no, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays,
       count(DISTINCT song_title) AS unique_songs, sum(duration) AS total_duration
FROM ({build_sessionized_plays_sql(_DATED_PLAYS)}) GROUP BY ALL
"""

TRANSITIONS = f"""
SELECT song_title, next_title, count(*) AS transitions FROM (
    SELECT *, lead(song_title) OVER history AS next_title, lead(played_at) OVER history AS next_start
    FROM (SELECT DISTINCT user_email, played_at, song_title {_DATED_PLAYS} AND song_title IS NOT NULL)
    WINDOW history AS (PARTITION BY user_email ORDER BY played_at, song_title)
) WHERE next_title <> song_title AND next_start - played_at <= INTERVAL 30 MINUTE GROUP BY ALL
"""

LIKELY_NEXT_TITLES = f"""
SELECT song_title,
       (row_number() OVER (PARTITION BY song_title ORDER BY transitions DESC, next_title))::INT AS place,
       next_title, transitions, transitions / sum(transitions) OVER (PARTITION BY song_title) AS probability
FROM ({TRANSITIONS}) QUALIFY place <= 5
"""

RETENTION = f"""
WITH weeks AS (SELECT user_email, date_trunc('week', played_at)::DATE AS week {_DATED_PLAYS}), cohorts AS (
    SELECT user_email, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_email
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_email) AS active_listeners, cohort_size, active_listeners / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_email) GROUP BY cohort_week, weeks_since, cohort_size
"""

ROLLING_LISTENERS = f"""
WITH days AS (
    SELECT DISTINCT user_email, played_at::DATE AS day,
           min(played_at::DATE) OVER (PARTITION BY user_email) AS first_day
    {_DATED_PLAYS}
)
SELECT play_date, count(DISTINCT user_email) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT user_email) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_email) AS listeners_28d,
       count(DISTINCT user_email) FILTER (first_day = play_date) AS new_listeners
FROM (SELECT DISTINCT day AS play_date FROM days) JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
"""

PAYOUT_SHARES = f"""
WITH parts AS (
    SELECT artist_name, user_email, part, part / sum(part) OVER (PARTITION BY user_email) AS fee
    FROM (SELECT DISTINCT user_email, song_title, replay_duration, played_at {_DATED_PLAYS} AND duration >= 30)
    JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY song_title) AS part FROM ({TITLE_ARTISTS})) USING (song_title)
)
SELECT artist_name, sum(part) AS paid_plays, sum(part) / sum(sum(part)) OVER () AS pro_rata_share,
       sum(fee) / sum(sum(fee)) OVER () AS user_centric_share
FROM parts GROUP BY artist_name
"""

SIGNUP_COHORTS = """
WITH accounts AS (
    SELECT user_email, min(try_strptime(signup_date, ['%Y-%m-%d', '%d/%m/%Y'])) FILTER (
        regexp_full_match(signup_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[1-9][0-9]{3}')
    ) AS signup
    FROM users WHERE user_email IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', signup)::DATE AS signup_month, count(*) AS accounts, count(plays) AS listeners,
       count(*) FILTER (user_email IN (SELECT user_email FROM playlists)) AS playlist_owners,
       coalesce(sum(plays), 0)::BIGINT AS plays
FROM accounts LEFT JOIN (SELECT user_email, count(*) AS plays FROM user_replays GROUP BY ALL) USING (user_email)
GROUP BY ALL
"""
