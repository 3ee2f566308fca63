"""What the link analyses return, by brute force in DuckDB SQL. The tests compare the two on small tables."""

from playtally.functions.sql import folded
from playtally.reports.sql import TITLE_ARTISTS

_ARTIST_LINKS = f"""
SELECT user_email, artist_name, count(*) AS weight
FROM user_replays JOIN ({TITLE_ARTISTS}) USING (song_title) WHERE user_email IS NOT NULL GROUP BY ALL
"""

SIMILAR_ARTISTS = f"""
WITH audience AS (SELECT *, count(*) OVER (PARTITION BY artist_name) AS size FROM ({_ARTIST_LINKS}))
SELECT artist_name,
       (row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist))::INT AS place,
       similar_artist, shared_listeners, similarity
FROM (
    SELECT one.artist_name, other.artist_name AS similar_artist, count(*) AS shared_listeners,
           count(*) / (max(one.size) + max(other.size) - count(*)) AS similarity
    FROM audience AS one JOIN audience AS other USING (user_email)
    WHERE one.artist_name <> other.artist_name GROUP BY ALL HAVING count(*) >= 5
) QUALIFY place <= 10
"""

SIMILAR_LISTENERS = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_email) AS size
    FROM (SELECT DISTINCT user_email, song_title FROM user_replays WHERE song_title IS NOT NULL)
    QUALIFY size >= 10
)
SELECT one.user_email AS user_a, other.user_email AS user_b, count(*) AS shared_songs,
       count(*) / (max(one.size) + max(other.size) - count(*)) AS similarity
FROM heard AS one JOIN heard AS other USING (song_title)
WHERE one.user_email < other.user_email GROUP BY ALL HAVING similarity >= 0.5
"""

TITLE_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT one.artist_name, other.artist_name AS linked
    FROM ({TITLE_ARTISTS}) AS one JOIN ({TITLE_ARTISTS}) AS other USING (song_title)
), reach AS (
    SELECT artist_name, artist_name AS origin FROM songs WHERE artist_name IS NOT NULL
    UNION SELECT linked, origin FROM reach JOIN links USING (artist_name) WHERE origin < linked
)
SELECT artist_name, min(origin) AS cluster_name, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY artist_name
"""

CANONICAL_NAMES = f"""
WITH RECURSIVE names AS (
    SELECT artist_name, trim({folded("artist_name")}, ' ') AS form, count(*) AS uses
    FROM (SELECT artist_name FROM songs UNION ALL SELECT artist_name FROM artists)
    WHERE artist_name IS NOT NULL GROUP BY ALL
), patterns AS (
    SELECT form, form[:kept] AS head, form[kept + 1 + unnest([0, 1]):] AS tail
    FROM (SELECT DISTINCT form, unnest(range(length(form) + 1)) AS kept FROM names WHERE length(form) >= 8)
), links AS (
    SELECT DISTINCT one.form, other.form AS linked FROM patterns AS one JOIN patterns AS other USING (head, tail)
), reach AS (
    SELECT form, form AS origin FROM names UNION SELECT linked, origin FROM reach JOIN links USING (form)
)
SELECT one.artist_name, first(other.artist_name ORDER BY other.uses DESC, other.artist_name) AS canonical_name,
       count(*) AS spellings
FROM names AS one JOIN reach USING (form) JOIN names AS other ON other.form = origin GROUP BY one.artist_name
"""


def _build_top_genre_sql(voter: str, votes: str) -> str:
    return f"""
    SELECT {voter}, genre, sum(weight)::BIGINT AS support FROM {votes} GROUP BY {voter}, genre
    QUALIFY row_number() OVER (PARTITION BY {voter} ORDER BY sum(weight) DESC, genre) = 1
    """


def _build_label_propagation_sql(passes: int) -> str:
    labelled = "known"
    if passes > 1:
        labelled = f"(FROM known UNION ALL SELECT artist_name, genre FROM ({_build_label_propagation_sql(passes - 1)}))"
    tastes = _build_top_genre_sql(
        "user_email", f"links JOIN {labelled} USING (artist_name)"
    )
    votes = (
        f"links ANTI JOIN known USING (artist_name) JOIN ({tastes}) USING (user_email)"
    )
    return _build_top_genre_sql("artist_name", votes)


INFERRED_GENRES = f"""
WITH links AS ({_ARTIST_LINKS}),
     known AS (SELECT artist_name, min(genres) AS genre FROM artists WHERE genres <> '' GROUP BY ALL)
SELECT artist_name, genre AS inferred_genre, coalesce(support, 0) AS support
FROM (SELECT DISTINCT artist_name FROM ({TITLE_ARTISTS})) ANTI JOIN known USING (artist_name)
LEFT JOIN ({_build_label_propagation_sql(5)}) USING (artist_name)
"""
