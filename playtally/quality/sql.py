"""What the audits return, stated in plain DuckDB SQL. The tests compare the two."""

from playtally.functions.sql import clean_number_sql, fill_key_sql, folded
from playtally.plans.sql import BATCHES_WITH_FEEDS, ingested_feed_sql
from playtally.quality.joins import FOREIGN_KEYS
from playtally.quality.records import ENTITY_TABLES, get_attribute_columns
from playtally.quality.sources import KEY_COLUMNS, NUMERIC_COLUMNS
from playtally.reports.sql import ARTIST_SONG_CATALOG, CLEAN_PLAYS, MATCHED_PLAYS
from playtally.sources.feeds import FEEDS
from playtally.sources.tables import ENTITY_KEYS, TEXT_COLUMNS
from playtally.summaries.sql import (
    KEY_JOIN_CONDITION,
    STORED_ROWS,
    TABLE_LAYOUTS,
    batch_rows,
)


def _column_values_sql(columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{column}' AS source_column, {column} AS value FROM {column.split('.')[0]}"
        for column in columns
    )


def _row_exists_sql(table: str, columns: tuple[str, ...]) -> str:
    equal = " AND ".join(
        f"old.{name} IS NOT DISTINCT FROM record.{name}" for name in columns
    )
    return f"EXISTS (FROM {table} AS old WHERE {equal})"


COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
           first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
    FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table})
    """ for table, columns in TEXT_COLUMNS.items() for column in columns)

CLEANING_AUDIT = f"""
SELECT source_column,
       CASE WHEN value IS NULL THEN 'missing' WHEN number IS NULL THEN 'unreadable'
            WHEN regexp_full_match(value, '[0-9.]+') THEN 'plain' ELSE 'altered' END AS outcome,
       count(*) AS row_count, count(DISTINCT value) AS distinct_texts,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS avg_value
FROM (SELECT *, {clean_number_sql("value")} AS number FROM ({_column_values_sql(NUMERIC_COLUMNS)})) GROUP BY ALL
"""

KEY_COLLISIONS = f"""
SELECT source_column, {folded(fill_key_sql("value"))} AS folded_key, count(DISTINCT [value]) AS spellings,
       count(*) AS source_rows
FROM ({_column_values_sql(KEY_COLUMNS)}) GROUP BY ALL HAVING spellings > 1
"""

UNMATCHED_NAMES = " UNION ALL ".join(f"""
    SELECT '{link}' AS link, missing_value, row_count,
           EXISTS (FROM {holder} WHERE lower(trim({column}, ' ')) = lower(trim(missing_value, ' ')))
               AS repairable
    FROM (SELECT {column} AS missing_value, count(*) AS row_count FROM {user} GROUP BY ALL)
    WHERE missing_value IS NOT NULL AND NOT EXISTS (FROM {holder} WHERE {column} = missing_value)
    """ for link, (user, holder, column) in FOREIGN_KEYS.items())

AMBIGUOUS_TITLES = f"""
SELECT *, plays * (match_rows - 1) AS extra_rows FROM (
    SELECT song_title, count(*) AS match_rows, count(DISTINCT artist_name) AS artist_count,
           count(DISTINCT genre) AS genre_count,
           (SELECT count(*) FROM user_replays WHERE song_title = pairs.song_title) AS plays
    FROM ({ARTIST_SONG_CATALOG}) AS pairs WHERE song_title IS NOT NULL GROUP BY song_title
) WHERE match_rows > 1
"""

PLAY_RECONCILIATION = f"""
SELECT user_email, count(*) AS total_plays, count(*) FILTER (NOT has_song) AS no_song_plays,
       count(*) FILTER (has_song AND matches = 0) AS no_artist_plays,
       count(*) FILTER (matches > 0) AS matched_plays, sum(matches)::BIGINT AS genre_rows
FROM (
    SELECT user_email, EXISTS (FROM songs WHERE song_title = play.song_title) AS has_song,
           (SELECT count(*) FROM ({ARTIST_SONG_CATALOG}) WHERE song_title = play.song_title) AS matches
    FROM user_replays AS play
) GROUP BY ALL
"""

ORPHAN_PAIRS = f"""
SELECT *, user_email NOT IN (SELECT user_email FROM prior_listening_summary) AS user_missing,
       genre NOT IN (SELECT genre FROM prior_genre_summary) AS genre_missing
FROM (SELECT DISTINCT {fill_key_sql("user_email")} AS user_email, {fill_key_sql("genre")} AS genre FROM ({MATCHED_PLAYS}))
WHERE user_missing OR genre_missing
"""

LIMIT_VIOLATIONS = f"""
WITH batches AS ({BATCHES_WITH_FEEDS})
SELECT * FROM (
    SELECT summary_table, key_1, key_2, unnest(key_names) AS column_name, 'too_long' AS problem,
           length(unnest([key_1, key_2]))::DOUBLE AS amount
    FROM batches
) WHERE amount > 255
UNION ALL SELECT * EXCLUDE (exceeded) FROM (
    SELECT summary_table, key_1, key_2, unnest(measure_names),
           if(unnest(is_int), 'int_overflow', 'float_overflow'), unnest(amounts), unnest(overflows) AS exceeded
    FROM batches
) WHERE exceeded
"""

CHANGE_PREVIEW = f"""
SELECT summary_table, key_1, key_2,
       coalesce(one_sided, if(len(changed) > 0, 'update', 'same')) AS change_kind,
       if(one_sided IS NULL, changed, []) AS changed_columns, last_updated
FROM (
    SELECT coalesce(batch.summary_table, old.summary_table) AS summary_table,
           coalesce(batch.key_1, old.key_1) AS key_1, coalesce(batch.key_2, old.key_2) AS key_2, last_updated,
           CASE WHEN old.key_1 IS NULL THEN 'insert' WHEN batch.key_1 IS NULL THEN 'stale' END AS one_sided,
           list_filter(measure_names, lambda name, i: batch.stored[i] IS DISTINCT FROM old.stored[i]) AS changed
    FROM ({batch_rows()}) AS batch FULL JOIN ({STORED_ROWS}) AS old ON {KEY_JOIN_CONDITION}
)
"""

DELIVERY_AUDIT = f"""
SELECT received_at::DATE AS arrival_date, count(*) AS delivered_rows, count(*) - count(played_at) AS undated_rows,
       count(*) - count(*) FILTER (abs(delay) <= 24 * 3600) AS untimely_rows, max(delay) AS longest_delay_seconds,
       count(played_at) FILTER (copy_no > 1) AS repeated_rows
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(played_at)) / 1e6 AS delay, row_number() OVER (
        PARTITION BY user_email, song_title, replay_duration, played_at ORDER BY received_at NULLS LAST
    ) AS copy_no
    FROM ({CLEAN_PLAYS})
) GROUP BY ALL
"""

MISPARSED_DURATIONS = rf"""
WITH spelled AS (
    SELECT *, translate(regexp_replace(trim(replay_duration), '^approx[.] *', ''), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS text,
           regexp_replace(text, ',(\d\d?)($|\D)', '.\1\2') AS dotted,
           regexp_extract_all(dotted, '\d+(?:[.]\d+)?(?:e\d+)? ?(?:h|min|ms|m|sec|s|$)[.]? *') AS terms,
           TRY_CAST(string_split(text, ':') AS DOUBLE[]) AS clock
    FROM ({CLEAN_PLAYS})
), read AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '(\d+:)?\d+:\d\d') AND clock[-1] < 60
            THEN coalesce(clock[-3], 0) * 3600 + clock[-2] * 60 + clock[-1]
        WHEN array_to_string(terms, '') = dotted THEN list_sum(list_transform(terms, lambda term:
            rtrim(term, 'cehimns. ')::DOUBLE
            * CASE regexp_extract(term, 'h|ms|m') WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END
            / if(contains(term, 'ms'), 1000, 1)))
        ELSE duration END AS stated
    FROM spelled
)
SELECT user_email, count(*) AS total_plays, count(*) FILTER (duration IS DISTINCT FROM stated) AS misread_plays,
       avg(duration) AS reported_avg_duration, avg(stated) AS corrected_avg_duration
FROM read GROUP BY ALL HAVING misread_plays > 0
"""

CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, entity, '{column}' AS column_name, count(DISTINCT value) AS variants,
           count(*) AS stated_rows, first(value ORDER BY copies DESC, value) AS usual_value, max(copies) AS usual_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY entity, value) AS copies
        FROM (SELECT [{", ".join(ENTITY_KEYS[table])}] AS entity, {column} AS value FROM {table})
        WHERE value <> '' AND list_count(entity) = len(entity)
    ) GROUP BY entity HAVING variants > 1
    """ for table in ENTITY_TABLES for column in get_attribute_columns(table))

FEED_RECORD_CLASSIFICATION = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) FILTER (is_copy) AS copied_records,
           count(*) FILTER (is_known AND NOT is_copy) AS restating_records,
           count(*) FILTER (NOT is_known) AS new_records, count(DISTINCT entity) FILTER (NOT is_known) AS new_entities
    FROM (
        SELECT [{", ".join(ENTITY_KEYS[feed])}] AS entity, {_row_exists_sql(feed, TEXT_COLUMNS[feed])} AS is_copy,
               {_row_exists_sql(feed, ENTITY_KEYS[feed])} AS is_known
        FROM ({ingested_feed_sql(feed)}) AS record WHERE bad_line IS NULL
    )
    """ for feed in FEEDS)

TABLE_HEALTH = f"""
SELECT summary_table, count(key_1) AS stored_rows,
       count(*) FILTER (greatest(length(key_1), length(key_2)) > 255) AS long_key_rows,
       count(*) FILTER (list_count(stored) < len(stored)) AS null_measure_rows,
       count(key_2) FILTER (NOT has_parents) AS orphan_rows,
       min(last_updated) AS oldest_load, max(last_updated) AS newest_load
FROM (
    SELECT *, key_1 IN (SELECT user_email FROM prior_listening_summary)
              AND key_2 IN (SELECT genre FROM prior_genre_summary) AS has_parents
    FROM ({TABLE_LAYOUTS}) LEFT JOIN ({STORED_ROWS}) USING (summary_table)
) GROUP BY ALL
"""
