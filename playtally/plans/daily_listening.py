"""Daily listening aggregates per listener, updated incrementally for each delivery of plays.

A delivery reads and rewrites only the date partitions it has plays for, so its cost does not grow with the
table's history. Distinct counts are not additive, so the titles already counted for each day and
listener are stored alongside the totals.
"""

import json
from collections import defaultdict
from collections.abc import Set
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playtally import files
from playtally.functions.dates import utc_date, utc_month
from playtally.functions.predicates import all_not_null
from playtally.operators.partitioning import estimate_shuffle_partitions
from playtally.operators.prefilter import apply_bloom_filter
from playtally.operators.stacking import union_by_name
from playtally.reports.catalog import with_duration
from playtally.session import run_concurrently
from playtally.sinks.table_set import (
    Table,
    TableSet,
    TableSetVersion,
    date_to_partition,
)
from playtally.sources.tables import table_schema
from playtally.workspace import get_application_folder, materialize, scratch_scope

DAILY_TOTALS = Table(
    "daily_listening",
    "play_date date, user_email string, total_plays bigint, unique_songs bigint, "
    "duration_sum double, duration_count bigint, deliveries bigint",
    split_by="play_date",
)
COUNTED_TITLES = Table(
    "counted_titles",
    "play_date date, user_email string, song_title string",
    "play_date",
)
UNDATED_PLAYS = Table("undated_plays", table_schema("user_replays"))

_NULL_ARRIVAL_MONTH = "no-arrival"
_KEY = ("play_date", "user_email")
_TITLE_KEY = (*_KEY, "song_title")
_SUM_COLUMNS = ("total_plays", "unique_songs", "duration_sum", "duration_count")


def apply_delivery(
    tables: TableSet,
    delivery_name: str,
    plays: DataFrame,
    days: Set[str | None] | None = None,
) -> bool:
    """Merge a delivery into the tables idempotently. Return ``False`` without changes if it was already applied.

    Plays with a null ``played_at`` are appended to ``UNDATED_PLAYS``. If the plays' date partitions are
    known, pass them as ``days`` (with ``None`` for undated plays) to avoid a scan.
    """
    with scratch_scope(tables.spark), tables.transaction() as version:
        if not version.claim(delivery_name):
            return False
        if days is None:
            days = {
                day
                for (day,) in plays.select(date_to_partition(utc_date("played_at")))
                .distinct()
                .collect()
            }
        steps = []
        if None in days:
            steps.append(
                partial(
                    version.append, UNDATED_PLAYS, plays.filter(F.isnull("played_at"))
                )
            )
        if days := days - {None}:
            steps.append(
                partial(
                    _merge_days, version, plays.filter(all_not_null("played_at")), days
                )
            )
        run_concurrently(*steps)
    return True


def backfill_by_month(tables: TableSet, plays: DataFrame) -> None:
    """Backfill plays as one delivery per arrival month, in order. Plays with a null ``received_at`` come last.

    The source is scanned once to partition it by month; each delivery's dates are collected in the same pass.
    """
    spark, observation = tables.spark, Observation()
    month = F.coalesce(
        F.date_format(utc_month("received_at"), "yyyy-MM"), F.lit(_NULL_ARRIVAL_MONTH)
    )
    delivery_day = F.concat_ws(
        "/", "delivery", date_to_partition(utc_date("played_at"))
    )
    labelled = plays.withColumns({"delivery": month, "undated": F.isnull("played_at")})
    with files.temporary_path(
        spark, get_application_folder(spark), "deliveries"
    ) as staging_path:
        observed = labelled.observe(
            observation, F.to_json(F.collect_set(delivery_day)).alias("days")
        )
        observed.write.partitionBy("delivery", "undated").parquet(staging_path)
        days_by_delivery = defaultdict(set)
        for entry in json.loads(observation.get["days"]):
            name, _, partition = entry.partition("/")
            days_by_delivery[name].add(partition or None)
        for name in sorted(days_by_delivery):
            new_plays = (
                spark.read.schema(plays.schema)
                .parquet(f"{staging_path}/delivery={name}")
                .drop("undated")
            )
            apply_delivery(tables, name, new_plays, days_by_delivery[name])


def read_daily_listening(tables: TableSet) -> DataFrame:
    """Return play count, distinct title count, average duration and delivery count per day and listener."""
    return tables.read(DAILY_TOTALS).select(
        *_KEY,
        "total_plays",
        "unique_songs",
        F.try_divide("duration_sum", "duration_count").alias("avg_duration"),
        F.col("deliveries").cast("int"),
    )


def _merge_days(version: TableSetVersion, plays: DataFrame, days: Set[str]) -> None:
    new_plays = with_duration(plays).select(
        utc_date("played_at").alias("play_date"), *_TITLE_KEY[1:], "duration"
    )
    existing_days = version.write_counts(COUNTED_TITLES).keys() & days
    late_plays = new_plays.filter(
        date_to_partition(F.col("play_date")).isin(*existing_days)
    )
    counted_titles = apply_bloom_filter(
        version.read(COUNTED_TITLES, existing_days), late_plays, _TITLE_KEY
    )
    title_totals = materialize(
        _aggregate_by_title(new_plays, counted_titles), "delivery"
    )
    new_titles = title_totals.filter(F.col("unique_songs") == 1).select(*_TITLE_KEY)
    totals = _merge_totals(version.read(DAILY_TOTALS, days), title_totals)
    run_concurrently(
        partial(
            version.replace_partitions, DAILY_TOTALS, DAILY_TOTALS.gathered(totals)
        ),
        partial(version.append, COUNTED_TITLES, new_titles),
    )


def _aggregate_by_title(new_plays: DataFrame, counted_titles: DataFrame) -> DataFrame:
    """Aggregate new plays by day, listener and title. ``unique_songs`` is 1 for a title not yet counted.

    Range partitioning by day and listener lets new titles be written to date partitions without another shuffle.
    """
    combined = new_plays.withColumn("play", F.lit(True)).unionByName(
        counted_titles, allowMissingColumns=True
    )
    is_new = F.isnotnull("song_title") & (F.count("play") == F.count("*"))
    return (
        combined.repartitionByRange(estimate_shuffle_partitions(combined), *_TITLE_KEY)
        .groupBy(*_TITLE_KEY)
        .agg(
            F.count("play").alias("total_plays"),
            is_new.cast("long").alias("unique_songs"),
            F.sum("duration").alias("duration_sum"),
            F.count("duration").alias("duration_count"),
        )
        .filter(F.col("total_plays") > 0)
    )


def _merge_totals(existing: DataFrame, title_totals: DataFrame) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in _SUM_COLUMNS]
    updates = title_totals.groupBy(*_KEY).agg(*sums, F.lit(1).alias("deliveries"))
    return (
        union_by_name([existing, updates])
        .groupBy(*_KEY)
        .agg(*sums, F.sum("deliveries").alias("deliveries"))
    )
