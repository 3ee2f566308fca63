"""Job entry points for refreshes, ingestion and derived tables, reading from the tables in ``source``.

Jobs write to new directories in the shared workspace and return their output. Refreshes run against copies
of the source's summary table snapshots, and feeds are read from its ``feed_lines`` archive.
For a persistent target, use ``refresh``, ``ingest_feeds`` and ``apply_delivery``, or the CLI.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import timestamp_literal
from playtally.operators.stacking import union_by_name
from playtally.plans.daily_listening import backfill_by_month, read_daily_listening
from playtally.plans.erasure import (
    SOURCES_WITH_EMAILS,
    SUMMARIES_WITH_EMAILS,
    erase_accounts,
)
from playtally.plans.genre_history import GENRE_HISTORY, build_genre_history
from playtally.plans.ingestion import (
    ingest_feeds,
    read_ingested_lines,
    union_ingested_records,
)
from playtally.plans.play_facts import PLAY_FACTS, build_play_facts, write_play_facts
from playtally.plans.recovery import run_restart_drill
from playtally.plans.refresh import COMMITTED, Refresh, refresh
from playtally.reports.definitions import REPORT_SOURCES
from playtally.reports.saving import save_reports
from playtally.sinks.table_set import TableSet, TableSetVersion
from playtally.sources.feeds import FEEDS
from playtally.sources.inbox import Inbox
from playtally.sources.tables import (
    PLAYS_AND_CATALOG,
    read_table,
    read_tables,
    scan_table,
)
from playtally.summaries.changes import count_merge_outcomes
from playtally.summaries.database import DatabaseTarget, embedded_database
from playtally.summaries.snapshots import (
    SNAPSHOT_RUN_TIME,
    filter_by_key_constraints,
    read_snapshots,
    restore_target,
    surviving_rejection,
)
from playtally.summaries.tables import ARTIST, SUMMARIES, union_summary_rows
from playtally.workspace import (
    materialize,
    new_output_path,
    create_scratch_folder,
    scratch_scope,
)


def full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Atomically refresh all five summary tables and return their committed rows."""
    target = restore_target(spark, source)
    with surviving_rejection():
        refresh(spark, source, target, SNAPSHOT_RUN_TIME)
    return union_summary_rows(target.read())


def refresh_folded_keys(spark: SparkSession, source: str) -> DataFrame:
    """Run a full refresh with case- and accent-insensitive primary and foreign keys."""
    target = restore_target(spark, source)
    with surviving_rejection():
        refresh(spark, source, target, SNAPSHOT_RUN_TIME, fold_keys=True)
    return union_summary_rows(target.read())


def refresh_new_target(spark: SparkSession, source: str) -> DataFrame:
    """Refresh a target containing only the artist table and return merge counts for all five tables."""
    target = restore_target(spark, source, [ARTIST])
    before = target.read()
    run = Refresh(spark, target, SNAPSHOT_RUN_TIME)
    with surviving_rejection():
        run.run(read_tables(spark, source, *REPORT_SOURCES))
    after = target.read()

    count_dfs = []
    for summary in SUMMARIES:
        merged_count = (
            run.findings[summary].batch_rows if run.status == COMMITTED else 0
        )
        report_count = F.lit(run.report_rows[summary]).cast("long").alias("report_rows")
        outcomes_df = count_merge_outcomes(
            before[summary], after[summary], merged_count
        )
        count_dfs.append(
            outcomes_df.select(
                F.lit(summary.name).alias("summary_table"), report_count, "*"
            )
        )
    return union_by_name(count_dfs)


def load_from_report_files(spark: SparkSession, source: str) -> DataFrame:
    """Write the CSV reports, load them in a separate stage and return the stored rows."""
    target = restore_target(spark, source)
    reports_path = new_output_path(spark, "reports")
    save_reports(read_tables(spark, source, *REPORT_SOURCES), reports_path)
    with surviving_rejection():
        Refresh(spark, target, SNAPSHOT_RUN_TIME, reports_path).load_saved_reports()
    return union_summary_rows(target.read())


def refresh_to_database(
    spark: SparkSession,
    source: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Restore the snapshots into a SQL database, refresh it in one transaction and return its rows.

    If ``url`` is omitted, an in-process embedded database is used, which requires a local Spark session.
    """
    with (
        nullcontext(DatabaseTarget(spark, url, properties))
        if url
        else embedded_database(spark)
    ) as target:
        target.create_absent(SUMMARIES)
        target.merge(filter_by_key_constraints(read_snapshots(spark, source)))
        with surviving_rejection():
            refresh(spark, source, target, SNAPSHOT_RUN_TIME)
        return materialize(union_summary_rows(target.read()), "database-rows")


def refresh_restart(spark: SparkSession, source: str) -> DataFrame:
    """Return each table's control totals after a refresh is interrupted, restarted and rerun."""
    return run_restart_drill(
        spark, source, restore_target(spark, source).tables.root, SNAPSHOT_RUN_TIME
    )


def ingest_and_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the new feed data, run a refresh and return validation results and row counts per table."""
    sources = _read_sources_with_feeds(spark, source)
    run = Refresh(spark, restore_target(spark, source), SNAPSHOT_RUN_TIME)
    with surviving_rejection():
        run.run(sources)
    return union_by_name(
        df.agg(
            F.lit(summary.name).alias("summary_table"),
            F.lit(run.findings[summary].batch_rows).cast("long").alias("batch_rows"),
            F.lit(run.findings[summary].bad_rows).cast("long").alias("bad_rows"),
            F.lit(run.status == COMMITTED).alias("committed"),
            F.count("*").alias("stored_rows"),
            F.count_if(F.col("last_updated") == timestamp_literal(run.run_time)).alias(
                "refreshed_rows"
            ),
        )
        for summary, df in run.target.read().items()
    )


def refresh_skipping_bad_rows(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the new feed data, refresh with only the valid rows and return the stored rows."""
    return union_summary_rows(_run_lenient_refresh(spark, source).target.read())


def refresh_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows quarantined by ``refresh_skipping_bad_rows``, with their measures and rejection reason."""
    return spark.read.parquet(_run_lenient_refresh(spark, source).quarantine)


def ingest_users(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the users JSON Lines feed and return its records and quarantined lines."""
    return read_ingested_lines(_ingest_archive(spark, source, ["users"]), "users")


def ingest_artists(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the artists JSON Lines feed and return its records and quarantined lines."""
    return read_ingested_lines(_ingest_archive(spark, source, ["artists"]), "artists")


def ingest_songs(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the songs CSV feed and return its records and quarantined lines."""
    return read_ingested_lines(_ingest_archive(spark, source, ["songs"]), "songs")


def ingest_playlists(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the playlists JSON Lines feed and return its records and quarantined lines."""
    return read_ingested_lines(
        _ingest_archive(spark, source, ["playlists"]), "playlists"
    )


def ingest_albums(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the albums CSV feed and return its records and quarantined lines."""
    return read_ingested_lines(_ingest_archive(spark, source, ["albums"]), "albums")


def genre_play_table(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Join plays, songs and artists into a fact table partitioned by month, then write and return it."""
    tables = TableSet(spark, folder or new_output_path(spark, "facts"))
    write_play_facts(
        build_play_facts(**read_tables(spark, source, *PLAYS_AND_CATALOG)), tables
    )
    return tables.read(PLAY_FACTS)


def incremental_daily_listening(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Backfill the daily listening table with one batch per arrival month.

    Plays with no arrival time are processed last. Batches already merged into ``folder`` are skipped.
    """
    tables = TableSet(spark, folder or new_output_path(spark, "daily-listening"))
    backfill_by_month(tables, read_table(spark, source, "user_replays"))
    return read_daily_listening(tables)


def favorite_genre_history(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's favorite genre, evaluated weekly."""
    tables = TableSet(spark, folder or new_output_path(spark, "genre-history"))
    with scratch_scope(spark), tables.transaction() as version:
        version.replace(
            GENRE_HISTORY,
            build_genre_history(**read_tables(spark, source, *PLAYS_AND_CATALOG)),
        )
    return tables.read(GENRE_HISTORY)


def erase_closed_accounts(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Publish the five tables with emails, minus unregistered accounts; count retained rows per table and email."""
    tables = {name: scan_table(spark, source, name) for name in SOURCES_WITH_EMAILS}
    tables |= {
        summary.name: df
        for summary, df in read_snapshots(spark, source, SUMMARIES_WITH_EMAILS).items()
    }
    destination = TableSet(spark, folder or new_output_path(spark, "erased"))
    null_timestamps = dict.fromkeys(
        SOURCES_WITH_EMAILS, F.lit(None).cast("timestamp").alias("last_updated")
    )
    retained_df = union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            "user_email",
            null_timestamps.get(name, "last_updated"),
        )
        for name, df in erase_accounts(
            read_table(spark, source, "users"), tables, destination
        ).items()
    )
    return retained_df.groupBy("table_name", "user_email").agg(
        F.count("*").alias("kept_rows"), F.max("last_updated").alias("last_updated")
    )


def _ingest_archive(
    spark: SparkSession, source: str, feeds: Sequence[str]
) -> TableSetVersion:
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    inbox.deliver(
        scan_table(spark, source, "feed_lines").filter(F.col("feed").isin(*feeds))
    )
    return ingest_feeds(inbox, new_output_path(spark, "landed"))


def _read_sources_with_feeds(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    ingested_version = _ingest_archive(
        spark, source, [name for name in REPORT_SOURCES if name in FEEDS]
    )
    return union_ingested_records(
        read_tables(spark, source, *REPORT_SOURCES), ingested_version
    )


def _run_lenient_refresh(spark: SparkSession, source: str) -> Refresh:
    sources = _read_sources_with_feeds(spark, source)
    run = Refresh(spark, restore_target(spark, source), SNAPSHOT_RUN_TIME)
    run.run_skipping_bad_rows(sources)
    return run
