"""Streaming sessionization, where a delayed play may extend a session or merge two sessions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.analytics.sessions import SESSION_GAP
from playtally.functions.dates import time_bucket, utc_week
from playtally.functions.predicates import all_not_null
from playtally.operators.sequences import number_sessions
from playtally.operators.stacking import union_by_name
from playtally.session import run_concurrently
from playtally.sinks.table_set import Table, TableSetVersion, date_to_partition
from playtally.streaming.timeliness import MAX_DELAY, OnTimeJob
from playtally.workspace import cached

_SESSION_SCHEMA = (
    "user_email string, started_at timestamp, ended_at timestamp, plays bigint"
)
OPEN_SESSIONS = Table("open_sessions", _SESSION_SCHEMA)
CLOSED_SESSIONS = Table(
    "closed_sessions", f"{_SESSION_SCHEMA}, last_week date", split_by="last_week"
)

# Progress key for the job's watermark: the epoch second before which no further play is expected to start.
_HORIZON_KEY = "horizon"


class LiveSessions(OnTimeJob):
    """Maintains each user's open and closed sessions without ever exposing a superseded version.

    Spark's ``session_window`` emits a session only after the watermark passes it, which would take two days
    here. Instead, open sessions are stored in a table and merged with each batch of plays. Sessions that no
    on-time play can still extend move to the closed table. If plays are processed out of arrival order and
    start before the job's watermark, sessions that ended in or after their week are reopened and merged too.
    """

    appended = (CLOSED_SESSIONS,)

    def changes(self) -> DataFrame:
        return self.on_time.filter(all_not_null("user_email")).select(
            "user_email", "played_at", "received_at"
        )

    def apply(self, version: TableSetVersion, batch: DataFrame) -> None:
        with cached(_aggregate_time_slots(batch)) as slots:
            min_affected_end = F.min("started_at") - F.make_dt_interval(
                secs=F.lit(SESSION_GAP.seconds)
            )
            time_bounds = F.unix_seconds(F.min("started_at")), F.unix_seconds(
                F.max("received_at")
            )
            min_started_at, max_received_at, min_week = slots.agg(
                *time_bounds, date_to_partition(utc_week(min_affected_end))
            ).first()
            if min_started_at is None:
                return
            should_reopen = min_started_at < version.progress.get(
                _HORIZON_KEY, min_started_at
            )
            weeks_to_reopen = [
                week
                for week in version.write_counts(CLOSED_SESSIONS)
                if should_reopen and week >= min_week
            ]
            version.claim(
                _HORIZON_KEY, max_received_at - int(MAX_DELAY.total_seconds())
            )
            is_open = (
                F.unix_seconds("ended_at") + SESSION_GAP.total_seconds()
                >= version.progress[_HORIZON_KEY]
            )

            reopened_sessions = version.take_out(CLOSED_SESSIONS, weeks_to_reopen).drop(
                "last_week"
            )
            intervals = union_by_name(
                [
                    slots.drop("received_at"),
                    version.read(OPEN_SESSIONS),
                    reopened_sessions,
                ]
            )
            with cached(_merge_sessions(intervals)) as sessions:
                closed_sessions = sessions.filter(~is_open).withColumn(
                    "last_week", utc_week("ended_at")
                )
                run_concurrently(
                    partial(version.replace, OPEN_SESSIONS, sessions.filter(is_open)),
                    partial(
                        version.append,
                        CLOSED_SESSIONS,
                        CLOSED_SESSIONS.gathered(closed_sessions),
                    ),
                )

    def result(self) -> DataFrame:
        version = self.tables.latest()
        return (
            version.read(CLOSED_SESSIONS)
            .drop("last_week")
            .unionByName(version.read(OPEN_SESSIONS))
        )


def _aggregate_time_slots(plays: DataFrame) -> DataFrame:
    # A user's plays in one slot always share a session. Pre-aggregating limits skew to one row per user per half hour.
    return (
        plays.groupBy("user_email", time_bucket("played_at", SESSION_GAP).alias("slot"))
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            F.count("*").alias("plays"),
            F.max("received_at").alias("received_at"),
        )
        .drop("slot")
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    return (
        number_sessions(intervals, "user_email", SESSION_GAP)
        .groupBy("user_email", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("plays").alias("plays"),
        )
        .drop("session_no")
    )
