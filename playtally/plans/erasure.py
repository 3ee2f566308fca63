"""Atomically erase accounts that are no longer registered from every table keyed by email."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playtally.functions.text import MISSING_KEY, tidy
from playtally.operators.keyed import flag_missing_keys
from playtally.session import map_concurrently
from playtally.sinks.table_set import Table, TableSet
from playtally.summaries.tables import LISTENING, PLAYLIST, USER_GENRE
from playtally.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SOURCES_WITH_EMAILS = ("user_replays", "playlists")
SUMMARIES_WITH_EMAILS = (LISTENING, PLAYLIST, USER_GENRE)


class IncompleteErasureError(Exception):
    """Raised when rows for an erased listener remain. No tables are published."""


def erase_accounts(
    users: DataFrame, tables: Mapping[str, DataFrame], destination: TableSet
) -> dict[str, DataFrame]:
    """Publish ``tables`` to ``destination`` with closed accounts removed, and return the published tables.

    An account is closed if its email is not in ``users``, ignoring case and surrounding spaces. Rows with a null,
    empty or ``MISSING_KEY`` email are retained. The manifest records erased row counts per table, but no emails.
    The input tables are not modified, so erasure is complete only once they and their versions have expired.
    """
    with scratch_scope(destination.spark), destination.transaction() as version:
        registered = materialize(
            users.select(tidy("user_email").alias("_account")).distinct(), "registered"
        )
        table_specs = {
            name: Table(name, df.schema.toNullable().toDDL())
            for name, df in tables.items()
        }

        def rewrite_table(name: str) -> int:
            observation = Observation()
            flagged = _flag_closed_accounts(tables[name], registered).observe(
                observation, F.count_if("_closed").alias("rows")
            )
            version.replace(
                table_specs[name], flagged.filter(~F.col("_closed")).drop("_closed")
            )
            return observation.get["rows"]

        erased_counts = map_concurrently(rewrite_table, tables)
        if USER_GENRE.name in tables:
            genre_users = (
                version.read(table_specs[USER_GENRE.name])
                .select("user_email")
                .distinct()
            )
            if (
                remaining_count := _flag_closed_accounts(genre_users, registered)
                .filter("_closed")
                .count()
            ):
                raise IncompleteErasureError(
                    f"{USER_GENRE.name} still has rows of {remaining_count} erased listeners"
                )
        version.notes["erased_rows"] = erased_counts
    log.info("erased rows: %s", erased_counts)
    published = destination.latest()
    return {name: published.read(spec) for name, spec in table_specs.items()}


def _flag_closed_accounts(df: DataFrame, registered: DataFrame) -> DataFrame:
    flagged = flag_missing_keys(
        df.withColumn("_account", tidy("user_email")), registered, "_account", "_closed"
    )
    is_account = F.coalesce(~F.col("user_email").isin("", MISSING_KEY), F.lit(False))
    return flagged.withColumn("_closed", F.col("_closed") & is_account).drop("_account")
