"""Late data handling for streaming jobs that count only on-time plays."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.functions.dates import is_within_interval
from playtally.streaming.base import StreamJob

# Maximum gap between event time and arrival time. It applies in both directions, since device clocks can run ahead.
MAX_DELAY = timedelta(hours=24)


def is_on_time() -> Column:
    """Return whether both timestamps are non-null and at most ``MAX_DELAY`` apart, regardless of batch boundaries."""
    return F.coalesce(
        is_within_interval("played_at", "received_at", MAX_DELAY), F.lit(False)
    )


class OnTimeJob(StreamJob):
    """A streaming job that processes on-time plays and routes the rest to a side table."""

    def __init__(self, plays: DataFrame, folder: str):
        super().__init__(plays.sparkSession, folder)
        self.on_time = plays.filter(is_on_time())
        self._untimely = plays.filter(~is_on_time())
        self._side_table = f"{folder}/untimely_plays"

    def writers(self) -> dict[str, DataStreamWriter]:
        side_table_writer = self._untimely.writeStream.format("parquet").option(
            "path", self._side_table
        )
        return {**super().writers(), "untimely": side_table_writer}

    def untimely_plays(self) -> DataFrame:
        """Read the side table of plays that failed the on-time check."""
        return self.spark.read.schema(self._untimely.schema).parquet(self._side_table)
