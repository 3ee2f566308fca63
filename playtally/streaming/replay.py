"""Backfill streaming jobs by replaying stored tables as simulated file arrivals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.sources.tables import create_file_stream_reader, stream_table
from playtally.streaming.base import StreamJob
from playtally.workspace import create_scratch_folder

NUM_DELIVERIES = 3


class Replay:
    """Replays a source table as a file stream, one split at a time."""

    def __init__(self, name: str, splits: Sequence[DataFrame]):
        spark = splits[0].sparkSession
        self.parts = list(splits)
        self.folder = create_scratch_folder(spark, f"arriving-{name}")
        self.stream = stream_table(create_file_stream_reader(spark), self.folder, name)

    def deliver_next(self) -> None:
        """Write the next split, if any, to the stream's input directory."""
        if self.parts:
            self.parts.pop(0).write.parquet(self.folder, mode="append")


def run_replays(job: StreamJob, *replays: Replay) -> DataFrame:
    """Deliver all splits and return the job's result. The job resumes, catches up and stops after each delivery."""
    while any(replay.parts for replay in replays):
        for replay in replays:
            replay.deliver_next()
        job.catch_up()
    return job.result()


def split_evenly(df: DataFrame, num_splits: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Randomly split rows into DataFrames of roughly equal size."""
    return df.randomSplit([1.0] * num_splits, seed=0)


def split_by_file(
    feed_lines: DataFrame, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split lines by a hash of feed and file name, so that each file's lines arrive together."""
    bucket = F.pmod(F.xxhash64("feed", "file_name"), F.lit(num_splits))
    return [feed_lines.filter(bucket == index) for index in range(num_splits)]


def split_by_arrival_time(
    plays: DataFrame, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split plays into ``received_at`` ranges with roughly equal row counts. Nulls go in the last split."""
    received_at = F.col("received_at")
    probabilities = [index / num_splits for index in range(1, num_splits)]
    cutoffs = plays.select(F.unix_seconds(received_at).alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    before_cutoffs = [
        F.lit(False),
        *(received_at < F.timestamp_seconds(F.lit(int(cutoff))) for cutoff in cutoffs),
    ]
    leading_splits = [
        plays.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]
    return [*leading_splits, plays.filter(~before_cutoffs[-1] | received_at.isNull())]
