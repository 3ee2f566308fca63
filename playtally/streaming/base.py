"""Base class for streaming jobs: directory layout, query lifecycle and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.session import default_settings
from playtally.sinks.table_set import Table, TableSet, TableSetVersion
from playtally.workspace import scratch_scope

_STREAM_SETTINGS = {
    # Keep state on disk because it outgrows the heap. Changelog checkpointing uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep both sides of a stream-stream join in one state store per task instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# How often a long-running job polls its queries for failures.
_POLL_INTERVAL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder``. A new instance resumes from there.

    Batches only append to the ``appended`` tables; rewriting them is left to ``compact``.
    """

    appended: Sequence[Table] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = TableSet(spark, folder)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the stream of new and updated rows."""

    @abstractmethod
    def apply(self, version: TableSetVersion, batch: DataFrame) -> None:
        """Apply one micro-batch of ``changes`` to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def folded(self, df: DataFrame) -> DataFrame:
        """Reduce an append-only table to the fewest rows that produce the same result."""
        return df

    def feeders(self) -> dict[str, DataStreamWriter]:
        """Return writers for any upstream queries whose output ``changes`` reads, keyed by name."""
        return {}

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by the name of their checkpoint directory."""
        return {
            "main": self.changes()
            .writeStream.outputMode("update")
            .foreachBatch(self.handle_batch)
        }

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, committing its batch ID atomically with its rows."""
        with scratch_scope(self.spark), self.tables.transaction() as version:
            if version.claim("batch", batch_id):
                self.apply(version, batch)
            else:
                # Spark replays a batch that is missing from its commit log, and it must run to rebuild the state.
                batch.write.format("noop").mode("append").save()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        for get_writers in (self.feeders, self.writers):
            with self._running(get_writers(), availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    def keep_running(self, interval: str) -> None:
        """Process new data at a trigger interval such as '1 minute', until a query fails or is stopped."""
        with (
            self._running(self.feeders(), processingTime=interval) as upstream_queries,
            self._running(self.writers(), processingTime=interval) as output_queries,
        ):
            for query in cycle(upstream_queries + output_queries):
                if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    return

    def compact(self) -> None:
        """Compact the append-only tables so that readers scan less data. Call this between streaming runs."""
        with self.tables.transaction() as version:
            for table in self.appended:
                if fragmented := [
                    partition
                    for partition, count in version.write_counts(table).items()
                    if count > 1
                ]:
                    version.replace_partitions(
                        table,
                        table.gathered(self.folded(version.read(table, fragmented))),
                    )

    @contextmanager
    def _running(
        self, writers: Mapping[str, DataStreamWriter], **trigger: object
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            with default_settings(self.spark, _STREAM_SETTINGS):
                for name, writer in writers.items():
                    checkpoint_path = f"{self.folder}/progress/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
                    stack.callback(queries[-1].stop)
            yield queries
