"""Read and write the landing directory for feed files.

Each feed's files are stored in ``<inbox>/feed=<name>/``. A delivery is either a single file or, if written by
Spark, a ``file_name=<name>/`` directory of part files. Lines are terminated by LF, CR or CRLF.

Some names are unsafe as directory names because they are too long or would be ignored by readers. Those deliveries
are stored under a digest, with the original name in a lookup table. Some lines do not round-trip through a text
file: a leading byte-order mark is stripped, and an embedded line break splits the line. Those lines are
percent-encoded and stored in a sibling directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playtally import files
from playtally.operators.skew import skew_join

_FEED_PARTITION_PREFIX = "/feed="
_FILE_PARTITION_PREFIX = "file_name="

# Names that every file system and reader accepts unchanged. A safe name cannot contain either marker.
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}(?<![._])\z"
_DIGEST_MARKER = "@"
_ENCODED_MARKER = "~"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for feed files."""

    spark: SparkSession
    folder: str

    def deliver(self, feed_lines: DataFrame) -> None:
        """Write archived lines to the inbox, partitioned by feed and original file name."""
        feed = F.col("feed")
        name = F.col("file_name")
        line = F.col("raw_line")
        has_safe_names = feed.rlike(_SAFE_NAME_PATTERN) & name.rlike(_SAFE_NAME_PATTERN)
        digest = F.concat(
            F.lit(_DIGEST_MARKER), F.sha2(F.to_json(F.array(feed, name)), 256)
        )

        # Write the lookup table first so that readers can resolve every digest they encounter.
        unsafe_names = feed_lines.select(feed, name).filter(~has_safe_names)
        if not unsafe_names.isEmpty():
            unsafe_names.distinct().withColumn("filed_as", digest).write.parquet(
                self._names, mode="append"
            )

        needs_encoding = (
            line.startswith("\ufeff") | line.contains("\n") | line.contains("\r")
        )
        stored_name = F.when(has_safe_names, name).otherwise(digest)
        output_lines = feed_lines.select(
            F.when(feed.rlike(_SAFE_NAME_PATTERN), feed)
            .otherwise(_DIGEST_MARKER)
            .alias("feed"),
            F.concat_ws("", stored_name, F.when(needs_encoding, _ENCODED_MARKER)).alias(
                "file_name"
            ),
            F.when(needs_encoding, F.url_encode(line))
            .otherwise(line)
            .alias("raw_line"),
        )
        # Rebalance by the partition columns, or every task could write a small file to every partition.
        rebalanced = output_lines.hint("rebalance", "feed", "file_name")
        rebalanced.write.partitionBy("feed", "file_name").mode("append").text(
            self.folder
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream incoming lines from all feeds as ``feed``, ``file_name`` (as stored) and ``raw_line``."""
        lines = reader.schema("raw_line string").text(
            self.folder, recursiveFileLookup=True
        )

        # Avoid regular expressions, since this runs for every line. Files outside a feed partition get the feed ''.
        path = F.col("_metadata.file_path")
        fallback_path = F.concat(F.lit("/"), "_metadata.file_name")
        relative_path = F.when(
            path.contains(_FEED_PARTITION_PREFIX),
            F.substring_index(path, _FEED_PARTITION_PREFIX, -1),
        ).otherwise(fallback_path)
        lines_with_path = lines.withColumn("path", relative_path).withColumn(
            "path", _percent_decode(F.col("path"))
        )
        lines_with_names = lines_with_path.withColumns(
            {"feed": _get_path_segment("path", 1), "name": _get_path_segment("path", 2)}
        )

        name, line = F.col("name"), F.col("raw_line")
        is_partition_dir = name.startswith(_FILE_PARTITION_PREFIX)
        stored_name = F.substring_index(
            F.substr(name, F.lit(len(_FILE_PARTITION_PREFIX) + 1)), _ENCODED_MARKER, 1
        )
        return lines_with_names.select(
            "feed",
            F.when(is_partition_dir, stored_name).otherwise(name).alias("file_name"),
            F.when(
                is_partition_dir & name.endswith(_ENCODED_MARKER), F.url_decode(line)
            )
            .otherwise(line)
            .alias("raw_line"),
        )

    def with_true_names(self, batch: DataFrame) -> DataFrame:
        """Resolve digests in a batch from ``stream`` to the original ``feed`` and ``file_name``."""
        if not files.exists(self.spark, self._names):
            return batch
        name_lookup = self.spark.read.schema(
            "feed string, file_name string, filed_as string"
        ).parquet(self._names)
        joined = skew_join(
            batch,
            name_lookup.distinct().toDF("true_feed", "true_file_name", "file_name"),
            "file_name",
            "left",
        )
        restored_columns = {
            column: F.coalesce(f"true_{column}", column)
            for column in ("feed", "file_name")
        }
        return joined.withColumns(restored_columns).select(*batch.columns)

    @property
    def _names(self) -> str:
        return f"{self.folder}/_digests/names"


def _get_path_segment(path: str, position: int) -> Column:
    return F.substring_index(F.substring_index(path, "/", position), "/", -1)


def _percent_decode(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
