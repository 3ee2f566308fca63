"""Helpers for measuring shuffle volume from the Spark event log and generating synthetic plays."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_BYTES = 512


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure the shuffle rows and bytes written within the block. Metrics are populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = ShuffleMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        event_logger = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        spark_context.listenerBus().waitUntilEmpty()
        event_logger.start()
        spark_context.addSparkListener(event_logger)
        try:
            yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(event_logger)
            event_logger.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            if (
                write_metrics := json.loads(line)
                .get("Task Metrics", {})
                .get("Shuffle Write Metrics")
            ):
                metrics.rows += write_metrics["Shuffle Records Written"]
                metrics.bytes += write_metrics["Shuffle Bytes Written"]


def generate_long_name(seed: Column) -> Column:
    """Generate a synthetic name of ``NAME_BYTES`` bytes that resists compression."""
    return F.concat(
        *(
            F.sha2(F.concat_ws("/", seed, F.lit(part)), 512)
            for part in range(NAME_BYTES // 128)
        )
    )


def generate_random_plays(
    spark: SparkSession, num_plays: int, listeners: int, titles: int
) -> DataFrame:
    """Generate synthetic plays with long emails and titles, one play per listener per minute."""
    played_at = F.timestamp_seconds(
        1_704_067_200 + 60 * F.floor(F.col("id") / listeners)
    )
    return spark.range(0, num_plays, numPartitions=2).select(
        generate_long_name(F.col("id") % listeners).alias("user_email"),
        generate_long_name(F.pmod(F.xxhash64("id"), F.lit(titles))).alias("song_title"),
        F.lit("60").alias("replay_duration"),
        played_at.alias("played_at"),
        played_at.alias("received_at"),
    )
