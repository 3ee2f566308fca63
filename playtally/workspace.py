"""Working folders and intermediate tables on shared cluster storage.

Intermediate results are written as Parquet. They survive executor loss, truncate the lineage of iterative
jobs, and give the optimizer accurate size statistics for choosing a join strategy.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playtally import files
from playtally.session import is_single_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_folder_lock = threading.Lock()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the session's checkpoint directory.

    If none is configured, use a temporary folder on Spark's default file system for the application's lifetime.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            sc.setCheckpointDir(_create_default_fs_folder(spark))
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/playtally/{sc.applicationId}"


def _create_default_fs_folder(spark: SparkSession) -> str:
    parent = files.qualify_path(spark, "/tmp")
    if parent.startswith("file:") and not is_single_process(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return files.create_temporary_folder(spark, parent, "playtally")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job that has none configured."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder that lasts until the application ends."""
    return files.create_temporary_folder(spark, get_application_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    with files.temporary_path(
        spark, get_application_folder(spark), "scratch"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Files last for the active ``scratch_scope``, or else the application."""
    spark = rows.sparkSession
    path = f"{_scope_folder.get() or create_scratch_folder(spark, 'scratch')}/{prefix}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, prefix), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
