"""CSV report exports at fixed paths, for consumers outside Spark.

Each export is written to a staging path and renamed into place once complete. The previous export is archived in
``_previous/``. Nothing is deleted, so cleanup of archived and failed exports is left to a retention policy.
"""

import logging
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtally import files

log = logging.getLogger(__name__)

EXPORT_METADATA_FILE = "_export.json"


class ExportResult(NamedTuple):
    """The output folder and row count of a CSV export."""

    path: str
    row_count: int


def export_report(report_df: DataFrame, folder: str, name: str) -> ExportResult:
    """Write a report to ``folder/name`` as CSV files with a header, replacing any existing export.

    Files are written in parallel; reading them in name order preserves the row order. The row count is saved in a
    metadata file. If the export fails, the error is logged and re-raised, and the previous export stays in place.
    """
    spark = report_df.sparkSession
    path = f"{folder}/{name}"
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_unfinished/{name}-{run_id}"
    observation = Observation()
    try:
        report_df.observe(observation, F.count("*").alias("rows")).write.csv(
            staging_path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        row_count = observation.get["rows"]
        files.create_json(
            spark,
            f"{staging_path}/{EXPORT_METADATA_FILE}",
            {"report": name, "run": run_id, "rows": row_count},
        )
        _replace_export(
            spark, staging_path, path, f"{folder}/_previous/{name}/until-{run_id}"
        )
    except Exception as error:
        log.error("report %s was not saved, and %s is as it was: %s", name, path, error)
        raise
    log.info("report %s: %d rows saved in %s", name, row_count, path)
    return ExportResult(path, row_count)


def _replace_export(
    spark: SparkSession, staging_path: str, target_path: str, archive_path: str
) -> None:
    if not files.exists(spark, target_path):
        files.rename(spark, staging_path, target_path)
        return
    files.rename(spark, target_path, archive_path)
    try:
        files.rename(spark, staging_path, target_path)
    except Exception:
        files.rename(spark, archive_path, target_path)
        raise
