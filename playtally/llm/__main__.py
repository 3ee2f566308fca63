"""Run a corpus job over the tables of a source, and write its result as Parquet."""

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from playtally.cli import Job, jobs_in
from playtally.llm import jobs
from playtally.session import build_session
from playtally.workspace import scratch_scope


def main(available_jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, or catalog:<database>",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        available_jobs[args.job](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main(jobs_in(jobs))
