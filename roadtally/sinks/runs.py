"""Output management for batch jobs.

Each run writes to its own folder under the job's output path and commits by writing a report there.
The latest run with a report is the current output, so a rerun replaces the output atomically and a
failed run leaves the previous output in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadtally.files import Folder, create_scratch_folder

OnError = Literal["quarantine", "fail"]

REPORT_FILE = "_report.json"
IS_ACCEPTED = "verdict = 'accepted'"


class RejectedInputError(ValueError):
    """Raised on invalid input when a job is configured to fail rather than quarantine it."""


def enforce_error_policy(rejected_df: DataFrame, on_error: OnError) -> None:
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is 'quarantine' or 'fail', not {on_error!r}")
    if on_error == "fail" and (row := rejected_df.select("seq", "error").first()):
        raise RejectedInputError(f"{row.error} at seq {row.seq}")


class JobRun:
    """A single run of a batch job. `folder` holds this run's output; `root` is the path shared by all runs."""

    def __init__(self, spark: SparkSession, output: str, on_error: OnError):
        self.spark = spark
        self.root = Folder(spark, output)
        self.folder = Folder(
            spark,
            self.root.make(
                f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            ),
        )
        self.facts: dict[str, Any] = {}
        self.on_error = on_error
        self._counts: dict[str, Observation] = {}

    def counting(self, name: str, df: DataFrame) -> DataFrame:
        """Attach a row count metric for the report, collected during the next write to avoid an extra scan."""
        self._counts[name] = Observation()
        return df.observe(self._counts[name], F.count("*").alias("rows"))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet and return the stored rows."""
        df.write.partitionBy(*partition_by).parquet(self.folder / name)
        return self.spark.read.schema(df.schema).parquet(self.folder / name)

    def triage(
        self, name: str, df: DataFrame, ignored: Column | None = None
    ) -> DataFrame:
        """Write valid rows to `verdict=accepted` and rows with an `error` to `verdict=quarantined` in a single pass.

        Returns all stored rows, so downstream steps do not have to parse the input again.
        """
        verdict = F.when(F.isnotnull("error"), "quarantined")
        if ignored is not None:
            verdict = verdict.when(ignored, "ignored")
        stored_df = self.write_table(
            name, df.withColumn("verdict", verdict.otherwise("accepted")), ["verdict"]
        )
        enforce_error_policy(stored_df.filter("verdict = 'quarantined'"), self.on_error)
        return stored_df

    def report(self) -> dict[str, Any]:
        return self.facts | {
            name: observation.get["rows"] for name, observation in self._counts.items()
        }


@contextmanager
def new_run(
    spark: SparkSession, output: str | None, on_error: OnError = "quarantine"
) -> Iterator[JobRun]:
    """Start a run under `output` or in a scratch folder, and commit it if the block exits without error."""
    run = JobRun(spark, output or create_scratch_folder(spark, "output"), on_error)
    yield run
    run.folder.write_json(REPORT_FILE, run.report())


def get_latest_run_folder(spark: SparkSession, output: str) -> Folder:
    """Return the folder of the latest completed run under a job's output path."""
    root = Folder(spark, output)
    report_files = root.names(f"run-*/{REPORT_FILE}")
    if not report_files:
        raise FileNotFoundError(f"no complete run under {output}")
    return Folder(spark, root / report_files[-1].removesuffix(REPORT_FILE))
