"""Report exports and their run history, stored in an output folder."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.sources.csv_files import read_csv, write_csv, write_partitioned_csv
from tillworks.sources.files import Location
from tillworks.sources.releases import ReleaseManifests
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store

# Format of the run timestamp in file names.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

HISTORY_FOLDER = "run_history"


@dataclass(frozen=True)
class ReportRunExports:
    """The report exports for one run, identified by output folder and run timestamp."""

    spark: SparkSession
    folder: str
    time: datetime

    @classmethod
    def start(
        cls, store: Store, job: str, folder: str | None, time: datetime | None
    ) -> Self:
        """Start or resume a run on `store`, defaulting to the current time and a new folder.

        Resuming skips existing exports, so this raises FileExistsError if the store's input files
        have changed since the run started.
        """
        run = cls(
            store.spark,
            resolve_output_folder(store.spark, folder, job),
            time or datetime.now(),
        )
        if folder:
            fingerprint = store.fingerprint(store.own_tables())
            fingerprint_file = Location(
                store.spark, f"{folder}/_inputs/{run.time.strftime(TIMESTAMP_FORMAT)}"
            )
            if not fingerprint_file.exists():
                fingerprint_file.create_text(fingerprint)
            elif fingerprint_file.read_text() != fingerprint:
                raise FileExistsError(
                    f"{folder} holds exports of {run.time} from other inputs"
                )
        return run

    def relative_path(self, report: str) -> str:
        return f"reports/{self._stem(report)}.csv"

    def has_export(self, report: str) -> bool:
        return Location(self.spark, self._path(report)).exists()

    def export(self, report: str, df: DataFrame, labels: Mapping[str, str]) -> None:
        """Write the report as CSV and record the run, skipping steps that already completed."""
        if not self.has_export(report):
            write_csv(df, self._path(report), labels)
        self.record(report)

    def record(self, report: str) -> None:
        """Add the run to the history. Each entry has its own file, which prevents duplicates."""
        entry = Location(
            self.spark, f"{self.folder}/{HISTORY_FOLDER}/{self._stem(report)}.json"
        )
        if not entry.exists():
            entry.create_text(
                json.dumps({"run_time": self._clock_time(), "report": report}) + "\n"
            )

    def history(self) -> DataFrame:
        """Return the folder's `run_history` entries for this run's timestamp."""
        is_current_run = col("run_time") == lit(self._clock_time()).cast(
            "timestamp_ntz"
        )
        return run_history(self.spark, self.folder).filter(is_current_run)

    def read(self, report: str, labels: Mapping[str, str]) -> DataFrame:
        """Read an exported report as strings, mapping its headers back to column names."""
        schema = StructType(
            [StructField(label, StringType()) for label in labels.values()]
        )
        return read_csv(self.spark, self._path(report), schema).toDF(*labels)

    def _clock_time(self) -> str:
        return self.time.replace(tzinfo=None).isoformat(timespec="seconds")

    def _stem(self, report: str) -> str:
        return f"{report}_{self.time.strftime(TIMESTAMP_FORMAT)}"

    def _path(self, report: str) -> str:
        return f"{self.folder}/{self.relative_path(report)}"


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return (run_time, report) for every run recorded in an output folder."""
    reader = spark.read.schema("run_time timestamp_ntz, report string")
    return reader.json(
        f"{resolve_current_exports_path(spark, folder)}/{HISTORY_FOLDER}"
    )


def publish_csv_exports(df: DataFrame, folder: str, column: str) -> None:
    """Publish `df` as CSV partitioned by `column`, replacing the folder's current exports."""
    releases = ReleaseManifests(df.sparkSession, folder)
    part = releases.new_part()
    write_partitioned_csv(df, releases.path(part), column)
    releases.publish({"exports": part})


def resolve_current_exports_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published exports, falling back to the folder itself."""
    releases = ReleaseManifests(spark, folder)
    published = (releases.current or {}).get("exports")
    return releases.path(published) if published else releases.folder
