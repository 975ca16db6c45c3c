"""Storage layout for output tables, quarantined rows, models, run logs and stream checkpoints."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.runtime import create_local_dataframe, new_checkpoint_path
from ticketloom.sources.folders import Folder
from ticketloom.sources.loads import LoadJournal
from ticketloom.sources.model_store import ModelStore
from ticketloom.sources.tables import Table


class Workspace:
    """Where jobs write. Without a ``root`` it is a new folder under ``spark.checkpoint.dir``.

    Give a ``run_id`` to make a job safe to restart: under one id, it publishes its models and
    records its run only once.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root or new_checkpoint_path(spark, "workspace")
        self.run_id = run_id
        self.models = ModelStore(spark, f"{self.root}/models", run_id)
        self.runs = Table(spark, f"{self.root}/runs")

    def table(self, name: str, **options: Any) -> Table:
        """Return the named output table; see ``Table`` for the options."""
        return Table(self.spark, f"{self.root}/tables/{name}", **options)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output table with ``df`` and read it back."""
        return self.table(name).replace(df).read()

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table for rejected input."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/streams/{name}"

    def loads(self, name: str) -> LoadJournal:
        """Return the journal of loads ingested by the named job."""
        return LoadJournal(Folder(self.spark, f"{self.root}/loads/{name}"))

    def record_run(
        self, job: str, parameters: Mapping[str, Any], results_df: DataFrame
    ) -> None:
        """Append one record per result row to ``runs``, with parameters and results as JSON."""
        records_df = results_df.select(
            F.lit(job).alias("job"),
            F.lit(self.run_id).cast("string").alias("run_id"),
            F.current_timestamp().alias("recorded_at"),
            F.lit(json.dumps(dict(parameters))).alias("parameters"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("results"),
        )
        self.runs.append(records_df, self.run_id and f"{self.run_id}/{job}")

    def recorded(self, job: str, schema: str) -> DataFrame:
        """Return all of the job's logged results, parsed with ``schema``, plus ``recorded_at``."""
        if not self.runs.exists():
            return create_local_dataframe(
                self.spark, [], f"recorded_at timestamp, {schema}"
            )
        records_df = self.runs.read().filter(F.col("job") == job)
        parsed_df = records_df.withColumn("results", F.from_json("results", schema))
        return parsed_df.select("recorded_at", "results.*")

    def has_recorded(self, job: str) -> bool:
        """Return whether the job has already logged a run under this ``run_id``."""
        return self.run_id is not None and self.runs.has_applied(f"{self.run_id}/{job}")

    def write_report(self, name: str, report: Mapping[str, Any]) -> str:
        """Write the next version of the named report as a small JSON file and return its path."""
        path = f"{self.root}/reports/{name}"
        folder = Folder(self.spark, path)
        versions = (
            int(existing_file.split(".")[0])
            for existing_file in folder.children("[0-9]*.json*")
        )
        file_name = f"{max(versions, default=0) + 1:05d}.json"
        folder.write_text(file_name, json.dumps(dict(report), indent=2))
        return f"{path}/{file_name}"
