"""A single entry point for the four training jobs, and a model readiness report."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.plans.anomalies import train_retailer_anomaly
from ticketloom.plans.demand import train_system_forecast
from ticketloom.plans.forecasting import train_draw_forecast
from ticketloom.plans.segmentation import train_player_segmentation
from ticketloom.runtime import create_local_dataframe, materialize, run_concurrently
from ticketloom.sources.model_store import (
    ANOMALY_MODEL,
    SEGMENTATION_MODEL,
    SYSTEM_MODEL,
    game_model_name,
)
from ticketloom.sources.readers import read_table
from ticketloom.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# As its final step, each job records its run under its key in this mapping.
TRAINING_JOBS = {
    "forecasting": train_draw_forecast,
    "segmentation": train_player_segmentation,
    "anomaly": train_retailer_anomaly,
    "location": train_system_forecast,
}


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    jobs: Sequence[str] = tuple(TRAINING_JOBS),
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Run the given training ``jobs`` (default: all) and report which models can be served.

    ``options`` holds keyword arguments per job, such as ``{"forecasting": {"settings": ...}}``.
    To resume an interrupted run, call this again on the same workspace: completed jobs are skipped
    and publishing is idempotent. Once a run has completed, the next call trains new versions,
    unless the workspace pins a ``run_id``.
    """
    options = options or {}
    unknown_jobs = [job for job in (*jobs, *options) if job not in TRAINING_JOBS]
    if unknown_jobs:
        raise ValueError(
            f"unknown training jobs {unknown_jobs}; choose from {list(TRAINING_JOBS)}"
        )
    workspace = workspace or Workspace(spark)
    status_table = workspace.table("model_status")
    run_id = workspace.run_id or f"training-{status_table.version() + 1}"
    run_workspace = Workspace(spark, workspace.root, run_id)

    pending_jobs = [
        job for job in dict.fromkeys(jobs) if not run_workspace.has_recorded(job)
    ]
    train_fns = (
        partial(TRAINING_JOBS[job], **options.get(job, {})) for job in pending_jobs
    )
    run_concurrently(
        spark, *(partial(fn, spark, data_dir, run_workspace) for fn in train_fns)
    )
    return status_table.replace(model_status(spark, data_dir, run_workspace)).read()


def model_status(spark: SparkSession, data_dir: str, workspace: Workspace) -> DataFrame:
    """List every expected model with its latest version, and warn if any are missing."""
    global_models = [
        (SEGMENTATION_MODEL, "segmentation"),
        (ANOMALY_MODEL, "anomaly"),
        (SYSTEM_MODEL, "location"),
    ]
    expected_models = (
        read_table(spark, data_dir, "game_settings")
        .select(
            game_model_name("game_name").alias("model_name"),
            F.lit("forecasting").alias("job"),
        )
        .distinct()
        .unionByName(
            create_local_dataframe(
                spark, global_models, "model_name string, job string"
            )
        )
    )
    loadable_models = workspace.models.versions().filter(F.length("payload") > 0)
    latest_versions = loadable_models.groupBy("model_name").agg(
        F.max("version").alias("version")
    )
    status = materialize(
        expected_models.join(latest_versions, "model_name", "left").select(
            "model_name",
            "job",
            F.col("version").isNotNull().alias("is_loaded"),
            "version",
        )
    )
    n_missing = status.filter("NOT is_loaded").count()
    if n_missing:
        logger.warning("%d expected models have not been published", n_missing)
    return status
