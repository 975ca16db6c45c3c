"""Streaming retailer scoring with a saved anomaly detector, loaded once and never retrained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models.isolation import with_fixed_scale_scores
from ticketloom.operators.records import NEW_LOAD_DAYS, split_by_load_time
from ticketloom.operators.requests import check_profiles
from ticketloom.operators.retailers import span_in_days
from ticketloom.plans.anomalies import publish_detector, load_latest_detector
from ticketloom.runtime import materialize
from ticketloom.sources.readers import read_table, stream_table
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming.profiles import (
    finalize_retailer_profiles,
    run_retailer_profile_stream,
    load_retailer_profiles,
)
from ticketloom.streaming.runner import (
    deduplicate_stream,
    get_upsert_table,
    with_batch_id,
    stream_to_table,
)


def stream_score_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score or reject each request exactly once, even if it is duplicated or arrives late."""
    if workspace is None:
        workspace = Workspace(spark)
        publish_detector(read_table(spark, data_dir, "retailer_claims"), workspace)
    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "score_requests"), ["request_id"]
    )
    scored_df = with_fixed_scale_scores(
        check_profiles(requests_df), load_latest_detector(workspace)
    )
    responses_df = scored_df.selectExpr(
        "request_id",
        "location_id",
        "is_valid",
        "violations",
        "if(is_valid, anomaly_score, NULL) AS anomaly_score",
        "if(is_valid, is_flagged, NULL) AS is_flagged",
    )
    return (
        stream_to_table(responses_df, workspace, "score_answers")
        .read()
        .drop("batch_id")
    )


def stream_retailer_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    days: int = NEW_LOAD_DAYS,
) -> DataFrame:
    """Maintain a watch list by rescoring retailers as their claims arrive.

    The watch list uses a dedicated detector, so retraining elsewhere never mixes score scales.
    The detector is trained on the first call, on claims loaded at least ``days`` days before the
    latest load.
    """
    workspace = workspace or Workspace(spark)
    baseline = _get_baseline_workspace(workspace)
    if not baseline.table("retailers").exists():
        claims_df = read_table(spark, data_dir, "retailer_claims", with_load_time=True)
        training_df = publish_detector(split_by_load_time(claims_df, days)[0], baseline)
        baseline.store(
            "retailers", training_df.select("location_id", F.lit(False).alias("is_new"))
        )
    detector = load_latest_detector(baseline)
    watch_list = get_upsert_table(workspace, "watch_list", ["location_id"])
    date_range_table = workspace.table("watch_list_dates")

    def rescore_retailers(updates_df: DataFrame, batch_id: int) -> None:
        dates_df = updates_df.select("first_date", "last_date")
        previous_dates_df = (
            date_range_table.read() if date_range_table.exists() else dates_df
        )
        date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
            "last_date"
        )
        date_range_df = materialize(dates_df.union(previous_dates_df).agg(*date_bounds))
        if date_range_df.first() == previous_dates_df.agg(*date_bounds).first():
            profiles_df = finalize_retailer_profiles(
                updates_df, span_in_days(date_range_df)
            )
        else:
            # A wider date range changes claims_per_month even for retailers with no new claims.
            profiles_df = load_retailer_profiles(workspace, "watch_list_profiles")
        scored_df = with_fixed_scale_scores(
            profiles_df.filter(F.lit(detector is not None)), detector
        )
        entries_df = scored_df.select(
            "location_id",
            F.col("total_claims").cast("long"),
            "anomaly_score",
            "is_flagged",
        )
        watch_list.upsert(with_batch_id(entries_df, batch_id), f"batch {batch_id}")
        date_range_table.replace(date_range_df, f"batch {batch_id}")

    claims_df = stream_table(spark, data_dir, "retailer_claims")
    run_retailer_profile_stream(
        claims_df, workspace, "watch_list_profiles", then=rescore_retailers
    )
    return load_watch_list(workspace)


def load_watch_list(workspace: Workspace) -> DataFrame:
    """Load the current watch list. Safe to call while the stream is running."""
    entries_df = get_upsert_table(workspace, "watch_list", ["location_id"]).read()
    joined_df = entries_df.join(
        _get_baseline_workspace(workspace).table("retailers").read(),
        "location_id",
        "left",
    )
    return joined_df.selectExpr(
        "location_id",
        "total_claims",
        "is_new IS NULL AS is_new",
        "anomaly_score",
        "is_flagged",
    )


def _get_baseline_workspace(workspace: Workspace) -> Workspace:
    return Workspace(
        workspace.spark, f"{workspace.root}/watch_list_baseline", run_id="baseline"
    )
