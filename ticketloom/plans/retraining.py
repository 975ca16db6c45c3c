"""Monthly retraining: upsert deliveries, evaluate the saved models on them, and retrain."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models.boosting import predict_boosted
from ticketloom.models.trees import TreeSettings
from ticketloom.operators.draw_features import DRAW_FEATURES, build_draw_features
from ticketloom.operators.draws import (
    DRAW_COLUMNS,
    DrawHistory,
    delivered_draws,
    delivery_versions,
    summarize_coverage,
)
from ticketloom.operators.metrics import mape
from ticketloom.operators.skew import lookup
from ticketloom.operators.splits import build_holdout_features, is_complete
from ticketloom.plans.forecasting import (
    DEFAULT_TREE_SETTINGS,
    load_latest_game_models,
    publish_game_models,
    build_training_report,
    train_draw_forecast,
)
from ticketloom.plans.inputs import load_draws
from ticketloom.runtime import materialize
from ticketloom.sources.draw_tables import get_or_create_history_table
from ticketloom.sources.readers import read_table
from ticketloom.sources.workbooks import parse_workbooks, get_invalid_files
from ticketloom.sources.workspace import Workspace

TARGET_MAPE = 0.08


def retrain_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    target_mape: float = TARGET_MAPE,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Upsert delivered workbooks, evaluate saved models on new draws, and retrain changed games.

    If the store has no models, it is first bootstrapped from the manually maintained history only.
    The run ID is derived from the deliveries, so reruns on the same deliveries are idempotent,
    even after an interruption.
    """
    workspace = workspace or Workspace(spark)
    bootstrap_workspace = Workspace(spark, workspace.root, run_id="initial models")
    if _load_training_reports(workspace).isEmpty():
        train_draw_forecast(spark, data_dir, bootstrap_workspace, settings=settings)

    history = load_draws(spark, data_dir)
    workbooks = read_table(spark, data_dir, "draw_workbooks")
    count, digest = workbooks.selectExpr(
        "count(*)", "bit_xor(xxhash64(delivery_id))"
    ).first()
    run_workspace = Workspace(
        spark, workspace.root, run_id=f"deliveries {count} {digest}"
    )
    report_table = run_workspace.table("retraining_reports")
    if not report_table.has_applied(run_workspace.run_id):
        cells = materialize(parse_workbooks(workbooks, history.settings))
        run_workspace.quarantine("workbooks").replace(get_invalid_files(cells))
        history = DrawHistory(materialize(history.draws), history.settings)
        history_table = get_or_create_history_table(run_workspace, history.draws)
        merged = materialize(
            history_table.upsert(delivery_versions(delivered_draws(cells))).read()
        )
        report = _run_retraining_cycle(
            run_workspace, history, merged, target_mape, settings
        )
        run_workspace.record_run(
            "retraining", {"target_mape": target_mape, **asdict(settings)}, report
        )
        report_table.replace(report, run_workspace.run_id)
    return report_table.read().drop("last_date", "fingerprint")


def _run_retraining_cycle(
    workspace: Workspace,
    base_history: DrawHistory,
    merged: DataFrame,
    target_mape: float,
    settings: TreeSettings,
) -> DataFrame:
    """Evaluate the saved models, retrain the changed games and return the report.

    The report includes each game's ``last_date`` and ``fingerprint`` for the next cycle.
    """
    delivery_hash = F.when(
        F.col("delivery_id").isNotNull(), F.xxhash64("delivery_id", "draw_date")
    )
    game_stats = merged.groupBy("game_name").agg(
        F.count("delivery_id").alias("n_delivered"),
        F.max("draw_date").alias("last_date"),
        F.bit_xor(delivery_hash).alias("fingerprint"),
    )
    previous_state = summarize_coverage(base_history.draws).withColumn(
        "fingerprint", F.lit(None)
    )
    if workspace.table("retraining_reports").exists():
        previous_state = workspace.table("retraining_reports").read()

    # Store the live errors before publishing, so a restart can't evaluate the retrained models.
    draws = merged.select(*DRAW_COLUMNS)
    live_errors = workspace.table("live_errors")
    live_errors.replace(
        _evaluate_on_new_draws(
            workspace, DrawHistory(draws, base_history.settings), previous_state
        ),
        workspace.run_id,
    )

    changed_games = game_stats.filter("n_delivered > 0").join(
        previous_state, ["game_name", "fingerprint"], "left_anti"
    )
    draws = lookup(
        draws, changed_games.select("game_name"), ["game_name"], ["draw_date"], "inner"
    )
    holdout = materialize(
        build_holdout_features(DrawHistory(draws, base_history.settings))
    )
    training_report = build_training_report(
        holdout, publish_game_models(holdout, workspace, settings)
    )
    workspace.record_run("forecasting", asdict(settings), training_report)

    retrain_status = training_report.selectExpr(
        "game_name", "train_mae IS NOT NULL AS is_retrained"
    )
    versions = load_latest_game_models(workspace.models).select("game_name", "version")
    for df in (
        live_errors.read(),
        retrain_status,
        versions,
        _load_training_reports(workspace),
    ):
        game_stats = game_stats.join(df, "game_name", "left")
    return materialize(
        game_stats.fillna({"n_scored": 0, "is_retrained": False}).select(
            *("game_name", "n_delivered", "n_scored", "live_mape"),
            (F.col("live_mape") <= target_mape).alias("meets_target"),
            *("is_retrained", "version", "train_rows", "train_end", "test_mape"),
            *("last_date", "fingerprint"),
        )
    )


def _evaluate_on_new_draws(
    workspace: Workspace, history: DrawHistory, previous_state: DataFrame
) -> DataFrame:
    """Compute the saved models' MAPE on draws after each game's previous ``last_date``."""
    features = materialize(
        build_draw_features(history).filter(is_complete(DRAW_FEATURES))
    )
    with_last_date = lookup(
        features,
        previous_state.select("game_name", "last_date"),
        ["game_name"],
        ["draw_date"],
    )
    new_draws = materialize(
        with_last_date.filter("draw_date > last_date AND draw_sales > 0")
    )
    models = load_latest_game_models(workspace.models)
    predictions = predict_boosted(
        new_draws, models, ["game_name"], DRAW_FEATURES, "predicted", "draw_date"
    )
    return predictions.groupBy("game_name").agg(
        F.count("predicted").alias("n_scored"),
        mape("draw_sales", "predicted").alias("live_mape"),
    )


def _load_training_reports(workspace: Workspace) -> DataFrame:
    """Load the report of each game's latest successful training run from the run log."""
    schema = "game_name string, train_rows long, train_end date, test_mape double, train_mae float"
    reports = workspace.recorded("forecasting", schema).filter("train_mae IS NOT NULL")
    latest = F.max_by(F.struct("train_rows", "train_end", "test_mape"), "recorded_at")
    return (
        reports.groupBy("game_name")
        .agg(latest.alias("latest"))
        .select("game_name", "latest.*")
    )
