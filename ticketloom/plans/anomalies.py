"""Jobs that profile retailers by their prize claims and detect anomalies."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.models import detectors
from ticketloom.models.dbscan import DensitySettings
from ticketloom.models.detectors import DETECTORS, Detector, with_batch_scores
from ticketloom.models.explanations import explain_scores
from ticketloom.models.isolation import (
    ForestSettings,
    IsolationDetector,
    fit_isolation,
    with_fixed_scale_scores,
)
from ticketloom.operators.metrics import (
    FLAG_THRESHOLD,
    evaluate_detectors,
    rank_detectors,
    sweep_thresholds,
)
from ticketloom.operators.neighbour_descent import DescentSettings
from ticketloom.operators.neighbours import N_NEIGHBOURS, nearest_peers
from ticketloom.operators.ordered import with_rank
from ticketloom.operators.requests import check_score_requests
from ticketloom.operators.retailers import (
    build_retailer_profiles,
    estimate_concentration,
    label_retailers,
    measure_concentration,
)
from ticketloom.operators.scaling import Population
from ticketloom.plans.inputs import build_retailer_population
from ticketloom.runtime import (
    run_model_attempts,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from ticketloom.sources.model_store import ANOMALY_MODEL
from ticketloom.sources.readers import read_table
from ticketloom.sources.schemas import RETAILER_FEATURES
from ticketloom.sources.workspace import Workspace

RETAILER_SCALING = "scaling-retailer-profiles"

_VERDICT_COLUMNS = ("anomaly_score", "is_flagged")


def retailer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each retailer's prize claims into 15 volume, timing and concentration features."""
    return build_retailer_profiles(_read_claims(spark, data_dir))


def top_decile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each retailer's total claim amount in its top decile of claims."""
    return measure_concentration(_read_claims(spark, data_dir))


def retailer_quantiles_approx(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate each retailer's median claim and concentration from mergeable sketches."""
    return estimate_concentration(_read_claims(spark, data_dir), accuracy)


def retailer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each retailer's ground-truth label from its investigated claims."""
    return label_retailers(_read_claims(spark, data_dir))


def retailer_profiles_scaled(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Standardize retailer profiles and save the scaling for later batches."""
    retailers = _load_retailer_population(spark, data_dir)
    model_store = (workspace or Workspace(spark)).models
    model_store.save(RETAILER_SCALING, RETAILER_FEATURES, retailers.scaling.to_arrays())
    return retailers.scaling.apply(retailers.profiles)


def retailer_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Find each retailer's exact ``k`` nearest neighbours."""
    return nearest_peers(_load_retailer_population(spark, data_dir), k)


def retailer_neighbours_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = N_NEIGHBOURS,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Find each retailer's approximate ``k`` nearest neighbours, with a recall check."""
    return nearest_peers(_load_retailer_population(spark, data_dir), k, settings)


def isolation_scores(
    spark: SparkSession, data_dir: str, *, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each retailer with an isolation forest."""
    _, scored = fit_isolation(_load_retailer_population(spark, data_dir), settings)
    return scored.select("location_id", "isolation_score", "decision_value")


def lof_scores(
    spark: SparkSession, data_dir: str, *, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Score each retailer by its local outlier factor (LOF) over ``k`` nearest neighbours."""
    scored = detectors.local_outlier_factor(
        _load_retailer_population(spark, data_dir), k
    )
    return scored.select("location_id", "outlier_factor", *_VERDICT_COLUMNS)


def one_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each retailer by how far it lies outside a one-class SVM's decision boundary."""
    scored = detectors.one_class_svm(_load_retailer_population(spark, data_dir))
    return scored.select("location_id", "support_value", *_VERDICT_COLUMNS)


def robust_distance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each retailer by its robust distance under an elliptic envelope with 90% support."""
    scored = detectors.elliptic_envelope(_load_retailer_population(spark, data_dir))
    return scored.select(
        "location_id", "in_support", "squared_distance", *_VERDICT_COLUMNS
    )


def density_outlier_scores(
    spark: SparkSession, data_dir: str, *, density: DensitySettings = DensitySettings()
) -> DataFrame:
    """Score each retailer by whether it is DBSCAN noise and how far outside the clusters it is."""
    scored = detectors.dbscan_outlier(
        _load_retailer_population(spark, data_dir), density
    )
    return scored.select("location_id", "is_noise", "mean_distance", *_VERDICT_COLUMNS)


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two exact detectors against the labels, which are not used for fitting."""
    claims = _read_claims(spark, data_dir)
    retailers = build_retailer_population(claims)
    exact_models = ("local_outlier_factor", "dbscan_outlier")
    scores = run_concurrently(
        spark,
        *(
            partial(_run_detector, name, DETECTORS[name], retailers)
            for name in exact_models
        ),
    )
    metrics = evaluate_detectors(
        reduce(DataFrame.unionByName, scores), label_retailers(claims)
    )
    return metrics.drop("n_retailers")


def detector_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    models: Mapping[str, Detector] = DETECTORS,
) -> DataFrame:
    """Run the detectors concurrently on the same profiles and rank them against the labels.

    The run log records each detector's metrics and run time, or its failure reason.
    """
    workspace = workspace or Workspace(spark)
    claims = _read_claims(spark, data_dir)
    retailers = build_retailer_population(claims)
    attempts = run_model_attempts(
        spark, models, lambda name: _run_detector(name, models[name], retailers)
    )
    scores = (attempt.rows for attempt in attempts if attempt.failure is None)
    metrics = evaluate_detectors(
        reduce(DataFrame.unionByName, scores), label_retailers(claims)
    )
    ranking = materialize(rank_detectors(metrics))
    outcomes = create_local_dataframe(
        spark,
        [(attempt.name, attempt.seconds, attempt.failure) for attempt in attempts],
        "model string, run_seconds double, failure string",
    )
    run_metrics = outcomes.join(ranking, "model", "left")
    workspace.record_run(
        "detector_comparison", {"threshold": FLAG_THRESHOLD}, run_metrics
    )
    return ranking


def train_retailer_anomaly(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank retailers by anomaly score, publish the detector, and log its evaluation metrics."""
    workspace = workspace or Workspace(spark)
    claims = _read_claims(spark, data_dir)
    detector, scored = fit_isolation(build_retailer_population(claims), settings)
    scored = with_batch_scores(scored, F.col("isolation_score"), settings.threshold)
    labels = label_retailers(claims)

    def store_ranking() -> DataFrame:
        ranked = with_rank(
            scored, [F.desc("anomaly_score"), "location_id"], "score_rank"
        )
        return workspace.store("retailer_scores", ranked.join(labels, "location_id"))

    model_scores = scored.withColumn("model", F.lit("isolation_forest"))
    ranking, metrics, _ = run_concurrently(
        spark,
        store_ranking,
        lambda: materialize(
            evaluate_detectors(model_scores, labels, settings.threshold)
        ),
        lambda: _save_detector(detector, workspace),
    )
    workspace.record_run("anomaly", asdict(settings), metrics)
    return ranking.select(
        "location_id",
        "total_claims",
        "total_claim_amount",
        *_VERDICT_COLUMNS,
        "score_rank",
        "is_anomalous",
    )


def explain_retailer_scores(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report which features raise each retailer's score under the saved detector."""
    claims = _read_claims(spark, data_dir)
    if workspace is None:
        workspace = Workspace(spark)
        profiles = publish_detector(claims, workspace)
    else:
        profiles = build_retailer_profiles(claims)
    return explain_scores(profiles, "location_id", load_latest_detector(workspace))


def flag_threshold_sweep(
    spark: SparkSession, data_dir: str, *, percentages: Sequence[int] = range(0, 100, 5)
) -> DataFrame:
    """Report the isolation forest's flagged count, precision and recall at each flag threshold."""
    claims = _read_claims(spark, data_dir)
    scored = detectors.isolation_forest(build_retailer_population(claims))
    return sweep_thresholds(
        scored.join(label_retailers(claims), "location_id"), percentages
    )


def validate_score_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate submitted retailer profiles, list all violations, and quarantine invalid rows."""
    checked_requests = _load_checked_requests(
        spark, data_dir, workspace or Workspace(spark)
    )
    return checked_requests.select(
        "request_id", "location_id", "is_valid", "violations"
    )


def score_retailer_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score each valid submitted profile independently with the saved detector."""
    if workspace is None:
        workspace = Workspace(spark)
        publish_detector(_read_claims(spark, data_dir), workspace)
    detector = load_latest_detector(workspace)
    checked_requests = _load_checked_requests(spark, data_dir, workspace)
    return workspace.store(
        "request_scores", answer_score_requests(checked_requests, detector)
    )


def answer_score_requests(
    checked_requests: DataFrame, detector: IsolationDetector | None
) -> DataFrame:
    """Return the score and flag for each valid request, or no rows if ``detector`` is None."""
    scorable_requests = checked_requests.filter(
        F.col("is_valid") & F.lit(detector is not None)
    )
    return with_fixed_scale_scores(scorable_requests, detector).select(
        "request_id", "location_id", "decision_value", *_VERDICT_COLUMNS, "threshold"
    )


def publish_detector(claims: DataFrame, workspace: Workspace) -> DataFrame:
    """Train a detector on ``claims``, publish it without evaluation, and return scored profiles."""
    detector, scored = fit_isolation(build_retailer_population(claims))
    _save_detector(detector, workspace)
    return scored


def load_latest_detector(workspace: Workspace) -> IsolationDetector | None:
    """Load the latest published detector, or return None if there is none."""
    model_arrays = workspace.models.load(ANOMALY_MODEL)
    return None if model_arrays is None else IsolationDetector.from_arrays(model_arrays)


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retailer_claims")


def _load_retailer_population(spark: SparkSession, data_dir: str) -> Population:
    return build_retailer_population(_read_claims(spark, data_dir))


def _run_detector(name: str, detect: Detector, retailers: Population) -> DataFrame:
    return detect(retailers).select(
        F.lit(name).alias("model"), "location_id", "anomaly_score"
    )


def _save_detector(detector: IsolationDetector | None, workspace: Workspace) -> None:
    if detector is not None:
        workspace.models.save(ANOMALY_MODEL, RETAILER_FEATURES, detector.to_arrays())


def _load_checked_requests(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    checked_requests = materialize(
        check_score_requests(read_table(spark, data_dir, "score_requests"))
    )
    workspace.quarantine("score_requests").replace(
        checked_requests.filter("NOT is_valid")
    )
    return checked_requests
