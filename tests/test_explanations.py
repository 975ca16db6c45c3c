"""Tests for per-feature explanations of retailer scores using the saved detector."""

import numpy as np
import pytest

from tests.support import column, sort_rows
from ticketloom.models.isolation import ForestSettings
from ticketloom.plans import anomalies
from ticketloom.sources.schemas import RETAILER_FEATURES
from ticketloom.sources.workspace import Workspace


def test_explanations_match_rescoring_with_each_feature_at_median(
    spark, sample, workspace
):
    ranking = sort_rows(
        anomalies.train_retailer_anomaly(spark, sample.data_dir, workspace)
    )
    actual = sort_rows(
        anomalies.explain_retailer_scores(spark, sample.data_dir, workspace)
    )
    detector = anomalies.load_latest_detector(workspace)
    profiles = sample.sql("retailer_profiles").set_index("location_id").fillna(0)

    def compute_scores(rows):
        return 2 ** -detector.forest.predict(detector.scaling.scaled(rows.to_numpy()))

    for feature in RETAILER_FEATURES:
        rows, median = actual[actual.feature == feature], profiles[feature].median()
        drops = compute_scores(profiles) - compute_scores(
            profiles.assign(**{feature: median})
        )
        np.testing.assert_allclose(rows.score_drop, drops, atol=1e-12)
        np.testing.assert_allclose(rows.isolation_score, compute_scores(profiles))
        np.testing.assert_allclose(rows.feature_value, profiles[feature], atol=1e-9)
        assert rows.typical_value.to_numpy() == pytest.approx(median)
        assert list(rows.is_flagged) == list(ranking.is_flagged)
    assert (actual.score_drop[actual.feature_value == actual.typical_value] == 0).all()
    order = np.lexsort(
        (actual.feature, -actual.score_drop.round(9), actual.location_id)
    )
    assert list(actual.reason_rank[order]) == list(range(1, 16)) * len(profiles)
    assert column(workspace.models.versions(), "version") == [1]

    other_workspace = Workspace(spark)
    anomalies.train_retailer_anomaly(
        spark, sample.data_dir, other_workspace, settings=ForestSettings(seed=7)
    )
    reseeded = sort_rows(
        anomalies.explain_retailer_scores(spark, sample.data_dir, other_workspace)
    )
    assert 0.8 <= actual.score_drop.corr(reseeded.score_drop) < 1


def test_explanations_are_empty_without_saved_detector(spark, small_dir, workspace):
    explanations_df = anomalies.explain_retailer_scores(spark, small_dir, workspace)
    assert explanations_df.isEmpty()
    assert (
        explanations_df.dtypes
        == anomalies.explain_retailer_scores(spark, small_dir).dtypes
    )
