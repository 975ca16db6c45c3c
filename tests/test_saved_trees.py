"""Tests for serializing and deserializing boosted tree ensembles."""

import numpy as np

from tests.test_trees import FAST_TREE_SETTINGS, make_training_df, make_regression_data
from ticketloom.functions.arrays import serialize_arrays
from ticketloom.models.boosting import fit_boosted, load_ensemble
from ticketloom.models.trees import TreeSettings, fit_ensembles


def test_payload_omits_unused_nodes_and_preserves_predictions(spark):
    sizes = {"long": 150, "single": 1}
    settings = TreeSettings(trees=60)
    models_df = fit_boosted(
        make_training_df(spark, sizes), ["group"], ["n"], "abc", "y", settings
    )
    x_test = np.vstack([make_regression_data(9, 50)[0], [np.nan, np.inf, -np.inf]])
    for seed, model in enumerate(models_df.orderBy("group").collect()):
        (fitted,) = fit_ensembles(
            [make_regression_data(seed, sizes[model.group])], settings
        )
        assert len(model.payload) < len(serialize_arrays(fitted._asdict())) / 3
        np.testing.assert_array_equal(
            load_ensemble(model).predict(x_test), fitted.predict(x_test)
        )


def test_dense_payload_still_loads():
    (fitted,) = fit_ensembles([make_regression_data(0, 50)], FAST_TREE_SETTINGS)
    np.testing.assert_equal(
        load_ensemble({"payload": serialize_arrays(fitted._asdict())}), fitted
    )
