"""Tests for player and retailer profiles, using inputs small enough to verify by hand."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    column,
    day,
    write_input_file,
    sort_rows,
    make_input_df,
    nightly_timestamp,
)
from ticketloom.operators.retailers import (
    build_retailer_profiles,
    estimate_concentration,
    measure_concentration,
)
from ticketloom.operators.scaling import Scaling
from ticketloom.plans import anomalies
from ticketloom.plans.ingest import claims_ingest
from ticketloom.runtime import create_local_dataframe


def make_purchase(player_id, purchase_day, amount, game_type="Scratcher", load_day=0):
    return {
        "transaction_id": f"{player_id} {purchase_day} {amount} {load_day}",
        "player_id": player_id,
        "calendar_date": None if purchase_day is None else day(purchase_day),
        "game_name": game_type,
        "game_sub_type": game_type,
        "ticket_price": 2.0,
        "transaction_amount": amount,
        "loaded_at": nightly_timestamp(load_day),
    }


def make_claims(**amounts):
    return [
        {"location_id": name, "claim_amount": x}
        for name, values in amounts.items()
        for x in values
    ]


def test_retailer_profiles_match_expected_values(spark):
    columns = ("claim_amount", "claim_hour", "days_since_draw")
    claims = [(100, 5, 0), (200, 6, 0), (1000, 21, 3), (2000, 22, 5)]
    rows = [
        {"location_id": "a", "calendar_date": day(0), **dict(zip(columns, c))}
        for c in claims
    ]
    rows += [
        {"calendar_date": day(60)},
        {"location_id": "blank", "claim_amount": float("inf")},
    ]
    profiles_df = build_retailer_profiles(make_input_df(spark, "retailer_claims", rows))
    active, blank = sorted(profiles_df.collect())
    assert active[1:8] == pytest.approx((4, 3300, 825, 600, 2000, 880.814, 0.25))
    assert active[8:] == pytest.approx((13.5, 9.255629, 0.5, 2, 0, 0.5, 2, 2000 / 3300))
    assert blank[1:] == (
        1,
        0,
        None,
        None,
        None,
        0,
        0,
        None,
        0,
        0,
        None,
        None,
        0,
        0.5,
        0,
    )


def test_concentration_edge_cases(spark):
    rows = make_claims(a=[5], b=[5, 5], c=[0.1, 0.2, -0.3], d=[10, -5], e=[5, None])
    concentration_df = measure_concentration(
        make_input_df(spark, "retailer_claims", rows)
    )
    assert column(concentration_df, "top10_amount_ratio", "location_id") == [
        0,
        1,
        0,
        2,
        1,
    ]


def test_approximate_percentiles_have_bounded_rank_error(spark):
    amounts = np.sort(np.random.default_rng(0).lognormal(4, 1, 20_000).round(2))
    claims_df = make_input_df(
        spark, "retailer_claims", make_claims(a=amounts, b=[None], c=[7])
    )
    large, null_only, singleton = sorted(
        estimate_concentration(claims_df.repartition(4)).collect()
    )
    assert amounts[9_900] <= large.median_claim_amount <= amounts[10_100]
    assert amounts[17_900] <= large.p90_claim_amount <= amounts[18_100]
    top_decile_total = amounts[amounts >= large.p90_claim_amount].sum()
    assert large.top10_amount_ratio == pytest.approx(top_decile_total / amounts.sum())
    assert (null_only[1:], singleton[1:]) == ((0, None, None, 0), (1, 7, 7, 0))


def test_scaling_imputes_nulls_and_centers_constant_columns(spark):
    profiles_df = create_local_dataframe(
        spark, [(None, 0.1), (4, 0.1), (2, 0.1)], "a double, flat double"
    )
    scaler = Scaling.from_arrays(Scaling.fit(profiles_df, ["a", "flat"]).to_arrays())
    scaled = sort_rows(scaler.apply(profiles_df))
    assert list(scaled.a) == pytest.approx([-(1.5**0.5), 0, 1.5**0.5]) and set(
        scaled.flat
    ) == {0}
    assert scaler.apply(
        create_local_dataframe(spark, [(2, 5.1)], "a double, flat double")
    ).first() == (0, 5)


def test_saved_scaler_reproduces_scaled_profiles(spark, small_dir, workspace):
    scaled_df = anomalies.retailer_profiles_scaled(spark, small_dir, workspace)
    loaded_scaler = Scaling.from_arrays(
        workspace.models.load(anomalies.RETAILER_SCALING)
    )
    assert_same_rows(
        loaded_scaler.apply(anomalies.retailer_profiles(spark, small_dir)), scaled_df
    )


def test_aggregates_retailer_labels_and_deduplicates_claims(spark, tmp_path):
    claim_labels = [("a", None), ("a", True), ("b", False), ("c", None), (None, True)]
    rows = [
        {"claim_id": str(i), "location_id": location_id, "is_anomalous": label}
        for i, (location_id, label) in enumerate(claim_labels)
    ]
    data_dir = write_input_file(tmp_path, "retailer_claims", [*rows, rows[0]])
    labels = anomalies.retailer_labels(spark, data_dir).collect()
    assert sorted(labels) == [("a", True), ("b", False), ("c", False)]
    assert column(claims_ingest(spark, data_dir), "times_seen", "claim_id") == [
        2,
        1,
        1,
        1,
        1,
    ]
