"""Tests that micro-batch cost, per Spark's state metrics, depends on touched state, not history."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    Results,
    assert_same_rows,
    day,
    write_input_file,
    nightly_timestamp,
)
from ticketloom.sources.readers import FILES_PER_BATCH_SETTING
from ticketloom.streaming import amount_ranges
from ticketloom.streaming.profiles import (
    stream_player_profiles,
    stream_retailer_profiles,
)
from ticketloom.streaming.runner import TRIGGER_SETTING, run_chained_streams
from ticketloom.streaming.scoring import stream_retailer_alerts


@contextmanager
def state_metrics() -> Iterator[Counter]:
    """Sum the metrics of all state stores over the micro-batches run in this context."""
    original_start = DataStreamWriter.start
    queries = []
    totals = Counter()

    def start_and_track(*args):
        queries.append(original_start(*args))
        return queries[-1]

    with mock.patch.object(DataStreamWriter, "start", start_and_track):
        yield totals
    for state in (
        s
        for query in queries
        for progress in query.recentProgress
        for s in progress.stateOperators
    ):
        totals.update(
            state.customMetrics, rows=state.numRowsTotal, updated=state.numRowsUpdated
        )
    totals["read"] = sum(
        totals[f"rocksdbTotalBytesRead{suffix}"] for suffix in ("", "ThroughIterator")
    )


@contextmanager
def unreadable(folder: Path, pattern: str = "**/*.parquet") -> Iterator[None]:
    """Temporarily corrupt existing files matching ``pattern`` so that any scan of them fails."""
    contents = {
        file: file.read_bytes() for file in folder.glob(pattern) if file.is_file()
    }
    assert contents
    for file, content in contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def make_purchases(players, day_offsets):
    base_row = {
        "game_name": "Heron",
        "transaction_amount": 2.0,
        "loaded_at": nightly_timestamp(0),
    }
    return [
        dict(base_row, player_id=f"p{player}", calendar_date=day(offset))
        for player in players
        for offset in day_offsets
    ]


def make_claims(location_id, amounts):
    base_row = {
        "location_id": location_id,
        "calendar_date": day(0),
        "loaded_at": nightly_timestamp(0),
    }
    return [dict(base_row, claim_amount=amount) for amount in amounts]


def test_single_claim_reads_small_fraction_of_large_retailer_state(
    spark, tmp_path, workspace
):
    amounts = np.random.default_rng(0).uniform(1, 5000, 100_000).round(2)
    write_input_file(tmp_path, "retailer_claims", make_claims("hq", amounts))
    stream_retailer_profiles(spark, str(tmp_path), workspace)
    with unreadable(tmp_path), state_metrics() as metrics:
        write_input_file(tmp_path, "retailer_claims", make_claims("hq", [77.7]))
        profiles_df = stream_retailer_profiles(spark, str(tmp_path), workspace)
    # The directory, totals and one page are updated. Each (amount, count) takes at least 16 bytes.
    assert metrics["updated"] == 3 and metrics["rows"] > 300
    assert 0 < metrics["read"] < 16 * len(set(amounts)) / 10
    assert_same_rows(
        profiles_df, Results(spark, tmp_path).sql_table("retailer_profiles")
    )


def test_small_retailer_uses_two_state_rows_regardless_of_range_count(
    spark, tmp_path, workspace
):
    rows = [row for i in range(20) for row in make_claims(f"r{i}", range(i, 900, 9))]
    with state_metrics() as metrics:
        data_dir = write_input_file(tmp_path, "retailer_claims", rows)
        profiles_df = stream_retailer_profiles(spark, data_dir, workspace)
    assert metrics["updated"] == 2 * 20
    assert_same_rows(
        profiles_df, Results(spark, tmp_path).sql_table("retailer_profiles")
    )


def test_retailer_message_frame_uses_single_memory_block():
    requests = [[2.0, 0.0], [2.0, 1.0]]
    pages = [[[1.0, 1.0, 1.0]], [[9.0, 1.0, 1.0]]]
    messages = amount_ranges._build_message_frame(
        "r1", np.array([0.0, 7.0]), requests=requests, pages=pages
    )
    assert np.shares_memory(messages.to_numpy(), messages.to_numpy())
    assert messages.to_numpy().tolist() == [
        ["r1", 0, None, requests[0], pages[0]],
        ["r1", 7, None, requests[1], pages[1]],
    ]


def test_growing_retailer_migrates_all_amounts_to_pages(
    spark, tmp_path, workspace, configure
):
    configure(FILES_PER_BATCH_SETTING, 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    batches = [
        make_claims("growing", np.arange(800) / 100)
        + make_claims("quiet", [1, 2, 2, 50]),
        make_claims("growing", np.arange(500, 1500) / 100)
        + make_claims("quiet", [None]),
        make_claims("growing", [0.5, 14.99, 700]),
    ]
    for rows in batches:
        write_input_file(tmp_path, "retailer_claims", rows)
    profiles_df = stream_retailer_profiles(spark, str(tmp_path), workspace)
    assert_same_rows(
        profiles_df, Results(spark, tmp_path).sql_table("retailer_profiles")
    )


def test_percentiles_are_exact_across_ranges_and_superseded_requests(
    spark, tmp_path, workspace, configure
):
    configure(FILES_PER_BATCH_SETTING, 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    batches = [
        make_claims("apart", [1, 1e6])
        + make_claims("moving", range(9))
        + make_claims("blank", [None, np.nan]),
        make_claims("moving", range(5000, 5040))
        + make_claims("signs", [-900, -0.004, -0.0, 0, 0.004, 901]),
        make_claims("moving", [-5] * 70)
        + make_claims("ties", [5] * 20 + [7])
        + make_claims(None, [3]),
    ]
    for rows in batches:
        write_input_file(tmp_path, "retailer_claims", rows)
    stream_retailer_profiles(spark, str(tmp_path), workspace)
    write_input_file(
        tmp_path,
        "retailer_claims",
        make_claims("apart", [None]) + make_claims("huge", [1e15, 2e15]),
    )
    profiles_df = stream_retailer_profiles(spark, str(tmp_path), workspace)
    assert_same_rows(
        profiles_df, Results(spark, tmp_path).sql_table("retailer_profiles")
    )


def test_claim_within_known_date_range_rescores_only_its_retailer(
    spark, tmp_path, workspace
):
    rows = [row for i in range(40) for row in make_claims(f"r{i}", [5, i])]
    stream_retailer_alerts(
        spark, write_input_file(tmp_path, "retailer_claims", rows), workspace, days=0
    )
    with unreadable(tmp_path, "workspace/tables/watch_list_profiles/*/*.parquet"):
        write_input_file(tmp_path, "retailer_claims", make_claims("r7", [9e5]))
        watch_list_df = stream_retailer_alerts(spark, str(tmp_path), workspace, days=0)
    assert workspace.table("watch_list").read().count() == 41
    assert watch_list_df.orderBy(watch_list_df.anomaly_score.desc()).first()[:3] == (
        "r7",
        3,
        False,
    )


def test_chained_streams_propagate_upstream_failure(spark, workspace, configure):
    configure(TRIGGER_SETTING, "100 milliseconds")
    failing_df = (
        spark.readStream.format("rate")
        .load()
        .selectExpr("int(raise_error('broken')) AS n")
    )
    with pytest.raises(Exception, match="broken"):
        run_chained_streams(
            failing_df, lambda df: df, workspace, "doomed", lambda *args: None
        )
    assert not spark.streams.active
