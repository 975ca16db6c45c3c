"""Tests for reading input tables and workbooks and ingesting them into stored tables."""

import itertools

import pyarrow as pa
import pytest

from tests.support import (
    make_arrow_table,
    column,
    day,
    write_input_file,
    game,
    nightly_timestamp,
    get_query_plan,
    sheet,
    stop_at,
    make_workbook,
)
from ticketloom.errors import MissingColumnsError, UnknownGameError
from ticketloom.plans import features, ingest
from ticketloom.sources.listing import list_files
from ticketloom.sources.readers import read_table
from ticketloom.sources.workbooks import read_workbook_folder
from ticketloom.streaming.deliveries import stream_draw_deliveries

HEADERS = ["Jackpot Date", "Draw Sales", "Jackpot"]
BASE_DATE_SERIAL = 45292


def make_delivery(delivery_id, hour, *draws):
    content = make_workbook(dict(enumerate([HEADERS, *draws], start=1)))
    timestamp = nightly_timestamp(9).replace(hour=hour)
    return dict(
        delivery_id=delivery_id,
        source_file="Heron.xlsx",
        delivered_at=timestamp,
        content=content,
    )


DELIVERIES = [
    make_delivery(
        1,
        9,
        [BASE_DATE_SERIAL + 1, 21, None],
        [BASE_DATE_SERIAL + 3, 41, 5],
        [BASE_DATE_SERIAL + 3, 42, 5],
    ),
    make_delivery(
        2,
        8,
        [BASE_DATE_SERIAL + 1, 22, 5],
        [BASE_DATE_SERIAL + 4, 51, 5],
        [BASE_DATE_SERIAL + 2, "n/a", 5],
    ),
    make_delivery(3, 8, [BASE_DATE_SERIAL + 4, 52, 5]),
    # Synthetic corrupt file.
    {**make_delivery(4, 23), "content": b"PK cut off"},
]
EXPECTED_MERGED_ROWS = [
    ("Heron", day(0), 10, 1000, None, "kept"),
    ("Heron", day(1), 21, None, 1, "replaced"),
    ("Heron", day(2), 30, 1000, None, "kept"),
    ("Heron", day(3), 42, 5, 1, "inserted"),
    ("Heron", day(4), 52, 5, 3, "inserted"),
]


@pytest.fixture
def history_dir(tmp_path):
    write_input_file(tmp_path, "game_settings", [game("Heron"), game("Stoat")])
    return write_input_file(
        tmp_path, "draw_sheet_rows", sheet("Heron", [10, 20, 30]) + sheet("heron", [7])
    )


def test_missing_input_or_columns_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.daily_sales_ingest(spark, str(tmp_path))
    incomplete = make_arrow_table("player_transactions", []).drop_columns("quantity")
    with pytest.raises(MissingColumnsError, match="quantity"):
        ingest.transactions_ingest(
            spark, write_input_file(tmp_path, "player_transactions", incomplete)
        )


def test_read_table_casts_to_schema_and_allows_missing_label(spark, tmp_path):
    claim = {
        "claim_id": "c",
        "location_id": 7,
        "calendar_date": nightly_timestamp(3),
        "claim_hour": 9,
    }
    table = pa.Table.from_pylist(
        [{**claim, "claim_amount": 5, "days_since_draw": 1, "extra": 0}]
    )
    claims_df = read_table(
        spark, write_input_file(tmp_path, "retailer_claims", table), "retailer_claims"
    )
    assert claims_df.collect() == [("c", "7", day(3), 9, 5.0, 1, None)]


def test_transactions_ingest_is_idempotent(spark, tmp_path, workspace):
    rows = [
        {"transaction_id": txn_id, "ticket_price": float("nan")} for txn_id in "aab"
    ]
    data_dir = write_input_file(tmp_path, "player_transactions", rows)
    for _ in range(2):
        ingested_df = ingest.transactions_ingest(spark, data_dir, workspace)
        actual = ingested_df.select(
            "transaction_id", "ticket_price", "times_seen"
        ).collect()
        assert sorted(actual) == [("a", None, 2), ("b", None, 1)]


def test_undated_daily_sales_are_quarantined(spark, tmp_path, workspace):
    periods = {
        "fiscal_year": 2024,
        "fiscal_quarter": 3,
        "fiscal_month": 1,
        "fiscal_week": 1,
    }
    dated = {"calendar_date": day(0), **periods}
    data_dir = write_input_file(
        tmp_path, "daily_sales", [dated, {**dated, "fiscal_week": None}, periods]
    )
    ingested_df = ingest.daily_sales_ingest(spark, data_dir, workspace)
    assert column(ingested_df, "stamps_ok") == [False, True]
    assert workspace.quarantine("daily_sales").read().count() == 1


def test_fiscal_totals_match_expected_values(spark, tmp_path):
    columns = ("calendar_date", "game_name", "game_sub_type", "total_sale_amount")
    sales = [
        (day(0), "a", "Charity", 10),
        (day(1), "b", "Charity", 20),
        (day(1), "c", None, 90),
    ]
    rows = [
        dict(zip(columns, sale)) for sale in [*sales, (day(182), "a", "Charity", 5)]
    ]
    totals_df = ingest.daily_sales_fiscal_totals(
        spark, write_input_file(tmp_path, "daily_sales", rows)
    )
    assert sorted(totals_df.collect()) == [
        (2024, 3, "Charity", 2, 2, 30, 0.25),
        (2024, 3, "unknown", 1, 1, 90, 0.75),
        (2025, 1, "Charity", 1, 1, 5, 1),
    ]


def test_undated_sheet_rows_are_quarantined(spark, tmp_path, history_dir, workspace):
    total_row = dict(
        source_file="Heron.xlsx", sheet_row=9, jackpot_date="Total", draw_sales="60"
    )
    write_input_file(tmp_path, "draw_sheet_rows", [total_row])
    assert column(ingest.draws_clean(spark, history_dir, workspace), "draw_sales") == [
        10,
        20,
        30,
    ]
    assert column(workspace.quarantine("sheet_rows").read(), "jackpot_date") == [
        "Total"
    ]


def test_logs_warning_for_games_without_source_file(spark, history_dir, caplog):
    assert ingest.draw_coverage(spark, history_dir).collect() == [
        ("Heron", 3, day(0), day(2))
    ]
    assert "without a file: Stoat" in caplog.text


def test_single_game_read_uses_partition_pruning(spark, history_dir):
    draws_df = ingest.draws_for_game(spark, history_dir, game="Heron")
    assert draws_df.count() == 3
    assert "PartitionFilters: [isnotnull(game_bucket" in get_query_plan(draws_df)
    assert "EqualTo(game_name,Heron)" in get_query_plan(draws_df)
    assert ingest.draws_for_game(spark, history_dir, game="Stoat").isEmpty()
    with pytest.raises(UnknownGameError):
        ingest.draws_for_game(spark, history_dir, game="heron")


def test_workbook_ingest_loads_valid_files_and_quarantines_invalid(
    spark, tmp_path, workspace, caplog
):
    game_names = ["Heron 5+1", "Stoat", "Cut", "Empty", "Untitled", "Absent"]
    data_dir = write_input_file(
        tmp_path, "game_settings", [game(name) for name in game_names]
    )
    valid_sheet = {
        1: ["Remark", "Jackpot", "Draw Sales", "Jackpot Date", "Jackpot"],
        2: [None, 500, 10.5, BASE_DATE_SERIAL, 999],
        4: ["late", "pending", " 20 ", "1/2/2024"],
        5: [None, 500, 30, str(BASE_DATE_SERIAL)],
        6: [None, 500, True, BASE_DATE_SERIAL],
    }
    # The malformed files are synthetic.
    files = {
        "Heron 5+1": make_workbook(valid_sheet),
        "Stoat": make_workbook(
            {1: HEADERS, 2: ["2024-01-03", "1.5E+2"]}, shared_text=True
        ),
        "Cut": make_workbook(valid_sheet)[:200],
        "Empty": b"",
        "Untitled": make_workbook({2: HEADERS, 3: [BASE_DATE_SERIAL, 1, 1]}),
        "Unlisted": make_workbook(valid_sheet),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)

    for _ in range(2):
        draws_df = ingest.draws_ingest(spark, data_dir, workspace).drop("delivery_id")
        assert sorted(draws_df.collect()) == [
            ("Heron 5+1", 2, day(0), 10.5, 500),
            ("Heron 5+1", 4, day(1), 20, None),
            ("Stoat", 2, day(2), 150, None),
        ]
    reasons = column(workspace.quarantine("workbooks").read(), "problem", "source_file")
    assert [reason.split()[0] for reason in reasons] == [
        "unreadable",
        "empty",
        "unlisted",
        "missing",
    ]
    assert column(workspace.quarantine("workbook_rows").read(), "sheet_row") == [5]
    assert "without a file: Absent" in caplog.text
    assert features.calendar_features(spark, data_dir).count() == 3


def test_interrupted_upsert_leaves_history_readable(
    spark, tmp_path, history_dir, workspace
):
    write_input_file(tmp_path, "draw_workbooks", [])
    assert ingest.draws_upsert(spark, history_dir, workspace).count() == 3
    write_input_file(tmp_path, "draw_workbooks", DELIVERIES)
    with stop_at("draw_history"):
        ingest.draws_upsert(spark, history_dir, workspace)
    assert workspace.table("draw_history").read().count() == 3
    for _ in range(2):
        assert (
            sorted(ingest.draws_upsert(spark, history_dir, workspace).collect())
            == EXPECTED_MERGED_ROWS
        )


@pytest.mark.parametrize("order", [(0, 2, 1, 3), (3, 1, 2, 0)])
def test_streaming_upsert_is_order_independent(
    spark, tmp_path, history_dir, workspace, order
):
    for batch in itertools.batched(order, 2):
        write_input_file(tmp_path, "draw_workbooks", [DELIVERIES[i] for i in batch])
        history_df = stream_draw_deliveries(spark, history_dir, workspace)
    assert sorted(history_df.collect()) == [row[:-1] for row in EXPECTED_MERGED_ROWS]
    assert column(workspace.quarantine("streamed_workbooks").read(), "delivery_id") == [
        4
    ]


def test_distributed_listing_includes_nested_and_empty_files(spark, tmp_path):
    folder = tmp_path / "in box é"
    expected = {
        "a.xlsx": 0,
        "2024/b%20 +.xlsx": 3,
        "2024/may/a.xlsx": 0,
        "2025/notes.txt": 0,
    }
    for name, size in (expected | {"_draft/c.xlsx": 0, "2024/.d.xlsx": 0}).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(bytes(size))
    files_df = list_files(spark, str(folder))
    assert "LocalTableScan" not in get_query_plan(files_df)
    actual = {
        row.path.removeprefix(f"{folder}/"): row.length for row in files_df.collect()
    }
    assert actual == expected
    assert column(list_files(spark, f"file://{folder}", recursive=False), "name") == [
        "a.xlsx"
    ]

    deliveries = (
        read_workbook_folder(spark, str(folder)).orderBy("source_file").collect()
    )
    null_sheet_flags = [(row.source_file, row.sheet is None) for row in deliveries]
    assert null_sheet_flags == [
        ("a.xlsx", True),
        ("a.xlsx", True),
        ("b%20 +.xlsx", False),
    ]
    assert len({row.delivery_id for row in deliveries if row.delivered_at}) == 3


def test_unsupported_filesystem_falls_back_to_spark_reader(
    spark, tmp_path, monkeypatch, caplog
):
    (tmp_path / "Heron.xlsx").write_bytes(DELIVERIES[0]["content"])
    monkeypatch.setattr("ticketloom.sources.folders.Folder.uri", "unheardof://folder")
    assert read_workbook_folder(spark, str(tmp_path)).count() == 1
    assert "empty workbooks will count as not delivered" in caplog.text


def test_stream_upserts_workbooks_from_watched_folder(
    spark, tmp_path, history_dir, workspace
):
    (tmp_path / "inbox" / "march").mkdir(parents=True)
    (tmp_path / "inbox" / "march" / "Heron.xlsx").write_bytes(DELIVERIES[0]["content"])
    history_df = stream_draw_deliveries(
        spark, history_dir, workspace, folder=str(tmp_path / "inbox")
    )
    assert column(history_df, "draw_sales") == [10, 21, 30, 42]
