"""Tests that jobs match their reference SQL on both sample and deliberately corrupted data."""

from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import Results, assert_same_rows, write_input_file
from ticketloom.cli import JOBS
from ticketloom.operators.cell_tree import CELL_ROWS_SETTING
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING
from ticketloom.sources.schemas import TABLE_SCHEMAS

JOBS_WITH_SQL = [
    name
    for name in JOBS
    if (files("ticketloom.plans") / "sql" / f"{name}.sql").is_file()
]

RECORD_ID_COLUMNS = {"transaction_id", "claim_id", "request_id"}
NON_NULL_COLUMNS = {"source_file", "sheet_row", "loaded_at", *RECORD_ID_COLUMNS}
HOT_KEYS = {"player_id": "P000000007", "location_id": "LOC_0000007"}


def inject_dirty_data(
    table: pa.Table, rng: np.random.Generator, may_repeat: bool
) -> pa.Table:
    """Inject synthetic nulls, NaNs, infinities, duplicates and a hot key (a third of the rows)."""
    if table.column_names[0] in RECORD_ID_COLUMNS:
        # Redelivered records must be exact duplicates, so add them only after injecting faults.
        table = table.take(np.unique(table[0], return_index=True)[1])
    for col_index, field in enumerate(table.schema):
        if field.name in NON_NULL_COLUMNS:
            continue
        faults = [(None, 0.03)]
        if field.name in HOT_KEYS:
            faults.append((HOT_KEYS[field.name], 1 / 3))
        if pa.types.is_floating(field.type):
            faults += [(np.nan, 0.01), (np.inf, 0.01), (-np.inf, 0.01), (-12.345, 0.01)]
        values = table[col_index]
        for fault_value, probability in faults:
            mask = rng.random(len(table)) < probability
            values = pc.if_else(mask, pa.scalar(fault_value, field.type), values)
        table = table.set_column(col_index, field.name, values)
    duplicate_indices = rng.integers(
        len(table), size=len(table) // 10 if may_repeat else 0
    )
    return table.take(
        rng.permutation(np.append(np.arange(len(table)), duplicate_indices))
    )


@pytest.fixture(scope="module")
def clean(sample) -> Results:
    return sample.prepare(*(JOBS[name] for name in JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def damaged(spark, small_dir, tmp_path_factory) -> Results:
    """Run jobs on dirty data with limits that force split groups, no broadcasts and many cells."""
    data_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(3)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name not in ("game_settings", "draw_workbooks"):
            table = inject_dirty_data(table, rng, may_repeat=name != "draw_sheet_rows")
        write_input_file(data_dir, name, table)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "17")
    session.conf.set(CELL_ROWS_SETTING, "4")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return Results(session, data_dir).prepare(*(JOBS[name] for name in JOBS_WITH_SQL))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(clean, name):
    assert_same_rows(clean.table(JOBS[name]), clean.sql_table(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_dirty_and_skewed_data(damaged, name):
    assert_same_rows(damaged.table(JOBS[name]), damaged.sql_table(name))
