"""Helpers for building small inputs and comparing results."""

import datetime
import io
import itertools
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.scaling import Population
from ticketloom.plans.definitions import sql_for
from ticketloom.session import build_session
from ticketloom.sources.folders import Folder
from ticketloom.sources.schemas import LOAD_TIME, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}
_file_counter = itertools.count()


def start_session() -> SparkSession:
    """Start a SparkSession tuned for many small jobs: few partitions and C1-only JIT compilation."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ticketloom-"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g "
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
    }
    return build_session("local[*]", settings)


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


class Results:
    """Runs jobs and SQL queries against one data directory and caches the job results."""

    def __init__(self, spark: SparkSession, data_dir: str | Path) -> None:
        self.spark, self.data_dir = spark, str(data_dir)
        self._runs: dict[Callable, Future] = {}

    def prepare(self, *jobs: Callable) -> "Results":
        """Run jobs concurrently. A job's exception is raised when its result is accessed."""
        with ThreadPoolExecutor(6) as pool:
            for job in jobs:
                if job not in self._runs:
                    self._runs[job] = pool.submit(self._run, job)
            wait(self._runs.values())
        return self

    def table(self, job: Callable) -> pa.Table:
        return self.prepare(job)._runs[job].result()

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        return sort_rows(self.table(job))

    def sql_table(self, name: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.data_dir).glob("*.parquet"):
                if path.stem in TABLE_SCHEMAS:
                    connection.register(path.stem, pq.read_table(path))
            return connection.sql(sql_for(name)).to_arrow_table()

    def sql(self, name: str) -> pd.DataFrame:
        return sort_rows(self.sql_table(name))

    def _run(self, job: Callable) -> pa.Table:
        return job(self.spark, self.data_dir).toArrow()


def sort_rows(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Return a pandas DataFrame sorted by all non-nested columns, floating-point columns last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), rtol=1e-9, atol=1e-8
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*order_by or [name]).collect()]


def get_query_plan(df: DataFrame) -> str:
    with mock.patch("sys.stdout", io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def day(day_offset: int) -> datetime.date:
    """Return the date ``day_offset`` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=int(day_offset))


def nightly_timestamp(day_offset: int) -> datetime.datetime:
    return datetime.datetime.combine(day(day_offset), datetime.time(2))


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = {**TABLE_SCHEMAS[name], **LOAD_TIME}
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows).select(list(TABLE_SCHEMAS[name]))
    )


def write_input_file(
    data_dir: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> str:
    """Append a Parquet part file to an input table and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{next(_file_counter):05d}.parquet")
    return str(data_dir)


def copy_tables(source_dir: str, data_dir: Path, *names: str) -> str:
    for name in names:
        write_input_file(data_dir, name, pq.read_table(f"{source_dir}/{name}.parquet"))
    return str(data_dir)


def game(name: str = "Heron", **settings: object) -> dict:
    return {"game_name": name, "source_file": f"{name}.xlsx", **settings}


def sheet(
    name: str, sales: Sequence, jackpots: Sequence | None = None, every: int = 1
) -> list:
    """Build the sheet rows for a game whose draws are ``every`` days apart."""
    jackpots = [1000] * len(sales) if jackpots is None else jackpots
    return [
        {
            "source_file": f"{name}.xlsx",
            "sheet_row": index + 2,
            "jackpot_date": str(day(index * every)),
            "draw_sales": str(amount),
            "jackpot": str(jackpot),
        }
        for index, (amount, jackpot) in enumerate(zip(sales, jackpots))
    ]


def make_workbook(rows: Mapping[int, Sequence], shared_text: bool = False) -> bytes:
    """Build an xlsx file with ``rows`` in its first sheet. ``sheet1.xml`` is an empty decoy."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared_text:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(number: int) -> str:
        cells = (
            render_cell(f"{col}{number}", value)
            for col, value in zip("ABCDEF", rows[number])
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    body = "".join(map(render_row, rows))
    parts = {
        "workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="b"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<all><link Id="b" Target="worksheets/sheet2.xml"/></all>',
        "worksheets/sheet1.xml": "<worksheet><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet><sheetData>{body}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def make_population(
    spark: SparkSession, values: np.ndarray
) -> tuple[Population, np.ndarray]:
    """Return a population whose IDs sort in ``values`` row order, and its standardized values."""
    features = [f"x{index}" for index in range(values.shape[1])]
    ids = [f"m{index:05d}" for index in range(len(values))]
    table = pa.table({"member": ids, **dict(zip(features, values.T.astype(float)))})
    population = Population(spark.createDataFrame(table), "member", features)
    return (
        population,
        (values - population.scaling.means) / population.scaling.deviations,
    )


@contextmanager
def stop_at(table: str, committed: bool = False, spared: int = 0) -> Iterator[None]:
    """Inject and expect a failure just before a commit to ``table``, or just after if ``committed``.

    The first ``spared`` commits succeed.
    """
    write_text = Folder.write_text
    commit_counter = itertools.count()

    def write_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}") and name.endswith(
            "_schema.json"
        )
        should_fail = should_fail and next(commit_counter) >= spared
        if committed or not should_fail:
            write_text(folder, name, text)
        if should_fail:
            raise OSError("the job was stopped")

    with mock.patch.object(Folder, "write_text", write_or_fail):
        with pytest.raises(Exception, match="the job was stopped"):
            yield
