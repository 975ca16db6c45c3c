"""Batch and streaming readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ticketloom.errors import MissingColumnsError
from ticketloom.sources.schemas import LOAD_TIME, OPTIONAL_COLUMNS, TABLE_SCHEMAS

FILES_PER_BATCH_SETTING = "spark.ticketloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, with_load_time: bool = False
) -> DataFrame:
    """Read a table and enforce its declared schema, optionally including ``loaded_at``."""
    path = f"{data_dir}/{name}.parquet"
    schema = {**TABLE_SCHEMAS[name], **(LOAD_TIME if with_load_time else {})}
    return _cast_to_schema(
        spark.read.schema(_resolve_read_schema(spark, path, schema)).parquet(path),
        schema,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, with_load_time: bool = False
) -> DataFrame:
    """Read a table as a file stream and enforce its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    schema = {**TABLE_SCHEMAS[name], **(LOAD_TIME if with_load_time else {})}
    reader = spark.readStream.schema(_resolve_read_schema(spark, path, schema)).option(
        "maxFilesPerTrigger",
        spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)),
    )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return _cast_to_schema(
        reader.parquet(re.sub(r"parquet$", "{parquet}", path)), schema
    )


def _resolve_read_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> str:
    """Return a DDL schema of the declared columns, using the types stored in the files.

    Required columns are checked here because Spark would silently read a missing one as nulls.
    """
    try:
        file_schema = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no input at {path}") from error
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        file_schema = schema  # The directory has no files yet.
    missing = [
        name
        for name in schema
        if name not in file_schema and name not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    return ", ".join(
        f"{name} {file_schema.get(name, dtype)}" for name, dtype in schema.items()
    )


def _cast_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
