"""Discover draw workbooks and parse them in parallel into rows of raw cell text."""

import io
import logging
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.errors import UnlistableFolderError
from ticketloom.operators.draws import with_game_name
from ticketloom.sources.listing import list_files

logger = logging.getLogger(__name__)

# Required headers in row 1, mapped to their output column names.
HEADER_TO_COLUMN = {
    "Jackpot Date": "jackpot_date",
    "Draw Sales": "draw_sales",
    "Jackpot": "jackpot",
}

_FOLDER_READ_OPTIONS = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}
_DELIVERY_COLUMNS = ("delivery_id", "source_file", "delivered_at", "game_name")
_SHEET_SCHEMA = (
    "struct<problem: string, rows: array<struct<sheet_row: int, jackpot_date: string, "
    "draw_sales: string, jackpot: string, date_is_number: boolean>>>"
)
_ARROW_ROW_TYPE = pa.struct(
    {"sheet_row": pa.int32()}
    | dict.fromkeys(HEADER_TO_COLUMN.values(), pa.string())
    | {"date_is_number": pa.bool_()}
)
_ARROW_SHEET_TYPE = pa.struct(
    {"problem": pa.string(), "rows": pa.list_(_ARROW_ROW_TYPE)}
)
_MAX_SHEET_ROWS = 2**20
_NO_CONTENT_REASON = "empty or missing file"
_MISSING_CELL = (None, False)


def read_workbook_folder(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Read each xlsx file under ``folder`` as a delivery row with a parsed ``sheet`` column.

    By default, ``source_file`` is the file name, ``delivered_at`` is the modification time and
    ``delivery_id`` is a hash of the path. A ``manifest`` can supply these three values for each
    ``file_name`` instead. Files that are empty, or in the manifest but missing, have a null sheet.
    Files are parsed in the scan tasks, so their binary content is never shuffled.
    """
    scan_path = folder if recursive else f"{folder}/*.xlsx"
    deliveries = _with_parsed_sheet(
        _as_deliveries(spark.read.load(scan_path, "binaryFile", **_FOLDER_READ_OPTIONS))
    )
    if manifest is not None:
        sheets = deliveries.selectExpr("source_file AS file_name", "sheet")
        return manifest.join(sheets, "file_name", "left").drop("file_name")

    # The binaryFile scan skips empty files, so get them from a directory listing.
    try:
        file_listing = list_files(spark, folder, recursive)
    except UnlistableFolderError as error:
        logger.warning("empty workbooks will count as not delivered: %s", error)
        return deliveries
    empty_files = file_listing.filter(
        "length = 0 AND endswith(name, '.xlsx')"
    ).selectExpr(
        "xxhash64(path) AS delivery_id",
        "name AS source_file",
        "CAST(modified_at AS timestamp_ntz) AS delivered_at",
    )
    return deliveries.unionByName(empty_files, allowMissingColumns=True)


def stream_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty xlsx files arriving under ``folder`` as unparsed delivery rows."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    return _as_deliveries(
        spark.readStream.load(folder, "binaryFile", file_schema, **_FOLDER_READ_OPTIONS)
    )


def parse_workbooks(workbooks: DataFrame, settings: DataFrame) -> DataFrame:
    """Explode each delivery into its sheet rows, with the game name and three raw cell values.

    A file that is not listed in ``settings``, is unreadable or lacks a required header produces a
    single row with ``problem`` set.
    """
    parsed = with_game_name(_with_parsed_sheet(workbooks), settings, "left")
    error_reason = (
        F.when(F.col("game_name").isNull(), "unlisted file name")
        .when(F.col("sheet").isNull(), _NO_CONTENT_REASON)
        .otherwise(F.col("sheet.problem"))
    )
    rows = F.when(error_reason.isNull(), F.col("sheet.rows"))
    return parsed.select(
        *_DELIVERY_COLUMNS, error_reason.alias("problem"), F.inline_outer(rows)
    )


def get_invalid_files(parsed_rows: DataFrame) -> DataFrame:
    """Return the invalid deliveries from ``parse_workbooks`` output, with the error reason."""
    return parsed_rows.filter(F.col("problem").isNotNull()).select(
        *_DELIVERY_COLUMNS, "problem"
    )


def _with_parsed_sheet(workbooks: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column, if present, with a parsed ``sheet`` column."""
    if "content" not in workbooks.columns:
        return workbooks

    @F.arrow_udf(_SHEET_SCHEMA)
    def read_sheets(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_read_sheet(content.as_py()) for content in contents], _ARROW_SHEET_TYPE
        )

    return workbooks.withColumn("sheet", read_sheets("content")).drop("content")


def _as_deliveries(files: DataFrame) -> DataFrame:
    uri = "_metadata.file_path"
    return files.selectExpr(
        f"xxhash64(regexp_replace({uri}, ':/+', ':/')) AS delivery_id",
        f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B')) AS source_file",
        "CAST(modificationTime AS timestamp_ntz) AS delivered_at",
        "content",
    )


def _read_sheet(content: bytes | None) -> dict[str, object]:
    if not content:
        return {"problem": _NO_CONTENT_REASON}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet = dict(_iter_first_sheet_rows(archive))
    # Corrupt archives raise many exception types, and one bad file must not fail the job.
    except Exception as error:
        return {"problem": f"unreadable file: {error!r}"}

    header_to_index: dict[str | None, int] = {}
    for column, (text, _) in sorted(sheet.pop(1, {}).items()):
        header_to_index.setdefault(text, column)
    missing = [header for header in HEADER_TO_COLUMN if header not in header_to_index]
    if missing:
        return {"problem": f"missing headings: {', '.join(missing)}"}
    rows = []
    for row_number, cells in sheet.items():
        date, sales, jackpot = (
            cells.get(header_to_index[name], _MISSING_CELL) for name in HEADER_TO_COLUMN
        )
        rows.append((row_number, date[0], sales[0], jackpot[0], date[1]))
    return {"rows": rows}


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """Yield ``(row_number, {column: (text, is_numeric)})`` for each row of the first sheet."""

    def read_xml_part(target: str) -> ElementTree.Element:
        name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return ElementTree.fromstring(archive.read(name))

    first_sheet = read_xml_part("workbook.xml").find("{*}sheets/{*}sheet")
    (relationship_id,) = (
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    targets = {
        entry.get("Id"): entry.get("Target")
        for entry in read_xml_part("_rels/workbook.xml.rels")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [_extract_rich_text(item) for item in read_xml_part("sharedStrings.xml")]
        if has_shared_strings
        else []
    )

    row_number = 0
    for row in read_xml_part(targets[relationship_id]).iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_SHEET_ROWS:
            raise ValueError(f"row number {row_number} is outside the sheet")
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _parse_cell(cell, shared_strings)
        yield row_number, cells


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str | None, bool]:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return (
            "".join(_extract_rich_text(item) for item in cell.iterfind("{*}is")),
            False,
        )
    if not raw_value or cell_type in ("b", "e"):
        return _MISSING_CELL
    if cell_type == "d":
        return raw_value.partition("T")[0], False
    return (
        shared_strings[int(raw_value)] if cell_type == "s" else raw_value
    ), cell_type == "n"


def _extract_rich_text(item: ElementTree.Element) -> str:
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(node.text or "" for node in text_nodes)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in filter(str.isalpha, address.upper()):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
