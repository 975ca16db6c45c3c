"""Parse spreadsheet rows into typed draws and merge deliveries into a deduplicated history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.cells import parse_amount, date_from_excel_serial, parse_date
from ticketloom.operators.ordered import OrderedGroups, has_large_group
from ticketloom.operators.skew import lookup

DRAW_COLUMNS = ("game_name", "sheet_row", "draw_date", "draw_sales", "jackpot_amount")
DRAW_ORDER = ("draw_date", "sheet_row")

# Deduplication keeps the highest value of this sort key. History rows have null delivery columns,
# which sort first, so any delivery overrides them.
_PRECEDENCE = ("delivered_at", "delivery_id", "sheet_row")


@dataclass(frozen=True)
class DrawHistory:
    """Typed ``draws``, per-game ``settings`` and, optionally, the source ``sheet_rows``."""

    draws: DataFrame
    settings: DataFrame
    sheet_rows: DataFrame | None = None

    @classmethod
    def from_sheets(cls, sheet_rows: DataFrame, settings: DataFrame) -> "DrawHistory":
        """Build the draw history from manually maintained sheets."""
        return cls(clean_draws(sheet_rows, settings), settings, sheet_rows)

    def has_long_game(self) -> bool:
        """Return whether any game may have too many rows for one task.

        Counts the raw sheet rows when available to avoid parsing them.
        """
        if self.sheet_rows is None:
            return has_large_group(self.draws, ["game_name"])
        return has_large_group(self.sheet_rows, ["source_file"])

    def series(self, with_settings: bool = True) -> OrderedGroups:
        """Return each game's draws in draw order. Rows with the same date are not deduplicated."""
        df = (
            with_game_settings(self.draws, self.settings)
            if with_settings
            else self.draws
        )
        return OrderedGroups.of(df, ["game_name"], DRAW_ORDER, self.has_long_game())


def with_game_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each game's jackpot settings and draw days.

    Unconfigured games get nulls, which are treated as the defaults.
    """
    return _join_settings(df, settings.drop("source_file"), "game_name", "left")


def with_game_name(df: DataFrame, settings: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``game_name`` by joining to the settings on ``source_file``."""
    return _join_settings(
        df, settings.select("source_file", "game_name"), "source_file", how
    )


def clean_draws(sheet_rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Parse configured files into typed draws, keeping rows with a valid date and sales amount."""
    return _parse_draws(with_game_name(sheet_rows, settings)).select(*DRAW_COLUMNS)


def delivered_draws(raw_df: DataFrame) -> DataFrame:
    """Parse valid workbook rows into typed draws with their delivery metadata."""
    return _parse_draws(raw_df).select("delivery_id", "delivered_at", *DRAW_COLUMNS)


def undated_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw sheet or workbook rows whose date cannot be parsed."""
    return raw_df.filter(F.col("sheet_row").isNotNull() & _draw_date(raw_df).isNull())


def games_without_file(settings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the configured games whose ``source_file`` is missing from ``files``."""
    source_files = files.select("source_file").distinct()
    return settings.join(source_files, "source_file", "left_anti").select("game_name")


def summarize_coverage(draws: DataFrame) -> DataFrame:
    """Return the draw count and date range for each game."""
    return draws.groupBy("game_name").agg(
        F.count("*").alias("n_draws"),
        F.min("draw_date").alias("first_date"),
        F.max("draw_date").alias("last_date"),
    )


def history_versions(draws: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained history to one version per game and date."""
    lineage_columns = {
        "delivered_at": F.lit(None).cast("timestamp_ntz"),
        "delivery_id": F.lit(None).cast("bigint"),
        "in_history": F.lit(True),
    }
    return winning_versions(draws.withColumns(lineage_columns))


def delivery_versions(delivered_df: DataFrame) -> DataFrame:
    """Deduplicate delivered draws to one version per game and date."""
    return winning_versions(delivered_df.withColumn("in_history", F.lit(False)))


def winning_versions(versions: DataFrame) -> DataFrame:
    """Keep the highest-precedence version for each game and date.

    The precedence columns are retained, so merging is idempotent and order-independent.
    """
    latest_versions = versions.groupBy("game_name", "draw_date").agg(
        F.max(F.struct(*_PRECEDENCE, "draw_sales", "jackpot_amount")).alias("winner"),
        F.bool_or("in_history").alias("in_history"),
    )
    return latest_versions.select("game_name", "draw_date", "winner.*", "in_history")


def describe_versions(latest_versions: DataFrame) -> DataFrame:
    """Return the merged history with each row's upsert ``action``: kept, replaced or inserted."""
    action = (
        F.when(F.col("delivery_id").isNull(), "kept")
        .when(F.col("in_history"), "replaced")
        .otherwise("inserted")
    )
    return latest_versions.withColumn("action", action).select(
        "game_name",
        "draw_date",
        "draw_sales",
        "jackpot_amount",
        "delivery_id",
        "action",
    )


def _join_settings(
    df: DataFrame, settings: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join the settings with a skew-aware lookup, since one game or file may have most rows."""
    return lookup(df, settings, [join_key], df.columns, how, settings.count())


def _draw_date(raw_df: DataFrame) -> Column:
    """Parse the draw date from text or, for numeric workbook cells, an Excel serial number."""
    text_date = parse_date("jackpot_date")
    if "date_is_number" not in raw_df.columns:
        return text_date
    serial_date = date_from_excel_serial(parse_amount("jackpot_date"))
    return F.when(F.col("date_is_number"), serial_date).otherwise(text_date)


def _parse_draws(raw_df: DataFrame) -> DataFrame:
    parsed_fields = F.struct(
        _draw_date(raw_df).alias("draw_date"),
        parse_amount("draw_sales").alias("draw_sales"),
        parse_amount("jackpot").alias("jackpot_amount"),
    )
    # The explode blocks predicate pushdown, so each cell is parsed once rather than per filter.
    return (
        raw_df.withColumn("typed", F.explode(F.array(parsed_fields)))
        .drop("draw_sales")
        .select("*", "typed.*")
        .filter(F.col("draw_date").isNotNull() & F.col("draw_sales").isNotNull())
    )
