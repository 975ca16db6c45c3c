"""Input loaders and helpers shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ticketloom.errors import UnknownGameError
from ticketloom.operators.draws import DRAW_COLUMNS, DrawHistory, delivered_draws
from ticketloom.operators.players import PLAYER_FEATURES, build_player_profiles
from ticketloom.operators.retailers import build_retailer_profiles
from ticketloom.operators.scaling import Population
from ticketloom.operators.splits import build_fold_features
from ticketloom.operators.weekly import WeeklySales
from ticketloom.runtime import materialize
from ticketloom.sources.folders import Folder
from ticketloom.sources.readers import read_table
from ticketloom.sources.schemas import RETAILER_FEATURES
from ticketloom.sources.workbooks import parse_workbooks, read_workbook_folder

logger = logging.getLogger(__name__)

_MAX_NAMES_PER_WARNING = 20


def load_draws(
    spark: SparkSession, data_dir: str, game: str | None = None
) -> DrawHistory:
    """Load the draw history, optionally filtered to one game.

    Reads ``draw_sheet_rows``, falling back to the workbooks in ``data_dir`` if it is missing.
    """
    settings = read_table(spark, data_dir, "game_settings")
    if game is not None:
        settings = require_game(settings, game)
    try:
        return DrawHistory.from_sheets(
            read_table(spark, data_dir, "draw_sheet_rows"), settings
        )
    except FileNotFoundError:
        if not any(Folder(spark, data_dir).children("*.xlsx")):
            raise
    cells = parse_workbooks(
        read_workbook_folder(spark, data_dir, recursive=False), settings
    )
    return DrawHistory(
        materialize(delivered_draws(cells).select(*DRAW_COLUMNS)), settings
    )


def load_folds(
    spark: SparkSession, data_dir: str, game: str | None = None
) -> DataFrame:
    """Build and materialize the cross-validation fold features, optionally for one game."""
    return materialize(build_fold_features(load_draws(spark, data_dir, game)))


def require_game(settings: DataFrame, game: str) -> DataFrame:
    """Return the settings for ``game`` (exact name match), or raise ``UnknownGameError``."""
    game_settings = settings.filter(settings.game_name == game)
    if game_settings.isEmpty():
        raise UnknownGameError(f"the game settings list no game named {game!r}")
    return game_settings


def load_weekly_sales(spark: SparkSession, data_dir: str) -> WeeklySales:
    """Load weekly location sales along with the system-wide series."""
    return WeeklySales.of(read_table(spark, data_dir, "location_weekly_sales"))


def build_player_population(transactions: DataFrame) -> Population:
    """Build scaled feature profiles for all players."""
    return Population(build_player_profiles(transactions), "player_id", PLAYER_FEATURES)


def build_retailer_population(claims: DataFrame) -> Population:
    """Build scaled feature profiles for all retailers."""
    return Population(build_retailer_profiles(claims), "location_id", RETAILER_FEATURES)


def warn_about_games(games: DataFrame, message: str) -> None:
    """Log one warning listing the first few game names, unless ``games`` is empty."""
    rows = (
        games.select("game_name").orderBy("game_name").head(_MAX_NAMES_PER_WARNING + 1)
    )
    if rows:
        names = ", ".join(row.game_name for row in rows[:_MAX_NAMES_PER_WARNING])
        suffix = " and more" if len(rows) > _MAX_NAMES_PER_WARNING else ""
        logger.warning("%s: %s%s", message, names, suffix)
