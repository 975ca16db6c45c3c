"""Jobs that load raw input into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.draws import (
    clean_draws,
    delivered_draws,
    delivery_versions,
    describe_versions,
    games_without_file,
    summarize_coverage,
    undated_rows,
    with_game_name,
)
from ticketloom.operators.records import (
    deduplicate_records,
    recompute_fiscal_columns,
    total_by_fiscal_quarter,
)
from ticketloom.operators.weekly import WeeklySales
from ticketloom.plans.inputs import load_draws, require_game, warn_about_games
from ticketloom.runtime import materialize, run_concurrently
from ticketloom.sources.draw_tables import DrawTable, get_or_create_history_table
from ticketloom.sources.readers import read_table
from ticketloom.sources.workbooks import (
    parse_workbooks,
    read_workbook_folder,
    get_invalid_files,
)
from ticketloom.sources.workspace import Workspace

DEFAULT_GAME = "Grand Marmot"

_MISSING_FILE_WARNING = "listed games without a file"


def draws_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load the per-game workbooks in ``folder`` (default: ``data_dir``) into one draws table."""
    workbooks = read_workbook_folder(spark, folder or data_dir)
    settings = read_table(spark, data_dir, "game_settings")
    return ingest_workbooks(workbooks, settings, workspace or Workspace(spark))


def ingest_workbooks(
    workbooks: DataFrame, settings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the previous load with the draws from all valid workbooks, and return them.

    Invalid files and undated rows are quarantined. A warning is logged for games without a file.
    """
    cells = materialize(parse_workbooks(workbooks, settings))
    table = DrawTable(workspace, "delivered_draws")
    run_concurrently(
        workspace.spark,
        lambda: table.replace(delivered_draws(cells)),
        lambda: workspace.quarantine("workbooks").replace(get_invalid_files(cells)),
        lambda: workspace.quarantine("workbook_rows").replace(undated_rows(cells)),
        lambda: warn_about_games(
            games_without_file(settings, cells), _MISSING_FILE_WARNING
        ),
    )
    return table.read().drop("delivered_at")


def draws_clean(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Parse manually entered sheet rows into typed draws; quarantine rows without a valid date."""
    workspace = workspace or Workspace(spark)
    sheet_rows = read_table(spark, data_dir, "draw_sheet_rows")
    settings = read_table(spark, data_dir, "game_settings")
    workspace.quarantine("sheet_rows").replace(
        undated_rows(with_game_name(sheet_rows, settings))
    )
    return clean_draws(sheet_rows, settings)


def draw_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the draw count and date range for each game."""
    sheet_rows = read_table(spark, data_dir, "draw_sheet_rows")
    settings = read_table(spark, data_dir, "game_settings")
    warn_about_games(games_without_file(settings, sheet_rows), _MISSING_FILE_WARNING)
    return summarize_coverage(clean_draws(sheet_rows, settings))


def draws_for_game(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    game: str = DEFAULT_GAME,
) -> DataFrame:
    """Store the draw history by game and read back one game. Raise if ``game`` is unknown."""
    history = load_draws(spark, data_dir)
    require_game(history.settings, game)
    return (
        DrawTable(workspace or Workspace(spark), "draws")
        .replace(history.draws)
        .read(game)
    )


def draws_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the draws from delivered workbooks into the stored history."""
    history = load_draws(spark, data_dir)
    history_table = get_or_create_history_table(
        workspace or Workspace(spark), history.draws
    )
    cells = parse_workbooks(
        read_table(spark, data_dir, "draw_workbooks"), history.settings
    )
    return describe_versions(
        history_table.upsert(delivery_versions(delivered_draws(cells))).read()
    )


def transactions_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate and store player transactions."""
    transactions = read_table(
        spark, data_dir, "player_transactions", with_load_time=True
    )
    deduplicated = deduplicate_records(transactions.drop("loaded_at"))
    return (workspace or Workspace(spark)).store("transactions", deduplicated)


def claims_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate and store prize claims."""
    claims = read_table(spark, data_dir, "retailer_claims", with_load_time=True)
    deduplicated = deduplicate_records(claims.drop("loaded_at"))
    return (workspace or Workspace(spark)).store("claims", deduplicated)


def location_panel(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load weekly sales into a panel with one row per location and week index."""
    sales = read_table(spark, data_dir, "location_weekly_sales", with_load_time=True)
    return (workspace or Workspace(spark)).store(
        "location_panel", WeeklySales.of(sales).panel()
    )


def daily_sales_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load daily game revenue, validate its fiscal columns, and quarantine rows with null dates."""
    workspace = workspace or Workspace(spark)
    daily_sales = read_table(spark, data_dir, "daily_sales")
    stored_sales, _ = run_concurrently(
        spark,
        lambda: workspace.store("daily_sales", recompute_fiscal_columns(daily_sales)),
        lambda: workspace.quarantine("daily_sales").replace(
            daily_sales.filter("calendar_date IS NULL")
        ),
    )
    return stored_sales


def daily_sales_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and product mix by fiscal quarter and game type."""
    return total_by_fiscal_quarter(
        recompute_fiscal_columns(read_table(spark, data_dir, "daily_sales"))
    )
