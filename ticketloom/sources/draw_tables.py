"""Draw storage: a table optimized for per-game reads, and a history upserted from deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.draws import history_versions, winning_versions
from ticketloom.sources.tables import Table
from ticketloom.sources.workspace import Workspace

# Partitioning by game would create a small file per game, so games are hashed into buckets.
_NUM_GAME_BUCKETS = 16


class DrawTable:
    """Draws bucketed and sorted so reading a game scans one partition and skips most row groups."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._table = workspace.table(
            name, arrange=_partition_by_game, partition_by=["game_bucket"]
        )

    def replace(self, draws: DataFrame) -> "DrawTable":
        """Replace the table's contents with ``draws``."""
        self._table.replace(draws)
        return self

    def read(self, game: str | None = None) -> DataFrame:
        """Read the draws, optionally filtered to one ``game``."""
        draws = self._table.read()
        if game is not None:
            bucket_filter = F.col("game_bucket") == _game_bucket(F.lit(game))
            draws = draws.filter(bucket_filter & (F.col("game_name") == game))
        return draws.drop("game_bucket")


def get_or_create_history_table(
    workspace: Workspace, manual_history: DataFrame
) -> Table:
    """Return the history table (one row per game and date), seeded once from ``manual_history``."""
    table = workspace.table("draw_history", merge=winning_versions)
    return table.replace(history_versions(manual_history), token="hand-kept history")


def _game_bucket(game_name: Column | str) -> Column:
    return F.pmod(F.xxhash64(game_name), F.lit(_NUM_GAME_BUCKETS)).cast("int")


def _partition_by_game(draws: DataFrame) -> DataFrame:
    bucketed = draws.withColumn("game_bucket", _game_bucket("game_name"))
    # Unlike repartition, the rebalance hint splits a skewed bucket across several write tasks.
    rebalanced = bucketed.hint("rebalance", "game_bucket")
    return rebalanced.sortWithinPartitions("game_bucket", "game_name", "draw_date")
