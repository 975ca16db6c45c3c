"""Feature rows for the future dates of forecast scenarios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.operators.draw_features import (
    DRAW_FEATURES,
    finalize_features,
    with_causal_features,
)
from ticketloom.operators.draws import DRAW_ORDER, DrawHistory, with_game_settings
from ticketloom.operators.ordered import OrderedGroups
from ticketloom.operators.skew import lookup
from ticketloom.runtime import repartition_by_keys

HISTORY_DRAWS = 30


def recent_draws(history: DrawHistory, n_draws: int = HISTORY_DRAWS) -> DataFrame:
    """Return one row per game with its settings and latest draws (``recent``, oldest first)."""
    recency_rank = F.row_number().over(
        Window.partitionBy("game_name").orderBy(*map(F.desc, DRAW_ORDER))
    )
    # Spark applies this limit in each task before the shuffle, so long histories cause no skew.
    latest_draws = history.draws.withColumn("age", recency_rank).filter(
        F.col("age") <= n_draws
    )
    draw = F.struct(*DRAW_ORDER, "draw_sales", "jackpot_amount")
    recent_by_game = latest_draws.groupBy("game_name").agg(
        F.sort_array(F.collect_list(draw)).alias("recent")
    )
    return with_game_settings(recent_by_game, history.settings)


def build_scenario_features(
    requests: DataFrame, recent_by_game: DataFrame
) -> DataFrame:
    """Build ``step``, ``forecast_date`` and features for each valid request and future day.

    Each request gets its own short series: the game's ``recent_draws``, then one row per day with
    the requested jackpot and sales of 0. The series are keyed by request to avoid skew from popular
    games, and use the same feature code as training rows. Null features are filled with 0.
    """
    future_draws = F.expr("""transform(sequence(1, horizon_days), day -> struct(
            date_add(last_date, day) AS draw_date, 0 AS sheet_row, 0D AS draw_sales, jackpot_amount
        ))""")
    requests_with_history = lookup(
        requests,
        recent_by_game,
        ["game_name"],
        ["request_id"],
        "inner",
        recent_by_game.count(),
    )
    scenario_draws = (
        repartition_by_keys(requests_with_history, "request_id")
        .withColumn("last_date", F.element_at("recent.draw_date", -1))
        .withColumn("day", F.explode(F.concat("recent", future_draws)))
        .drop("recent", "jackpot_amount")
        .select("*", "day.*")
    )
    series = with_causal_features(
        OrderedGroups.of(scenario_draws, ["request_id"], DRAW_ORDER, split=False)
    )
    return (
        finalize_features(series.rows, series.keys, split=False)
        .filter("draw_date > last_date")
        .selectExpr(
            "request_id",
            "datediff(draw_date, last_date) AS step",
            "draw_date AS forecast_date",
            "game_name",
            "horizon_days",
            "jackpot_amount",
            *(f"coalesce({name}, 0D) AS {name}" for name in DRAW_FEATURES),
        )
    )
