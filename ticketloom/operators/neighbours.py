"""Euclidean nearest neighbours for each member, exact or approximate with a recall check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.operators.neighbour_descent import DescentSettings, approximate_nearest
from ticketloom.operators.scaling import Population
from ticketloom.operators.skew import lookup
from ticketloom.runtime import materialize

N_NEIGHBOURS = 20


def nearest_peers(
    population: Population,
    k: int = N_NEIGHBOURS,
    approx_settings: DescentSettings | None = None,
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours, excluding the member itself.

    Rows have ``neighbour_rank``, ``neighbour_id`` and ``distance``. Distances are compared at nine
    decimals, with ties broken by ascending id. Passing ``approx_settings`` enables approximate
    search, which still returns ``k`` neighbours per member with their exact distances.
    """
    id_column = population.id_column
    if population.size < 2:
        columns = (
            f"id AS {id_column}",
            "1 AS neighbour_rank",
            "id AS neighbour_id",
            "0D AS distance",
        )
        return population.members.rows.selectExpr(*columns).limit(0)

    # Duplicate profiles share one list. Fetch an extra entry in case it includes the member itself.
    if approx_settings is None:
        neighbours_df = population.index.nearest(k + 1)
    else:
        neighbours_df = _approximate_lists(population, k + 1, approx_settings)
    member_neighbours_df = _expand_lists_to_members(neighbours_df, population, k + 1)
    peers = F.slice(
        F.filter("nearest", lambda entry: entry["id"] != F.col(id_column)), 1, k
    )
    return member_neighbours_df.select(id_column, F.posexplode(peers)).select(
        id_column,
        (F.col("pos") + 1).alias("neighbour_rank"),
        F.col("col.id").alias("neighbour_id"),
        "col.distance",
    )


def _approximate_lists(
    population: Population, k: int, settings: DescentSettings
) -> DataFrame:
    """Run approximate search, falling back to exact search for points with too few neighbours."""
    approx_df = approximate_nearest(population.distinct, k, settings)
    is_incomplete = F.size("nearest") < min(k, population.distinct.size)
    if approx_df.filter(is_incomplete).isEmpty():
        return approx_df
    return approx_df.filter(~is_incomplete).union(
        population.index.nearest(k, of=approx_df.filter(is_incomplete))
    )


def _expand_lists_to_members(
    neighbours_df: DataFrame, population: Population, k: int
) -> DataFrame:
    """Return one neighbour list per member, shuffling only lists that involve duplicate profiles."""
    if population.distinct.size == population.size:
        return population.to_members(neighbours_df)
    neighbours_df = materialize(neighbours_df)
    # Ties can exclude a point from its own list, which then can't show whether it has duplicates.
    is_final = F.expr(
        "array_max(nearest.copies) = 1 AND array_contains(nearest.id, id)"
    )
    final_df = neighbours_df.filter(is_final).withColumnRenamed(
        "id", population.id_column
    )
    expanded_df = population.to_members(
        _expand_duplicate_neighbours(neighbours_df.filter(~is_final), population, k)
    )
    return final_df.unionByName(expanded_df, allowMissingColumns=True)


def _expand_duplicate_neighbours(
    neighbours_df: DataFrame, population: Population, k: int
) -> DataFrame:
    """Expand deduplicated neighbours into member ids.

    Ties are broken by id, so only the first ``k`` duplicates of each point are needed.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("id").orderBy("member"))
    first_k_df = population.copies.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k
    )
    duplicate_ids_df = first_k_df.groupBy("id").agg(
        F.collect_list("member").alias("ids")
    )
    entries_df = neighbours_df.selectExpr("id AS asker", "inline(nearest)")
    entries_df = lookup(entries_df, duplicate_ids_df, ["id"], ["asker"])
    expanded_df = entries_df.withColumn(
        "id", F.explode(F.coalesce("ids", F.array("id")))
    )
    nearest = F.sort_array(F.collect_list(F.struct("tie_class", "id", "distance")))
    return (
        expanded_df.groupBy("asker").agg(F.slice(nearest, 1, k)).toDF("id", "nearest")
    )
