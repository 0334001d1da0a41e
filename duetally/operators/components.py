"""Connected components of members linked directly or transitively by shared keys.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and in practice the
number of iterations is logarithmic in the length of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from duetally.operators.dedupe import add_duplicate_counts
from duetally.operators.joins import lookup
from duetally.operators.overlap import count_keys_by_side
from duetally.session import materialised


def find_linked_groups(df: DataFrame, member_col: str, key: str) -> DataFrame:
    """Return each member linked to a smaller one, with its group's smallest member as group_id.

    Members that share a key are connected only to the smallest of them, so the number of edges per
    key is linear rather than quadratic.
    """
    linked_df = add_duplicate_counts(
        df, key, member_col, how="inner", low=F.min(member_col)
    )
    return connected_components(linked_df.select(member_col, "low")).toDF(
        member_col, "group_id"
    )


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each non-root node in a two-column edge list to its component's root (smallest node)."""
    pairs_df = edge_list_df.toDF("one", "other").filter("one != other")
    edges_df = pairs_df.select(greatest("one", "other"), least("one", "other")).toDF(
        "high", "low"
    )
    edges_df = materialised(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialised(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined_df = lookup(
        edges_df, _find_min_neighbours(edges_df).toDF("low", "least"), "low"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined_df = lookup(edges_df, _find_min_neighbours(edges_df), "high", "inner")
    new_edges_df = joined_df.select(explode(array("high", "low")), "least").toDF(
        "high", "low"
    )
    return new_edges_df.filter("high != low").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a centre or a leaf of exactly one centre."""
    degrees_df = count_keys_by_side(
        {"leaf": edges_df.select("high"), "centre": edges_df.select("low")}
    )
    return degrees_df.filter("leaf > 1 OR (leaf = 1 AND centre > 0)").isEmpty()
