"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from garoa.session import checkpoint_reliably, materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        least("one", "other"), greatest("one", "other")
    ).toDF("one", "other")
    return canonical_edges.filter(col("one") != col("other")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    endpoints = edges.select(
        explode(array("one", "other")).alias("node"),
        when(hash_node("one") < hash_node("other"), col("one"))
        .otherwise(col("other"))
        .alias("winner"),
    )
    return endpoints.groupBy("node").agg(
        min_by("winner", hash_node("winner")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined_df = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def label_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each node ID in ``column`` with the ID of its component's representative.

    Node IDs are 64-bit integers, and ``edges`` has the columns ``one`` and ``other``. Each
    iteration contracts every node into an adjacent representative, shrinking the graph by a
    constant factor. The iteration count is therefore logarithmic in component size, even for a
    path graph, and no task has to hold an entire component.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        representatives = checkpoint_reliably(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(representatives)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "one", representatives),
                    "other",
                    representatives,
                )
            )
        )
    if not mappings:
        return df
    final_mapping = mappings.pop()
    for representatives in reversed(mappings):
        final_mapping = _relabel_nodes(representatives, "leader", final_mapping)
    return _relabel_nodes(df, column, final_mapping)
