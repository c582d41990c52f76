"""Connected components by alternating small-star and large-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014. The number of
iterations is logarithmic in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.skew import with_group_aggregates
from playtally.scratch import checkpointed

ROWS_PER_SALT = 250_000

# A step can map many edges to the same pair of nodes. Salting on each edge's previous endpoints
# still distributes those duplicates across tasks.
_ORIGIN_EXPR = "hash(high, low) AS origin"


def _with_min_member(
    edges: DataFrame, key: str, member_col: str, salts: int
) -> DataFrame:
    return with_group_aggregates(
        edges, key, ["origin"], {"least": (F.min, member_col)}, salts
    )


def _small_star(edges: DataFrame, salts: int) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    deduped = (
        _with_min_member(edges, "high", "low", salts)
        .select("high", "low", "least")
        .distinct()
    )
    return deduped.selectExpr("*", _ORIGIN_EXPR).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "origin",
        "low != least AS moved",
    )


def _large_star(edges: DataFrame, salts: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))",
        "origin",
        "moved",
    )
    ascending_edges = _with_min_member(bidirectional, "node", "other", salts).filter(
        "other > node"
    )
    return ascending_edges.selectExpr(
        "other AS high",
        "least(least, node) AS low",
        "origin",
        "moved OR least < node AS moved",
    )


def connected_components(
    edges: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return one edge from each node to its root, the minimum node of its component.

    Input edges must satisfy ``high > low``. A root never appears as ``high`` in the result. Each
    node's edges are salted across one task per ``rows_per_salt`` edges in the graph.
    """
    edges = checkpointed(edges.selectExpr("high", "low", _ORIGIN_EXPR, "true AS moved"))
    while True:
        edge_count, moved_count = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not moved_count:
            return edges.select("high", "low")
        salts = 1 + edge_count // rows_per_salt
        edges = checkpointed(_large_star(_small_star(edges, salts), salts))


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with ``new_edges`` between its roots.

    Only the new edges are processed iteratively. Existing members are reassigned to their new root
    in a single join, relying on adaptive query execution to split the skewed partition.
    """
    merged_roots = connected_components(new_edges)
    root_mapping = merged_roots.selectExpr("high AS low", "low AS target")
    members = components.join(root_mapping, "low", "left")
    return members.selectExpr("high", "coalesce(target, low) AS low").union(
        merged_roots
    )
