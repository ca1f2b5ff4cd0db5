"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration merges every node into the neighbour with the lowest hash. That shrinks any graph, long
chains and hubs included, by a constant factor, until the remaining edges fit in a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gradewell.operators.joins import join_lookup
from gradewell.workspace import materialize, write_scratch

EDGES_PER_TASK = 250_000


def star_edges(
    memberships: DataFrame, group_cols: list[str], node_col: str
) -> DataFrame:
    """Return edges from each node to its group's minimum node, avoiding an edge for every pair."""
    hubs = memberships.groupBy(*group_cols).agg(F.min(node_col).alias("other"))
    return join_lookup(memberships, hubs, group_cols, "inner").select(
        col(node_col).alias("node"), "other"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = "least(node, other) AS node", "greatest(node, other) AS other"
    return edges.filter("node <> other").selectExpr(*endpoint_exprs).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents, schema = {}, None

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        schema = batch.schema
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted((find_root(node), find_root(other)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    candidate_exprs = (
        f"named_struct('draw', xxhash64({endpoint}, {seed}), 'leader', {endpoint})"
        for endpoint in ("node", "other")
    )
    return symmetric_edges.groupBy("node").agg(
        expr(f"min(least({', '.join(candidate_exprs)})).leader AS leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` has the columns ``node`` and ``other``. Nodes without an edge to another node are omitted.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while remaining_edges.rows > EDGES_PER_TASK:
        leaders = write_scratch(
            _elect_leaders(remaining_edges.frame, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders.frame)
        contracted = remaining_edges.frame
        for _ in ("node", "other"):
            contracted = (
                join_lookup(contracted, leaders, ["node"], "inner")
                .selectExpr("other AS node", "leader AS other")
                .distinct()
            )
        remaining_edges = write_scratch(_normalize_edges(contracted))

    labels = (
        remaining_edges.frame.coalesce(1)
        .mapInArrow(_find_local_components, remaining_edges.frame.schema)
        .toDF("node", "component")
    )
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        propagated = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = write_scratch(
            propagated.selectExpr("node", "coalesce(component, leader) AS component")
        ).frame
    return star_edges(labels, ["component"], "node").toDF("node", "component")
