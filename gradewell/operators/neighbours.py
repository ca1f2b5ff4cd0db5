"""Exact k-nearest neighbours by Manhattan distance, without a cross join.

Sites are recursively split into cells, each with a bounding box. A query first descends to the
nearest cell to find a search radius guaranteed to contain enough sites. A second traversal visits
every cell whose bounding box is within that radius. Each step is a join on the cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gradewell.operators.joins import join_lookup
from gradewell.operators.picks import first_per_key, top_per_key
from gradewell.workspace import Stored, checkpoint, materialize, estimate_task_count

SITES_PER_CELL = 256
# An oversized cell is split along its two highest-variance axes, each into six bins around the mean.
CUT_AXES = 2
SLABS = 6
SLAB_WIDTH_IN_DEVIATIONS = 0.6


def _build_spatial_index(
    sites: DataFrame, group_col: str, coord_cols: Sequence[str], max_leaf_size: int
) -> tuple[Stored, list[Stored]]:
    """Return the sites with their leaf ``cell``, and the cells' bounding boxes at each level of the index."""
    axis_stats_exprs = (
        f"named_struct('spread', stddev_pop({x}), 'axis', {i}, 'mean', avg({x}))"
        for i, x in enumerate(coord_cols)
    )
    split_axes_expr = f"slice(sort_array(array({', '.join(axis_stats_exprs)}), false), 1, {CUT_AXES}) AS cuts"
    bound_exprs = [
        f"{bound}({x}) AS {bound}_{x}" for x in coord_cols for bound in ("min", "max")
    ]
    offset_expr = f"try_divide(array({', '.join(coord_cols)})[cut.axis] - cut.mean, {SLAB_WIDTH_IN_DEVIATIONS} * cut.spread)"
    bin_expr = (
        f"string(least(greatest(floor({offset_expr}) + {SLABS // 2}, 0), {SLABS - 1}))"
    )
    child_cell_expr = f"concat(cell, '/', if(sites > {max_leaf_size}, array_join(transform(cuts, cut -> {bin_expr}), ''), '')) AS cell"

    indexed_sites = materialize(sites.selectExpr("*", "'' AS parent", "'' AS cell"))
    levels = []
    while True:
        boxes = indexed_sites.frame.groupBy(group_col, "parent", "cell").agg(
            *map(expr, ["count(1) AS sites", split_axes_expr, *bound_exprs])
        )
        levels.append(materialize(boxes, largest=expr("coalesce(max(sites), 0)")))
        no_cells_split = len(levels) > 1 and levels[-1].rows == levels[-2].rows
        if no_cells_split or levels[-1].metrics["largest"] <= max_leaf_size:
            return indexed_sites, levels
        with_cell_stats = join_lookup(
            indexed_sites.frame.drop("parent"), levels[-1], [group_col, "cell"], "inner"
        )
        indexed_sites = materialize(
            with_cell_stats.selectExpr(
                *sites.columns, "cell AS parent", child_cell_expr
            )
        )


def nearest_neighbours(
    queries: DataFrame,
    sites: DataFrame,
    group_col: str,
    coord_cols: Sequence[str],
    site_id_col: str,
    k: int,
) -> DataFrame:
    """Join each query row to the ``k`` nearest sites with the same ``group_col`` value.

    Both sides must have non-null ``coord_cols``. Adds the sites' other columns, ``distance`` and
    ``neighbour_rank``, breaking ties by the lowest ``site_id_col``. ``queries`` must be materialized.
    """
    point_keys = [group_col, *coord_cols]
    attribute_cols = [name for name in sites.columns if name not in point_keys]
    # Sites with identical coordinates are equidistant, so only the first `k` of them can be selected.
    sites = top_per_key(sites, point_keys, [site_id_col], k).drop("rank")
    # This leaf size guarantees that every split cell has a child with at least `k` sites.
    indexed_sites, levels = _build_spatial_index(
        sites, group_col, coord_cols, max(SITES_PER_CELL, k * SLABS**CUT_AXES)
    )
    box_distance_expr = " + ".join(
        f"greatest(min_{x} - {x}, {x} - max_{x}, 0)" for x in coord_cols
    )
    site_distance_expr = " + ".join(f"abs({x} - site_{x})" for x in coord_cols)
    site_lookup = indexed_sites.narrowed(
        indexed_sites.frame.selectExpr(
            group_col,
            "cell",
            *attribute_cols,
            *(f"{x} AS site_{x}" for x in coord_cols),
        )
    )

    def join_child_cells(frontier: DataFrame, boxes: Stored) -> DataFrame:
        return join_lookup(
            frontier.withColumnRenamed("cell", "parent"),
            boxes,
            [group_col, "parent"],
            "inner",
        )

    def join_sites(frontier: DataFrame) -> DataFrame:
        return join_lookup(
            frontier, site_lookup, [group_col, "cell"], "inner"
        ).withColumn("distance", expr(site_distance_expr))

    frontier = (
        queries.select(*point_keys)
        .distinct()
        .repartition(estimate_task_count(queries), *coord_cols)
        .withColumn("cell", lit(""))
    )
    for boxes in levels:
        cell_order = [expr(f"sites < {k}"), expr(box_distance_expr), "cell"]
        frontier = first_per_key(
            join_child_cells(frontier, boxes), point_keys, cell_order
        ).select(*point_keys, "cell")
    initial_neighbours = top_per_key(
        join_sites(frontier), point_keys, ["distance"], k
    ).groupBy(*point_keys)

    frontier = checkpoint(
        initial_neighbours.agg(expr("max(distance) AS radius"))
    ).withColumn("cell", lit(""))
    for boxes in levels:
        frontier = (
            join_child_cells(frontier, boxes)
            .filter(f"{box_distance_expr} <= radius")
            .select(*point_keys, "radius", "cell")
        )
    candidates = (
        join_sites(checkpoint(frontier))
        .filter("distance <= radius")
        .select(*point_keys, *attribute_cols, "distance")
    )
    return join_lookup(
        queries,
        top_per_key(
            candidates, point_keys, ["distance", site_id_col], k, "neighbour_rank"
        ),
        point_keys,
        "inner",
    )
