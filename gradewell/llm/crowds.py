"""Exact similarity search within long posting lists ("crowds") for edges missed by the hub comparison.

Only edges between different connected components matter, so single-component lists are skipped. In
the rest, a member's overlap with another component is bounded by how many of its shingles occur in
other components, which prunes most members in time linear in the list size. The remaining candidates
are compared in tiles of bounded size, and each tile emits only enough edges to connect its matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, when

from gradewell.llm.arrays import each
from gradewell.llm.rows import TEXT_ROW_WEIGHT, task_total, with_group_aggregates
from gradewell.llm.shingles import SimilarityConfig
from gradewell.operators.joins import materialize_key_counts, salted_join
from gradewell.workspace import Stored, checkpoint, materialize

BYTES_PER_BLOCK = 2 << 20
# Per-member overhead added to the text size. This bounds the members per block, and so a tile's matrix size.
_BYTES_PER_MEMBER = 2048
_BLOCKS_PER_TASK = 64


def _find_unresolved_members(postings: DataFrame, components: DataFrame) -> Stored:
    """Return members of posting lists that span multiple components; ``inside`` flags the hub's component."""
    labelled = postings.join(components.hint("merge"), "node", "left")
    members = checkpoint(
        labelled.selectExpr("hub", "node", "coalesce(component, node) AS component")
    )
    with_hub_stats = with_group_aggregates(
        members,
        "hub",
        "min(component) < max(component) AS mixed",
        "max(if(node = hub, component, NULL)) AS home",
    )
    return materialize(
        with_hub_stats.filter("mixed").selectExpr(
            "hub", "node", "component", "component = home AS inside"
        )
    )


def _filter_candidate_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> Stored:
    """Keep members that share enough shingles with other components in their posting list."""
    with_text = members.join(texts.hint("merge"), "node")
    shingle_sets = checkpoint(
        with_text.select(
            *members.columns, likeness.sketch(col("text"), whole=True).alias("set")
        )
    )
    shingles = shingle_sets.select(
        *members.columns, "set.size", explode("set.sketch").alias("shingle")
    )
    agg_exprs = expr("min(component) < max(component) AS crosses"), expr(
        "count(1) AS count"
    )
    cross_component_counts = materialize_key_counts(
        shingles.groupBy("hub", "shingle").agg(*agg_exprs).filter("crosses")
    )
    shared_shingles = salted_join(
        shingles,
        cross_component_counts.frame,
        ["hub", "shingle"],
        "left_semi",
        counts=cross_component_counts,
    )
    overlap, size = col("shared"), col("size")
    overlap_counts = shared_shingles.groupBy(*members.columns, "size").agg(
        count("*").alias("shared")
    )

    # The smaller text of a similar pair would also match a text of its own size with the same overlap.
    candidates = overlap_counts.filter(likeness.is_reached(overlap, size, overlap))
    candidates = checkpoint(
        candidates.withColumn(
            "as_smaller", when(likeness.is_reached(overlap, size, size), size)
        )
    )
    with_hub_stats = with_group_aggregates(
        candidates,
        "hub",
        "min(as_smaller) AS smallest",
        "bool_and(inside) AS all_inside",
    )
    filtered_candidates = with_hub_stats.filter(
        likeness.is_reached(overlap, size, col("smallest")) & ~col("all_inside")
    )
    return materialize(filtered_candidates.select(*members.columns))


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (block pair ``low``-``high``) that includes its ``block``.

    Blocks of the hub's component are never paired with each other.
    """
    weight = f"(octet_length(text) + {_BYTES_PER_MEMBER}) / {BYTES_PER_BLOCK}"
    outer_blocks = f"ceil(sum(if(inside, 0, {weight}))) AS outer_blocks"
    inner_blocks = f"ceil(sum(if(inside, {weight}, 0))) AS inner_blocks"
    num_partners = "(outer_blocks + if(inside, 0, inner_blocks))"
    with_block_counts = materialize(
        with_group_aggregates(
            members, "hub", outer_blocks, inner_blocks, row_weight=TEXT_ROW_WEIGHT
        ).filter("outer_blocks > 0"),
        blocks_sent=expr(f"coalesce(sum({weight} * {num_partners}), 0)"),
    )
    replicated = with_block_counts.frame.selectExpr(
        "*",
        "if(inside, outer_blocks, 0) + pmod(xxhash64(node), if(inside, inner_blocks, outer_blocks)) AS block",
        f"explode(sequence(0L, {num_partners} - 1)) AS partner",
    )
    tile_keys = "least(block, partner) AS low", "greatest(block, partner) AS high"
    num_partitions = task_total(
        replicated, with_block_counts.metrics["blocks_sent"], _BLOCKS_PER_TASK
    )
    return replicated.selectExpr(
        "hub", *tile_keys, "block", "component", "text"
    ).repartition(num_partitions, "hub", "low", "high")


def find_remaining_edges(
    postings: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> Stored:
    """Return ``node``-``other`` edges connecting all ``components`` with similar members in the same posting list.

    ``postings`` has the columns ``hub`` and ``node``, and ``texts`` holds the ``text`` of each node.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(each(tile["block"]) == each(tile[side]))
            for side in ("low", "high")
        )
        is_similar = likeness.compare_blocks(
            tile["text"].combine_chunks().cast(pa.binary()), left, right
        )
        labels = each(tile["component"])
        merged_labels = labels.copy()
        for row in np.flatnonzero(is_similar.any(axis=1)):
            merged_labels[
                np.isin(merged_labels, merged_labels[right[is_similar[row]]])
            ] = merged_labels[left[row]]
        return pa.table({"node": labels, "other": merged_labels}).filter(
            labels != merged_labels
        )

    members = _find_unresolved_members(postings, components)
    if members.rows:
        members = _filter_candidate_members(members.frame, texts, likeness)
    if not members.rows:
        return members.narrowed(members.frame.selectExpr("node", "component AS other"))
    tiles = _tiles(
        checkpoint(
            members.frame.join(texts.select("node", "text").hint("merge"), "node")
        )
    )
    return materialize(
        tiles.groupBy("hub", "low", "high").applyInArrow(
            find_spanning_edges, "node long, other long"
        )
    )
