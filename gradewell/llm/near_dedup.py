"""Near-duplicate detection using bottom-k sketches of a single hash function (Broder 1997).

Each distinct text is a graph node with a sketch. An inverted index of sketch values generates candidate
pairs, which are filtered by the union sketch's estimate and verified by exact Jaccard similarity. Two
techniques keep common passages and large near-duplicate groups from causing an all-pairs comparison:

- Prefix filtering: a pair that passes the estimate shares about half a sketch, and therefore part of
  each sketch's rarer half. Only those rarer values are indexed, which excludes widely quoted passages.
- Posting lists that are still long are not expanded into pairs. Their members are compared with the
  most representative member, the hub, and the ``crowds`` module resolves the remaining pairs exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from gradewell.functions.text import column
from gradewell.llm.crowds import find_remaining_edges
from gradewell.llm.rows import (
    TEXT_ROW_WEIGHT,
    sparse_left_join,
    digest,
    split_by_bloom_filter,
    text_bytes,
    unwrap_rows,
    with_group_aggregates,
    wrap_rows,
)
from gradewell.llm.shingles import SimilarityConfig
from gradewell.operators.components import connected_components
from gradewell.operators.joins import materialize_key_counts, salted_join
from gradewell.operators.picks import first_per_key
from gradewell.workspace import (
    Stored,
    checkpoint,
    run_concurrently,
    materialize,
    write_scratch,
)

# Maximum length of a posting list that is expanded directly into candidate pairs.
SHORT_LIST = 16
# Indexing this many extra values guarantees similar pairs as many overlaps, which filters out chance matches.
MIN_OVERLAP = 4


def _build_sketches(
    docs: DataFrame, id_column: str, text: str, likeness: SimilarityConfig
) -> Stored:
    """Build one ``node`` per distinct text, with its ``key``, row ``count``, minimum ``id``, set ``size`` and ``sketch``."""
    content = text_bytes(text)
    key = digest(content).alias("key")
    sketch = likeness.sketch(content).alias("set")
    sketched_docs = docs.select(column(id_column).alias("id"), key, sketch)
    distinct_texts = sketched_docs.groupBy("key").agg(
        F.min("id").alias("id"), count("*").alias("count"), first("set").alias("set")
    )
    nodes = distinct_texts.select(
        monotonically_increasing_id().alias("node"), "key", "id", "count", "set.*"
    )
    return write_scratch(nodes, largest=expr("coalesce(max(count), 0)"))


def _build_inverted_index(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` and indexed ``value``, with the ``count`` of all sketches containing the value."""
    postings = nodes.select("node", "size", explode("sketch").alias("value"))
    shared_value_counts = materialize_key_counts(
        postings.groupBy("value").count().filter("count > 1")
    )
    shared_postings = salted_join(
        split_by_bloom_filter(postings, "value", shared_value_counts)[0],
        shared_value_counts.frame,
        ["value"],
        counts=shared_value_counts,
    )
    by_node = shared_postings.groupBy("node", "size").agg(
        sort_array(collect_list(struct("count", "value"))).alias("rarest_first"),
        F.sum(floor(16 * log2("count"))).alias("commonness"),
    )
    # Values unique to one sketch are the rarest: they count toward the prefix length but are not indexed.
    sketch_length = least("size", lit(likeness.sketch_size))
    match_surplus = array_size("rarest_first") - likeness.required_matches(
        sketch_length
    )
    prefix = inline(F.slice("rarest_first", 1, match_surplus + MIN_OVERLAP))
    typicality = (col("commonness") / sketch_length).alias("typicality")
    return checkpoint(
        by_node.filter(match_surplus >= 0).select("node", "size", typicality, prefix)
    )


def _find_candidate_pairs(
    short_postings: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    posting_lists = short_postings.groupBy("value").agg(
        sort_array(collect_list(struct("size", "node"))).alias("members")
    )
    pairs = posting_lists.selectExpr(
        "members", "posexplode(members) AS (at, smaller)"
    ).selectExpr("smaller", f"explode(slice(members, at + 2, {SHORT_LIST})) AS larger")
    size_filtered = pairs.filter(
        likeness.is_reached(
            col("smaller.size"), col("smaller.size"), col("larger.size")
        )
    )
    overlaps = size_filtered.groupBy(
        col("smaller.node").alias("other"), "larger.node", "larger.size"
    ).count()
    required_overlap = least(lit(MIN_OVERLAP), likeness.required_matches(col("size")))
    return overlaps.filter(col("count") >= required_overlap).select("node", "other")


def _build_candidate_clusters(long_postings: DataFrame) -> DataFrame:
    """Return ``node`` and ``hub``. Posting lists of one near-duplicate group share a hub and merge into one cluster."""
    members = with_group_aggregates(
        long_postings, "value", "max(struct(typicality, node)).node AS hub"
    )
    return checkpoint(members.select("node", "hub").distinct())


def _join_pair_values(
    pairs: DataFrame, node_values: DataFrame, value: str, counts: Stored
) -> DataFrame:
    """Add the ``value`` of ``node`` as ``first`` and of ``other`` as ``second``. Hubs can skew the ``other`` key."""
    pairs_with_first = pairs.join(
        node_values.selectExpr("node", f"{value} AS first").hint("merge"), "node"
    )
    second_values = node_values.selectExpr("node AS other", f"{value} AS second")
    return salted_join(
        pairs_with_first,
        second_values,
        ["other"],
        counts=counts,
        row_weight=TEXT_ROW_WEIGHT,
    )


def _fetch_candidate_texts(
    docs: DataFrame, text: str, nodes: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Return ``node``, ``size``, ``sketch`` and ``text`` for nodes in candidate pairs; no other text is shuffled."""
    node_ids = materialize(
        candidate_pairs.selectExpr("explode(array(node, other)) AS node").distinct()
    )
    candidate_nodes = materialize(
        split_by_bloom_filter(nodes, "node", node_ids)[0]
        .join(node_ids.frame.hint("merge"), "node")
        .drop("id", "count")
    )
    keyed_texts = docs.select(
        digest(text_bytes(text)).alias("key"), text_bytes(text).alias("text")
    )
    texts = split_by_bloom_filter(keyed_texts, "key", candidate_nodes)[
        0
    ].dropDuplicates(["key"])
    return write_scratch(
        texts.join(candidate_nodes.frame.hint("merge"), "key").drop("key")
    ).frame


def _find_similar_components(
    docs: DataFrame, text: str, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for every text that has a near duplicate."""
    inverted_index = _build_inverted_index(nodes, likeness)
    direct_pairs, clusters = run_concurrently(
        docs.sparkSession,
        lambda: checkpoint(
            _find_candidate_pairs(
                inverted_index.filter(col("count") <= SHORT_LIST), likeness
            )
        ),
        lambda: _build_candidate_clusters(
            inverted_index.filter(col("count") > SHORT_LIST)
        ),
    )
    candidate_pairs = direct_pairs.union(clusters.filter("node <> hub"))
    candidate_texts, counts = run_concurrently(
        docs.sparkSession,
        lambda: _fetch_candidate_texts(docs, text, nodes, candidate_pairs),
        lambda: materialize_key_counts(candidate_pairs.groupBy("other").count()),
    )

    pair_columns = col("first"), col("second")
    likely_pairs = _join_pair_values(
        candidate_pairs, candidate_texts, "sketch", counts
    ).filter(likeness.passes_estimate(*pair_columns))
    text_pairs = _join_pair_values(
        checkpoint(likely_pairs.select("node", "other")),
        candidate_texts,
        "text",
        counts,
    )
    components = checkpoint(
        connected_components(
            text_pairs.filter(likeness.confirms(*pair_columns)).select("node", "other")
        )
    )

    remaining_edges = find_remaining_edges(
        clusters, components, candidate_texts, likeness
    )
    return (
        checkpoint(connected_components(remaining_edges.frame.union(components)))
        if remaining_edges.rows
        else components
    )


def _build_duplicate_groups(
    docs: DataFrame, text: str, nodes: DataFrame, likeness: SimilarityConfig
) -> Stored:
    """Return ``key`` and ``component_id`` for each text in a multi-row group; ``leads`` flags the canonical text."""
    components = _find_similar_components(docs, text, nodes, likeness)
    labelled_nodes = nodes.filter("size > 0").join(
        components.hint("merge"), "node", "left"
    )
    members = labelled_nodes.filter("component IS NOT NULL OR count > 1")
    members = checkpoint(
        members.selectExpr("key", "id", "coalesce(component, node) AS group")
    )
    members_with_leader = with_group_aggregates(
        members, "group", "min(struct(id IS NULL, id, key)) AS leader"
    )
    return materialize(
        members_with_leader.selectExpr(
            "key", "leader.id AS component_id", "key = leader.key AS leads"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its component of similar texts.

    ASCII letters are lowercased and texts are never truncated. A text shorter than the shingle width
    forms a single shingle; null texts and texts without words match nothing. Duplicate rows each get
    a result. A null id is used as ``component_id`` only if the group has no other id. Empty input
    returns an empty result, and other columns are ignored.
    """
    nodes = _build_sketches(docs, id_column, text, likeness)
    text_groups = sparse_left_join(
        nodes.frame.select("key", "size"),
        _build_duplicate_groups(docs, text, nodes.frame, likeness),
        "key",
    )
    doc_keys = docs.select(
        column(id_column).alias("id"), digest(text_bytes(text)).alias("key")
    )
    labelled = salted_join(doc_keys, text_groups, ["key"], counts=nodes)
    component_id = coalesce("component_id", "id").alias("component_id")
    return labelled.select(
        col("id").alias(id_column), col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, with all its columns.

    Exactly one row per group is kept, even with tied ids or duplicate rows. All rows without words are kept.
    """
    groups = _build_duplicate_groups(
        docs, text, _build_sketches(docs, id_column, text, likeness).frame, likeness
    )
    candidates, unmatched = split_by_bloom_filter(
        wrap_rows(docs, id=column(id_column), key=digest(text_bytes(text))),
        "key",
        groups,
    )
    joined = candidates.join(groups.frame.hint("merge"), "key", "left")
    retained = checkpoint(joined.filter("leads IS NOT FALSE"))
    canonical_rows = first_per_key(
        retained.filter("leads"), ["key"], [asc_nulls_last("id")]
    )
    return (
        unwrap_rows(unmatched)
        .union(unwrap_rows(retained.filter("leads IS NULL")))
        .union(unwrap_rows(canonical_rows))
    )
