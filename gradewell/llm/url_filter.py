"""URL allowlist and blocklist matching, using a trie of reversed host labels followed by path segments.

A lookup traverses only the URL's labels and segments, so its cost does not grow with the lists. Lists
too large to broadcast stay in a table and are matched with two joins, on host and then on path.
"""

import pickle
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    lit,
    regexp_extract,
    substring_index,
    translate,
)

from gradewell.functions.text import column
from gradewell.llm.arrays import each
from gradewell.llm.rows import unwrap_rows, wrap_rows
from gradewell.operators.joins import join_lookup
from gradewell.workspace import Stored, get_broadcast_threshold, checkpoint, materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel keys that cannot collide with a label or segment. They link a host to its paths and a directory to its rules.
_PATHS, _RULES = 0, 1


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Nested dictionaries for rules like ``example.org/en/1``. A rule on both lists blocks."""
    root = {}
    for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            labels, (*directories, last_segment) = host.translate(_LOWER_CASE).split(
                "."
            ), (slash + path).split("/")
            node = root
            for edge in (
                *reversed(labels),
                _PATHS,
                *directories,
                _RULES,
                len(last_segment),
            ):
                node = node.setdefault(edge, {})
            node[last_segment] = max(
                node.get(last_segment, ()), (len(rule), len(labels), verdict, rule)
            )
    return root


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str, str]]:
    segments, host_node = path.split("/"), trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            # A rule may end in the middle of a segment.
            for length, rules_by_prefix in path_node.get(_RULES, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            path_node = path_node.get(segment)


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(pages: DataFrame, url: str, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce(column(url), lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return wrap_rows(pages, host=_lowercase_host(host), path=path)


def classify_urls(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (null and ``default`` if none matches).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path from there to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule wins, with ties going to the rule with more host labels.

    A null or empty URL, or one without ``://``, has an empty host and path; there is no length limit. Rows are
    classified independently, so duplicates get the same result and empty input yields empty output. Existing columns
    with the output names are replaced. Falls back to ``classify_urls_by_table`` if the trie is too large to broadcast.
    """
    spark = pages.sparkSession
    rules_by_verdict = {ALLOW: list(allow), BLOCK: list(block)}
    trie = build_trie(rules_by_verdict[ALLOW], rules_by_verdict[BLOCK])
    if len(pickle.dumps(trie)) > get_broadcast_threshold(spark):
        rule_rows = [
            (rule, verdict)
            for verdict, rules in rules_by_verdict.items()
            for rule in rules
        ]
        return classify_urls_by_table(
            pages,
            spark.createDataFrame(rule_rows, "rule string, verdict string"),
            url,
            default,
        )
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        no_match = 0, 0, default, None
        best_matches = [
            max(_iter_matching_rules(broadcast_trie.value, *parts), default=no_match)
            for parts in zip(each(hosts), each(paths))
        ]
        return pa.array(
            [match[2:] for match in best_matches],
            pa.struct({"verdict": pa.string(), "rule": pa.string()}),
        )

    decision = arrow_udf(
        classify_batch, "verdict string, rule string"
    ).asNondeterministic()("host", "path")
    classified = _parse_urls(pages, url, default).withColumn("decision", decision)
    return unwrap_rows(classified, "host", "path", "decision.rule", "decision.verdict")


def _build_rule_lookup(rules: DataFrame) -> Stored:
    """Build a lookup table with the highest-precedence ``decision`` per ``site`` and path prefix (``start``)."""
    rules_with_site = rules.select(
        "rule",
        "verdict",
        _lowercase_host(substring_index("rule", "/", 1)).alias("site"),
    )
    decision = "max(struct(length(rule) AS size, size(split(site, '[.]')) AS labels, verdict, rule)) AS decision"
    is_valid = f"bool_and((site <> '' AND verdict IN ('{ALLOW}', '{BLOCK}')) IS TRUE) AS is_valid"
    grouped = rules_with_site.groupBy(
        "site", expr("substr(rule, length(site) + 1) AS start")
    )
    lookup = materialize(
        grouped.agg(expr(decision), expr(is_valid)),
        labels=expr("coalesce(max(decision.labels), 1)"),
        invalid=expr("count_if(NOT is_valid)"),
    )
    if lookup.metrics["invalid"]:
        raise ValueError(
            f"{lookup.metrics['invalid']} rules name no host, or neither {ALLOW} nor {BLOCK}"
        )
    return lookup


def classify_urls_by_table(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Classify URLs like ``classify_urls``, using a table of any size with ``rule`` and ``verdict`` columns.

    Each distinct host and path is joined only on its own domain suffixes, then only on path prefixes
    whose length matches a rule for that domain. This avoids a join explosion on hosts with many pages
    or many rules. Duplicate rules are allowed; a missing host or unknown verdict raises ``ValueError``.
    """
    parsed = _parse_urls(pages, url, default)
    lookup = _build_rule_lookup(rules)
    prefix_lengths = lookup.narrowed(
        lookup.frame.groupBy("site").agg(expr("collect_set(length(start)) AS lengths"))
    )
    depths = f"sequence(1, least(size(split(host, '[.]')), {lookup.metrics['labels']}))"
    domains = checkpoint(parsed.select("host", "path").distinct()).selectExpr(
        "*",
        f"explode(transform({depths}, depth -> substring_index(host, '.', -depth))) AS site",
    )
    prefixes = join_lookup(domains, prefix_lengths, ["site"], "inner").withColumn(
        "start",
        expr(
            "explode(transform(filter(lengths, size -> size <= length(path)), size -> left(path, size)))"
        ),
    )
    matches = join_lookup(prefixes.drop("lengths"), lookup, ["site", "start"], "inner")
    best_matches = matches.groupBy("host", "path").agg(
        F.max("decision").alias("decision")
    )
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    return unwrap_rows(
        join_lookup(parsed, best_matches, ["host", "path"]),
        "host",
        "path",
        "decision.rule",
        verdict,
    )
