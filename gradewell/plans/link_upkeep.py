"""Incremental refresh of saved client-to-hospital links as the registry and accounts change."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from gradewell.functions.similarity import similarity
from gradewell.functions.text import name_key
from gradewell.operators.joins import join_lookup
from gradewell.operators.name_index import NameIndex
from gradewell.operators.name_join import keyed_names, with_matched_columns
from gradewell.plans.entities import read_current_accounts
from gradewell.plans.linking import registry_matches
from gradewell.plans.registry import read_refreshed_registry
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table
from gradewell.workspace import (
    Stored,
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# Columns describing the matched hospital. Each saved link also has the client's ``client_id`` and ``name_key``.
LINK_FIELDS = ("ykiho", "score", "match_key")


def _with_best_alternative(
    links: DataFrame, checked_names: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Add the best candidate match as ``rival_ykiho`` and ``rival_score``, searching both scopes in one pass.

    If the linked hospital's name is unchanged, only a previously unchecked name can score higher,
    so that link searches the ``new`` scope. Other links search ``all``.
    """
    links = checkpoint(
        links.selectExpr("*", "if(present_key = match_key, 'new', 'all') AS scope")
    )
    candidates = hospitals.groupBy("name_key").agg(F.min("ykiho").alias("rival_ykiho"))
    candidates = candidates.join(
        checked_names.selectExpr("name_key", "true AS was_checked").distinct(),
        "name_key",
        "left",
    )
    scope_expr = "explode(if(was_checked, array('all'), array('all', 'new'))) AS scope"
    candidates = materialize(
        candidates.selectExpr(scope_expr, "name_key", "rival_ykiho")
    )

    queries = links.selectExpr(
        "scope", "name_key", "if(scope = 'new', score, 0) AS floor"
    )
    best_matches = checkpoint(
        NameIndex(candidates.frame, ["scope"], precedence="rival_ykiho").best(queries)
    )
    alternatives = with_matched_columns(
        best_matches, candidates, ["scope"]
    ).withColumnRenamed("score", "rival_score")
    return join_lookup(
        links, alternatives.drop("tied_weight"), ["scope", "name_key"]
    ).fillna(0.0, ["rival_score"])


def refresh_links(
    links: DataFrame, checked_names: DataFrame, hospitals: Stored
) -> DataFrame:
    """Rematch links against ``hospitals``, adding ``new_ykiho``, ``new_score`` and ``new_match_key``.

    Each existing link must be the best match among ``checked_names``. ``hospitals`` must have one row
    per ``ykiho``, with its ``name_key``. Ties keep the existing link.
    """
    current_links = join_lookup(
        links,
        hospitals.narrowed(hospitals.frame.toDF("ykiho", "present_key")),
        ["ykiho"],
    )
    scored_links = _with_best_alternative(current_links, checked_names, hospitals.frame)
    scored_links = scored_links.withColumn(
        "present_score", similarity("name_key", "present_key")
    )
    # A name with no characters in common with any hospital scores 0 against all, so default to the lowest ykiho.
    alternative_ykiho = coalesce(
        "rival_ykiho", hospitals.frame.agg(F.min("ykiho")).scalar()
    )
    resolved_links = scored_links.select(
        *links.columns,
        when(col("present_score") >= col("rival_score"), col("ykiho"))
        .otherwise(alternative_ykiho)
        .alias("new_ykiho"),
        when(lit(hospitals.rows > 0), greatest("present_score", "rival_score")).alias(
            "new_score"
        ),
    )
    return join_lookup(
        resolved_links,
        hospitals.narrowed(hospitals.frame.toDF("new_ykiho", "new_match_key")),
        ["new_ykiho"],
    )


def client_link_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``client_links`` after a registry change, relinking a client only to a better name match.

    The first run initializes the table with the best matches in the saved registry. In later runs,
    new and renamed clients start unlinked.
    """
    table = SavedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/client_links", ["client_id"]
    )
    clients = keyed_names(read_current_accounts(spark, data_dir), "client_name")
    registry = read_table(spark, data_dir, "hospital_registry")

    def load_or_create_links() -> DataFrame:
        if not table.exists:
            matches = registry_matches(
                clients.select("client_id", "client_name"), registry
            )
            key_columns = name_key("client_name").alias("name_key"), name_key(
                "match.hospital_name"
            ).alias("match_key")
            table.replace(
                matches.select("client_id", "match.ykiho", "score", *key_columns)
            )
            return table.read()
        return clients.select("client_id", "name_key").join(
            table.read(), ["client_id", "name_key"], "left"
        )

    def load_current_hospitals() -> Stored:
        keyed_hospitals = keyed_names(
            read_refreshed_registry(spark, data_dir), "hospital_name"
        )
        return materialize(keyed_hospitals.select("ykiho", "name_key"))

    links, hospitals = run_concurrently(
        spark, load_or_create_links, load_current_hospitals
    )
    if previous_snapshot_path := table.progress.get("checked_names"):
        checked_names = spark.read.parquet(f"{table.path}/{previous_snapshot_path}")
    else:
        checked_names = keyed_names(registry, "hospital_name")
    links = checkpoint(refresh_links(links, checked_names, hospitals))

    snapshot_path = f"checked_names/{uuid.uuid4().hex}"
    hospitals.frame.select("name_key").write.parquet(f"{table.path}/{snapshot_path}")
    changed_links = links.filter(
        " OR ".join(f"NOT ({name} <=> new_{name})" for name in LINK_FIELDS)
    )
    updates = changed_links.selectExpr(
        "client_id", "name_key", *(f"new_{name} AS {name}" for name in LINK_FIELDS)
    )
    table.upsert(updates, checked_names=snapshot_path)
    return links.selectExpr(
        "client_id",
        "ykiho AS old_ykiho",
        "score AS old_score",
        "new_ykiho",
        "new_score",
        "NOT (ykiho <=> new_ykiho) AS relinked",
    )
