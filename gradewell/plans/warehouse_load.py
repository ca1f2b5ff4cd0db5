"""Load stored API responses into the registry and detail tables that the marts read."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from gradewell.operators.joins import join_lookup
from gradewell.operators.profiling import table_catalog
from gradewell.operators.running import SUM, OrderedRows
from gradewell.plans.entities import registered_hospitals
from gradewell.plans.registry import LISTING_ORDER, collect_registry
from gradewell.sources import files
from gradewell.sources.csv_files import write_csv
from gradewell.sources.responses import (
    DETAIL_TABLES,
    detail_columns,
    explode_items,
    get_latest_first_pages,
    read_responses,
    with_items,
)
from gradewell.sources.tables import SCHEMAS, declared_schema, read_table, table_path
from gradewell.workspace import checkpoint, run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("hospital_registry", *DETAIL_TABLES.values())


def _with_retained_rows(
    new_df: DataFrame, existing_df: DataFrame, refreshed_hospitals: DataFrame
) -> DataFrame:
    """Union the new rows with existing rows for hospitals not in ``refreshed_hospitals``, flagged as ``retained``."""
    retained_df = join_lookup(
        existing_df.filter("ykiho IS NOT NULL"),
        refreshed_hospitals.select("ykiho").distinct(),
        ["ykiho"],
        "left_anti",
    )
    combined_df = new_df.unionByName(
        retained_df.withColumn("retained", lit(True)), allowMissingColumns=True
    )
    return combined_df.fillna(False, ["retained"])


def build_warehouse_tables(
    listed_hospitals: DataFrame,
    responses: DataFrame,
    existing_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Build the hospital registry, numbered in listing order, and the typed detail tables.

    A failed call does not imply a deletion, so existing rows without a valid response are kept as ``retained``.
    """
    hospitals = _with_retained_rows(
        listed_hospitals, existing_tables["hospital_registry"], listed_hospitals
    ).withColumnRenamed("row_no", "saved_no")
    ordered = OrderedRows(hospitals, [], ["retained", *LISTING_ORDER, "saved_no"])
    registry = checkpoint(ordered.running(ordered.frame, "row_no", SUM, lit(1)))

    latest_responses = get_latest_first_pages(
        responses, *DETAIL_TABLES, keys=registry.selectExpr("ykiho AS request_key")
    )
    parsed_responses = with_items(latest_responses).selectExpr(
        "operation", "request_key AS ykiho", "items"
    )
    parsed_responses = checkpoint(parsed_responses.filter("items IS NOT NULL"))
    tables = {"hospital_registry": registry}
    display_names = registered_hospitals(registry.filter("ykiho <> ''")).selectExpr(
        "ykiho", "hospital_name AS display_name"
    )
    for operation, table in DETAIL_TABLES.items():
        detail_responses = parsed_responses.filter(col("operation") == operation)
        new_df = explode_items(detail_responses).select(
            "ykiho", *detail_columns(operation)
        )
        if "display_name" in SCHEMAS[table]:
            new_df = new_df.join(display_names, "ykiho", "left")
        tables[table] = _with_retained_rows(
            new_df, existing_tables[table], detail_responses
        )
    return {name: df.select(*SCHEMAS[name], "retained") for name, df in tables.items()}


def _read_saved(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if files.exists(spark, table_path(data_dir, table)):
        return read_table(spark, data_dir, table)
    return spark.createDataFrame([], declared_schema(table))


def warehouse_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five hospital input tables from the stored responses and return a catalog of them.

    Existing rows are kept for hospitals that are missing from the listing or whose detail call failed;
    ``retained_rows`` counts them. ``hospitals_not_listed`` reports the missing hospitals, and ``listing_stops``
    the page where each listing ended. No table is replaced until all five are staged. If
    ``output_dir`` is ``data_dir``, the marts and all other jobs then read the newly loaded data.
    """
    folder = resolve_output_folder(spark, output_dir)
    responses = read_responses(spark, data_dir)
    existing_tables = {
        name: _read_saved(spark, data_dir, name) for name in WAREHOUSE_TABLES
    }
    listed_hospitals, stop_pages = collect_registry(responses)
    tables = build_warehouse_tables(listed_hospitals, responses, existing_tables)
    staging_paths = {
        name: files.make_staging_path(table_path(folder, name)) for name in tables
    }

    def stage_table(name: str) -> int:
        observation = Observation()
        tables[name].observe(observation, expr("count_if(retained) AS rows")).drop(
            "retained"
        ).write.parquet(staging_paths[name])
        return observation.get["rows"]

    retained_counts = run_concurrently(
        spark, *(partial(stage_table, name) for name in tables)
    )
    write_csv(
        tables["hospital_registry"].filter("retained").drop("retained"),
        f"{folder}/hospitals_not_listed.csv",
    )
    write_csv(stop_pages, f"{folder}/listing_stops.csv")
    for name in tables:
        files.publish(spark, staging_paths[name], table_path(folder, name))
    if any(retained_counts):
        log.warning(
            "saved rows were kept for lack of a usable answer: %s",
            dict(zip(tables, retained_counts)),
        )
    catalog = table_catalog({name: read_table(spark, folder, name) for name in tables})
    retained_by_table = map_from_arrays(lit(list(tables)), lit(retained_counts))
    return catalog.withColumn(
        "retained_rows", retained_by_table[col("table_name")].cast("long")
    )
