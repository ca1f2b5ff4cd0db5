"""Multi-stage jobs that write intermediate results to files, so each stage can be inspected and used independently."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from gradewell.operators.columns import rename_columns
from gradewell.operators.joins import join_lookup
from gradewell.plans.details import save_detail_tables
from gradewell.plans.entities import read_current_accounts
from gradewell.plans.features import SPECIALTIES
from gradewell.plans.file_ingest import (
    DETAIL_BUNDLE,
    STANDARD_HEADERS,
    read_standardized_details,
)
from gradewell.plans.marts import (
    BUNDLE,
    HOSPITAL_FEATURES,
    analysis_bundle_catalog,
    build_hospital_features,
)
from gradewell.plans.registry import (
    REGISTRY_FILE,
    read_listed_hospitals,
    registry_collect,
)
from gradewell.plans.rfm import ANALYSIS_DATE, SALES_DATA, SALES_SCHEMA, publish_grades
from gradewell.sources import bundle
from gradewell.sources.csv_files import read_csv
from gradewell.sources.responses import read_responses
from gradewell.sources.tables import LONG, TEXT, conform_to_schema
from gradewell.workspace import run_concurrently, materialize, resolve_output_folder

CLIENT_GRADES = "Client_Grades"
# Feature mart columns joined to each client's grade.
GRADE_FEATURES = {
    "has_dialysis_machine": TEXT,
    **dict.fromkeys(
        ("total_equip_count", *SPECIALTIES, "vip_beds", "operating_rooms"), LONG
    ),
}


def collection_to_feature_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hospital mart from stored responses, with each stage reading the previous stage's output.

    Saves ``hospital_basic_info`` with ``listing_stops``, a ``hospital_detail_<kind>`` CSV per kind that has
    records, the bundle ``hospital_detail_combined`` and ``Hospital_Features`` in the analysis bundle. Each
    hospital's name comes from its first registry entry. Detail files from previous runs are ignored,
    and the job fails if a file from the current run is missing or unreadable.
    """
    folder = resolve_output_folder(spark, output_dir)
    responses = read_responses(spark, data_dir)
    accounts = read_current_accounts(spark, data_dir)

    registry_collect(spark, data_dir, folder)
    registry = read_listed_hospitals(spark, f"{folder}/{REGISTRY_FILE}")
    hospitals = materialize(
        registry.selectExpr("ykiho", "hospital_name AS display_name")
    )
    paths = save_detail_tables(responses, hospitals.frame, folder).paths

    detail_dfs = run_concurrently(
        spark, *(partial(read_csv, spark, path) for path in paths.values())
    )
    standardized_tables = {
        kind: rename_columns(df, STANDARD_HEADERS)
        for kind, df in zip(paths, detail_dfs)
    }
    bundle.save_bundle(spark, standardized_tables, f"{folder}/{DETAIL_BUNDLE}")

    departments, *other_details = read_standardized_details(
        spark, f"{folder}/{DETAIL_BUNDLE}", paths
    )
    mart = build_hospital_features(
        join_lookup(departments.drop("display_name"), hospitals, ["ykiho"]),
        *other_details,
        accounts,
    )
    return bundle.replace_table(mart, f"{folder}/{BUNDLE}", HOSPITAL_FEATURES)


def with_hospital_features(clients: DataFrame, mart: DataFrame) -> DataFrame:
    """Add each client's mart row count (``feature_rows``) and the maximum value of each feature.

    The mart can have multiple rows per hospital, so it is aggregated first to avoid join fan-out.
    """
    max_exprs = (F.max(name).alias(name) for name in GRADE_FEATURES)
    hospital_features = mart.groupBy("ykiho").agg(
        expr("count(1) AS feature_rows"), *max_exprs
    )
    return clients.join(hospital_features, "ykiho", "left").fillna(0, ["feature_rows"])


def grade_bundle(
    spark: SparkSession,
    bundle_dir: str,
    output_dir: str | None = None,
    as_of: str = ANALYSIS_DATE,
) -> DataFrame:
    """Grade clients using only a published analysis bundle, and write them back with their hospital features.

    Creates or replaces the ``Client_Grades`` table for use in statistical tests, leaving other tables
    unchanged. The grades are also saved without features as ``client_rfm_result``.
    """
    feature_schema = StructType(
        [StructField(*field) for field in {"ykiho": TEXT, **GRADE_FEATURES}.items()]
    )
    sales = conform_to_schema(
        bundle.load_table(spark, bundle_dir, SALES_DATA), SALES_SCHEMA, SALES_DATA
    )
    mart = conform_to_schema(
        bundle.load_table(spark, bundle_dir, HOSPITAL_FEATURES),
        feature_schema,
        HOSPITAL_FEATURES,
    )
    client_grades = with_hospital_features(
        publish_grades(sales, output_dir, as_of), mart
    )
    return bundle.replace_table(client_grades, bundle_dir, CLIENT_GRADES)


def bundle_client_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str = ANALYSIS_DATE,
) -> DataFrame:
    """Publish the analysis bundle, then grade its clients with ``grade_bundle``."""
    folder = resolve_output_folder(spark, output_dir)
    analysis_bundle_catalog(spark, data_dir, folder)
    return grade_bundle(spark, f"{folder}/{BUNDLE}", folder, as_of)
