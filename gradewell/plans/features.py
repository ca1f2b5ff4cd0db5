"""Staffing, equipment and bed features, aggregated to one row per hospital."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from gradewell.functions.aggregates import (
    any_match_flag,
    conditional_sums,
    ordered_concat,
)
from gradewell.functions.text import contains_term, format_count_label, parse_count
from gradewell.operators.joins import feature_join
from gradewell.plans.entities import read_hospitals
from gradewell.sources.responses import (
    DEPARTMENTS,
    EQUIPMENT,
    FACILITIES,
    explode_items,
    get_latest_first_pages,
    read_responses,
    with_items,
)
from gradewell.sources.tables import read_table

# Korean terms for a dialysis machine and for the departments whose specialists are counted:
# family medicine, internal medicine and urology.
DIALYSIS_MACHINE = "인공신장기"
SPECIALTIES = {
    "cnt_family_med": "가정의학과",
    "cnt_internal_med": "내과",
    "cnt_urology": "비뇨의학과",
}

NUMERIC_FEATURES = (
    "total_doctors",
    "total_equip_count",
    *SPECIALTIES,
    "vip_beds",
    "operating_rooms",
)
HOSPITAL_FEATURE_COLUMNS = (
    "class_name",
    "area",
    "has_dialysis_machine",
    *NUMERIC_FEATURES,
)


def dialysis_flag() -> Column:
    """Return the ``has_dialysis_machine`` aggregate expression over a hospital's equipment rows."""
    return any_match_flag(contains_term("equip_name", DIALYSIS_MACHINE)).alias(
        "has_dialysis_machine"
    )


def specialist_counts(count_col: str = "specialists") -> list[Column]:
    """Return aggregate expressions for the three specialist counts over a hospital's department rows."""
    return conditional_sums("dept_name", count_col, SPECIALTIES)


def read_dialysis_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``has_dialysis_machine`` for each hospital that reports equipment."""
    equipment = read_table(spark, data_dir, "hospital_equipment", "ykiho", "equip_name")
    return equipment.groupBy("ykiho").agg(dialysis_flag())


def build_feature_master(
    hospitals: DataFrame,
    departments: DataFrame,
    equipment: DataFrame,
    facilities: DataFrame,
) -> DataFrame:
    """Build hospital features, aggregating each detail table per hospital first to avoid join fan-out."""
    staff_agg = (
        departments.distinct()
        .groupBy("ykiho")
        .agg(F.sum("doctors").alias("total_doctors"), *specialist_counts())
    )
    equipment_agg = (
        equipment.distinct()
        .groupBy("ykiho")
        .agg(F.sum("units").alias("total_equip_count"), dialysis_flag())
    )
    facilities_agg = facilities.groupBy("ykiho").agg(
        *(F.max(name).alias(name) for name in ("vip_beds", "operating_rooms"))
    )
    return feature_join(
        hospitals, [staff_agg, equipment_agg, facilities_agg], "ykiho"
    ).select("ykiho", "hospital_name", *HOSPITAL_FEATURE_COLUMNS)


def hospital_feature_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one feature row per registered hospital, for use in statistical tests and models.

    Exact duplicate detail rows are counted once.
    """
    detail_dfs = (
        read_table(spark, data_dir, f"hospital_{name}")
        for name in ("departments", "equipment", "facilities")
    )
    return build_feature_master(read_hospitals(spark, data_dir), *detail_dfs)


def build_features_from_records(records: DataFrame) -> DataFrame:
    """Build features for hospitals that report departments, from records with ``kind``, ``ykiho`` and ``item``."""

    def extract_tag(kind: str, tag: str) -> Column:
        return expr(f"if(kind = '{kind}', item['{tag}'], NULL)")

    parsed_df = records.select(
        "ykiho",
        "kind",
        extract_tag(DEPARTMENTS, "dgsbjtCd").alias("dept_code"),
        extract_tag(DEPARTMENTS, "dgsbjtCdNm").alias("dept_name"),
        parse_count(extract_tag(DEPARTMENTS, "ddt")).alias("doctors"),
        extract_tag(EQUIPMENT, "eqpNm").alias("equip_name"),
        parse_count(extract_tag(EQUIPMENT, "eqpCnt")).alias("units"),
        parse_count(extract_tag(FACILITIES, "prmBedCnt")).alias("vip_beds"),
        parse_count(extract_tag(FACILITIES, "oprBedCnt")).alias("operating_rooms"),
    )
    features = parsed_df.groupBy("ykiho").agg(
        ordered_concat(format_count_label("dept_name", "doctors"), "dept_code").alias(
            "doctors_by_subject"
        ),
        expr("sum(doctors) AS total_doctors"),
        expr("sum(units) AS total_equip_count"),
        when(expr(f"bool_or(kind = '{EQUIPMENT}')"), dialysis_flag()).alias(
            "has_dialysis_machine"
        ),
        expr("max(vip_beds) AS vip_beds"),
        expr("max(operating_rooms) AS operating_rooms"),
        expr(f"bool_or(kind = '{DEPARTMENTS}') AS has_departments"),
    )
    return features.filter("has_departments").drop("has_departments")


def hospital_features_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute hospital features directly from the stored detail responses, parsing each response once."""
    latest_responses = get_latest_first_pages(
        read_responses(spark, data_dir), DEPARTMENTS, EQUIPMENT, FACILITIES
    )
    tags = (
        "dgsbjtCd",
        "dgsbjtCdNm",
        "ddt",
        "eqpNm",
        "eqpCnt",
        "prmBedCnt",
        "oprBedCnt",
    )
    records = explode_items(with_items(latest_responses, tags)).selectExpr(
        "operation AS kind", "request_key AS ykiho", "item"
    )
    return build_features_from_records(records)
