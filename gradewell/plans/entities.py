"""Deduplicate source tables to one row per hospital, account or sales line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from gradewell.functions.text import area_of
from gradewell.operators.picks import first_per_key
from gradewell.sources.tables import read_table


def _latest_first_order() -> list[Column]:
    return [desc("updated_at"), desc("record_id")]


def registered_hospitals(registry: DataFrame) -> DataFrame:
    """Return the first registry row for each hospital, with its ``area``."""
    hospitals = first_per_key(
        registry.filter("ykiho IS NOT NULL"), ["ykiho"], ["row_no"]
    )
    return hospitals.withColumn("area", area_of("address"))


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """Return the latest version of each account."""
    return first_per_key(accounts, ["client_id"], _latest_first_order())


def latest_staff_grades(accounts: DataFrame) -> DataFrame:
    """Return ``staff_grade`` per ``ykiho``, taken from the latest account record that references the hospital."""
    return first_per_key(
        accounts.filter("ykiho IS NOT NULL"), ["ykiho"], _latest_first_order()
    ).select("ykiho", "staff_grade")


def read_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return registered_hospitals(read_table(spark, data_dir, "hospital_registry"))


def read_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_accounts(read_table(spark, data_dir, "client_accounts"))


def read_staff_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_staff_grades(read_table(spark, data_dir, "client_accounts"))


def read_distinct_sales_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated sales lines. Re-exported lines are identical, so only ``line_id`` and ``columns`` are shuffled."""
    return read_table(
        spark, data_dir, "sales_transactions", "line_id", *columns
    ).distinct()
