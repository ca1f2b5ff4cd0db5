"""Enrich installed equipment with public device records by barcode lookup."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, lpad, nullif, regexp_extract

from gradewell.functions.xml_items import parse_xml_page
from gradewell.operators.joins import join_lookup, fallback_join
from gradewell.operators.profiling import reindex_levels
from gradewell.sources.csv_files import read_csv, write_csv
from gradewell.sources.responses import DEVICES, get_latest_first_pages, read_responses
from gradewell.sources.tables import read_table, require_columns
from gradewell.workspace import checkpoint, materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Maps each device column to its XML tag in the API response.
DEVICE_TAGS = {
    "company_name": "mnfcoNm",
    "product_name": "prductNm",
    "model_name": "mdlNm",
    "storage_method": "strgMthd",
    "device_category": "clsfNm",
}
LOOKUP_RESULTS = ("found", "no_data", "network_error", "not_requested", "no_barcode")
BARCODE_DIGITS = 14


def device_lookups(responses: DataFrame) -> DataFrame:
    """Return ``lookup_result`` and the first device record for each requested ``barcode``.

    The device API can return valid records with any HTTP status, so only the body determines a match.
    """
    latest = get_latest_first_pages(responses, DEVICES)
    page = parse_xml_page(
        expr("if(status IS NULL, NULL, body)"), DEVICE_TAGS.values(), first_wins=True
    )
    return latest.withColumn("item", get(page["items"], 0)).selectExpr(
        "request_key AS barcode",
        "if(status IS NULL, 'network_error', if(item IS NULL, 'no_data', 'found')) AS lookup_result",
        *(f"item['{tag}'] AS {name}" for name, tag in DEVICE_TAGS.items()),
    )


def look_up_barcodes(barcodes: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join distinct barcodes to their lookup result and device record."""
    return barcodes.join(device_lookups(responses), "barcode", "left").fillna(
        "not_requested", ["lookup_result"]
    )


def device_barcode_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    barcodes_csv: str | None = None,
) -> DataFrame:
    """Look up each barcode's manufacturer, product, model and storage method, distinguishing misses from failures.

    Barcodes come from the ``barcode`` column of ``barcodes_csv`` if given, otherwise from the installed equipment.
    Matched records are saved as ``udi_collection_result``.
    """
    source = (
        read_csv(spark, barcodes_csv)
        if barcodes_csv
        else read_table(spark, data_dir, "client_equipment")
    )
    require_columns(source, ["barcode"], "the barcode list")
    barcodes = source.select("barcode").filter("barcode <> ''").distinct()
    counts = {
        result: expr(f"count_if(lookup_result = '{result}')")
        for result in LOOKUP_RESULTS[:-1]
    }
    devices = materialize(
        look_up_barcodes(barcodes, read_responses(spark, data_dir)).drop(
            "device_category"
        ),
        **counts,
    )
    log.info("looked up %d barcodes: %s", devices.rows, devices.metrics)
    if devices.metrics["found"]:
        matched = devices.frame.filter("lookup_result = 'found'").drop("lookup_result")
        write_csv(
            matched,
            f"{resolve_output_folder(spark, output_dir)}/udi_collection_result.csv",
        )
    else:
        log.warning("no barcode was found, so no result was saved")
    return devices.frame


def barcode_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct barcodes and installed devices by lookup result."""
    equipment = read_table(spark, data_dir, "client_equipment", "barcode")
    barcodes = equipment.groupBy(expr("nullif(barcode, '') AS barcode")).agg(
        expr("count(1) AS devices")
    )
    results = look_up_barcodes(barcodes, read_responses(spark, data_dir))
    results = results.groupBy(
        expr("if(barcode IS NULL, 'no_barcode', lookup_result) AS lookup_result")
    )
    counts = results.agg(
        expr("count(barcode) AS barcodes"), expr("sum(devices) AS devices")
    )
    counts = materialize(counts, devices=F.sum("devices"))
    report = (
        reindex_levels(counts.frame, "lookup_result", LOOKUP_RESULTS, "position")
        .drop("position")
        .fillna(0)
    )
    return report.withColumn(
        "device_share", col("devices") / lit(counts.metrics["devices"])
    )


def equipment_device_fallback_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join installed equipment to device records on barcode, falling back to category only if the barcode is missing."""
    records = checkpoint(
        device_lookups(read_responses(spark, data_dir)).filter(
            "lookup_result = 'found'"
        )
    )
    category_counts = materialize(
        records.groupBy("device_category").agg(expr("count(1) AS category_records"))
    )
    equipment = read_table(
        spark, data_dir, "client_equipment", "asset_id", "barcode", "category"
    )
    known_categories = category_counts.frame.selectExpr("device_category AS category")
    joined = fallback_join(
        equipment,
        records.drop("product_name", "storage_method"),
        known_categories,
        "barcode",
        "category",
    )
    joined = joined.withColumn(
        "device_category",
        expr("if(match_level = 'category', category, device_category)"),
    )
    return join_lookup(joined, category_counts, ["device_category"]).select(
        "asset_id",
        "match_level",
        "company_name",
        "model_name",
        "device_category",
        "category_records",
    )


def barcode_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for barcodes that are unmatched only because of padding or missing leading zeros.

    Both sides of the join are normalized to 14 digits. If several recorded barcodes share a normalized
    form, ``spellings`` counts them and the first in code point order is suggested.
    """
    digits = nullif(
        regexp_extract("barcode", rf"(?U)\A\s*([0-9]{{8,{BARCODE_DIGITS}}})\s*\z", 1),
        lit(""),
    )
    normalized_barcode = lpad(digits, BARCODE_DIGITS, "0").alias("full_form")
    records = checkpoint(
        device_lookups(read_responses(spark, data_dir)).filter(
            "lookup_result = 'found'"
        )
    )
    candidates = records.groupBy(normalized_barcode).agg(
        expr(
            "min(struct(barcode AS repaired_barcode, company_name, model_name)) AS record"
        ),
        expr("count(1) AS spellings"),
    )
    device_counts = (
        read_table(spark, data_dir, "client_equipment", "barcode")
        .groupBy("barcode")
        .agg(expr("count(1) AS devices"))
    )
    unmatched = device_counts.join(records, "barcode", "left_anti").select(
        "*", normalized_barcode
    )
    return unmatched.join(candidates, "full_form").select(
        "barcode", "devices", "record.*", "spellings"
    )
