"""Read stored responses from the public APIs and parse their records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, when

from gradewell.functions.text import parse_count
from gradewell.functions.xml_items import xml_item_count, parse_xml_page
from gradewell.operators.picks import first_per_key
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.tables import read_table

REQUEST_KEY_COLUMNS = ("operation", "request_key", "page_no")
REGISTRY, DEVICES = "registry", "udi"
DEPARTMENTS = "dgsbjt_info"
EQUIPMENT = "equip_info"
NURSING = "nursing_info"
FACILITIES = "facility_info"
DETAIL_KINDS = (DEPARTMENTS, EQUIPMENT, NURSING, FACILITIES)

# For each detail operation: its warehouse table, its column-to-XML-tag mapping, and the tags parsed as counts.
DETAIL_TABLES = {
    DEPARTMENTS: "hospital_departments",
    EQUIPMENT: "hospital_equipment",
    NURSING: "hospital_nursing",
    FACILITIES: "hospital_facilities",
}
DETAIL_TAGS = {
    DEPARTMENTS: {
        "dept_code": "dgsbjtCd",
        "dept_name": "dgsbjtCdNm",
        "doctors": "ddt",
        "specialists": "mdeptSdrCnt",
    },
    EQUIPMENT: {"equip_code": "eqpCd", "equip_name": "eqpNm", "units": "eqpCnt"},
    NURSING: {"ward_code": "gradeCd", "ward_name": "gradeNm", "nursing_grade": "grade"},
    FACILITIES: {"vip_beds": "prmBedCnt", "operating_rooms": "oprBedCnt"},
}
COUNT_TAGS = ("ddt", "mdeptSdrCnt", "eqpCnt", "prmBedCnt", "oprBedCnt")

# Page size requested for each operation.
RECORD_LIMITS = {REGISTRY: 1000, **dict.fromkeys(DETAIL_KINDS, 100), DEVICES: 1}
FAILURE_OUTCOMES = ("network_error", "http_error", "parse_error")
# These operations can return valid records with any HTTP status.
ANY_STATUS_OPERATIONS = (DEVICES,)
HARVESTED_TABLE = "harvested_responses"


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the stored responses and any harvested responses in the same folder."""
    stored = read_table(spark, data_dir, "api_responses")
    harvested = SavedTable(spark, f"{data_dir}/{HARVESTED_TABLE}")
    return stored.unionByName(harvested.read()) if harvested.exists else stored


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request, even if it failed and an earlier attempt succeeded."""
    return first_per_key(
        responses, REQUEST_KEY_COLUMNS, [desc("attempt"), desc("response_id")]
    )


def get_latest_first_pages(
    responses: DataFrame, *operations: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per key for non-paginated operations.

    If ``keys`` is given, filter to its ``request_key`` values. Responses are then deduplicated without
    their bodies, so the bodies are shuffled at most once.
    """
    pages = responses.filter(col("operation").isin(*operations)).filter("page_no = 1")
    if keys is None:
        return get_latest_responses(pages)
    request_keys = keys.select("request_key").distinct()
    latest_metadata = get_latest_responses(pages.drop("body")).join(
        request_keys, "request_key", "left_semi"
    )
    return pages.join(latest_metadata.select("response_id"), "response_id", "left_semi")


def accepted_body() -> Column:
    """Return the body for HTTP 200 responses and null otherwise, to avoid parsing failed calls."""
    return expr("if(status = 200, body, NULL)")


def classify_outcome(item_count: Column) -> Column:
    """Classify a response by its status and ``item_count``, which is null if the body is not valid XML."""
    return (
        when(col("status").isNull(), "network_error")
        .when(col("status") != 200, "http_error")
        .when(item_count.isNull(), "parse_error")
        .when(item_count == 0, "empty")
        .otherwise("ok")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each body with its ``outcome`` and its ``item_count``, which is 0 unless the outcome is ``ok``."""
    with_counts = responses.withColumn(
        "item_count", xml_item_count(accepted_body())
    ).drop("body")
    return with_counts.withColumn(
        "outcome", classify_outcome(col("item_count"))
    ).fillna(0, ["item_count"])


def with_items(
    responses: DataFrame,
    tags: Collection[str] | None = None,
    *,
    first_wins: bool = False,
) -> DataFrame:
    """Replace each body with its parsed ``items``, which are null for failed or unparseable responses."""
    return responses.withColumn(
        "items", parse_xml_page(accepted_body(), tags, first_wins=first_wins)["items"]
    ).drop("body")


def explode_items(parsed_responses: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item`` map, with a 1-based ``item_no``."""
    exploded_df = parsed_responses.selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (item_no, item)"
    )
    return exploded_df.withColumn("item_no", expr("item_no + 1"))


def detail_columns(operation: str) -> list[Column]:
    """Return expressions that extract the typed warehouse columns from a detail ``item``."""
    return [
        (parse_count(f"item.{tag}") if tag in COUNT_TAGS else col(f"item.{tag}")).alias(
            name
        )
        for name, tag in DETAIL_TAGS[operation].items()
    ]


def find_first_missing_page(flagged_pages: DataFrame) -> DataFrame:
    """Return ``stop_page`` per ``request_key``: the first page from 1 that is missing or not marked ``is_good``.

    The candidates are page 1 and the page after each good page. The lowest candidate that is not
    itself good ends the listing; two aggregations find it without a sort.
    """
    candidate_expr = "named_struct('page', if(is_good AND page_no >= 1, page_no + 1L, 1L), 'is_good', false)"
    observed_expr = "named_struct('page', greatest(bigint(page_no), 1L), 'is_good', is_good AND page_no >= 1)"
    exploded_df = flagged_pages.selectExpr(
        "request_key", f"inline(array({candidate_expr}, {observed_expr}))"
    )
    pages = exploded_df.groupBy("request_key", "page").agg(
        expr("bool_or(is_good) AS is_good")
    )
    return (
        pages.filter("NOT is_good")
        .groupBy("request_key")
        .agg(expr("min(page) AS stop_page"))
    )
