"""Incremental fetching of missing API responses."""

import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from gradewell.functions.xml_items import xml_item_count
from gradewell.operators.columns import union_batches
from gradewell.plans.collection_audit import MAX_ATTEMPTS, detail_request_plan
from gradewell.sources import files
from gradewell.sources.responses import (
    ANY_STATUS_OPERATIONS,
    DEVICES,
    FAILURE_OUTCOMES,
    HARVESTED_TABLE,
    REGISTRY,
    REQUEST_KEY_COLUMNS,
    find_first_missing_page,
    get_latest_responses,
    classify_outcome,
    read_responses,
)
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.services import ServiceClient, HttpTransport
from gradewell.sources.tables import read_table
from gradewell.workspace import (
    checkpoint,
    materialize,
    resolve_output_folder,
    write_scratch,
)

log = logging.getLogger(__name__)

SERVICE_KEY_VARIABLE = "GRADEWELL_SERVICE_KEY"
# Responses are saved after this many requests to limit the work lost if the job is interrupted.
REQUESTS_PER_SAVE = 50_000
MAX_PAGES_AHEAD = 64


def plan_requests(
    registry: DataFrame, equipment: DataFrame, listings: Sequence[str] = ()
) -> DataFrame:
    """Build first-page requests for hospital details, installed device barcodes and new registry ``listings``."""
    device_requests = (
        equipment.filter("barcode <> ''")
        .selectExpr("barcode AS request_key", f"'{DEVICES}' AS operation")
        .distinct()
    )
    listing_key = explode(lit(list(listings)).cast("array<string>")).alias(
        "request_key"
    )
    listing_requests = registry.sparkSession.range(0, 1, 1, 1).select(
        listing_key, lit(REGISTRY).alias("operation")
    )
    return union_batches(
        [detail_request_plan(registry), device_requests, listing_requests]
    ).withColumn("page_no", lit(1))


def get_request_states(responses: DataFrame) -> DataFrame:
    """Return the latest outcome of each request, which is a failure if and only if ``is_usable`` is false."""
    may_have_records = (col("status") == 200) | col("status").isNotNull() & col(
        "operation"
    ).isin(*ANY_STATUS_OPERATIONS)
    latest_responses = get_latest_responses(responses).withColumn(
        "items", xml_item_count(when(may_have_records, col("body")))
    )
    outcome = when(col("items") > 0, "ok").otherwise(classify_outcome(col("items")))
    return latest_responses.select(
        *REQUEST_KEY_COLUMNS, "attempt", "response_id", outcome.alias("outcome")
    )


def get_pending_requests(
    planned_requests: DataFrame, states: DataFrame, max_attempts: int
) -> DataFrame:
    """Return requests with attempts remaining and no usable response, plus the next pages of incomplete listings.

    A listing's page count is unknown until an empty page is returned, so the prefetch window
    grows with the number of pages already fetched.
    """

    def filter_pending(requests: DataFrame) -> DataFrame:
        requests_with_state = requests.join(
            states, list(REQUEST_KEY_COLUMNS), "left"
        ).withColumn("attempts", expr("coalesce(attempt, 0)"))
        is_missing_or_failed = col("outcome").isNull() | col("outcome").isin(
            *FAILURE_OUTCOMES
        )
        return requests_with_state.filter(
            is_missing_or_failed & (col("attempts") < max_attempts)
        ).select(*REQUEST_KEY_COLUMNS, "attempts")

    next_pages = find_first_missing_page(
        states.filter(col("operation") == REGISTRY).withColumn(
            "is_good", expr("outcome = 'ok'")
        )
    )
    next_pages = filter_pending(
        next_pages.selectExpr(
            f"'{REGISTRY}' AS operation", "request_key", "int(stop_page) AS page_no"
        )
    )
    prefetch_expr = f"explode(sequence(page_no, page_no + least(page_no, {MAX_PAGES_AHEAD}) - 1)) AS page_no"
    return filter_pending(
        planned_requests.unionByName(
            next_pages.selectExpr("operation", "request_key", prefetch_expr)
        ).distinct()
    )


def fetch_pending_requests(
    planned_requests: DataFrame,
    stored_responses: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    output_dir: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Send all pending requests through ``fetch`` and append the responses to ``harvested_responses``.

    Request state is derived only from the stored and harvested responses, so a restarted job resumes where it
    left off. Returns each request with its ``attempts``, ``outcome`` and ``harvested`` flag.
    """
    harvested_table = SavedTable(
        planned_requests.sparkSession, f"{output_dir}/{HARVESTED_TABLE}"
    )
    max_stored_id = stored_responses.agg(F.max("response_id")).first()[0] or 0
    existing_responses = (
        stored_responses.unionByName(harvested_table.read())
        if harvested_table.exists
        else stored_responses
    )
    planned_requests = checkpoint(planned_requests)
    states = write_scratch(get_request_states(existing_responses)).frame
    while (
        pending := materialize(
            get_pending_requests(planned_requests, states, max_attempts)
        )
    ).rows:
        num_batches = -(-pending.rows // REQUESTS_PER_SAVE)
        response_batches = []
        for batch_index in range(num_batches):
            batch_df = pending.frame.filter(
                pmod(xxhash64(*REQUEST_KEY_COLUMNS), lit(num_batches)) == batch_index
            )
            first_id = (
                max(max_stored_id, harvested_table.progress.get("last_id", 0)) + 1
            )
            responses_with_id = fetch(batch_df).withColumn(
                "response_id", monotonically_increasing_id() + first_id
            )
            fetched = materialize(
                responses_with_id.select(*stored_responses.columns),
                last_id=F.max("response_id"),
            )
            harvested_table.append(
                fetched.frame, last_id=fetched.metrics["last_id"] or first_id
            )
            response_batches.append(fetched.frame)
        log.info("made %d requests", pending.rows)
        states = write_scratch(
            get_latest_responses(
                states.unionByName(get_request_states(union_batches(response_batches)))
            )
        ).frame
    return states.selectExpr(
        *REQUEST_KEY_COLUMNS,
        "attempt AS attempts",
        "outcome",
        f"response_id > {max_stored_id} AS harvested",
    )


def service_harvest(
    spark: SparkSession,
    data_dir: str,
    endpoints_json: str,
    output_dir: str | None = None,
    listings: Sequence[str] = (),
    zone_parameter: str = HttpTransport.zone_parameter,
    connections: int = 4,
    pause_seconds: float = 0.1,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch the missing registry pages, hospital details and device records from the public services.

    ``endpoints_json`` is a file that maps each operation to its URL. The service key is read from
    the environment variable ``GRADEWELL_SERVICE_KEY``. Set ``output_dir`` to ``data_dir`` to make the
    new responses available to other batch jobs.
    """
    if not (service_key := os.environ.get(SERVICE_KEY_VARIABLE)):
        raise ValueError(
            f"set {SERVICE_KEY_VARIABLE} to the key of the public services"
        )
    endpoints = json.loads(files.read_text(spark, endpoints_json))
    transport = HttpTransport(endpoints, service_key, zone_parameter=zone_parameter)
    service_client = ServiceClient(transport, connections, pause_seconds, max_attempts)
    registry = read_table(spark, data_dir, "hospital_registry", "ykiho")
    planned_requests = plan_requests(
        registry, read_table(spark, data_dir, "client_equipment", "barcode"), listings
    )
    return fetch_pending_requests(
        planned_requests,
        read_responses(spark, data_dir),
        service_client.fetch,
        resolve_output_folder(spark, output_dir),
        max_attempts,
    )
