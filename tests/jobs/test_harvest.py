"""Tests for the API harvest job against stub services. All keys, URLs and responses are fake."""

import io
from datetime import datetime
from urllib.error import HTTPError, URLError

import pytest

from gradewell.plans import harvest
from gradewell.plans.devices import device_lookups
from gradewell.sources import services
from gradewell.sources.responses import read_responses
from gradewell.sources.saved_table import SavedTable
from gradewell.sources.services import ServiceClient, HttpTransport
from gradewell.sources.tables import declared_schema
from tests.support.checks import assert_rows
from tests.support.odd_tables import write_input_tables

ENDPOINTS = {
    "registry": "https://service.example/list",
    "udi": "https://service.example/udi",
}
REQUEST = {"operation": "udi", "request_key": "0088", "page_no": 1, "attempts": 0}


def test_url_includes_service_key_filters_and_pagination():
    transport = HttpTransport(ENDPOINTS, "made%2Bup")
    page_request = {"operation": "registry", "request_key": "01/007", "page_no": 2}
    assert (
        transport.url(page_request)
        == "https://service.example/list?serviceKey=made%2Bup&clCd=01&sgguCd=007&pageNo=2&numOfRows=1000"
    )
    assert transport.url(REQUEST).endswith("&udi_di_code=0088&pageNo=1&numOfRows=1")
    assert "made" not in repr(transport)


def test_retries_with_exponential_backoff_without_leaking_service_key(monkeypatch):
    def failing_urlopen(url, timeout):
        raise (
            URLError(OSError(url))
            if len(delays) == 1
            else HTTPError(url, 503, "busy", None, io.BytesIO(b"busy"))
        )

    delays = []
    monkeypatch.setattr(services, "urlopen", failing_urlopen)
    monkeypatch.setattr(services, "sleep", delays.append)
    responses = list(
        ServiceClient(HttpTransport(ENDPOINTS, "made-up"), pause_seconds=1).attempts(
            REQUEST
        )
    )
    assert [(row["status"], row["body"], row["error_text"]) for row in responses] == [
        (None, None, "OSError")
    ] + [(503, "busy", None)] * 2
    assert delays == [1, 2, 4]


def test_harvest_requires_service_key(spark, monkeypatch):
    monkeypatch.delenv(harvest.SERVICE_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=harvest.SERVICE_KEY_VARIABLE):
        harvest.service_harvest(spark, "unused", "unused")


def test_harvest_paginates_retries_and_resumes_after_failure(spark, tmp_path):
    def stub_service(request):
        if request["operation"] == "nursing_info" or (
            request["operation"],
            request["attempt"],
        ) == ("udi", 1):
            raise TimeoutError
        return 200, "<r><item/></r>" if request["page_no"] <= 2 else "<r/>"

    existing_rows = [
        (1, "equip_info", "H1", 1, 1, datetime(2025, 6, 1), 200, "<r/>", None),
        (2, "dgsbjt_info", "H1", 1, 2, datetime(2025, 6, 1), 500, None, None),
    ]
    stored_df = spark.createDataFrame(existing_rows, declared_schema("api_responses"))
    planned_df = harvest.plan_requests(
        spark.sql("SELECT 'H1' AS ykiho"),
        spark.sql("VALUES ('0088'), ('') AS t(barcode)"),
        ["01"],
    )
    client = ServiceClient(stub_service, pause_seconds=0)
    calls = []

    def flaky_fetch(requests):
        calls.append(requests)
        if len(calls) == 2:
            raise RuntimeError("made-up stop")
        return client.fetch(requests)

    with pytest.raises(RuntimeError, match="made-up stop"):
        harvest.fetch_pending_requests(
            planned_df, stored_df, flaky_fetch, str(tmp_path)
        )
    expected = [
        ("equip_info", "H1", 1, 1, "empty", False),
        ("dgsbjt_info", "H1", 1, 3, "ok", True),
        ("facility_info", "H1", 1, 1, "ok", True),
        ("nursing_info", "H1", 1, 3, "network_error", True),
        ("udi", "0088", 1, 2, "ok", True),
        *(
            ("registry", "01", page, 1, "ok" if page <= 2 else "empty", True)
            for page in (1, 2, 3)
        ),
    ]
    assert_rows(
        harvest.fetch_pending_requests(
            planned_df, stored_df, flaky_fetch, str(tmp_path)
        ),
        expected,
    )
    ids = [
        row.response_id
        for row in SavedTable(spark, str(tmp_path / "harvested_responses"))
        .read()
        .collect()
    ]
    assert len(set(ids)) == len(ids) == 10 and min(ids) > 2
    assert (
        read_responses(
            spark, write_input_tables(tmp_path, api_responses=existing_rows)
        ).count()
        == 12
    )


def test_error_response_containing_device_record_is_not_retried(spark, tmp_path):
    device_xml = "<r><item><mnfcoNm>다솔</mnfcoNm></item></r>"

    def stub_service(request):
        if request["attempt"] > 1:
            raise TimeoutError
        return 500, device_xml if request["request_key"] == "new" else "<r>busy</r>"

    existing_rows = [
        (1, "udi", "stored", 1, 1, datetime(2025, 6, 1), 500, device_xml, None)
    ]
    planned_df = spark.sql(
        "SELECT 'udi' AS operation, explode(array('stored', 'new', 'busy')) AS request_key, 1 AS page_no"
    )
    stored_df = read_responses(
        spark, write_input_tables(tmp_path, api_responses=existing_rows)
    )
    states = harvest.fetch_pending_requests(
        planned_df,
        stored_df,
        ServiceClient(stub_service, pause_seconds=0).fetch,
        str(tmp_path),
    )
    assert_rows(
        states.select("request_key", "attempts"),
        [("stored", 1), ("new", 1), ("busy", 3)],
    )
    lookups = device_lookups(read_responses(spark, str(tmp_path))).select(
        "barcode", "lookup_result"
    )
    assert_rows(
        lookups, [("stored", "found"), ("new", "found"), ("busy", "network_error")]
    )
