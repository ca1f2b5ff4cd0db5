"""Calling the public services from the executors, politely and with retries."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from typing import Any
from urllib.error import HTTPError
from urllib.parse import unquote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gradewell.functions.xml_items import parse_xml
from gradewell.sources.responses import (
    ANY_STATUS_OPERATIONS,
    DEVICES,
    RECORD_LIMITS,
    REGISTRY,
    REQUEST_KEY_COLUMNS,
)
from gradewell.sources.tables import declared_schema

_REQUESTS_PER_BATCH = 256

# Takes a request's columns and gives HTTP status and body; raises ``OSError`` if there is no answer.
Transport = Callable[[Mapping[str, Any]], tuple[int, str | None]]


def is_usable(operation: str, status: int | None, body: str | None) -> bool:
    """Whether an answer settles its request. A retry would take its place, even one that fails."""
    if status is None or (root := parse_xml(body)) is None:
        return False
    return (
        status == 200
        or operation in ANY_STATUS_OPERATIONS
        and root.find(".//item") is not None
    )


@dataclass(frozen=True)
class HttpTransport:
    """GET requests to the URL that ``endpoints`` names for each operation."""

    endpoints: Mapping[str, str]
    service_key: str = field(repr=False)
    timeout_seconds: float = 10.0
    zone_parameter: str = "sgguCd"

    def url(self, request: Mapping[str, Any]) -> str:
        operation = request["operation"]
        key = request["request_key"]
        if operation == REGISTRY:
            class_code, _, zone = key.partition("/")
            selection = {"clCd": class_code} | (
                {self.zone_parameter: zone} if zone else {}
            )
        else:
            selection = {"udi_di_code" if operation == DEVICES else "ykiho": key}
        paging = {"pageNo": request["page_no"], "numOfRows": RECORD_LIMITS[operation]}
        parameters = {"serviceKey": unquote(self.service_key)} | selection | paging
        return f"{self.endpoints[operation]}?{urlencode(parameters)}"

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, str]:
        try:
            answer = urlopen(self.url(request), timeout=self.timeout_seconds)
        except HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode(errors="replace")


@dataclass(frozen=True)
class ServiceClient:
    """Makes requests over a fixed number of ``connections``, which with the pause bounds the request rate."""

    transport: Transport
    connections: int = 4
    pause_seconds: float = 0.1
    max_attempts: int = 3

    def attempts(self, request: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Try until the answer is usable or the attempts run out, pausing twice as long after each failure."""
        for attempt in range(request["attempts"] + 1, self.max_attempts + 1):
            sleep(self.pause_seconds * 2 ** (attempt - 1))
            status = body = error_text = None
            try:
                status, body = self.transport({**request, "attempt": attempt})
            except (OSError, HTTPException) as error:
                # Only the kind of error is stored: its message may quote the URL and so the service key.
                error_text = type(getattr(error, "reason", error)).__name__
            answer = dict(
                status=status,
                body=body,
                error_text=error_text,
                fetched_at=datetime.now(UTC).replace(tzinfo=None),
            )
            yield {name: request[name] for name in REQUEST_KEY_COLUMNS} | answer | {
                "attempt": attempt
            }
            if is_usable(request["operation"], status, body):
                return

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One response row per attempt, for requests that note their earlier ``attempts``.

        Store the result before using it twice, or the calls are made twice.
        """
        schema = declared_schema(
            "api_responses",
            *REQUEST_KEY_COLUMNS,
            "attempt",
            "fetched_at",
            "status",
            "body",
            "error_text",
        )
        arrow_schema = to_arrow_schema(schema)

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                    answers = [
                        row
                        for request in batch.slice(
                            start, _REQUESTS_PER_BATCH
                        ).to_pylist()
                        for row in self.attempts(request)
                    ]
                    yield pa.RecordBatch.from_pylist(answers, arrow_schema)

        return requests.repartition(self.connections, *REQUEST_KEY_COLUMNS).mapInArrow(
            call, schema
        )
