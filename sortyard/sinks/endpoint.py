"""Bulk inserts into database tables behind a REST endpoint, sent from the executors."""

import http.client
import json
import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

REQUEST_SCHEMA = (
    "target_table string, body string, n_records int, url string, "
    "http_status int, response_body string"
)

# Retryable status codes: nothing was inserted, and a later attempt may succeed.
_BUSY = (429, 503)

# Status codes that reject the request body's content and guarantee that nothing was inserted.
_BAD_CONTENT = (400, 409, 413, 422)

_RESPONSE_BYTES = 64 * 1024
_NETWORK_FAILURES = (OSError, http.client.HTTPException)

# Bisecting a body can produce one error response per record. This many responses fit in 1 MiB.
_REQUESTS_PER_BATCH = 16


class HttpResponse(NamedTuple):
    """An HTTP status code (None if there was no response) and the error response body, if any."""

    status: int | None
    body: str | None = None

    @property
    def is_success(self) -> bool:
        """Whether the status is 2xx, meaning the rows were inserted."""
        return self.status in range(200, 300)


# Sends a request, given its URL, headers and body.
Transport = Callable[[str, Mapping[str, str], bytes], HttpResponse]


class InsertRequestError(RuntimeError):
    """Raised when the endpoint rejects a request or does not respond."""


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would drop the body and leak the access key to another URL."""

    def redirect_request(self, *_: object) -> None:
        return None


def http_post(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float = 60
) -> HttpResponse:
    """Send ``body`` as an HTTP POST request. This is the default transport."""
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    try:
        with urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=timeout
        ) as response:
            return HttpResponse(response.status)
    except urllib.error.HTTPError as http_error:
        with http_error, suppress(*_NETWORK_FAILURES):
            return HttpResponse(
                http_error.code,
                http_error.read(_RESPONSE_BYTES).decode(errors="replace"),
            )
        return HttpResponse(http_error.code)
    except _NETWORK_FAILURES as error:
        log.error("no answer from %s: %s", url, error)
        return HttpResponse(None)


def dry_run(url: str, headers: Mapping[str, str], body: bytes) -> HttpResponse:
    """Return 201 Created without sending a request. This is the no-op transport."""
    return HttpResponse(http.HTTPStatus.CREATED.value)


@dataclass(frozen=True)
class Endpoint:
    """A REST endpoint for inserts. The access key is omitted from ``repr`` to keep it out of logs.

    A 429 or 503 response is retried up to ``retries`` times, with exponential backoff starting at
    ``pause_seconds``. Without retries, the task would fail and resend all of its request bodies.

    If the tables have a ``unique_key``, the endpoint is told to ignore duplicate rows.
    """

    base_url: str
    access_key: str = field(repr=False)
    transport: Transport = http_post
    retries: int = 0
    pause_seconds: float = 1
    unique_key: Sequence[str] = ()

    def __post_init__(self) -> None:
        # Validate up front: the HTTP client's own error message would leak the invalid key.
        if not (self.access_key.isascii() and self.access_key.isprintable()):
            raise ValueError(
                "the access key must be printable ASCII, without line breaks"
            )

    def url(self, table: str) -> str:
        """Return the insert URL for ``table``."""
        table_url = f"{self.base_url.rstrip('/')}/rest/v1/{table}"
        return (
            f"{table_url}?on_conflict={','.join(self.unique_key)}"
            if self.unique_key
            else table_url
        )

    def post(self, table: str, body: bytes) -> HttpResponse:
        """Insert the JSON array ``body``, redacting the access key from the response."""
        # Headers for an authenticated bulk insert that does not return the inserted rows.
        headers = {
            "apikey": self.access_key,
            "Authorization": f"Bearer {self.access_key}",
            "Content-Type": "application/json",
            "Prefer": "return=minimal",
        }
        if self.unique_key:
            headers["Prefer"] += ",resolution=ignore-duplicates"
        response = self.transport(self.url(table), headers, body)
        for attempt in range(self.retries):
            if response.status not in _BUSY:
                break
            time.sleep(self.pause_seconds * 2**attempt)
            response = self.transport(self.url(table), headers, body)
        if response.body and self.access_key:
            return HttpResponse(
                response.status, response.body.replace(self.access_key, "[access key]")
            )
        return response


def post_bodies(
    bodies_df: DataFrame,
    endpoint: Endpoint,
    *,
    stop_on_failure: bool,
    isolate_refused: bool = False,
) -> DataFrame:
    """Lazily post each request body, returning one ``REQUEST_SCHEMA`` row per body.

    With ``isolate_refused``, a body rejected for its content is bisected recursively until each
    record is either inserted or rejected individually. The smaller requests replace the original
    in the result, and an individually rejected record does not trigger ``stop_on_failure``.
    """
    post_partition = partial(_post_all, endpoint, stop_on_failure, isolate_refused)
    return bodies_df.mapInArrow(post_partition, REQUEST_SCHEMA)


def _post_all(
    endpoint: Endpoint,
    stop_on_failure: bool,
    isolate: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def post_body(
        table: str, body: str, n_records: int, json_records: Sequence[str] = ()
    ) -> Iterator[tuple]:
        response = endpoint.post(table, body.encode())
        should_isolate = isolate and response.status in _BAD_CONTENT
        if not response.is_success:
            error_message = f"insert into {table} failed with status {response.status}: {n_records} rows"
            error_message += (
                f"; the endpoint said: {response.body}" if response.body else ""
            )
            log.error(error_message)
            if stop_on_failure and not should_isolate:
                raise InsertRequestError(error_message)
        if should_isolate and n_records > 1:
            for half in _bisect_records(json_records or _split_json_records(body)):
                yield from post_body(table, *half)
        else:
            yield table, body, n_records, endpoint.url(table), *response

    arrow_types = {
        "target_table": pa.string(),
        "body": pa.string(),
        "n_records": pa.int32(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "response_body": pa.string(),
    }
    # Convert one body at a time: as a Python string it can take up to five times its size in bytes.
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            results = post_body(*(scalar.as_py() for scalar in row))
            for requests in batched(results, _REQUESTS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(requests, pa.struct(arrow_types))
                )


def _split_json_records(body: str) -> list[str]:
    """Split the JSON array ``body`` into one compact JSON string per record."""
    encoder = json.JSONEncoder(separators=(",", ":"))
    return [encoder.encode(record) for record in json.loads(body)]


def _bisect_records(
    json_records: Sequence[str],
) -> Iterator[tuple[str, int, Sequence[str]]]:
    """Yield each half's body, record count and records, so further splits need no reparsing."""
    for half in (
        json_records[: len(json_records) // 2],
        json_records[len(json_records) // 2 :],
    ):
        yield f"[{','.join(half)}]", len(half), half
