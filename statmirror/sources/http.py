"""Fetch a DataFrame of URLs over HTTP on the executors."""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_RESPONSE_SCHEMA = "status int, content_encoding string, body binary"
_RESPONSE_TYPES = (pa.int32(), pa.string(), pa.binary())

# No response, rate limiting, and transient server errors.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

# Reserved URL characters are not percent-encoded; "%" is included to avoid double encoding.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class HttpResponse(NamedTuple):
    """The result of an HTTP request. All fields are None if no response was received."""

    status: int | None = None
    content_encoding: str | None = None
    body: bytes | None = None


@dataclass(frozen=True)
class HttpClient:
    """HTTP GET client with a timeout and retries. Failures are returned, never raised."""

    user_agent: str = "statmirror"
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    open_url: Callable = urllib.request.urlopen

    def get(self, url: str) -> HttpResponse:
        """Fetch the URL, retrying transient failures with exponential backoff."""
        response = self._attempt(url)
        for retry in range(self.attempts - 1):
            if response.status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._attempt(url)
        return response

    def _attempt(self, url: str) -> HttpResponse:
        if url.startswith("file:") and url.endswith("/"):
            # A site saved to disk stores each directory listing as index.html.
            url += "index.html"
        headers = {"User-Agent": self.user_agent, "Accept-Encoding": "gzip, deflate"}
        try:
            request = urllib.request.Request(
                quote(url, safe=_URL_SAFE_CHARS), headers=headers
            )
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                encoding = response.headers.get("Content-Encoding", "").lower() or None
                return HttpResponse(response.status or 200, encoding, response.read())
        except HTTPError as error:
            return HttpResponse(error.code)
        except (OSError, HTTPException, ValueError):
            return HttpResponse()


def fetch_all(
    requests_df: DataFrame, client: HttpClient, connections: int
) -> DataFrame:
    """Fetch each row's `url` and add `status`, `content_encoding` and `body` columns.

    At most `connections` requests run concurrently. Every action on the result repeats the
    requests, so materialize it before reuse.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*batch.schema.names, *HttpResponse._fields]
            # Yield one row at a time so that each task holds only one response body in memory.
            for index, url in enumerate(batch["url"].to_pylist()):
                typed_values = zip(client.get(url), _RESPONSE_TYPES, strict=True)
                response_arrays = [
                    pa.array([value], dtype) for value, dtype in typed_values
                ]
                yield pa.record_batch(
                    [*batch.take([index]).columns, *response_arrays], names=names
                )

    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    return requests_df.repartition(connections, "url").mapInArrow(fetch_batches, schema)
