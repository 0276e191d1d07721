"""Test the HTTP client with stubbed network responses."""

import gzip
import io
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from statmirror.sources.http import HttpResponse, HttpClient, fetch_all
from statmirror.sources.publisher import decode_responses
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df


def make_http_error(status):
    return HTTPError("https://site.example/x", status, "", {}, None)


def make_stub_client(outcomes):
    def open_url(request, timeout):
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return addinfourl(
            io.BytesIO(outcome), {"Content-Encoding": "GZIP"}, request.full_url, 200
        )

    return HttpClient(attempts=3, backoff_seconds=0, open_url=open_url)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        (
            [make_http_error(503), IncompleteRead(b"b"), b"body"],
            HttpResponse(200, "gzip", b"body"),
        ),
        ([make_http_error(404)], HttpResponse(404)),
        ([make_http_error(429)] * 3, HttpResponse(429)),
        ([URLError("down"), TimeoutError(), ConnectionResetError()], HttpResponse()),
    ],
)
def test_retries_only_transient_failures(outcomes, expected):
    remaining = list(outcomes)
    assert make_stub_client(remaining).get("https://site.example/x") == expected
    assert not remaining


def test_distributed_fetch_isolates_failures_per_row(spark, tmp_path):
    compressed = gzip.compress(b"stays packed")
    (tmp_path / "a b.gz").write_bytes(compressed)
    (tmp_path / "empty").write_bytes(b"")
    base_url = f"{tmp_path.as_uri()}/"
    urls = [f"{base_url}a%20b.gz", f"{base_url}empty", f"{base_url}absent", "no url"]
    requests_df = make_df(spark, "n bigint, url string", enumerate(urls))
    responses_df = decode_responses(
        fetch_all(requests_df, HttpClient(attempts=1), connections=2)
    )
    assert_rows_equal(
        responses_df.select("n", "outcome", "content"),
        [
            (0, "ok", compressed),
            (1, "ok", b""),
            (2, "no_answer", None),
            (3, "no_answer", None),
        ],
    )
