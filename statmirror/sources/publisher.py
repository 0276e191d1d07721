"""Live and recorded clients for the publisher's file site and population API."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    isnull,
    lit,
    localtimestamp,
    when,
    xxhash64,
)

from statmirror.defaults import BASE_URL
from statmirror.functions.compression import unpack
from statmirror.functions.objects import byte_count, sha256
from statmirror.functions.text import decode_lenient
from statmirror.sources.http import HttpClient, fetch_all
from statmirror.sources.sieve import prefilter_matches
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize


class Publisher(Protocol):
    """Interface to the upstream data source of a sync."""

    base_url: str

    def pages(self) -> DataFrame:
        """Return fetched index pages with the `listing_pages` schema."""

    def responses(self) -> DataFrame:
        """Return population API responses with the `api_responses` schema."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Add `status`, `content_encoding` and `body` for each row's `url`."""


def status_is_ok() -> Column:
    """Return whether `status` is 200. Partial content and missing responses count as failures."""
    return col("status").eqNullSafe(200)


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each raw body with its decompressed `content` and add the download `outcome`.

    The outcome is `no_answer`, `refused`, `bad_body` or `ok`; `content` is null unless it is `ok`.
    """
    content = unpack(when(status_is_ok(), col("body")), col("content_encoding"))
    outcome = (
        when(isnull("status"), "no_answer")
        .when(~status_is_ok(), "refused")
        .when(isnull("content"), "bad_body")
        .otherwise("ok")
    )
    decoded_df = responses_df.withColumn("content", content).drop(
        "body", "content_encoding"
    )
    return decoded_df.withColumn("outcome", outcome)


def download(publisher: Publisher, requests_df: DataFrame) -> DataFrame:
    """Add `status`, `content` and `outcome` for each row's `url`."""
    return decode_responses(publisher.answer(requests_df))


@dataclass(frozen=True)
class RecordedPublisher:
    """Replays responses from `listing_pages`, `api_responses` and `origin_files` in `data_dir`."""

    spark: SparkSession
    data_dir: str
    base_url: str = BASE_URL

    def pages(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "listing_pages")

    def responses(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "api_responses")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        return self._beside(requests_df, self._recorded(requests_df))

    def describe(self, requests_df: DataFrame) -> DataFrame:
        """Add the `status` of each `url`, plus the `bytes` and `sha256` of any content.

        Sizes and hashes are computed before the join to avoid shuffling response bodies.
        """
        content = col("content")
        digests_df = decode_responses(self._recorded(requests_df)).select(
            "url",
            "status",
            byte_count(content).alias("bytes"),
            sha256(content).alias("sha256"),
        )
        return self._beside(requests_df, digests_df)

    def _recorded(self, requests_df: DataFrame) -> DataFrame:
        return prefilter_matches(
            read_table(self.spark, self.data_dir, "origin_files"),
            requests_df.select("url"),
        )

    @staticmethod
    def _beside(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Left join requests to responses on `url`. Unmatched URLs get status 404."""
        joined_df = requests_df.join(
            responses_df.withColumn("_known", lit(True)), "url", "left"
        )
        status = when(col("_known"), col("status")).otherwise(404)
        return joined_df.withColumn("status", status).drop("_known")


@dataclass(frozen=True)
class LivePublisher:
    """Fetches live responses for `dirs` (column `dir`) and `endpoints` (`endpoint`, `url`)."""

    base_url: str
    dirs: DataFrame
    endpoints: DataFrame
    client: HttpClient = HttpClient()
    connections: int = 8

    def pages(self) -> DataFrame:
        url = concat(lit(self.base_url), "dir", lit("/"))
        responses_df = self._call(self.dirs.select("dir", url))
        return responses_df.toDF(
            "listing_id", "dir", "url", "snapshot_ts", "status", "html"
        )

    def responses(self) -> DataFrame:
        responses_df = self._call(self.endpoints.select("endpoint", "url"))
        return responses_df.toDF(
            "response_id", "endpoint", "url", "fetched_at", "status", "body"
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        return fetch_all(requests_df, self.client, self.connections)

    def _call(self, named_urls_df: DataFrame) -> DataFrame:
        """Fetch each URL once and materialize the ID, name, URL, timestamp, status and text."""
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        responses_df = download(self, named_urls_df.toDF("name", "url")).select(
            xxhash64("name", now).alias("id"),
            "name",
            "url",
            now.alias("called_at"),
            "status",
            decode_lenient(col("content")).alias("text"),
        )
        return materialize(responses_df)
