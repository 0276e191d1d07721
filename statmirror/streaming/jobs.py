"""Backfill entry points: each replays input tables through a streaming job and returns its result.

The tables are split into several deliveries, and the query restarts from its checkpoint for each.
To stream from a live directory instead, pass `read_stream(...)` to the job's `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.sources.publisher import RecordedPublisher
from statmirror.sources.workspace import get_run_folder
from statmirror.streaming.mirroring import (
    FetchOutagesStream,
    ListingChangesStream,
    MirrorStream,
)
from statmirror.streaming.reporting import (
    BestYearStream,
    FileIngestStream,
    PopulationStatsStream,
    ReleaseVolumeStream,
)

DELIVERIES = 3


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Build a mirror and its manifest from a stream of index pages, and return its state."""
    root = f"{get_run_folder(spark, output_dir)}/sync_stream"
    job = MirrorStream(spark, root, RecordedPublisher(spark, data_dir))
    return job.backfill(data_dir, deliveries)


def stream_listing_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Track when each file was first and last seen, its version count and whether it was deleted."""
    job = ListingChangesStream(
        spark, f"{get_run_folder(spark, output_dir)}/stream_listing_changes"
    )
    return job.backfill(data_dir, deliveries)


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize failed listing and API calls at most 30 minutes apart into outages per URL."""
    job = FetchOutagesStream(
        spark, f"{get_run_folder(spark, output_dir)}/stream_fetch_outages"
    )
    return job.backfill(data_dir, deliveries)


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest current files as they land into a table of the latest value for each observation."""
    job = FileIngestStream(
        spark, f"{get_run_folder(spark, output_dir)}/stream_ingest_files"
    )
    return job.backfill(data_dir, deliveries)


def stream_best_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Incrementally update the best-year report as observations and their revisions arrive."""
    job = BestYearStream(spark, f"{get_run_folder(spark, output_dir)}/stream_best_year")
    return job.backfill(data_dir, deliveries)


def stream_population_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Refresh each endpoint's population statistics whenever a newer snapshot arrives."""
    job = PopulationStatsStream(
        spark, f"{get_run_folder(spark, output_dir)}/stream_population_stats"
    )
    return job.backfill(data_dir, deliveries)


def stream_release_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Monitor the feed per release day: rows delivered, distinct rows and late arrivals."""
    job = ReleaseVolumeStream(
        spark, f"{get_run_folder(spark, output_dir)}/stream_release_volume"
    )
    return job.backfill(data_dir, deliveries)
