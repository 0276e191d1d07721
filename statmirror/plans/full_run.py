"""End-to-end pipeline: sync the mirror, snapshot the population API and report on stored data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from statmirror.concurrency import run_concurrently
from statmirror.defaults import (
    BASE_URL,
    FIRST_QUARTER,
    HEADLINE_DIR,
    HEADLINE_SERIES,
    NATIONAL_ENDPOINT,
)
from statmirror.operators import observations, population, sync, yearly
from statmirror.operators.listings import get_pages_to_sync
from statmirror.sources.data_files import select_current_files, ingest_files
from statmirror.sources.http import HttpClient
from statmirror.sources.mirror import Manifest, Mirror, ObjectStore
from statmirror.sources.publisher import LivePublisher, Publisher, RecordedPublisher
from statmirror.sources.reports import publish, publish_sorted
from statmirror.sources.tables import read_table, table_path
from statmirror.sources.workspace import materialize, get_run_folder


class NoListingError(RuntimeError):
    """Raised when no directory returns a usable index page to sync against."""


@dataclass(frozen=True)
class RunSettings:
    """Input and output settings for a pipeline run.

    If `recording` is set to a data directory, its recorded pages, files and API responses replace
    network requests, and the run covers all of its directories and endpoints instead of `dirs` and
    `api_url`.
    """

    store_root: str
    manifest_root: str
    output_dir: str
    base_url: str = BASE_URL
    api_url: str | None = None
    dirs: tuple[str, ...] = (HEADLINE_DIR,)
    recording: str | None = None
    client: HttpClient = HttpClient()
    connections: int = 8
    require_listing: bool = True

    def __post_init__(self) -> None:
        if not self.base_url.endswith("/"):
            raise ValueError(f"base_url must end in a slash: {self.base_url!r}")
        if not (self.api_url or self.recording):
            raise ValueError("give an api_url or a recording")
        if self.store_root.rstrip("/") == self.manifest_root.rstrip("/"):
            raise ValueError("the store and the manifest need a folder each")

    def publisher(self, spark: SparkSession) -> Publisher:
        """Return a recorded publisher if `recording` is set, otherwise a live one."""
        if self.recording:
            return RecordedPublisher(spark, self.recording, self.base_url)
        dirs_df = spark.createDataFrame(list(zip(self.dirs)), "dir string")
        endpoints_df = spark.createDataFrame(
            [(NATIONAL_ENDPOINT, self.api_url)], ["endpoint", "url"]
        )
        return LivePublisher(
            self.base_url, dirs_df, endpoints_df, self.client, self.connections
        )

    def mirror(self, spark: SparkSession) -> Mirror:
        """Return the mirror backed by the configured object store and manifest."""
        return Mirror(
            ObjectStore(spark, self.store_root), Manifest(spark, self.manifest_root)
        )


def run(
    spark: SparkSession, settings: RunSettings, estimates: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Sync, snapshot and report; return the sync summary and the reports, keyed by name.

    Failed downloads and API calls are recorded in `receipts` and `snapshot_receipts`, and the
    reports fall back to the previously stored copy. Errors fatal to the whole run are raised.
    """
    publisher = settings.publisher(spark)
    mirror = settings.mirror(spark)
    pages_df = get_pages_to_sync(publisher.pages())
    if settings.require_listing and pages_df.isEmpty():
        raise NoListingError(f"no usable index page under {settings.base_url}")
    receipts_df = sync.sync(mirror, pages_df, publisher)
    snapshot_receipts_df = sync.store_snapshots(mirror.store, publisher.responses())
    reports, *_ = run_concurrently(
        spark,
        partial(
            report_from_store,
            spark,
            settings.store_root,
            settings.output_dir,
            estimates,
        ),
        partial(publish, receipts_df, settings.output_dir, "receipts"),
        partial(
            publish, snapshot_receipts_df, settings.output_dir, "snapshot_receipts"
        ),
    )
    return {"sync_summary": sync.summarize_actions(receipts_df), **reports}


def report_from_store(
    spark: SparkSession,
    store_root: str,
    output_dir: str,
    estimates: DataFrame | None = None,
    series_id: str = HEADLINE_SERIES,
    period: str = FIRST_QUARTER,
) -> dict[str, DataFrame]:
    """Publish the reports from a store's current files and API snapshots, without downloading.

    The files are parsed once into `current_rows`, and over-long lines are quarantined.
    """
    store = ObjectStore.existing(spark, store_root)
    objects_df = store.read()
    endpoints_df = store.endpoints.read() if store.endpoints.exists() else None
    current_df, snapshots_df = run_concurrently(
        spark,
        lambda: ingest_files(
            select_current_files(objects_df), output_dir, "current_rows"
        ).rows,
        lambda: materialize(sync.read_stored_snapshots(objects_df, endpoints_df)),
    )
    quarterly_df = observations.exclude_period(observations.filter_complete(current_df))

    def row_count_audit() -> DataFrame:
        return publish(
            observations.count_annual_rows(current_df), output_dir, "row_count_audit"
        )

    def best_year() -> DataFrame:
        report_df = yearly.get_best_years(yearly.compute_yearly_sums(quarterly_df))
        return publish_sorted(report_df, yearly.REPORT_ORDER, output_dir, "best_year")

    def series_peak() -> DataFrame:
        peak_df = observations.get_peak_row(quarterly_df, series_id, period)
        population_df = population.get_national_population(snapshots_df)
        report_df = population.attach_population(peak_df, population_df, estimates)
        return publish(report_df, output_dir, "series_peak")

    def population_stats() -> DataFrame:
        report_df = population.compute_stats_by_position(snapshots_df, "endpoint")
        return publish(report_df, output_dir, "population_stats")

    steps = (row_count_audit, best_year, series_peak, population_stats)
    return dict(
        zip(
            (step.__name__ for step in steps),
            run_concurrently(spark, *steps),
            strict=True,
        )
    )


def sync_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on the mirror and recording in `data_dir`; return the unioned reports."""
    output_dir = get_run_folder(spark, output_dir)
    settings = RunSettings(
        store_root=f"{output_dir}/store",
        manifest_root=f"{output_dir}/manifest",
        output_dir=output_dir,
        recording=data_dir,
        require_listing=False,
    )
    settings.mirror(spark).adopt(data_dir)
    reports = run(spark, settings, read_table(spark, data_dir, "population_estimates"))
    return _union_sections(_build_sections(reports)).select(
        "report", "subject", "year", "value", "population"
    )


def reports_from_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return unioned reports on the mirror and national snapshot in `data_dir`, without syncing."""
    output_dir = get_run_folder(spark, output_dir)
    store_root = f"{output_dir}/store"
    store = ObjectStore(spark, store_root)
    store.adopt(table_path(data_dir, "stored_objects"))
    responses_df = read_table(spark, data_dir, "api_responses")
    sync.store_snapshots(
        store, responses_df.filter(col("endpoint") == NATIONAL_ENDPOINT)
    )

    reports = report_from_store(spark, store_root, output_dir)
    # Use a global aggregate so the national rows are present even without a snapshot.
    national_df = reports["population_stats"].filter(
        col("endpoint") == NATIONAL_ENDPOINT
    )
    reports["population_stats"] = national_df.agg(
        lit(NATIONAL_ENDPOINT).alias("endpoint"),
        F.max("mean").alias("mean"),
        F.max("stddev").alias("stddev"),
    )
    audit_sections = [
        _build_section(reports["row_count_audit"], "rows_total", "total"),
        _build_section(reports["row_count_audit"], "rows_removed", "removed"),
    ]
    return _union_sections([*audit_sections, *_build_sections(reports)]).select(
        "report", "subject", "year", "value"
    )


def _build_section(df: DataFrame, report: str, value: str) -> DataFrame:
    renamed_df = df.withColumnsRenamed({"series_id": "subject", "endpoint": "subject"})
    return renamed_df.withColumns(
        {"report": lit(report), "value": col(value).cast("double")}
    )


def _build_sections(reports: dict[str, DataFrame]) -> list[DataFrame]:
    return [
        _build_section(reports["best_year"], "best_year", "value"),
        _build_section(reports["series_peak"], "series_peak", "value"),
        _build_section(reports["population_stats"], "population_mean", "mean"),
        _build_section(reports["population_stats"], "population_stddev", "stddev"),
    ]


def _union_sections(sections: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
