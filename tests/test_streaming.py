"""Test that streaming results match batch results after late data, restarts and batch replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from statmirror.plans import series_sql
from statmirror.sources.loads import ARRIVAL_COLUMNS
from statmirror.sources.publisher import RecordedPublisher
from statmirror.sources.tables import SCHEMAS
from statmirror.streaming import jobs, jobs_sql
from statmirror.streaming.landing import read_stream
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
from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.support.model import MirrorModel
from tests.support.rows import (
    make_arrow_table,
    at,
    entry,
    make_api_body,
    make_listing_page,
    make_api_response,
    write_tables,
)


class StreamingJobHarness:
    """Writes input files for a streaming job and runs the job from its checkpoint."""

    def __init__(self, job, folder):
        self.job = job
        self.folder = folder
        self.batches = 0

    def deliver(self, **tables):
        for table in self.job.inputs:
            (self.folder / table).mkdir(exist_ok=True)
            arrow_table = make_arrow_table(tables.get(table, []), SCHEMAS[table])
            pq.write_table(arrow_table, self.folder / table / f"{self.batches}.parquet")
        self.batches += 1
        return self.run()

    def run(self):
        spark = self.job.spark
        streams = [
            read_stream(spark, f"{self.folder}/{table}", table)
            for table in self.job.inputs
        ]
        query = self.job.start(*streams)
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    def deliver_and_crash(self, monkeypatch, **tables):
        """Apply the batch but fail before Spark commits it, so it is replayed on restart."""
        apply_batch = self.job.apply_batch

        def apply_and_fail(batch_df, batch_name):
            apply_batch(batch_df, batch_name)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(self.job, "apply_batch", apply_and_fail)
            self.deliver(**tables)

    def deliver_awkward_tables(self, monkeypatch):
        """Process every other edge-case row, then the rest in a batch that is replayed."""
        assert self.deliver(
            **{name: rows[1::2] for name, rows in awkward.TABLES.items()}
        ) == [0]
        self.deliver_and_crash(
            monkeypatch, **{n: rows[::2] for n, rows in awkward.TABLES.items()}
        )
        assert self.run() == [1]


def compute_expected_mirror_state(data_dir):
    model = MirrorModel(data_dir, empty=True)
    model.sync(model.pages)
    return [
        (folder, file, *details, digest)
        for folder, file, digest, _, *details in model.state()
    ]


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        pytest.param(BestYearStream, series_sql.BEST_YEAR, id="best_year"),
        pytest.param(
            PopulationStatsStream, jobs_sql.SNAPSHOT_STATISTICS, id="population"
        ),
        pytest.param(ReleaseVolumeStream, jobs_sql.RELEASE_VOLUME, id="volume"),
        pytest.param(
            ListingChangesStream, jobs_sql.LISTING_CHANGES, id="listing_changes"
        ),
        pytest.param(FetchOutagesStream, jobs_sql.FETCH_OUTAGES, id="outages"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, stream, sql
):
    job = stream(spark, f"{tmp_path}/job")
    StreamingJobHarness(job, tmp_path).deliver_awkward_tables(monkeypatch)
    assert_matches_sql(job.result(), sql, awkward_dir)


def test_replayed_file_is_quarantined_once(spark, awkward_dir, tmp_path, monkeypatch):
    job = FileIngestStream(spark, f"{tmp_path}/job")
    harness = StreamingJobHarness(job, tmp_path)
    harness.deliver_and_crash(monkeypatch, **awkward.TABLES)
    harness.run()
    assert_matches_sql(job.result(), jobs_sql.LATEST_FILE_FIGURES, awkward_dir)
    assert_rows_equal(
        job.quarantine.read(), [("pr/pr.data.0.Current", "S1\t2020\tQ03\t9\t\t")]
    )


def test_older_pages_never_overwrite_newer_state(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = MirrorStream(spark, f"{tmp_path}/job", RecordedPublisher(spark, awkward_dir))
    StreamingJobHarness(job, tmp_path).deliver_awkward_tables(monkeypatch)
    assert_rows_equal(job.result(), compute_expected_mirror_state(awkward_dir))


@pytest.mark.parametrize(
    ("backfill", "sql"),
    [
        pytest.param(jobs.stream_best_year, series_sql.BEST_YEAR, id="best_year"),
        pytest.param(
            jobs.stream_population_stats, jobs_sql.SNAPSHOT_STATISTICS, id="population"
        ),
        pytest.param(jobs.stream_release_volume, jobs_sql.RELEASE_VOLUME, id="volume"),
        pytest.param(
            jobs.stream_listing_changes, jobs_sql.LISTING_CHANGES, id="listing_changes"
        ),
        pytest.param(jobs.stream_fetch_outages, jobs_sql.FETCH_OUTAGES, id="outages"),
        pytest.param(
            jobs.stream_ingest_files, jobs_sql.LATEST_FILE_FIGURES, id="files"
        ),
        pytest.param(jobs.sync_stream, None, id="mirror"),
    ],
)
def test_rerun_after_partial_write_processes_all_late_rows(
    spark, awkward_dir, tmp_path, backfill, sql
):
    partial_tables = {name: awkward.TABLES[name][1::2] for name in ARRIVAL_COLUMNS}
    partial_dir = write_tables(tmp_path / "half", **awkward.TABLES | partial_tables)
    backfill(spark, partial_dir, f"{tmp_path}/out", deliveries=1)
    for landing_dir in tmp_path.glob("out/*/landing/*"):
        (landing_dir / "v00000002").mkdir()
        shutil.copy(
            f"{awkward_dir}/{landing_dir.name}.parquet",
            landing_dir / "v00000002/part-0.parquet",
        )
    result_df = backfill(spark, awkward_dir, f"{tmp_path}/out", deliveries=1)
    assert_rows_equal(
        result_df,
        (
            run_sql(sql, awkward_dir)[1]
            if sql
            else compute_expected_mirror_state(awkward_dir)
        ),
    )
    if backfill is jobs.stream_ingest_files:
        job = FileIngestStream(spark, f"{tmp_path}/out/stream_ingest_files")
        assert job.quarantine.read().count() == 1


def test_mirror_backfill(spark, generated_dir):
    assert_rows_equal(
        jobs.sync_stream(spark, generated_dir),
        compute_expected_mirror_state(generated_dir),
    )


def test_late_failed_fetch_merges_two_outages(spark, tmp_path):
    def make_failed_fetch(page_id, time_of_day):
        return make_listing_page(
            page_id, "pr", fetched=f"2022-01-01 {time_of_day}", status=503
        )

    job = FetchOutagesStream(spark, f"{tmp_path}/job")
    harness = StreamingJobHarness(job, tmp_path)
    harness.deliver(
        listing_pages=[make_failed_fetch(1, "10:00"), make_failed_fetch(2, "11:00")]
    )
    assert job.result().count() == 2
    harness.deliver(listing_pages=[make_failed_fetch(3, "10:30")])
    expected = [(at("2022-01-01 10:00"), at("2022-01-01 11:00"), 3)]
    assert_rows_equal(job.result().drop("source", "url"), expected)


def test_only_files_whose_state_changed_are_written(spark, tmp_path):
    harness = StreamingJobHarness(
        ListingChangesStream(spark, f"{tmp_path}/job"), tmp_path
    )
    first_pages = [
        make_listing_page(1, "a", entry("a/x"), entry("a/y")),
        make_listing_page(2, "b", entry("b/z")),
    ]
    harness.deliver(listing_pages=first_pages)
    harness.deliver(listing_pages=[make_listing_page(3, "a", entry("a/x"))])
    written_df = spark.read.parquet(f"{tmp_path}/job/files/v00000002")
    assert_rows_equal(written_df.select("file", "gone"), [("a/y", True)])


def test_running_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    def write_input_file(endpoint, mtime):
        staging_path = tmp_path / "draft"
        rows = [make_api_response(1, endpoint, make_api_body())]
        pq.write_table(make_arrow_table(rows, SCHEMAS["api_responses"]), staging_path)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(tmp_path / "in" / f"{endpoint}.parquet")

    (tmp_path / "in").mkdir()
    job = PopulationStatsStream(spark, f"{tmp_path}/job")
    query = job.start(
        read_stream(spark, f"{tmp_path}/in", "api_responses", 1), every="1 second"
    )
    try:
        for endpoint, mtime in (("recent", 1_600_000_000), ("ancient", 1_000_000_000)):
            write_input_file(endpoint, mtime)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("endpoint"), [("recent",), ("ancient",)])
