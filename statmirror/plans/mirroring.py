"""Jobs that plan and run a sync against the publisher responses recorded in `data_dir`.

The mirror is stored in `output_dir`. It is initialized from the `stored_objects` and
`stored_manifest` tables in `data_dir`, which are read in place and never modified. Later runs with
the same `output_dir` resume from the state left by the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from statmirror.concurrency import run_concurrently
from statmirror.defaults import BASE_URL
from statmirror.functions.objects import byte_count, file_url, sha256
from statmirror.operators import sync
from statmirror.operators.listings import (
    is_valid_page,
    get_latest_pages,
    get_pages_to_sync,
    with_files,
)
from statmirror.operators.reconcile import (
    DOWNLOAD_ACTIONS,
    FORGET,
    plan_actions,
    reconcile,
)
from statmirror.sources.mirror import Mirror
from statmirror.sources.plain_files import export_files
from statmirror.sources.publisher import (
    RecordedPublisher,
    decode_responses,
    status_is_ok,
)
from statmirror.sources.reports import publish
from statmirror.sources.tables import read_table, table_path
from statmirror.sources.versions import VersionedFolder
from statmirror.sources.workspace import materialize, get_run_folder


def reconciled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's state in the listing, the store and the manifest."""
    return reconcile(
        get_pages_to_sync(read_table(spark, data_dir, "listing_pages")),
        read_table(spark, data_dir, "stored_objects"),
        read_table(spark, data_dir, "stored_manifest"),
    )


def sync_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Dry run: publish whether a sync would add, repair, update, keep or delete each file."""
    plan = plan_actions(reconciled_files(spark, data_dir), base_url)
    files = plan.filter(col("action") != FORGET).select("dir", "file", "action", "url")
    return publish(files, output_dir, "sync_plan")


def mirror_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the store with the source directories and publish a receipt for each file.

    A receipt's `bytes` and `sha256` are read back from the store after the sync completes.
    """
    output_dir = get_run_folder(spark, output_dir)
    mirror = Mirror.below(spark, output_dir).adopt(data_dir)
    publisher = RecordedPublisher(spark, data_dir)
    # Compute a newly initialized store's digests concurrently with parsing the listing pages.
    pages, _ = run_concurrently(
        spark, lambda: get_pages_to_sync(publisher.pages()), mirror.store.digests
    )
    receipts = sync.sync(mirror, pages, publisher)
    outcomes = receipts.select("file", "action", "status", "ok")
    return publish(
        outcomes.join(mirror.store.digests(), "file", "left"), output_dir, "receipts"
    )


def sync_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a sync and return file, directory, failure and byte counts per action."""
    mirror = Mirror.below(spark, get_run_folder(spark, output_dir)).adopt(data_dir)
    publisher = RecordedPublisher(spark, data_dir)
    old_sizes = mirror.store.digests().select(
        "file", col("bytes").alias("bytes_before")
    )
    receipts = sync.sync(mirror, get_pages_to_sync(publisher.pages()), publisher)
    size = when(col("action").isin(*DOWNLOAD_ACTIONS), col("bytes")).otherwise(
        col("bytes_before")
    )
    return sync.summarize_actions(
        receipts.join(old_sizes, "file", "left").withColumn("bytes", size)
    )


def mirror_sync_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a crash after the copy phase, restart the sync, and return the final state.

    The first run neither deletes objects nor commits the manifest. The second uses only the
    mirror's persisted state, and must produce the same result as an uninterrupted run.
    """
    output_dir = get_run_folder(spark, output_dir)
    publisher = RecordedPublisher(spark, data_dir)

    interrupted = Mirror.below(spark, output_dir).adopt(data_dir)
    plan = sync.plan_sync(
        interrupted, get_pages_to_sync(publisher.pages()), publisher.base_url
    )
    sync.copy_objects(interrupted.store, plan, publisher)

    restarted = Mirror.below(spark, output_dir)
    sync.sync(restarted, get_pages_to_sync(publisher.pages()), publisher)
    return sync.get_mirror_state(restarted)


def mirror_first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an empty mirror, publish `uploaded_files`, and return a summary per directory."""
    output_dir = get_run_folder(spark, output_dir)
    mirror = Mirror.below(spark, output_dir)
    publisher = RecordedPublisher(spark, data_dir)
    pages = materialize(with_files(get_latest_pages(publisher.pages())))
    receipts = sync.sync(mirror, pages.filter(is_valid_page()), publisher)
    sync.create_folders(mirror.store, pages.filter(is_valid_page()))
    uploaded = receipts.filter(col("ok") & col("action").isin(*DOWNLOAD_ACTIONS))
    publish(uploaded.select("file"), output_dir, "uploaded_files")

    totals = receipts.groupBy("dir").agg(
        count("*").alias("listed"),
        count_if("ok").alias("copied"),
        count_if(~col("ok")).alias("failed"),
        F.sum("bytes").alias("bytes"),
    )
    outcome = (
        when(~status_is_ok(), "failed")
        .when(~is_valid_page(), "empty")
        .otherwise("loaded")
    )
    return (
        pages.select("dir", outcome.alias("outcome"))
        .join(totals, "dir", "left")
        .fillna(0)
    )


def upsert_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge successful downloads and deletions into the manifest and return it with change types.

    Files whose manifest row matches the listing are skipped, since a download cannot change it.
    """
    manifest = Mirror.below(spark, get_run_folder(spark, output_dir)).manifest
    manifest.adopt(table_path(data_dir, "stored_manifest"))
    publisher = RecordedPublisher(spark, data_dir)
    reconciled = reconcile(
        get_pages_to_sync(publisher.pages()), manifest=manifest.read()
    )
    diff = materialize(reconciled.filter(~col("listed").eqNullSafe(col("noted"))))
    requests = diff.filter(isnotnull("listed")).withColumn(
        "url", file_url(col("file"), publisher.base_url)
    )
    fetched = publisher.describe(requests).filter(isnotnull("bytes"))
    copied = materialize(
        fetched.select("dir", "file", "listed", isnull("noted").alias("is_new"))
    )
    sync.commit_manifest(manifest, diff, copied)

    change_type = when(col("is_new"), "inserted").when(~col("is_new"), "replaced")
    merged = manifest.read().join(copied, ["dir", "file"], "left")
    return merged.select(
        *manifest.columns, change_type.otherwise("unchanged").alias("change")
    )


def snapshot_api(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each endpoint's latest raw response under `api/` and publish a receipt per endpoint."""
    output_dir = get_run_folder(spark, output_dir)
    responses = read_table(spark, data_dir, "api_responses")
    receipts = sync.store_snapshots(Mirror.below(spark, output_dir).store, responses)
    return publish(receipts, output_dir, "snapshot_receipts")


def fetch_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the response for each URL and publish the results partitioned by outcome.

    Successful downloads go to `downloads/.../outcome=ok`; each failure type has its own partition.
    """
    responses = decode_responses(read_table(spark, data_dir, "origin_files"))
    content = col("content")
    downloads = responses.withColumns(
        {"bytes": byte_count(content), "sha256": sha256(content)}
    )
    written = publish(downloads, output_dir, "downloads", split_by="outcome")
    return written.select("url", "status", "outcome", "bytes", "sha256")


def export_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored objects as plain files to a new directory and verify them by reading back."""
    output_dir = get_run_folder(spark, output_dir)
    store = Mirror.below(spark, output_dir).store
    store.adopt(table_path(data_dir, "stored_objects"))
    export_version = VersionedFolder(spark, f"{output_dir}/files").next_version()
    return export_files(store.read(), export_version.path)
