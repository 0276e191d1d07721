"""Sync execution: copy, delete, then commit the manifest.

Each step is a single commit, and the manifest is committed last. If a run is interrupted, the
manifest never records a copy that was not made, so the next run finds the remaining work by
replanning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from statmirror.concurrency import run_concurrently
from statmirror.functions.objects import parent_dir
from statmirror.functions.text import decode_lenient
from statmirror.operators.listings import DETAIL_COLUMNS
from statmirror.operators.population import RESPONSE_ORDER, is_successful_response
from statmirror.operators.reconcile import DELETE, KEEP, plan_actions, reconcile
from statmirror.sources.mirror import Manifest, Mirror, ObjectStore
from statmirror.sources.publisher import Publisher, download
from statmirror.sources.stored_tables import CHANGE, PUT, SKIP
from statmirror.sources.workspace import materialize

_SNAPSHOT_PREFIX = "api/"
_SNAPSHOT_SUFFIX = ".json"


def _put_if(succeeded: Column) -> Column:
    return when(succeeded, PUT).otherwise(SKIP).alias(CHANGE)


def plan_sync(mirror: Mirror, pages: DataFrame, base_url: str) -> DataFrame:
    """Build the per-file sync plan for the given valid pages, materialized before any changes."""
    reconciled = reconcile(pages, mirror.store.read("key"), mirror.manifest.read())
    return materialize(plan_actions(reconciled, base_url).drop("noted", "stored"))


def create_folders(store: ObjectStore, pages: DataFrame) -> None:
    """Upsert a folder marker for the directory of each page."""
    store.upsert(
        pages.select(
            concat("dir", lit("/")).alias("key"),
            col("snapshot_ts").alias("last_modified"),
            lit(b"").alias("body"),
        )
    )


def copy_objects(
    store: ObjectStore, plan: DataFrame, publisher: Publisher
) -> DataFrame:
    """Download the plan's files into the store; return them with `status`, `ok` and `bytes`.

    Contents and outcomes go into one commit, so each file is fetched once and written once. A
    failed download leaves the stored object unchanged.
    """
    succeeded = col("outcome") == "ok"
    changes = download(publisher, plan.filter(isnotnull("url"))).select(
        col("file").alias("key"),
        col("listed_at").alias("last_modified"),
        col("content").alias("body"),
        _put_if(succeeded),
        "dir",
        "action",
        "listed",
        "status",
        succeeded.alias("ok"),
    )
    return store.commit(changes).select(
        "dir", col("key").alias("file"), "action", "listed", "status", "ok", "bytes"
    )


def delete_objects(store: ObjectStore, plan: DataFrame) -> DataFrame:
    """Delete the plan's unlisted objects, and return their keys."""
    unlisted = plan.filter(col("action") == DELETE)
    return store.delete(unlisted.select(col("file").alias("key"))).select("key")


def commit_manifest(
    manifest: Manifest, reconciled: DataFrame, copied: DataFrame
) -> None:
    """Upsert the `listed` metadata of copied files and delete the rows of unlisted files."""
    upserts = manifest.puts(copied.select("dir", "file", "listed.*"))
    deletes = manifest.deletes(reconciled.filter(isnull("listed")))
    manifest.commit(upserts.unionByName(deletes, allowMissingColumns=True))


def sync(mirror: Mirror, pages: DataFrame, publisher: Publisher) -> DataFrame:
    """Sync the mirror to valid pages, one per directory, leaving other directories untouched.

    Returns a receipt per file: `dir`, `file`, `action`, `status`, `ok` and the `bytes` copied.
    """
    plan = plan_sync(mirror, pages, publisher.base_url)
    copy_results = copy_objects(mirror.store, plan, publisher)
    delete_objects(mirror.store, plan)
    commit_manifest(mirror.manifest, plan, copy_results.filter("ok"))
    non_downloads = plan.filter(col("action").isin(KEEP, DELETE))
    return copy_results.drop("listed").unionByName(
        non_downloads.select("dir", "file", "action", lit(True).alias("ok")),
        allowMissingColumns=True,
    )


def get_mirror_state(mirror: Mirror) -> DataFrame:
    """Return the `sha256`, `tracked` flag and metadata of every file in the store or manifest."""
    objects = mirror.store.digests().withColumn("dir", parent_dir(col("file")))
    manifest_rows = mirror.manifest.read().withColumn("tracked", lit(True))
    return objects.join(manifest_rows, ["dir", "file"], "full").select(
        "dir", "file", "sha256", isnotnull("tracked").alias("tracked"), *DETAIL_COLUMNS
    )


def summarize_actions(receipts: DataFrame) -> DataFrame:
    """Count `files`, distinct `dirs`, `failed` downloads and total `bytes` for each action."""
    return receipts.groupBy("action").agg(
        count("*").alias("files"),
        count_distinct("dir").alias("dirs"),
        count_if(~col("ok")).alias("failed"),
        zeroifnull(F.sum("bytes")).alias("bytes"),
    )


def store_snapshots(store: ObjectStore, responses: DataFrame) -> DataFrame:
    """Store each endpoint's latest successful response as is, and return a receipt per endpoint.

    An endpoint whose calls all failed keeps its existing snapshot, if any.
    """
    per_endpoint = responses.groupBy("endpoint").agg(
        F.max(struct(*RESPONSE_ORDER, "status")).alias("last"),
        F.max(when(is_successful_response(), struct(*RESPONSE_ORDER, "body"))).alias(
            "kept"
        ),
    )
    changes = per_endpoint.select(
        concat(lit(_SNAPSHOT_PREFIX), "endpoint", lit(_SNAPSHOT_SUFFIX)).alias("key"),
        col("kept.fetched_at").alias("last_modified"),
        col("kept.body").cast("binary").alias("body"),
        _put_if(isnotnull("kept")),
        "endpoint",
        "kept.response_id",
        col("last.status").alias("last_status"),
        col("last.response_id").eqNullSafe(col("kept.response_id")).alias("fresh"),
    )
    endpoints = responses.select("endpoint").distinct()
    receipts, _ = run_concurrently(
        store.spark,
        lambda: store.commit(changes),
        lambda: store.endpoints.upsert(endpoints),
    )
    return receipts.select(
        "endpoint", "key", "response_id", "bytes", "sha256", "last_status", "fresh"
    )


def read_stored_snapshots(
    objects: DataFrame, endpoints: DataFrame | None = None
) -> DataFrame:
    """Return the `endpoint` and decoded `body` of the stored snapshots for `endpoints`.

    If `endpoints` is omitted, as for a store that was only imported, every JSON file directly
    under `api/` is treated as a snapshot.
    """
    key = col("key")
    name_length = length(key) - len(_SNAPSHOT_PREFIX + _SNAPSHOT_SUFFIX)
    snapshots = objects.filter(
        key.startswith(_SNAPSHOT_PREFIX) & key.endswith(_SNAPSHOT_SUFFIX)
    ).select(
        substring(key, len(_SNAPSHOT_PREFIX) + 1, name_length).alias("endpoint"),
        decode_lenient(col("body")).alias("body"),
    )
    if endpoints is None:
        return snapshots.filter(~col("endpoint").contains("/"))
    return snapshots.join(endpoints, "endpoint", "left_semi")
