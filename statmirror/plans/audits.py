"""Jobs that audit the mirror against its source and manifest without modifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, when

from statmirror.defaults import BASE_URL
from statmirror.functions.objects import (
    byte_count,
    enclosing_dirs,
    file_url,
    is_object,
    parent_dir,
    sha256,
)
from statmirror.operators import reconcile, site
from statmirror.operators.listings import (
    get_valid_pages,
    explode_listed_files,
    get_latest_pages,
)
from statmirror.plans.mirroring import reconciled_files
from statmirror.sources.publisher import RecordedPublisher
from statmirror.sources.reports import publish
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize


def store_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the mirrored objects under each published directory, recursively.

    The individual keys, including folder markers, are published as `store_keys`.
    """
    dirs_df = materialize(
        read_table(spark, data_dir, "listing_pages").select("dir").distinct()
    )
    key = col("key")
    objects_df = read_table(spark, data_dir, "stored_objects").select(
        "key", byte_count(col("body")).alias("bytes"), "last_modified"
    )
    objects_df = objects_df.withColumn("dir", explode(enclosing_dirs(key)))
    keys_df = publish(
        objects_df.join(dirs_df, "dir", "left_semi"), output_dir, "store_keys"
    )

    is_direct_child = parent_dir(key) == col("dir")
    totals_df = keys_df.groupBy("dir").agg(
        count_if(is_object(key)).alias("objects"),
        count_if(is_object(key) & is_direct_child).alias("direct_objects"),
        F.sum(when(is_object(key), col("bytes"))).alias("bytes"),
        F.max(when(is_object(key), col("last_modified"))).alias("last_modified"),
        bool_or(~is_object(key) & is_direct_child).alias("has_marker"),
    )
    return dirs_df.join(totals_df, "dir", "left").fillna(0).fillna(False)


def compare_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key as present in the source only, the store only, or both."""
    listed_df = explode_listed_files(
        get_valid_pages(get_latest_pages(read_table(spark, data_dir, "listing_pages")))
    )
    stored_df = reconcile.parse_object_keys(
        read_table(spark, data_dir, "stored_objects")
    )
    return reconcile.compare_keys(listed_df.select("file"), stored_df.select("file"))


def find_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending update's changed metadata and whether the source timestamp regressed."""
    plan_df = reconcile.plan_actions(reconciled_files(spark, data_dir), BASE_URL)
    return reconcile.explain_updates(plan_df)


def mirror_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store against its manifest: untracked, no_object, incomplete_row or wrong_size."""
    return reconcile.find_integrity_problems(
        read_table(spark, data_dir, "stored_objects"),
        read_table(spark, data_dir, "stored_manifest"),
    )


def silent_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a sync would treat as unchanged but whose content differs from the source."""
    publisher = RecordedPublisher(spark, data_dir)
    listed_df = explode_listed_files(
        get_valid_pages(get_latest_pages(publisher.pages()))
    )
    manifest_df = read_table(spark, data_dir, "stored_manifest")
    body = col("body")
    stored_df = read_table(spark, data_dir, "stored_objects").select(
        col("key").alias("file"),
        file_url(col("key"), publisher.base_url).alias("url"),
        byte_count(body).alias("stored_bytes"),
        sha256(body).alias("stored_sha256"),
    )
    unchanged_df = materialize(
        stored_df.join(
            listed_df.join(manifest_df, manifest_df.columns), "file", "left_semi"
        )
    )
    comparison_df = publisher.describe(unchanged_df).select(
        "file",
        "stored_bytes",
        col("bytes").alias("source_bytes"),
        "stored_sha256",
        col("sha256").alias("source_sha256"),
    )
    return comparison_df.filter(col("stored_sha256") != col("source_sha256"))


def mirror_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each directory's fetch counts, latest valid page and whether its mirror is stale."""
    return site.compute_freshness(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "stored_objects"),
    )
