"""Individual sync steps, each returned as a DataFrame.

Use these to debug why a file was or was not copied by tracing it from the listing HTML to the
object store, or to run only the copy or delete step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode

from statmirror.defaults import BASE_URL
from statmirror.functions.markup import (
    SITE_ROOT,
    extract_link_path,
    extract_link_href,
    moment,
)
from statmirror.functions.objects import base_name, byte_count, file_url
from statmirror.operators import listings, reconcile, sync
from statmirror.operators.listings import DETAIL_COLUMNS
from statmirror.plans.mirroring import reconciled_files
from statmirror.sources.mirror import Mirror
from statmirror.sources.publisher import RecordedPublisher, status_is_ok
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import get_run_folder


def split_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each listing page fetch as `accepted` if its HTTP status is 200."""
    pages_df = read_table(spark, data_dir, "listing_pages")
    return pages_df.select(
        "listing_id", "url", "status", status_is_ok().alias("accepted")
    )


def split_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each accepted page into fragments that end in a link, numbered from 1."""
    pages_df = read_table(spark, data_dir, "listing_pages").filter(status_is_ok())
    fragments_df = pages_df.select(
        "listing_id", posexplode(listings.split_link_fragments(col("html")))
    )
    return fragments_df.select(
        "listing_id",
        (col("pos") + 1).cast("bigint").alias("pos"),
        col("col").alias("fragment"),
    )


def text_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quoted `href` value from each fragment's link."""
    href = extract_link_href(col("fragment"))
    return split_fragments(spark, data_dir).select(
        "listing_id", "pos", href.alias("href")
    )


def text_after_marker(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = (SITE_ROOT,)
) -> DataFrame:
    """Extract the `path` after the site root in each URL, or null for external links.

    The first of `markers` found in the URL is used as the site root.
    """
    return text_between(spark, data_dir).withColumn(
        "path", extract_link_path(col("href"), markers)
    )


def align_listing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each link with the metadata that precedes it."""
    return listings.extract_page_links(
        read_table(spark, data_dir, "listing_pages")
    ).drop("reason")


def tokenize_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata of each currently listed file into date, time and size."""
    latest_pages_df = listings.get_latest_pages(
        read_table(spark, data_dir, "listing_pages")
    )
    modified_at = moment(col("date"), col("time")).alias("modified_at")
    files_df = listings.explode_listed_files(listings.get_valid_pages(latest_pages_df))
    return files_df.select("file", *DETAIL_COLUMNS, modified_at)


def build_url_and_key(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the name, source URL and object key of each currently listed file."""
    file = col("file")
    return tokenize_metadata(spark, data_dir).select(
        base_name(file).alias("name"),
        file_url(file, base_url).alias("url"),
        file.alias("key"),
    )


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored objects with their directory and size, including empty and hidden ones."""
    objects_df = reconcile.parse_object_keys(
        read_table(spark, data_dir, "stored_objects")
    )
    return objects_df.select(
        "dir", "file", byte_count(col("body")).alias("bytes"), "last_modified"
    )


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects in scope for a sync: those in a directory whose latest page is valid."""
    pages_df = listings.get_pages_to_sync(read_table(spark, data_dir, "listing_pages"))
    return reconcile.filter_to_page_dirs(list_objects(spark, data_dir), pages_df)


def find_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that are missing from the store."""
    is_new = isnotnull("listed") & ~col("stored")
    return reconciled_files(spark, data_dir).filter(is_new).select("dir", "file")


def find_existing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that already exist in the store."""
    is_existing = isnotnull("listed") & col("stored")
    return reconciled_files(spark, data_dir).filter(is_existing).select("dir", "file")


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored objects that no longer appear in their directory's listing."""
    is_orphaned = isnull("listed") & col("stored")
    return reconciled_files(spark, data_dir).filter(is_orphaned).select("dir", "file")


def lookup_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's metadata alongside its manifest metadata, if any."""
    manifest_columns = (
        col("noted")[name].alias(f"noted_{name}") for name in DETAIL_COLUMNS
    )
    listed_df = reconciled_files(spark, data_dir).filter(isnotnull("listed"))
    return listed_df.select("dir", "file", "listed.*", *manifest_columns)


def copy_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy new and changed files into the store, without deletions or manifest updates."""
    mirror = Mirror.below(spark, get_run_folder(spark, output_dir)).adopt(data_dir)
    publisher = RecordedPublisher(spark, data_dir)
    plan = sync.plan_sync(
        mirror, listings.get_pages_to_sync(publisher.pages()), publisher.base_url
    )
    return sync.copy_objects(mirror.store, plan, publisher).drop("listed")


def delete_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete unlisted objects from the store, without downloading, and return their keys."""
    mirror = Mirror.below(spark, get_run_folder(spark, output_dir)).adopt(data_dir)
    pages_df = listings.get_pages_to_sync(read_table(spark, data_dir, "listing_pages"))
    return sync.delete_objects(mirror.store, sync.plan_sync(mirror, pages_df, BASE_URL))
