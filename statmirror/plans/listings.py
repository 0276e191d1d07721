"""Jobs that process the publisher's index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statmirror.defaults import BASE_URL
from statmirror.functions.markup import moment
from statmirror.functions.objects import file_url
from statmirror.operators import site
from statmirror.operators.listings import (
    DETAIL_COLUMNS,
    get_valid_pages,
    explode_listed_files,
    extract_page_links,
)
from statmirror.sources.reports import publish
from statmirror.sources.tables import read_table


def parse_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Publish the files listed on every fetched index page with their URL, date, time and size."""
    files_df = explode_listed_files(
        get_valid_pages(read_table(spark, data_dir, "listing_pages"))
    ).select(
        "listing_id",
        "dir",
        "file",
        file_url(col("file"), base_url).alias("url"),
        *DETAIL_COLUMNS,
        moment(col("date"), col("time")).alias("modified_at"),
    )
    return publish(files_df, output_dir, "listing")


def rejected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skipped link with its reason: bad_details, folder, outside or superseded."""
    return extract_page_links(
        read_table(spark, data_dir, "listing_pages"), rejected_only=True
    )


def file_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each file's versions and validity intervals, derived from successive index pages."""
    versions_df = site.build_file_versions(read_table(spark, data_dir, "listing_pages"))
    return publish(versions_df, output_dir, "file_history")


def stale_parent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag directories dated before their latest file, where pruning by date would miss updates."""
    return site.compare_parent_dates(read_table(spark, data_dir, "listing_pages"))


def crawl_directory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow links from the top level to find every directory a site-wide mirror would reach."""
    return site.crawl(read_table(spark, data_dir, "listing_pages"))
