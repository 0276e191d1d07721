"""Site freshness, file history and directory structure, derived from index page snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from statmirror.functions.markup import parse_file_entries
from statmirror.functions.objects import parent_dir
from statmirror.operators.joins import materialize_and_join
from statmirror.operators.listings import (
    DETAIL_COLUMNS,
    PAGE_ORDER,
    get_valid_pages,
    is_valid_page,
    get_latest_timestamp,
    extract_linked_folders,
    explode_listed_files,
    get_latest_pages,
    with_files,
)
from statmirror.operators.ranking import add_row_numbers
from statmirror.operators.reconcile import parse_object_keys
from statmirror.operators.timeline import Timeline
from statmirror.sources.publisher import status_is_ok
from statmirror.sources.workspace import materialize


def compute_freshness(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Report each directory's fetch counts, last valid page, and whether the mirror is stale."""
    valid_page = when(is_valid_page(), struct(*PAGE_ORDER, "files"))
    fetch_stats = (
        with_files(pages)
        .groupBy("dir")
        .agg(
            count("*").alias("pages"),
            count_if(~status_is_ok()).alias("failed"),
            count_if(status_is_ok() & ~is_valid_page()).alias("empty"),
            F.max(valid_page).alias("good"),
        )
        .withColumn("published_at", get_latest_timestamp(col("good.files")))
    )
    fetch_stats = materialize(
        fetch_stats.withColumn("good", col("good").dropFields("files"))
    )
    pages_since_valid = (
        pages.join(fetch_stats.select("dir", "good"), "dir")
        .filter(isnull("good") | (struct(*PAGE_ORDER) > col("good")))
        .select("dir", lit(1).alias("bad"))
    )
    staleness_stats = (
        parse_object_keys(objects)
        .select("dir", "last_modified")
        .unionByName(pages_since_valid, allowMissingColumns=True)
        .groupBy("dir")
        .agg(count("bad").alias("bad_since"), F.max("last_modified").alias("copied_at"))
    )
    published_at = col("published_at")
    copied_at = col("copied_at")
    return fetch_stats.join(staleness_stats, "dir", "left").select(
        "dir",
        "pages",
        "failed",
        "empty",
        col("good.snapshot_ts").alias("last_good_at"),
        zeroifnull("bad_since").alias("bad_since"),
        "published_at",
        "copied_at",
        (
            published_at.isNotNull() & (copied_at.isNull() | (copied_at < published_at))
        ).alias("behind"),
    )


def build_file_versions(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per file version.

    A version spans consecutive valid pages that list the file with the same metadata. Valid pages
    are numbered consecutively within each directory. Each listed entry emits a start boundary at
    its page number and an end boundary at the next. Within a version, each end coincides with a
    start and the pair cancels out in a plain aggregation, leaving one start and end per version.
    """
    order_by = [*map(col, ("dir", *PAGE_ORDER))]
    valid_pages = add_row_numbers(
        materialize(get_valid_pages(pages)), order_by, "place"
    )
    version_key = ["file", *DETAIL_COLUMNS]
    page_aggs = (F.max(name).alias(name) for name in ("place", *PAGE_ORDER))
    boundaries = (
        explode_listed_files(valid_pages)
        .withColumn("edge", explode(array("place", col("place") + 1)))
        .groupBy(*version_key, "edge")
        .agg(count("*").alias("meeting"), *page_aggs)
        .filter(col("meeting") == 1)
    )
    intervals = (
        Timeline.by_position(version_key, "edge")
        .with_previous(boundaries, "open", struct("edge", *PAGE_ORDER))
        .filter(col("edge") > col("place"))
        .withColumn("dir", parent_dir(col("file")))
    )
    end_times = valid_pages.select(
        "dir", col("place").alias("edge"), col("snapshot_ts").alias("valid_to")
    )
    return intervals.join(end_times, ["dir", "edge"], "left").select(
        "file",
        "open.listing_id",
        *DETAIL_COLUMNS,
        col("open.snapshot_ts").alias("valid_from"),
        "valid_to",
        (col("edge") - col("open.edge")).alias("pages"),
    )


def compare_parent_dates(pages: DataFrame) -> DataFrame:
    """Compare each folder's date in its parent listing with the date of its newest file."""
    latest_pages = get_latest_pages(pages.filter(status_is_ok()))
    actual_dates = latest_pages.select(
        col("dir").alias("child"),
        get_latest_timestamp(parse_file_entries(col("html"), col("dir"))).alias(
            "actual_at"
        ),
    )
    is_stale = col("actual_at") > col("shown_at")
    return materialize_and_join(
        extract_linked_folders(latest_pages), actual_dates, "child"
    ).select("dir", "child", "shown_at", "actual_at", is_stale.alias("stale"))


def crawl(pages: DataFrame) -> DataFrame:
    """Find all directories reachable from the top level, with `hops` and the nearest `start_dir`.

    Uses breadth-first search. Each level is materialized to truncate lineage, so losing an
    executor requires recomputing at most one level.
    """
    successful = pages.filter(status_is_ok())
    links = materialize(
        extract_linked_folders(get_latest_pages(successful)).select("dir", "child")
    )
    roots = pages.filter(~col("dir").contains("/")).select("dir").distinct()
    levels = [materialize(roots.withColumn("start_dir", col("dir")))]
    while not levels[-1].isEmpty():
        children = levels[-1].join(links, "dir").groupBy(col("child").alias("dir"))
        candidates = children.agg(F.min("start_dir").alias("start_dir"))
        visited = reduce(DataFrame.union, levels)
        levels.append(materialize(candidates.join(visited, "dir", "left_anti")))
    reachable = reduce(
        DataFrame.union,
        (
            level.withColumn("hops", lit(hops).cast("bigint"))
            for hops, level in enumerate(levels)
        ),
    )
    fetched_dirs = successful.select("dir", lit(True).alias("has_page")).distinct()
    return reachable.join(fetched_dirs, "dir", "left").select(
        "dir", "hops", "start_dir", isnotnull("has_page").alias("has_page")
    )
