"""Reconcile source listings, stored objects and the manifest without inspecting file contents."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from statmirror.functions.markup import moment
from statmirror.functions.objects import byte_count, file_url, is_object, parent_dir
from statmirror.operators.frames import all_not_null
from statmirror.operators.listings import DETAIL_COLUMNS, explode_listed_files

ADD = "add"
REPAIR = "repair"
UPDATE = "update"
KEEP = "keep"
DELETE = "delete"
DOWNLOAD_ACTIONS = (ADD, REPAIR, UPDATE)

# An orphaned manifest row (its file is neither listed nor stored) is dropped without a receipt.
FORGET = "forget"

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def parse_object_keys(objects: DataFrame) -> DataFrame:
    """Drop folder markers, derive `dir` from each object key, and rename `key` to `file`."""
    key = col("key")
    with_dir = objects.filter(is_object(key)).withColumn("dir", parent_dir(key))
    return with_dir.withColumnRenamed("key", "file")


def filter_to_page_dirs(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep rows directly in a directory of the materialized `pages`; `prices/x` is not in `pr`."""
    return df.join(pages.select("dir"), "dir", "left_semi")


def reconcile(
    pages: DataFrame,
    objects: DataFrame | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `dir` and `file` found in any input, within the directories of `pages`.

    `listed` and `noted` hold the file metadata from the page and the manifest, or null; `stored`
    indicates whether the object exists. The inputs are combined in a single shuffle by file, so a
    large directory does not cause skew.
    """
    details = struct(*DETAIL_COLUMNS)
    inputs = [
        explode_listed_files(pages).select(
            "dir", "file", "snapshot_ts", details.alias("details")
        )
    ]
    inputs[0] = inputs[0].withColumn("side", lit("listed"))
    if objects is not None:
        stored = parse_object_keys(objects).select(
            "dir", "file", lit("stored").alias("side")
        )
        inputs.append(filter_to_page_dirs(stored, pages))
    if manifest is not None:
        manifest_rows = manifest.select("dir", "file", details.alias("details"))
        inputs.append(
            filter_to_page_dirs(manifest_rows.withColumn("side", lit("noted")), pages)
        )
    side = col("side")
    return (
        reduce(_union, inputs)
        .groupBy("dir", "file")
        .agg(
            F.max(when(side == "listed", col("details"))).alias("listed"),
            F.max(when(side == "noted", col("details"))).alias("noted"),
            bool_or(side == "stored").alias("stored"),
            F.max("snapshot_ts").alias("listed_at"),
        )
    )


def _action() -> Column:
    listed = col("listed")
    is_stored = col("stored")
    return (
        when(listed.isNull(), when(is_stored, DELETE).otherwise(FORGET))
        .when(~is_stored, ADD)
        .when(isnull("noted"), REPAIR)
        .when(listed != col("noted"), UPDATE)
        .otherwise(KEEP)
    )


def plan_actions(reconciled: DataFrame, base_url: str) -> DataFrame:
    """Add each reconciled file's `action` and, for downloads, its `url`.

    Any change in the listed text triggers an update, even an older date. Content is not compared.
    """
    url = when(col("action").isin(*DOWNLOAD_ACTIONS), file_url(col("file"), base_url))
    return reconciled.withColumn("action", _action()).withColumn("url", url)


def explain_updates(plan: DataFrame) -> DataFrame:
    """Report which fields changed in each update and whether the source timestamp regressed."""
    listed, recorded = col("listed"), col("noted")
    is_older = moment(listed["date"], listed["time"]) < moment(
        recorded["date"], recorded["time"]
    )
    return plan.filter(col("action") == UPDATE).select(
        "dir",
        "file",
        (~listed["date"].eqNullSafe(recorded["date"])).alias("date_changed"),
        (~listed["time"].eqNullSafe(recorded["time"])).alias("time_changed"),
        (~listed["size_bytes"].eqNullSafe(recorded["size_bytes"])).alias(
            "size_changed"
        ),
        coalesce(is_older, lit(False)).alias("went_back"),
    )


def compare_keys(source_keys: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Label each `key` of two one-column tables with a `side`: source_only, store_only or both."""
    source = source_keys.toDF("key").withColumn("at_source", lit(True))
    store = store_keys.toDF("key").withColumn("at_source", lit(False))
    side = (
        when(bool_and("at_source"), "source_only")
        .when(bool_or("at_source"), "both")
        .otherwise("store_only")
    )
    return source.union(store).groupBy("key").agg(side.alias("side"))


def find_integrity_problems(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find mismatches between the store and the manifest. Shuffles file sizes, not contents."""
    sizes = parse_object_keys(objects).select(
        "dir", "file", byte_count(col("body")).alias("actual_bytes")
    )
    joined = sizes.join(
        manifest.withColumn("tracked", lit(True)), ["dir", "file"], "full"
    )
    problem = (
        when(isnull("tracked"), "untracked")
        .when(isnull("actual_bytes"), "no_object")
        .when(~all_not_null(*DETAIL_COLUMNS), "incomplete_row")
        .when(col("size_bytes") != col("actual_bytes").cast("string"), "wrong_size")
    )
    checked = joined.select(
        "dir", "file", problem.alias("problem"), "size_bytes", "actual_bytes"
    )
    return checked.filter(isnotnull("problem"))
