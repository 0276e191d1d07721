"""Jobs that merge data releases and track revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from statmirror.defaults import DEFAULT_SUFFIXES, FileSuffixes
from statmirror.functions.objects import file_url, has_suffix, sha256, strip_suffix
from statmirror.operators import observations, releases, yearly
from statmirror.operators.observations import OBSERVATION_KEY
from statmirror.sources.data_files import select_current_files, select_data_files
from statmirror.sources.publisher import RecordedPublisher, download
from statmirror.sources.sieve import semi_join
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize, get_run_folder


def refresh_best_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2023-03-01",
) -> DataFrame:
    """Refresh the stored best-year report with rows loaded on or after `since`; return the diff.

    Rows loaded before `since` are applied first. If a previous run already processed later rows,
    the report as of `since` is recomputed from the rows in the journal.
    """
    df = read_table(spark, data_dir, "observations")
    report = releases.BestYearReport(
        spark, f"{get_run_folder(spark, output_dir)}/best_year_state"
    )
    before_cutoff = col("loaded_at") < lit(since).cast("timestamp_ntz")
    report.catch_up(df, before_cutoff)
    baseline = report.read()
    processed = report.journal.taken()
    if not processed.filter(~before_cutoff).isEmpty():
        baseline = yearly.get_best_years(
            yearly.compute_yearly_sums(
                observations.get_quarterly_rows(processed.filter(before_cutoff))
            )
        )
    report.catch_up(df, ~before_cutoff)
    return yearly.diff_reports(baseline, report.read())


def merge_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert observations in batches into a table of the latest published row per key."""
    latest = releases.LatestReleases(
        spark, f"{get_run_folder(spark, output_dir)}/releases"
    )
    latest.catch_up(read_table(spark, data_dir, "observations"), loads)
    return latest.table.read()


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision to a previously published value."""
    return releases.find_revisions(
        observations.get_valid_rows(read_table(spark, data_dir, "observations"))
    )


def release_diff(
    spark: SparkSession, data_dir: str, endings: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Return rows added, removed or revised in the source's current files relative to the mirror.

    Digests are compared first, so unchanged files are neither shuffled nor parsed.
    """
    publisher = RecordedPublisher(spark, data_dir)
    objects = read_table(spark, data_dir, "stored_objects")
    stored = select_current_files(objects, endings).select("file", "body")
    requests = stored.select(
        "file",
        file_url(col("file"), publisher.base_url).alias("url"),
        sha256(col("body")).alias("stored_sha256"),
    )
    source_metadata = publisher.describe(materialize(requests))
    outdated = source_metadata.filter(col("sha256") != col("stored_sha256"))
    outdated = materialize(outdated.select("file", "url"))
    new_files = download(publisher, outdated).select(
        "file", col("content").alias("body")
    )
    old_files = semi_join(stored, outdated.select("file")).withColumn(
        "is_new", lit(False)
    )
    diff = releases.compare_editions(
        old_files.union(new_files.withColumn("is_new", lit(True)))
    )
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("revised")
    )
    return diff.select(
        "file", *OBSERVATION_KEY, change_type.alias("change"), "old_value", "new_value"
    )


def current_vs_history(
    spark: SparkSession, data_dir: str, endings: FileSuffixes = DEFAULT_SUFFIXES
) -> DataFrame:
    """Find observations in each current file that are missing or different in its history file."""
    key = col("file")
    file_versions = select_data_files(
        read_table(spark, data_dir, "stored_objects"), endings
    ).select(
        strip_suffix(key, [*endings.current, *endings.history]).alias("file"),
        has_suffix(key, endings.current).alias("is_new"),
        key.alias("key"),
        "body",
    )
    file_pairs = file_versions.groupBy("file").agg(
        F.min(when(col("is_new"), col("key"))).alias("current"),
        bool_or(~col("is_new")).alias("has_history"),
    )
    diff = releases.compare_editions(file_versions).filter(isnotnull("new_value"))
    return diff.join(file_pairs.filter("has_history"), "file").select(
        col("current").alias("file"),
        *OBSERVATION_KEY,
        col("new_value").alias("current_value"),
        col("old_value").alias("history_value"),
    )
