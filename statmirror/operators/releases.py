"""Incremental table updates and revision tracking across data releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from statmirror.functions.numbers import rounded_mean
from statmirror.operators import yearly
from statmirror.operators.frames import all_not_null
from statmirror.operators.observations import (
    OBSERVATION_KEY,
    clean_rows,
    filter_complete,
    get_quarterly_rows,
)
from statmirror.operators.ranking import first_per_group, build_descending_order
from statmirror.operators.timeline import Timeline
from statmirror.sources.data_files import parse_files
from statmirror.sources.loads import Journal
from statmirror.sources.sieve import prefilter_duplicates
from statmirror.sources.stored_tables import KeyedTable, MergeTable
from statmirror.sources.tables import SCHEMAS


def latest_release(rows: DataFrame) -> DataFrame:
    """Return the most recently published row for each observation key.

    Ties are broken deterministically, so the result does not depend on load order.
    """
    tie_breakers = build_descending_order("value", ["footnote_codes"])
    order_by = [desc("released_at"), desc("loaded_at"), *tie_breakers]
    return first_per_group(rows, OBSERVATION_KEY, order_by)


class LatestReleases:
    """A stored table of the latest release per observation key, with rejected rows quarantined."""

    def __init__(self, spark: SparkSession, root: str):
        schema = SCHEMAS["observations"]
        self.journal = Journal(spark, f"{root}/journal", "observations")
        self.table = MergeTable(
            spark, f"{root}/latest", schema, latest_release, keys=OBSERVATION_KEY
        )
        self.quarantine = MergeTable(spark, f"{root}/quarantine", schema)

    def merge(self, load_id: str, observations: DataFrame) -> None:
        """Idempotently upsert a load, quarantining rows with null keys."""
        has_key = all_not_null(*OBSERVATION_KEY)
        self.quarantine.add(load_id, observations.filter(~has_key))
        self.table.add(load_id, clean_rows(observations.filter(has_key)))

    def catch_up(self, observations: DataFrame, max_loads: int) -> None:
        """Merge all pending rows, split by `loaded_at` into at most `max_loads` loads."""
        for load in self.journal.waiting(observations, max_loads):
            self.journal.deliver(*load)
        for load in self.journal.unapplied(self.table.has_load):
            self.merge(*load)


class BestYearReport:
    """A stored best-year report that is refreshed incrementally.

    The totals and counts for every period mean are stored alongside the report. They are additive,
    and allow the best year to be recomputed when a revision lowers its value.
    """

    unread = ("footnote_codes", "released_at")

    def __init__(self, spark: SparkSession, root: str):
        self.journal = Journal(spark, f"{root}/journal", "observations")
        self.totals = MergeTable(
            spark,
            f"{root}/totals",
            yearly.TOTALS_SCHEMA,
            yearly.add_totals,
            bucket_by=["series_id"],
        )
        self.report = KeyedTable(
            spark, f"{root}/report", yearly.SUMS_SCHEMA, ["series_id"]
        )

    def refresh(self, load_id: str, observations: DataFrame) -> None:
        """Idempotently apply a load and replace the report rows of the affected series."""
        totals = yearly.to_quarter_totals(get_quarterly_rows(observations))
        affected = self.totals.add_and_read_affected(load_id, totals, ["series_id"])
        self.report.upsert(
            yearly.get_best_years(yearly.sums_from_totals(affected)), load_id
        )

    def catch_up(
        self, observations: DataFrame, predicate: Column | None = None
    ) -> None:
        """Resume any interrupted refresh and apply the new rows that match `predicate`."""
        for load in self.journal.waiting(observations.drop(*self.unread), 1, predicate):
            self.journal.deliver(*load)
        for load in self.journal.unapplied(self.report.has_load):
            self.refresh(*load)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.report.read()


def find_revisions(rows: DataFrame) -> DataFrame:
    """Find the releases of valid rows that changed a value, numbered per key as `revision`.

    Keys with a single row have no revisions, so they are filtered out before any sort or window.
    """
    candidates = prefilter_duplicates(
        rows.select(*OBSERVATION_KEY, "released_at", "value"), OBSERVATION_KEY
    )
    release_means = candidates.groupBy(*OBSERVATION_KEY, "released_at").agg(
        rounded_mean(col("value")).alias("value")
    )
    timeline = Timeline.by_time(OBSERVATION_KEY, "released_at")
    return timeline.changes(release_means, "value", "revision").select(
        *OBSERVATION_KEY,
        "released_at",
        col("previous.released_at").alias("previous_at"),
        "revision",
        col("previous.value").alias("old_value"),
        col("value").alias("new_value"),
    )


def compute_edition_means(rows: DataFrame, key: str, is_new: Column) -> DataFrame:
    """Compute the old and new edition means per `key` and observation key, or null if absent.

    Conditional aggregation covers both editions in one pass, avoiding a join.
    """
    value = col("value")
    grouped = filter_complete(rows).groupBy(key, *OBSERVATION_KEY)
    return grouped.agg(
        rounded_mean(when(~is_new, value)).alias("old_value"),
        rounded_mean(when(is_new, value)).alias("new_value"),
    )


def compare_editions(editions: DataFrame) -> DataFrame:
    """Return the observations that differ between two editions of each data file.

    `editions` has `file`, `body` and `is_new`. The result has `old_value` and `new_value`.
    """
    rows = parse_files(editions.select("file", "is_new", "body")).rows
    means = compute_edition_means(rows, "file", col("is_new"))
    return means.filter(~col("old_value").eqNullSafe(col("new_value")))
