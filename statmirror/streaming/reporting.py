"""Streaming jobs that update reports from data files, observations and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    make_dt_interval,
    struct,
    to_date,
    zeroifnull,
)

from statmirror.functions.numbers import deterministic_mean
from statmirror.operators import population
from statmirror.operators.observations import OBSERVATION_KEY, filter_complete
from statmirror.operators.ranking import first_per_group
from statmirror.operators.releases import BestYearReport
from statmirror.sources.data_files import ParsedLines, select_current_files, parse_files
from statmirror.sources.stored_tables import KeyedTable, MergeTable
from statmirror.sources.workspace import materialize
from statmirror.streaming.base import StreamJob

LATE_AFTER_HOURS = 24

# Rows that differ only in their load timestamp are duplicates.
_DEDUP_KEY = (*OBSERVATION_KEY, "value", "footnote_codes", "released_at")


def _deduplicate_by_latest_file(figures: DataFrame) -> DataFrame:
    return first_per_group(
        figures, OBSERVATION_KEY, [desc("last_modified"), desc("file")]
    )


class FileIngestStream(StreamJob):
    """Ingests current files as they land, taking each observation from the latest file that has it."""

    inputs = ("stored_objects",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.figures = MergeTable(
            spark,
            f"{root}/figures",
            "series_id string, year bigint, period string, value double, file string, "
            "last_modified timestamp_ntz",
            _deduplicate_by_latest_file,
            keys=OBSERVATION_KEY,
        )
        self.quarantine = MergeTable(
            spark, f"{root}/quarantine", "file string, text string"
        )

    def prepare(self, objects: DataFrame) -> DataFrame:
        return select_current_files(objects)

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        parsed = ParsedLines(materialize(parse_files(batch).lines))
        self.quarantine.add(batch_name, parsed.quarantined)
        per_file = filter_complete(parsed.rows).groupBy(
            *OBSERVATION_KEY, "file", "last_modified"
        )
        self.figures.add(
            batch_name, per_file.agg(deterministic_mean(col("value")).alias("value"))
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("last_modified")


class BestYearStream(StreamJob):
    """Incrementally updates the best-year report. Each batch rewrites only the affected series."""

    inputs = ("observations",)
    unread = BestYearReport.unread

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.report = BestYearReport(spark, root)

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        self.report.refresh(batch_name, batch)

    def result(self) -> DataFrame:
        return self.report.read()


class PopulationStatsStream(StreamJob):
    """Refreshes each endpoint's statistics, keeping its latest response as streaming state."""

    inputs = ("api_responses",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "endpoint string, response_id bigint, n bigint, mean double, stddev double"
        )
        self.statistics = KeyedTable(spark, f"{root}/statistics", schema, ["endpoint"])

    def prepare(self, responses: DataFrame) -> DataFrame:
        latest_response = F.max(struct(*population.RESPONSE_ORDER, "body")).alias(
            "newest"
        )
        successful = responses.filter(population.is_successful_response())
        return (
            successful.groupBy("endpoint")
            .agg(latest_response)
            .select("endpoint", "newest.*")
        )

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        self.statistics.upsert(
            population.compute_stats_by_position(batch, "endpoint", "response_id")
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


def _intersect_deliveries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows present in both inputs. Nulls compare equal, as do NaNs."""
    candidates = incoming.join(
        existing.select("release_day").distinct(), "release_day", "left_semi"
    )
    columns = (*_DEDUP_KEY, "release_day")
    return existing.select(*columns).intersect(candidates.select(*columns))


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    columns = ("delivered", "distinct_rows", "late_rows")
    return counts.groupBy("release_day").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in columns)
    )


class ReleaseVolumeStream(StreamJob):
    """Counts delivered rows, distinct rows and late arrivals per release day.

    Duplicates can arrive at any time, so every distinct row must be retained indefinitely. They are
    stored in a Parquet table, which takes a fraction of the time and space of streaming state, and
    each batch reads only the buckets for its release days. A large day is split across many tasks.
    """

    inputs = ("observations",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.seen = MergeTable(
            spark,
            f"{root}/seen",
            "series_id string, year bigint, period string, value double, footnote_codes string, "
            "released_at timestamp_ntz, release_day date, delivered bigint, late_rows bigint, "
            "batch string",
            bucket_by=["release_day"],
        )
        schema = (
            "release_day date, delivered bigint, distinct_rows bigint, late_rows bigint"
        )
        self.days = MergeTable(spark, f"{root}/days", schema, _sum_daily_counts)

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        deadline = col("released_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
        deduplicated = batch.groupBy(*_DEDUP_KEY).agg(
            to_date("released_at").alias("release_day"),
            count("*").alias("delivered"),
            count_if(col("loaded_at") > deadline).alias("late_rows"),
            lit(batch_name).alias("batch"),
        )
        added = self.seen.add(batch_name, deduplicated)
        same_day_rows = self.seen.read(
            matching=materialize(added.select("release_day").distinct())
        )
        duplicates = _intersect_deliveries(
            added, same_day_rows.filter(col("batch") != batch_name)
        )
        counts = added.withColumn("distinct_rows", lit(1)).unionByName(
            duplicates.withColumn("distinct_rows", lit(-1)), allowMissingColumns=True
        )
        self.days.add(batch_name, counts)

    def result(self) -> DataFrame:
        return self.days.read()
