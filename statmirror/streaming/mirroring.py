"""Streaming jobs over index pages and API calls that sync the mirror and monitor the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnull,
    lag,
    lit,
    make_dt_interval,
    minute,
    struct,
    to_date,
)

from statmirror.functions.objects import parent_dir
from statmirror.operators import sync
from statmirror.operators.joins import materialize_and_join
from statmirror.operators.listings import (
    DETAIL_COLUMNS,
    PAGE_ORDER,
    get_valid_pages,
    explode_listed_files,
)
from statmirror.operators.ranking import first_per_group
from statmirror.sources.mirror import Mirror
from statmirror.sources.publisher import Publisher, status_is_ok
from statmirror.sources.stored_tables import KeyedTable, MergeTable
from statmirror.sources.workspace import materialize
from statmirror.streaming.base import StreamJob

_PAGE_SCHEMA = "struct<snapshot_ts: timestamp_ntz, listing_id: bigint>"

OUTAGE_GAP_MINUTES = 30


class MirrorStream(StreamJob):
    """Keeps a mirror in sync with a stream of index pages.

    A valid page is a full snapshot of its directory, so only the latest in a batch is applied, and
    only if it is newer than the last one applied. Progress is recorded after the sync, so an
    interrupted batch is retried and replaying a completed batch is a no-op.
    """

    inputs = ("listing_pages",)

    def __init__(self, spark: SparkSession, root: str, publisher: Publisher):
        super().__init__(spark, root)
        self.publisher = publisher
        self.mirror = Mirror.below(spark, root)
        self.applied = KeyedTable(
            spark, f"{root}/applied", f"dir string, page {_PAGE_SCHEMA}", ["dir"]
        )

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        page_key = struct(*PAGE_ORDER)
        latest_pages = first_per_group(
            get_valid_pages(batch), ["dir"], [page_key.desc()]
        )
        candidates = latest_pages.join(self.applied.read(), "dir", "left")
        is_newer = isnull("page") | (page_key > col("page"))
        new_pages = materialize(candidates.filter(is_newer).drop("page"))
        if not new_pages.isEmpty():
            sync.sync(self.mirror, new_pages, self.publisher)
            self.applied.upsert(new_pages.select("dir", page_key.alias("page")))

    def result(self) -> DataFrame:
        return sync.get_mirror_state(self.mirror).select(
            "dir", "file", *DETAIL_COLUMNS, "sha256"
        )


def _aggregate_seen_range(listed_files: DataFrame, *keys: str) -> DataFrame:
    # Avoid skew: also grouping by `dir` would let a join on it keep a huge directory in one task.
    aggregated = listed_files.groupBy("file", *keys).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_page").alias("last_page"),
        count("*").alias("merged"),
    )
    return aggregated.withColumn("dir", parent_dir(col("file")))


class ListingChangesStream(StreamJob):
    """Tracks when each file was first and last listed, its versions, and whether it was deleted.

    Each file version is stored with its first-seen time and the last page that listed it. A file is
    marked `gone` if another file in its directory appeared on a later page. Each batch commits only
    the files whose state changed, so the versions of `files` also serve as a change feed.
    """

    inputs = ("listing_pages",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sightings = MergeTable(
            spark,
            f"{root}/sightings",
            "dir string, file string, date string, time string, size_bytes string, "
            f"first_seen timestamp_ntz, last_page {_PAGE_SCHEMA}",
            lambda df: _aggregate_seen_range(df, *DETAIL_COLUMNS),
            bucket_by=["dir"],
        )
        self.files = KeyedTable(
            spark,
            f"{root}/files",
            "dir string, file string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
            "versions bigint, gone boolean",
            ["dir", "file"],
            bucket_by=["dir"],
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return explode_listed_files(get_valid_pages(pages)).select(
            "file",
            *DETAIL_COLUMNS,
            col("snapshot_ts").alias("first_seen"),
            struct(*PAGE_ORDER).alias("last_page"),
        )

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        affected_dirs = materialize(
            self.sightings.add(batch_name, batch).select("dir").distinct()
        )
        files = materialize(
            _aggregate_seen_range(self.sightings.read(matching=affected_dirs))
        )
        latest_pages = files.groupBy("dir").agg(F.max("last_page").alias("newest_page"))
        new_states = materialize_and_join(files, latest_pages, "dir").select(
            "dir",
            "file",
            "first_seen",
            col("last_page.snapshot_ts").alias("last_seen"),
            col("merged").alias("versions"),
            (col("last_page") < col("newest_page")).alias("gone"),
        )
        existing_states = self.files.read(matching=affected_dirs)
        self.files.upsert(
            new_states.join(existing_states, new_states.columns, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.files.read()


def _aggregate_failures(calls: DataFrame, *keys: str) -> DataFrame:
    return calls.groupBy("source", "url", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
    )


class FetchOutagesStream(StreamJob):
    """Sessionizes failed listing and API calls into outages per URL.

    Calls are pre-aggregated into tumbling windows (slots) as long as the session gap, so no slot can
    span two outages. Slots are then merged into outages; a URL has at most a few dozen slots a day
    regardless of call volume. A late-arriving call updates its slot and can merge the outages on
    either side. Spark's session windows would require a watermark and would drop that call.
    """

    inputs = ("listing_pages", "api_responses")
    unread = ("html", "body")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "source string, url string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "failures bigint"
        )
        self.slots = MergeTable(
            spark,
            f"{root}/slots",
            f"{schema}, day date, slot int",
            lambda df: _aggregate_failures(df, "day", "slot"),
            bucket_by=["url"],
        )
        self.outages = KeyedTable(spark, f"{root}/outages", schema, ["source", "url"])

    def prepare(self, pages: DataFrame, responses: DataFrame) -> DataFrame:
        def get_failures(calls: DataFrame, source: str, time_col: str) -> DataFrame:
            minute_of_day = hour(time_col) * 60 + minute(time_col)
            return calls.filter(~status_is_ok()).select(
                lit(source).alias("source"),
                "url",
                col(time_col).alias("started_at"),
                col(time_col).alias("ended_at"),
                lit(1).alias("failures"),
                to_date(time_col).alias("day"),
                (minute_of_day / OUTAGE_GAP_MINUTES).cast("int").alias("slot"),
            )

        return get_failures(pages, "listing", "snapshot_ts").union(
            get_failures(responses, "api", "fetched_at")
        )

    def apply_batch(self, batch: DataFrame, batch_name: str) -> None:
        slots = self.slots.add_and_read_affected(batch_name, batch, ["source", "url"])
        window = Window.partitionBy("source", "url").orderBy("started_at")
        gap = make_dt_interval(mins=lit(OUTAGE_GAP_MINUTES))
        session_cutoff = lag("ended_at").over(window) + gap
        sessionized = slots.withColumn(
            "opens", col("started_at") > session_cutoff
        ).withColumn("outage", count_if("opens").over(window))
        self.outages.upsert(_aggregate_failures(sessionized, "outage"))

    def result(self) -> DataFrame:
        return self.outages.read()
