"""Split a growing table into incremental loads so that each row is ingested exactly once."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from statmirror.functions.rowwise import row_checksum
from statmirror.sources.sieve import prefilter_matches
from statmirror.sources.tables import SCHEMAS
from statmirror.sources.task_sizes import ROW_GROUP_BYTES
from statmirror.sources.versions import Version, VersionedFolder, write_version
from statmirror.sources.workspace import materialize, writer_for

# The column that defines the arrival order of each table's rows.
ARRIVAL_COLUMNS = {
    "observations": "loaded_at",
    "listing_pages": "listing_id",
    "stored_objects": "last_modified",
    "api_responses": "response_id",
}

Load = tuple[str, DataFrame]


def split_into_loads(df: DataFrame, arrival_col: str, num_loads: int) -> Iterator[Load]:
    """Yield up to `num_loads` loads over equal ranges of `arrival_col`, a timestamp or sequence ID.

    Each row belongs to exactly one load; rows with a null arrival value go into the first. Each
    load is named after its inclusive upper bound.
    """
    if num_loads < 1:
        raise ValueError(f"rows cannot be split into {num_loads} loads")
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if start is None:
        yield "undated", df
        return
    for bound in sorted(
        {start + (end - start) * i // num_loads for i in range(1, num_loads + 1)}
    ):
        # Pass the bound as a string so that a naive timestamp is not shifted by the local timezone.
        bound_str = str(bound).replace(" ", "T")
        upper_bound = lit(bound_str).cast(df.schema[arrival_col].dataType)
        is_after_bound = isnotnull(arrival_col) & (col(arrival_col) > upper_bound)
        yield f"until-{bound_str.replace(':', '_')}", df.filter(~is_after_bound)
        df = df.filter(is_after_bound)


class Journal:
    """The rows that a job has ingested from an input table, stored as one version per load.

    New rows are detected by comparing content instead of tracking a high-water mark, so both
    late-arriving rows and new duplicates of previously ingested rows are picked up.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.table = table
        self._folder = VersionedFolder(spark, f"{root}/{table}")

    def waiting(
        self, df: DataFrame, num_loads: int, predicate: Column | None = None
    ) -> list[Load]:
        """Split the rows that match `predicate` and are not yet ingested into loads.

        Returns at most `num_loads` loads. An empty journal always gets one, so that a job creates
        its output tables even when there is no input.
        """
        predicate = lit(True) if predicate is None else predicate
        df = df.filter(predicate)
        if self._folder.latest():
            df = self._beyond(df, self.taken().filter(predicate).select(*df.columns))
            if df.isEmpty():
                return []
        return list(split_into_loads(df, ARRIVAL_COLUMNS[self.table], num_loads))

    def deliver(self, load_name: str, df: DataFrame) -> None:
        """Commit a load atomically. Small row groups allow many tasks to read it in parallel."""
        writer = writer_for(df).option("parquet.block.size", ROW_GROUP_BYTES)
        write_version(writer, self._folder.next_version(load_name))

    def taken(self) -> DataFrame:
        """Return all ingested rows. Requires at least one committed load."""
        return self._scan(list(self._folder.finished()))

    def unapplied(self, is_applied: Callable[[str], bool]) -> list[Load]:
        """Return the loads after the last applied one, oldest first and with unique names."""
        named_versions = ((f"{v.number}-{v.label}", v) for v in self._folder.finished())
        pending = list(
            itertools.takewhile(lambda load: not is_applied(load[0]), named_versions)
        )
        return [(name, self._scan([version])) for name, version in reversed(pending)]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.table]).parquet(
            *(v.path for v in versions)
        )

    def _beyond(self, df: DataFrame, ingested_df: DataFrame) -> DataFrame:
        """Return `df` EXCEPT ALL `ingested_df`.

        Rows are shuffled only for arrival values whose checksums differ.
        """
        arrival_col = ARRIVAL_COLUMNS[self.table]
        checksum = row_checksum(df.columns)
        diff_df = df.select(arrival_col, checksum).union(
            ingested_df.select(arrival_col, -checksum)
        )
        diff_df = (
            diff_df.toDF(arrival_col, "checksum").groupBy(arrival_col).sum("checksum")
        )
        changed_df = materialize(
            diff_df.filter(col("sum(checksum)") != 0).select(arrival_col)
        )
        return materialize(
            prefilter_matches(df, changed_df).exceptAll(
                prefilter_matches(ingested_df, changed_df)
            )
        )
