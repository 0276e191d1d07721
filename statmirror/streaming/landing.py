"""Landing directories for input files, read as streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmirror.sources.loads import Journal
from statmirror.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at `path`, using the input table's fixed schema."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


class Landing(Journal):
    """A journal that serves as the landing zone for one input table during a backfill."""

    def stream(self) -> DataFrame:
        """Stream the deliveries committed so far, ignoring partial writes left by a crash."""
        names = (version.path.rpartition("/")[2] for version in self._folder.finished())
        return read_stream(
            self.spark, f"{self._folder.root}/{{{','.join(names)}}}", self.table
        )
