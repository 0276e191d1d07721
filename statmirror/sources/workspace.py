"""Working directories that are shared by all executors and survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import BinaryType, StructType

from statmirror.sources.files import Files, save_new

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet's defaults assume small rows: page size is checked only every 100 to 10,000 rows, and
# readers decompress much of a row group at once. With file contents, either can use gigabytes.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.block.size": 8 << 20,
}

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may go without one. It gets a new folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="statmirror-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def get_run_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/statmirror-{uuid.uuid4().hex}"


def has_bodies(schema: StructType) -> bool:
    """Return whether the schema has binary columns (file contents), so rows may be very large."""
    return any(isinstance(field.dataType, BinaryType) for field in schema)


def writer_for(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer whose output needs little memory to read, even with large binary columns."""
    options = _LARGE_ROW_OPTIONS if has_bodies(df.schema) else {}
    return df.write.format(file_format).options(**options)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary tables that `materialize` wrote inside the block."""
    table_paths: list[str] = []
    token = _scratch_tables.set(table_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in table_paths:
            Files(spark, path).remove_if_own(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files as soon as each action finishes."""
    # Only the block that enabled cleanup disables it, even if blocks overlap across threads.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory once and return a scan of the result.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics.
    """
    path = get_run_folder(df.sparkSession)
    save_new(writer_for(df), path)
    _scratch_tables.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
