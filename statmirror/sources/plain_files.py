"""Transfer objects between the store and a directory tree of plain files, on the executors.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`. A mirror must
preserve those, so this module uses Arrow filesystems (local, HDFS, S3, GCS and Azure) instead.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from statmirror.functions.objects import byte_count, is_object, sha256
from statmirror.sources.workspace import materialize

# Matches keys that are absolute, have an empty, `.` or `..` path segment, or contain a null byte.
_UNSAFE_KEY_PATTERN = r"\A\z|\A/|//|(\A|/)\.\.?(/|\z)|\x00"


def _open_root(root: str) -> tuple[fs.FileSystem, str]:
    uri = (
        root.replace("s3a://", "s3://", 1)
        if urlsplit(root).scheme
        else posixpath.abspath(root)
    )
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/")


def _entry_name(entry: fs.FileInfo) -> str:
    return entry.base_name if entry.is_file else f"{entry.base_name}/"


def write_files(objects_df: DataFrame, root: str) -> DataFrame:
    """Write each object to `root/key` and return each `key` with its `error` (null on success).

    `root` must not exist. Each file is written to a staging directory and then renamed, so a failed
    task leaves no partial file at the destination and is safe to retry.
    """
    filesystem, base_path = _open_root(root)
    if filesystem.get_file_info(base_path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{root} exists; export to a new folder")
    staging_dir = f"{base_path}.unfinished"
    filesystem.create_dir(base_path)
    filesystem.create_dir(staging_dir)

    def write_object(key: str, body: bytes, is_unsafe: bool) -> str | None:
        if is_unsafe:
            return "the key is no path inside the folder"
        try:
            filesystem.create_dir(posixpath.dirname(f"{base_path}/{key}"))
            if not key.endswith("/"):
                temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body)
                filesystem.move(temp_path, f"{base_path}/{key}")
        except OSError as error:
            return str(error)
        return None

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = list(
                map(write_object, batch["key"], batch["body"], batch["unsafe"])
            )
            yield batch[["key"]].assign(error=errors)

    df = objects_df.select(
        "key", "body", col("key").rlike(_UNSAFE_KEY_PATTERN).alias("unsafe")
    )
    return materialize(df.mapInPandas(write_batches, "key string, error string"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the `key`, `bytes` and `last_modified` (UTC) of entries under `root`.

    The result is empty if `root` does not exist. Directory keys end in a slash. Directories at the
    same depth are listed in parallel.
    """
    filesystem, base_path = _open_root(root)

    def list_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for directory in batch["key"]:
                selector = fs.FileSelector(
                    f"{base_path}/{directory}", allow_not_found=True
                )
                entries = [
                    (
                        directory + _entry_name(entry),
                        entry.size or 0,
                        entry.mtime_ns or 0,
                    )
                    for entry in filesystem.get_file_info(selector)
                ]
                yield pd.DataFrame(entries, columns=["key", "bytes", "nanos"])

    levels = []
    dirs_df = spark.range(1).select(lit("").alias("key"))
    while not dirs_df.isEmpty():
        partitioned_df = dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
        df = partitioned_df.mapInPandas(
            list_directories, "key string, bytes bigint, nanos bigint"
        )
        levels.append(materialize(df))
        dirs_df = levels[-1].where(~is_object(col("key"))).select("key")
    mtime = expr("timestampadd(MICROSECOND, nanos div 1000, timestamp_ntz'1970-01-01')")
    return reduce(DataFrame.union, levels).select(
        "key", "bytes", mtime.alias("last_modified")
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a file tree as objects (`key`, `last_modified`, `body`), with directories as markers."""
    filesystem, base_path = _open_root(root)

    def read_object(key: str) -> bytes:
        if key.endswith("/"):
            return b""
        with filesystem.open_input_stream(
            f"{base_path}/{key}", compression=None
        ) as stream:
            return stream.read()

    def read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Yield bodies in chunks of about 64 MiB, regardless of the input batch size.
            for _, chunk in batch.groupby(batch["bytes"].cumsum() // (64 << 20)):
                yield chunk[["key", "last_modified"]].assign(
                    body=chunk["key"].map(read_object)
                )

    df = list_files(spark, root).repartition(
        spark.sparkContext.defaultParallelism, "key"
    )
    return df.mapInPandas(
        read_batches, "key string, last_modified timestamp_ntz, body binary"
    )


def export_files(df: DataFrame, root: str) -> DataFrame:
    """Export objects to a new directory and verify their checksums by reading them back.

    Returns each object's `key`, `bytes`, `sha256`, any `error`, and whether its file is `verified`.
    """
    body = col("body")
    errors_df = write_files(df, root)
    expected_df = df.select(
        "key", byte_count(body).alias("bytes"), sha256(body).alias("sha256")
    )
    actual_df = read_files(df.sparkSession, root).select(
        "key", sha256(body).alias("found")
    )
    joined_df = (
        expected_df.where(is_object(col("key")))
        .join(errors_df, "key")
        .join(actual_df, "key", "left")
    )
    return joined_df.withColumn(
        "verified", col("sha256").eqNullSafe(col("found"))
    ).drop("found")
