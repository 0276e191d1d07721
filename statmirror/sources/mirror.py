"""The mirror: an object store and a manifest of each object's source metadata.

Each object is a row with a key, a modification time and a body. Packing them into Parquet lets
Spark list, hash and parse billions of small files in a few scans. Deleting an object commits a
delete marker for its key, as in a versioned bucket, and `reclaim` frees the storage.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from statmirror.functions.objects import byte_count, is_object, sha256
from statmirror.sources.stored_tables import KeyedTable, MergeTable
from statmirror.sources.tables import SCHEMAS, table_path
from statmirror.sources.versions import Version

_DIGEST_SCHEMA = "key string, bytes bigint, sha256 string"


def _with_digests(objects_df: DataFrame) -> DataFrame:
    body = col("body")
    return objects_df.withColumns({"bytes": byte_count(body), "sha256": sha256(body)})


class ObjectStore(KeyedTable):
    """A keyed table of objects and directory markers. A missing root is an empty store.

    `endpoints` lists the API endpoints whose snapshots are kept in the store.
    """

    def __init__(self, spark: SparkSession, root: str):
        # Compaction rewrites object bodies, so compact less often than other tables do.
        super().__init__(
            spark, root, SCHEMAS["stored_objects"], ["key"], compact_after=256
        )
        self.endpoints = KeyedTable(
            spark, f"{root}/endpoints", "endpoint string", ["endpoint"]
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> ObjectStore:
        """Open the store at `root`. Raise if missing, so a mistyped path is not read as empty."""
        store = cls(spark, root)
        if not store.exists():
            raise FileNotFoundError(f"there is no store at {root}")
        return store

    def digests(self) -> DataFrame:
        """Return the `file`, `bytes` and `sha256` of every object.

        Digests are stored with each commit, or on first access for an adopted external table.
        """
        digests_df = self._current(self._live(), StructType.fromDDL(_DIGEST_SCHEMA))
        return digests_df.filter(is_object(col("key"))).withColumnRenamed("key", "file")

    def _commit(self, changes_df: DataFrame, label: str) -> DataFrame:
        enriched_df = (
            _with_digests(changes_df) if "body" in changes_df.columns else changes_df
        )
        return super()._commit(enriched_df, label)

    def _adopted(self, version: Version, schema: StructType) -> DataFrame:
        if "sha256" not in schema.names:
            return super()._adopted(version, schema)
        digest_table = MergeTable(
            self.spark, f"{self._folder.root}/digests", _DIGEST_SCHEMA
        )
        return digest_table.add(
            "adopted", _with_digests(super()._adopted(version, self.schema))
        )


class Manifest(KeyedTable):
    """The date, time and size that were listed for each file when it was copied."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCHEMAS["stored_manifest"], ["dir", "file"])


class Mirror(NamedTuple):
    """An object store and its manifest. All state is persisted in their directories."""

    store: ObjectStore
    manifest: Manifest

    @classmethod
    def below(cls, spark: SparkSession, root: str) -> Mirror:
        """Open the mirror in the `store` and `manifest` subdirectories of `root`."""
        return cls(
            ObjectStore(spark, f"{root}/store"), Manifest(spark, f"{root}/manifest")
        )

    def adopt(self, data_dir: str) -> Mirror:
        """Initialize from `stored_objects` and `stored_manifest` in `data_dir` without copying."""
        self.store.adopt(table_path(data_dir, "stored_objects"))
        self.manifest.adopt(table_path(data_dir, "stored_manifest"))
        return self
