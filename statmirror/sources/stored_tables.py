"""Versioned merge-on-read tables stored as plain Parquet.

Each change is written as a separate version and merged at read time, so write cost scales with the
size of the change, not the table. Once enough versions accumulate, the newest are compacted into
one. An older version is included only if the newer ones together are at least as large, which
limits write amplification to a few rewrites per row.

With `bucket_by`, each version is partitioned into buckets by a hash of those columns, and a read
for specific values scans only the buckets that can contain them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from statmirror.operators.joins import join_materialized
from statmirror.sources.files import Files
from statmirror.sources.sieve import anti_join, prefilter_matches, prefilter_non_matches
from statmirror.sources.task_sizes import bounded_tasks
from statmirror.sources.versions import Version, VersionedFolder, write_version
from statmirror.sources.workspace import has_bodies, materialize, writer_for

COMPACT_AFTER = 64

# The operation that a change set row applies to its key. SKIP only records a failed attempt.
CHANGE = "_change"
PUT, DELETE, SKIP = "put", "delete", "skip"

_VERSION, _BUCKET = "_version", "_bucket"
_CHANGE_SCHEMA = f"{CHANGE} string, {_VERSION} bigint"
# A compacted version supersedes all preceding versions numbered above its label's suffix.
_ADOPTED = "_adopted"
_COMPACTED = "_compacted-after-"
# Keys hash to slots. Each version distributes the slots over one bucket per core of its writer.
_SLOTS = 4096


class _StoredTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        compact_after: int,
        bucket_by: Sequence[str],
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self._folder = VersionedFolder(spark, root)
        self._compact_after = compact_after
        self._bucket_by = list(bucket_by)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._folder.latest() is not None

    def has_load(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._folder.latest(load_name) is not None

    def compact(self) -> None:
        """Rewrite the table as a single version. Earlier versions are no longer read."""
        self._compact(self._live(), after=0)

    @abstractmethod
    def _compact(self, versions: Sequence[Version], after: int) -> None:
        """Commit one version that replaces `versions`: all live versions numbered above `after`."""

    def _live(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        live_versions = []
        versions = self._folder.finished()
        while version := next(versions, None):
            live_versions.insert(0, version)
            if version.label.startswith(_COMPACTED):
                after = int(version.label.removeprefix(_COMPACTED))
                versions = self._folder.finished(through=after)
        return live_versions

    def _size(self, version: Version) -> int:
        path = (
            self._folder.read_pointer(version)
            if version.label == _ADOPTED
            else version.path
        )
        return Files(self.spark, path).size(path)

    def _slot(self) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(_SLOTS))

    def _slots_of(self, matching: DataFrame | None) -> list[int] | None:
        if matching is None or not self._bucket_by:
            return None
        return [slot for (slot,) in matching.select(self._slot()).distinct().collect()]

    def _paths(self, version: Version, slots: list[int] | None) -> list[str]:
        if not self._bucket_by:
            return [version.path]
        dirs = [
            name for name in self._folder.files.names(version.path) if _BUCKET in name
        ]
        if dirs and slots is not None:
            num_buckets = int(dirs[0].rpartition("of")[2])
            dirs = {
                f"{_BUCKET}={slot % num_buckets}of{num_buckets}" for slot in slots
            }.intersection(dirs)
        return [f"{version.path}/{name}" for name in sorted(dirs)]

    def _scan(
        self,
        versions: Sequence[Version],
        schema: StructType,
        slots: list[int] | None = None,
    ) -> DataFrame:
        paths = [path for version in versions for path in self._paths(version, slots)]
        if not paths:
            # limit(0) marks the relation as empty so that the optimizer can eliminate joins on it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, version: Version) -> DataFrame:
        writer = writer_for(df)
        if self._bucket_by:
            num_buckets = min(self.spark.sparkContext.defaultParallelism, _SLOTS)
            bucket = concat_ws("of", self._slot() % num_buckets, lit(num_buckets))
            bucketed_df = df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET)
            writer = writer_for(bucketed_df).partitionBy(_BUCKET)
        with nullcontext() if has_bodies(df.schema) else bounded_tasks(df):
            write_version(writer, version)
        if len(versions := self._live()) > max(1, self._compact_after):
            sizes = list(map(self._size, versions))
            candidates = (
                i for i in range(len(versions) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(versions) - 2)
            self._compact(
                versions[start:], after=versions[start - 1].number if start else 0
            )
        return self._scan([version], df.schema)


class MergeTable(_StoredTable):
    """A table of named loads combined by a merge function, such as sum or last-write-wins.

    `merge` must give the same result regardless of how rows are split into loads. Without it, the
    table is append-only. If it only combines rows with equal keys, pass `keys` so that reads avoid
    shuffling existing rows that no later load affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_after: int = COMPACT_AFTER,
        bucket_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, compact_after, bucket_by)
        self._merge = merge
        self._keys = list(keys)

    def add(self, load_name: str, df: DataFrame) -> DataFrame:
        """Commit a load and return its stored rows. Idempotent: an existing load is unchanged."""
        if not load_name or load_name.startswith("_"):
            raise ValueError(
                f"a load needs a name that does not start with '_': {load_name!r}"
            )
        if existing_version := self._folder.latest(load_name):
            return self._scan([existing_version], self.schema)
        merged_df = self._merge(df).select(*self.columns)
        return self._write(merged_df, self._folder.next_version(load_name))

    def add_and_read_affected(
        self, load_name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Commit a load and return all merged rows for the affected keys."""
        added_df = self.add(load_name, df)
        is_only_load = [version.label for version in self._live()] == [load_name]
        return (
            added_df
            if is_only_load
            else self.read(matching=added_df.select(*keys).distinct())
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by a semi join with `matching`."""
        return self._merged(self._live(), matching)

    def _merged(
        self, versions: Sequence[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        slots = self._slots_of(matching)

        def scan_versions(selected_versions: Sequence[Version]) -> DataFrame:
            df = self._scan(selected_versions, self.schema, slots)
            if matching is None:
                return df
            # A plain join would share a stage with the merge and all later steps on these keys.
            return join_materialized(df, matching, matching.columns, "left_semi")

        if len(versions) < 2:
            df = scan_versions(versions)
        elif self._keys and self._size(versions[0]) > sum(
            map(self._size, versions[1:])
        ):
            base_df = scan_versions(versions[:1])
            delta_df = scan_versions(versions[1:])
            keys_df = delta_df.select(*self._keys)
            merged_df = self._merge_stored(
                prefilter_matches(base_df, keys_df).unionByName(delta_df)
            ).select(*self.columns)
            df = prefilter_non_matches(base_df, keys_df).unionByName(merged_df)
        else:
            df = self._merge_stored(scan_versions(versions))
        return df.select(*self.columns)

    def _merge_stored(self, df: DataFrame) -> DataFrame:
        """Merge stored rows, repartitioning first if the table has keys.

        Each version is already merged, so sorting before the shuffle would not eliminate any rows.
        """
        return self._merge(df.repartition(*self._keys) if self._keys else df)

    def _compact(self, versions: Sequence[Version], after: int) -> None:
        self._write(
            self._merged(versions), self._folder.next_version(f"{_COMPACTED}{after}")
        )


class KeyedTable(_StoredTable):
    """A table with upserts and deletes, where a commit replaces or removes all rows for a key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, compact_after, bucket_by)
        self.keys = list(keys)

    def adopt(self, path: str) -> None:
        """Initialize from an external Parquet table, which is read in place and never modified.

        This is a no-op if the table already exists.
        """
        if not self.exists():
            self._folder.write_pointer(self._folder.next_version(_ADOPTED), path)

    def commit(self, changes_df: DataFrame) -> DataFrame:
        """Apply a change set atomically and return its stored rows.

        Rows contain the table's columns and `CHANGE`; extra columns are preserved for the caller.
        """
        return self._commit(changes_df, "")

    def upsert(self, df: DataFrame, load_name: str = "") -> DataFrame:
        """Upsert rows by key, labeling the new version with `load_name`."""
        return self._commit(self.puts(df), load_name)

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows with these keys; unknown keys are ignored."""
        return self.commit(self.deletes(keys))

    def puts(self, df: DataFrame) -> DataFrame:
        """Build a change set that upserts these rows."""
        return df.select(*self.columns, lit(PUT).alias(CHANGE))

    def deletes(self, keys: DataFrame) -> DataFrame:
        """Build a change set that deletes these keys."""
        return keys.select(*self.keys, lit(DELETE).alias(CHANGE))

    def read(self, *columns: str, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table; later commits are not visible in the result.

        `columns` must include the keys. If `matching` is given, the result is filtered by a semi
        join with it.
        """
        schema = StructType([self.schema[name] for name in columns or self.columns])
        df = self._current(self._live(), schema, self._slots_of(matching))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.select(*schema.names)

    def reclaim(self) -> list[str]:
        """Vacuum replaced and deleted rows. This invalidates previously read DataFrames.

        Compacts the table and deletes the earlier versions written by this process. Returns the
        paths of the remaining earlier versions, which are no longer read.
        """
        self.compact()
        return self._folder.retire_before(self._folder.latest())

    def _compact(self, versions: Sequence[Version], after: int) -> None:
        changes_df = self.puts(self._current(versions, self.schema))
        if after:
            deletes_df = self.deletes(self._changed_keys(versions))
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        self._commit(changes_df, f"{_COMPACTED}{after}")

    def _commit(self, changes_df: DataFrame, label: str) -> DataFrame:
        version = self._folder.next_version(label)
        versioned_df = changes_df.withColumn(
            _VERSION, lit(version.number).cast("bigint")
        )
        return self._write(versioned_df, version).drop(_VERSION)

    def _current(
        self,
        versions: Sequence[Version],
        schema: StructType,
        slots: list[int] | None = None,
    ) -> DataFrame:
        """Return the rows not superseded by a later version, matching on keys only."""
        df = self._changes(versions, schema, slots).filter(col(CHANGE) == PUT)
        if len(versions) > 1:
            changed_df = self._changed_keys(versions[1:], slots)
            is_stale = [df[key] == changed_df[key] for key in self.keys]
            is_stale.append(df[_VERSION] < changed_df["_changed_in"])
            if has_bodies(schema):
                stale_df = df.join(changed_df, is_stale, "left_semi").select(
                    *self.keys, _VERSION
                )
                df = anti_join(df, materialize(stale_df))
            else:
                df = df.join(changed_df, is_stale, "left_anti")
        return df.select(*schema.names)

    def _changed_keys(
        self, versions: Sequence[Version], slots: list[int] | None = None
    ) -> DataFrame:
        changes_df = self._changes(versions, self.schema, slots).filter(
            col(CHANGE) != SKIP
        )
        return changes_df.groupBy(*self.keys).agg(F.max(_VERSION).alias("_changed_in"))

    def _adopted(self, version: Version, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self._folder.read_pointer(version)
        )

    def _changes(
        self, versions: Sequence[Version], schema: StructType, slots: list[int] | None
    ) -> DataFrame:
        if not versions or versions[0].label != _ADOPTED:
            change_schema = StructType([*schema, *StructType.fromDDL(_CHANGE_SCHEMA)])
            return self._scan(versions, change_schema, slots)
        meta_cols = {CHANGE: lit(PUT), _VERSION: lit(0).cast("bigint")}
        base_df = self._adopted(versions[0], schema).withColumns(meta_cols)
        deltas = versions[1:]
        return (
            base_df.unionByName(self._changes(deltas, schema, slots))
            if deltas
            else base_df
        )
