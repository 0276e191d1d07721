"""Bound task sizes for tables of narrow rows, regardless of table size.

Spark sizes tasks by compressed bytes. An observation takes four bytes in Parquet and over a hundred
in a hash table or a sort, so a task of the default size would need gigabytes of memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# About a million observations.
_TASK_BYTES = 4 << 20
# A row group is the smallest unit that a scan can split a file into.
ROW_GROUP_BYTES = _TASK_BYTES // 2

_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Spark's default estimate for a source of unknown size is far above this threshold.
_UNKNOWN_SIZE = 1 << 45


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources, ignoring those of unknown size."""
    if rows.isStreaming:
        return 0
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that the task count scales with the input of `rows`.

    Lower session limits are preserved, and settings are restored on exit. A streaming query must
    run inside the block, since it computes file splits for every micro-batch.
    """
    conf = rows.sparkSession.conf
    original = {
        name: conf.get(name, None)
        for name in (*_BYTE_LIMITS, _INITIAL_PARTITIONS_SETTING)
    }
    # Only the block that changed a setting restores it, even if blocks overlap across threads.
    overrides = {
        name: limit
        for name, limit in _BYTE_LIMITS.items()
        if _parse_bytes(original[name] or conf.get(name)) > limit
    }
    required_partitions = _estimate_source_bytes(rows) // _TASK_BYTES
    needs_more_partitions = (
        int(conf.get("spark.sql.shuffle.partitions")) < required_partitions
    )
    if needs_more_partitions and original[_INITIAL_PARTITIONS_SETTING] is None:
        overrides[_INITIAL_PARTITIONS_SETTING] = required_partitions
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original[name] is None:
                conf.unset(name)
            else:
                conf.set(name, original[name])
