"""All-pairs comparison within groups, using tiles of bounded size.

Each group is split into chunks, and a tile is a pair of chunks. A task compares the two in memory
and emits per-member results, so pairs are never materialized as rows and no task has to hold an
entire large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from statmirror.llm.tables import checkpoint_step
from statmirror.operators.joins import join_materialized


def build_pair_tiles(
    df: DataFrame, keys: Sequence[str], member: Column, chunk_rows: int
) -> DataFrame:
    """Build tiles that cover each pair of rows with equal `keys` exactly once.

    `df` must have a `node` that is unique per group. Each tile has the keys, its `row` and `column`
    in the group's grid, and `left` and `right` arrays of up to roughly `chunk_rows` values of
    `member`. On the diagonal, `right` is null and `left` should be compared with itself. Single-row
    groups produce no tiles.
    """
    sizes = df.groupBy(*keys).count().filter(col("count") > 1)
    sizes = checkpoint_step(
        sizes.select(*keys, ceil(col("count") / chunk_rows).alias("chunks"))
    )
    chunk = col("chunk")
    chunks = checkpoint_step(
        join_materialized(df, sizes, keys, "inner")
        .groupBy(*keys, "chunks", pmod(xxhash64("node"), "chunks").alias("chunk"))
        .agg(collect_list(member).alias("members"))
    )
    left = chunks.select(
        *keys,
        chunk.alias("row"),
        explode(sequence(chunk, col("chunks") - 1)).alias("column"),
        col("members").alias("left"),
    )
    right = chunks.filter(chunk > 0).select(
        *keys,
        explode(sequence(lit(0), chunk - 1)).alias("row"),
        chunk.alias("column"),
        col("members").alias("right"),
    )
    # Force a sort-merge join: the planner estimates sizes before the explode and might broadcast.
    return left.join(right.hint("merge"), [*keys, "row", "column"], "left")
