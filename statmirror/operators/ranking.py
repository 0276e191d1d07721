"""Per-group ranking, top-N selection and global row numbering.

Spark applies rank filters within each map task before the shuffle, so even a heavily skewed group
shuffles only a few rows from each task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from statmirror.operators.joins import materialize_and_join
from statmirror.sources.workspace import materialize


def build_descending_order(value_col: str, ties: Sequence[str] = ()) -> list[Column]:
    """Build a sort order of `value_col` descending, then `ties` ascending, all with nulls last."""
    return [desc_nulls_last(value_col), *map(asc_nulls_last, ties)]


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in the given order, keeping all columns."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def filter_top_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rank: int
) -> DataFrame:
    """Add a per-group `rank` by descending value and keep rows up to `max_rank`, including ties."""
    rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(*build_descending_order(value_col))
    )
    top_ranked = df.withColumn("rank", rank).filter(col("rank") <= max_rank)
    return top_ranked.withColumn("rank", col("rank").cast("bigint"))


def top_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows with the maximum value in their group."""
    return filter_top_ranks(df, keys, value_col, 1).drop("rank")


def group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the maximum value of each group."""
    return df.groupBy(*keys).agg(F.max(value_col).alias(value_col))


def join_group_max(df: DataFrame, maxima: DataFrame) -> DataFrame:
    """Return the rows that match precomputed maxima, such as the output of `group_max`."""
    return materialize_and_join(df, maxima, maxima.columns, "left_semi").select(
        *df.columns
    )


def top_n(
    df: DataFrame, value_col: str, n: int = 1, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by value. Each task keeps a local top `n`, avoiding a full sort."""
    return df.orderBy(*build_descending_order(value_col, ties)).limit(n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Prepend a column with the global, 1-based row number in the given order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. `df` should come from a scan, not directly from a shuffle, so that
    a retried task reads its rows in the same order.
    """
    # Without a tie-breaker, all duplicates of a row would land in the same partition.
    partitioned = (
        df.withColumn("_copy", monotonically_increasing_id())
        .repartitionByRange(*order_by, "_copy")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(partitioned)
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    # Safe to collect: there is one row per shuffle partition, regardless of table size.
    sizes = sizes.toArrow().sort_by("_range")
    offsets = pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["last_id"])
    offset_table = pa.table({"_range": sizes["_range"], "_shift": offsets})
    return partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    ).select((col("_id") + col("_shift")).alias(output_col), *df.columns)
