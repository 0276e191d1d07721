"""Skew-resistant window operations that avoid processing a key's full history in one task.

A window partitioned only by key sends every call to a busy endpoint, or every republication of an
observation, to a single task. Here each key's history is split into buckets, such as days, that are
processed independently. Only the boundary rows are then shuffled together to propagate values
between buckets. A task sees either one bucket of a key or up to two rows per bucket, and the
results match those of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

POSITIONS_PER_BUCKET = 1024


@dataclass(frozen=True)
class Timeline:
    """A bucketed window over each key's rows, sorted by `order`.

    `order` must be unique within a key. `stretch` is the bucket expression; it must be non-null
    and non-decreasing with `order`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretch: Column

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str, *tiebreakers: str) -> Timeline:
        """Bucket by day, for data already aggregated to one or two rows per timestamp."""
        return cls(keys, [time_col, *tiebreakers], to_date(time_col))

    @classmethod
    def by_position(cls, keys: Sequence[str], position_col: str) -> Timeline:
        """Bucket numbered rows into fixed-size ranges, regardless of how many share a timestamp."""
        return cls(
            keys, [position_col], floor(col(position_col) / POSITIONS_PER_BUCKET)
        )

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `value` from the key's previous row, or null if there is none."""
        bucket_window = self._within_stretch()
        is_first = isnull(lag("_stretch").over(bucket_window))
        bucketed_df = df.withColumn("_stretch", self.stretch).withColumns(
            {
                "_nearby": lag(value).over(bucket_window),
                "_is_first": is_first,
                "_edge": is_first | isnull(lead("_stretch").over(bucket_window)),
            }
        )
        cross_bucket_lag = lag(value).over(self._across_stretches())
        previous = when(col("_is_first"), cross_bucket_lag).otherwise(col("_nearby"))
        return bucketed_df.select(*df.columns, previous.alias(output_col))

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a row number per key, starting at 1."""
        return self._with_running(
            df, output_col, lit(1), F.sum, lambda a, b: a + zeroifnull(b)
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of `value` per key, ignoring nulls."""
        return self._with_running(df, output_col, value, F.max, greatest)

    def changes(self, df: DataFrame, value_col: str, number_col: str) -> DataFrame:
        """Return rows whose `value_col` differs from the previous row, numbered per key from 1.

        The `previous` struct holds the previous row's ordering columns and value. Unchanged rows
        are filtered out early, so the final shuffle moves little more than the result.
        """
        bucket_window = self._within_stretch()
        boundary_window = Window.partitionBy(*self.keys, "_inner_stretch").orderBy(
            *self.order
        )
        full_frame = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous_row = lag(struct(*self.order, value_col))
        is_changed = coalesce(col(value_col) != col("previous")[value_col], lit(False))
        is_first = col("_opens")
        inner_total = col("_inner_total")
        bucketed_df = (
            df.withColumn("_stretch", self.stretch)
            .withColumn("previous", previous_row.over(bucket_window))
            .withColumns(
                {
                    "_opens": isnull("previous"),
                    "_edge": isnull("previous")
                    | isnull(lead("_stretch").over(bucket_window)),
                    "_inner": count_if(is_changed).over(bucket_window),
                    "_inner_total": count_if(is_changed).over(full_frame),
                }
            )
            .filter(col("_edge") | is_changed)
        )
        running_total = F.sum(
            when(is_first, is_changed.cast("int") + inner_total)
        ).over(boundary_window)
        linked_df = (
            bucketed_df.withColumn(
                "_inner_stretch", when(~col("_edge"), col("_stretch"))
            )
            .withColumn(
                "previous", coalesce("previous", previous_row.over(boundary_window))
            )
            .withColumn("_carried", running_total - inner_total)
            .filter(is_changed | (is_first & (inner_total > 0)))
        )
        numbered_df = linked_df.withColumn(
            number_col, first("_carried").over(bucket_window) + col("_inner")
        )
        return numbered_df.filter(is_changed).select(
            *df.columns, "previous", number_col
        )

    def _within_stretch(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_stretch").orderBy(*self.order)

    def _across_stretches(self) -> WindowSpec:
        """Return a window grouping a key's boundary rows; other rows stay partitioned by bucket."""
        interior_bucket = when(~col("_edge"), col("_stretch"))
        return Window.partitionBy(*self.keys, interior_bucket).orderBy(*self.order)

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable,
        combine: Callable,
    ) -> DataFrame:
        bucket_window = self._within_stretch()
        full_frame = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_frame = self._across_stretches().rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals_df = df.withColumn("_stretch", self.stretch).withColumns(
            {
                "_total": aggregate(value).over(full_frame),
                "_edge": row_number().over(bucket_window) == 1,
            }
        )
        carried_df = totals_df.withColumn(
            "_carried", aggregate("_total").over(preceding_frame)
        )
        running_value = combine(
            aggregate(value).over(running_frame), first("_carried").over(running_frame)
        )
        return carried_df.select(*df.columns, running_value.alias(output_col))
