"""Yearly sums and the metrics derived from them.

A yearly sum is the sum of a series' period means for one year, whether or not the year is complete.
Duplicate rows for a period are averaged first, so republished observations are not double-counted.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, when

from statmirror.defaults import QUARTERS
from statmirror.functions.numbers import FixedPointAmount, FixedPointMean
from statmirror.operators.ranking import top_per_group

_QUARTER_COLUMNS = ("series_id", "year", "odd_period")
_SLOTS = [(f"units_{n}", f"millionths_{n}", f"count_{n}") for n in range(len(QUARTERS))]

TOTALS_SCHEMA = "series_id string, year bigint, odd_period string, " + ", ".join(
    f"{units} double, {millionths} double, {count} bigint"
    for units, millionths, count in _SLOTS
)
SUMS_SCHEMA = "series_id string, year bigint, value double"
REPORT_ORDER = ("series_id", "year")


def to_quarter_totals(df: DataFrame) -> DataFrame:
    """Pivot each row into its quarter's columns, as a `FixedPointAmount` and a count of 1.

    With one column slot per quarter, map-side aggregation emits one row per year instead of four.
    Any other period keeps its own row, identified by `odd_period`, and uses the first slot.
    """
    period = col("period")
    slot = reduce(
        add, ((period == quarter).cast("int") * i for i, quarter in enumerate(QUARTERS))
    )
    slotted_df = df.select(
        "series_id",
        "year",
        when(~period.isin(*QUARTERS), period).alias("odd_period"),
        slot.alias("slot"),
        "value",
    ).withColumns(FixedPointAmount.of(col("value"))._asdict())
    slot_cols = []
    for i, (*total_cols, count_col) in enumerate(_SLOTS):
        in_slot = col("slot") == i
        for field, total_col in zip(FixedPointAmount._fields, total_cols, strict=True):
            slot_cols.append(when(in_slot, col(field)).otherwise(0.0).alias(total_col))
        slot_cols.append(in_slot.cast("bigint").alias(count_col))
    return slotted_df.select(*_QUARTER_COLUMNS, *slot_cols)


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum the totals for each series and year. The result can be re-aggregated."""
    slot_cols = (name for slot in _SLOTS for name in slot)
    return totals.groupBy(*_QUARTER_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in slot_cols)
    )


def sums_from_totals(totals: DataFrame) -> DataFrame:
    """Return the period count (`periods`) and sum (`value`) for each series and year.

    Sums are rounded to six decimal places. The input has about one row per series and year,
    regardless of the original row count, so repartitioning by series does not risk skew.
    Downstream windows partitioned by series need no further shuffle.
    """
    means = [
        FixedPointMean.of(
            FixedPointAmount(*map(col, total_cols)), greatest(count_col, lit(1))
        )
        for *total_cols, count_col in _SLOTS
    ]
    partial_sums_df = totals.select(
        "series_id",
        "year",
        reduce(
            add, ((col(count_col) > 0).cast("int") for *_, count_col in _SLOTS)
        ).alias("periods"),
        *(
            reduce(add, terms).alias(field)
            for field, *terms in zip(FixedPointMean._fields, *means)
        ),
    )
    return (
        partial_sums_df.repartition("series_id")
        .groupBy("series_id", "year")
        .agg(
            F.sum("periods").alias("periods"),
            FixedPointMean(*map(F.sum, FixedPointMean._fields))
            .rounded()
            .alias("value"),
        )
    )


def compute_yearly_sums(df: DataFrame) -> DataFrame:
    """Aggregate quarterly rows into `periods` and a summed `value` per series and year."""
    return sums_from_totals(add_totals(to_quarter_totals(df)))


def get_best_years(sums_df: DataFrame) -> DataFrame:
    """Return the year with the largest sum for each series, including ties."""
    return top_per_group(
        sums_df.select("series_id", "year", "value"), ["series_id"], "value"
    )


def add_growth_metrics(sums_df: DataFrame) -> DataFrame:
    """Add the year-over-year change, the three-year rolling mean and a record-high flag."""
    series_window = Window.partitionBy("series_id").orderBy("year")
    preceding_frame = series_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_frame = series_window.rangeBetween(-2, 0)
    is_consecutive = lag("year").over(series_window) + 1 == col("year")
    change = FixedPointAmount(
        *(
            col(field) - lag(field).over(series_window)
            for field in FixedPointAmount._fields
        )
    )
    rolling_sum = FixedPointAmount(
        *(F.sum(field).over(rolling_frame) for field in FixedPointAmount._fields)
    )
    return sums_df.withColumns(FixedPointAmount.of(col("value"))._asdict()).select(
        "series_id",
        "year",
        "value",
        when(is_consecutive, change.to_double()).alias("change"),
        FixedPointMean.of(rolling_sum, F.count("value").over(rolling_frame))
        .to_double()
        .alias("mean_3y"),
        coalesce(col("value") > F.max("value").over(preceding_frame), lit(True)).alias(
            "is_record"
        ),
    )


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows that differ between two best-year reports, with `old_value` and `new_value`."""
    joined_df = old_df.withColumnRenamed("value", "old_value").join(
        new_df.withColumnRenamed("value", "new_value"), ["series_id", "year"], "full"
    )
    return joined_df.filter(~col("old_value").eqNullSafe(col("new_value")))
