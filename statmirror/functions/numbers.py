"""Strict number parsing and fast fixed-point arithmetic backed by doubles.

Reports rank sums and keep ties, so 0.1 + 0.2 must equal 0.3 regardless of row order. Spark's
high-precision decimals would guarantee that at about twice the cost per row. Instead, each value is
split into whole units and millionths. Both are integers, which doubles add without rounding error.
Results are exact for values with up to six decimal places while the total's units stay within
2 ** 53, and larger totals do not overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_THOUSAND, _MILLION = 1e3, 1e6
# Magnitudes below which a double is precise to three and six decimal places, respectively.
_HOLDS_THOUSANDTHS, _HOLDS_MILLIONTHS = 1e12, 8e9
_WIDE_DECIMAL = "decimal(31,15)"

# Well above the floating-point error of summing a few fractions, but small enough to affect only
# rounding ties.
_ROUNDING_EPSILON = 1e-12


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_bigint(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, or return null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast would accept `Infinity` and `1d`."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


class FixedPointAmount(NamedTuple):
    """A decimal number stored as `units` plus `millionths`. Components are summed separately."""

    units: Column
    millionths: Column

    @classmethod
    def of(cls, value: Column) -> FixedPointAmount:
        """Convert a double using its shortest round-trip decimal representation.

        Values with more than three decimal places require a slower decimal cast.
        """
        units = rint(value)
        thousandths = rint(value * _THOUSAND)
        use_fast_path = (thousandths / _THOUSAND == value) & (
            F.abs(value) < _HOLDS_THOUSANDTHS
        )
        decimal_millionths = (
            value.try_cast(_WIDE_DECIMAL) - units.try_cast(_WIDE_DECIMAL)
        ) * int(_MILLION)
        millionths = (
            when(use_fast_path, (thousandths - units * _THOUSAND) * _THOUSAND)
            .when(value == units, 0.0)
            .otherwise(decimal_millionths.cast("double"))
        )
        return cls(units, millionths)

    def total(self) -> FixedPointAmount:
        """Aggregate function: return the sum of the amounts."""
        return FixedPointAmount(F.sum(self.units), F.sum(self.millionths))

    def to_double(self) -> Column:
        """Return the nearest double, regardless of how the value is split. Never returns -0.0."""
        carry = rint(self.millionths / _MILLION)
        small_value = (self.units * _MILLION + self.millionths) / _MILLION
        large_value = (
            self.units + carry + (self.millionths - carry * _MILLION) / _MILLION
        )
        is_small = F.abs(self.units) + F.abs(carry) < _HOLDS_MILLIONTHS
        return when(is_small, small_value).otherwise(large_value) + 0.0


class FixedPointMean(NamedTuple):
    """An amount plus a `fraction` of a millionth, so large means add without precision loss."""

    units: Column
    millionths: Column
    fraction: Column

    @classmethod
    def of(cls, total: FixedPointAmount, count: Column) -> FixedPointMean:
        """Divide `total` by `count` using long division. All components are null if count is 0."""
        units = rint(try_divide(total.units, count))
        remaining_millionths = (
            total.units - units * count
        ) * _MILLION + total.millionths
        millionths = rint(try_divide(remaining_millionths, count))
        remainder = (
            rint((remaining_millionths - millionths * count) * _MILLION) / _MILLION
        )
        return cls(units, millionths, try_divide(remainder, count))

    def to_double(self) -> Column:
        """Return the unrounded mean as a double."""
        return FixedPointAmount(self.units, self.millionths + self.fraction).to_double()

    def rounded(self) -> Column:
        """Round to six decimal places, with ties rounded away from zero."""
        sign = signum(self.units * _MILLION + self.millionths + self.fraction)
        adjustment = rint(self.fraction + sign * _ROUNDING_EPSILON)
        return FixedPointAmount(self.units, self.millionths + adjustment).to_double()


def exact_mean(value: Column) -> FixedPointMean:
    """Aggregate function: return the mean as fixed-point components."""
    return FixedPointMean.of(FixedPointAmount.of(value).total(), F.count(value))


def deterministic_mean(value: Column) -> Column:
    """Aggregate function: return the mean, independent of row order."""
    return exact_mean(value).to_double()


def rounded_mean(value: Column) -> Column:
    """Aggregate function: return the mean rounded to six decimal places, ties away from zero."""
    return exact_mean(value).rounded()
