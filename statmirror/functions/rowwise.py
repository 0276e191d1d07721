"""Row-level helpers that avoid shuffles and repeated evaluation of expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    inline,
    isnull,
    sort_array,
    struct,
    transform,
    xxhash64,
)


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project expensive, aliased columns so that downstream filters reuse their values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a page or line for every predicate. A generator blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once however often it is referenced."""
    return transform(array(value), func)[0]


def deduplicate_by_key(items: Column, key: str) -> Column:
    """Keep the struct that sorts last for each value of `key`, which must be the first field."""
    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: ~item[key].eqNullSafe(get(sorted_items, i + 1)[key]),
        ),
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Hash the columns into a checksum that can be summed across rows without overflow."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
