"""Column expressions for the keys and bodies of stored objects."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    split,
    substring_index,
    transform,
    when,
)


def is_object(key: Column) -> Column:
    """Check that the key is not a folder marker (a key with a trailing slash)."""
    return ~key.endswith("/")


def base_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return substring_index(key, "/", -1)


def parent_dir(key: Column) -> Column:
    """Return the part of the key before the last slash, or an empty string for a top-level key."""
    return left(key, length(key) - length(base_name(key)) - 1)


def has_suffix(key: Column, suffixes: Sequence[str]) -> Column:
    """Check whether the key ends with any of the suffixes."""
    return reduce(or_, map(key.endswith, suffixes), lit(False))


def strip_suffix(key: Column, suffixes: Sequence[str]) -> Column:
    """Remove the first matching suffix from the key, or return null if none matches."""
    stems = (when(key.endswith(s), left(key, length(key) - len(s))) for s in suffixes)
    return coalesce(*stems)


def enclosing_dirs(key: Column) -> Column:
    """Return all ancestor directories of the key, outermost first."""
    parts = split(key, "/")
    dir_parts = F.slice(parts, 1, size(parts) - 1)
    return transform(dir_parts, lambda _, i: array_join(F.slice(parts, 1, i + 1), "/"))


def is_file_in_directory(path: Column, directory: Column) -> Column:
    """Check whether the path is a file directly in the directory, ruling out path traversal."""
    name = base_name(path)
    return (path == concat(directory, lit("/"), name)) & ~name.isin("", ".", "..")


def file_url(path: Column, base_url: str) -> Column:
    """Build the download URL for a file."""
    return concat(lit(base_url), path)


def byte_count(body: Column) -> Column:
    """Return the body length in bytes."""
    return octet_length(body).cast("bigint")


def sha256(body: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(body, 256)
