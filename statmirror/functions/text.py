"""String helpers for trimming, missing-value handling and marker-based substring extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    instr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

# All Unicode whitespace characters, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders that spreadsheets and statistics packages write to text files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Whitespace-only text becomes an empty string.

    Trimming by a character set is several times slower than trimming spaces, so it is skipped for
    ASCII text that starts and ends with a visible character after spaces are trimmed.
    """
    trimmed = trim(text)
    is_ascii = length(text) == octet_length(text)
    is_fully_trimmed = is_ascii & (trimmed >= "!") & (substring(trimmed, -1, 1) >= "!")
    return when(is_fully_trimmed, trimmed).otherwise(btrim(text, lit(WHITESPACE)))


def strip_code(code: Column, common_codes: Sequence[str]) -> Column:
    """Trim like `strip`, with a fast path for values that exactly match one of `common_codes`."""
    return when(code.isin(*common_codes), code).otherwise(btrim(code, lit(WHITESPACE)))


def has_content(text: Column) -> Column:
    """Check whether the text is non-blank, usually short-circuiting on the first character."""
    return text.between("!", "~") | (btrim(text, lit(WHITESPACE)) != "")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def decode_lenient(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(body.cast("string"))


def split_lines(text: Column) -> Column:
    """Split text on LF and CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def text_after_marker(text: Column, markers: str | Sequence[str]) -> Column:
    """Return the text after a marker's first occurrence, or null if no marker is found.

    Markers are tried in the order given, so a shorter one can be a fallback for a longer one.
    """
    markers = [markers] if isinstance(markers, str) else markers
    candidates = (
        when(text.contains(m), substr(text, instr(text, m) + len(m))) for m in markers
    )
    return coalesce(*candidates)


def text_between(text: Column, start: str, end: str) -> Column:
    """Return the text between the first `start` and the next `end`, or null if either is absent."""
    remainder = text_after_marker(text, start)
    return when(remainder.contains(end), substring_index(remainder, end, 1))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))
