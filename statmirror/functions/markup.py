"""Parse the HTML of a directory index page.

Each entry has a date, a time and a size (or a folder tag), followed by its link:

    3/4/2021  9:15 AM    120 <A HREF="/pub/time.series/pr/pr.notes">pr.notes</A><br>
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    try_make_timestamp_ntz,
    when,
)

from statmirror.functions.objects import is_file_in_directory
from statmirror.functions.rowwise import deduplicate_by_key
from statmirror.functions.text import text_after_marker, text_between

# Literal markers in an index page. A link's path is the part after the site root.
SITE_ROOT = "time.series/"
LINE_BREAK = "<br>"
LINK_OPEN = ' <A HREF="'
LINK_CLOSE = '">'
FOLDER_TAG = "&lt;dir&gt;"

LINK = f'{LINK_OPEN}[^"]*+{LINK_CLOSE}'
DETAILS = rf"(\d{{1,2}}/\d{{1,2}}/\d{{4}})\s++(\d{{1,2}}:\d{{2}})\s++([AP]M)\s++(\d++|{FOLDER_TAG})"
ENTRY = f'{DETAILS}{LINK_OPEN}[^"]++{LINK_CLOSE}'

_DATE = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_TIME = r"\A(0?[1-9]|1[0-2]):(\d{2}) [AP]M\z"


def extract_link_href(fragment: Column) -> Column:
    """Extract the href of the link that ends a fragment, skipping earlier malformed links."""
    return text_between(substring_index(fragment, '"', -3), LINK_OPEN, '"')


def extract_link_path(href: Column, roots: str | Sequence[str] = SITE_ROOT) -> Column:
    """Extract the path relative to the site root, not percent-decoded; null for other sites."""
    return text_after_marker(href, roots)


def tokenize_details(details: Column) -> list[Column]:
    """Split an entry's details into the string columns `date`, `time` and `size_bytes`."""
    date, hour_minute, am_pm, size = (
        regexp_extract(details, DETAILS, i) for i in range(1, 5)
    )
    time = concat(hour_minute, lit(" "), am_pm)
    return [date.alias("date"), time.alias("time"), size.alias("size_bytes")]


def moment(date: Column, time: Column) -> Column:
    """Parse a date (`3/4/2021`) and time (`9:15 AM`) into a TIMESTAMP_NTZ, or null if invalid."""

    def extract_int(text: Column, pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group).try_cast("int")

    month, day, year = (extract_int(date, _DATE, group) for group in (1, 2, 3))
    hour = pmod(extract_int(time, _TIME, 1), 12) + when(
        time.endswith("PM"), 12
    ).otherwise(0)
    return try_make_timestamp_ntz(
        year, month, day, hour, extract_int(time, _TIME, 2), lit(0)
    )


def _parse_entries(html: Column) -> Column:
    """Parse a page's entries into structs of `path`, `pos` and `details`."""
    # An entry contains exactly two double quotes, which enclose its href.
    split_entries = transform(
        regexp_extract_all(html, lit(ENTRY), 0), lambda e: split(e, '"')
    )
    return transform(
        split_entries,
        lambda parts, pos: struct(
            extract_link_path(parts[1]).alias("path"),
            pos.alias("pos"),
            substring_index(parts[0], " <", 1).alias("details"),
        ),
    )


def _is_folder(entry: Column) -> Column:
    return entry["details"].endswith(FOLDER_TAG)


def parse_file_entries(html: Column, directory: Column) -> Column:
    """Return entries for files directly in the directory, keeping the last entry per path."""
    files = F.filter(
        _parse_entries(html),
        lambda e: ~_is_folder(e) & is_file_in_directory(e["path"], directory),
    )
    return deduplicate_by_key(files, "path")


def parse_folder_entries(html: Column) -> Column:
    """Return on-site folder entries without the trailing slash, keeping the last entry per path."""
    folders = F.filter(
        _parse_entries(html), lambda e: _is_folder(e) & e["path"].isNotNull()
    )
    normalized = transform(
        folders, lambda e: e.withField("path", regexp_replace(e["path"], r"/\z", ""))
    )
    return deduplicate_by_key(normalized, "path")
