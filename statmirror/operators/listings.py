"""Parse directory index pages into DataFrames of files, folders and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from statmirror.functions.markup import (
    DETAILS,
    FOLDER_TAG,
    LINE_BREAK,
    LINK,
    LINK_CLOSE,
    LINK_OPEN,
    parse_file_entries,
    parse_folder_entries,
    extract_link_path,
    moment,
    tokenize_details,
)
from statmirror.functions.objects import is_file_in_directory
from statmirror.functions.rowwise import with_pushdown_barrier, let
from statmirror.functions.text import collapse_whitespace
from statmirror.operators.ranking import first_per_group
from statmirror.sources.publisher import status_is_ok
from statmirror.sources.sieve import prefilter_matches
from statmirror.sources.workspace import materialize

PAGE_ORDER = ("snapshot_ts", "listing_id")
DETAIL_COLUMNS = ("date", "time", "size_bytes")


def get_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Return each directory's latest page. Ids are ranked first to avoid sorting older pages' HTML."""
    latest_first = [desc(name) for name in PAGE_ORDER]
    latest_ids_df = first_per_group(pages_df, ["dir"], latest_first).select(
        "listing_id"
    )
    return first_per_group(
        prefilter_matches(pages_df, latest_ids_df), ["dir"], latest_first
    )


def with_files(pages_df: DataFrame) -> DataFrame:
    """Replace each page's `html` with its parsed `files` array, or null if the request failed."""
    files = when(status_is_ok(), parse_file_entries(col("html"), col("dir")))
    return pages_df.select(
        "dir", *PAGE_ORDER, "status", with_pushdown_barrier(files.alias("files"))
    )


def is_valid_page() -> Column:
    """Return whether a page lists any files. One without may be an error page, so is not trusted."""
    return zeroifnull(array_size("files")) > 0


def get_valid_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that list at least one file, with their parsed `files`."""
    return (
        with_files(pages_df.filter(status_is_ok()))
        .filter(is_valid_page())
        .drop("status")
    )


def get_pages_to_sync(pages_df: DataFrame) -> DataFrame:
    """Return each directory's latest page if it is valid, never falling back to an older one.

    The result is materialized because a sync reads it for both its files and its directories.
    """
    return materialize(get_valid_pages(get_latest_pages(pages_df)))


def explode_listed_files(pages_df: DataFrame) -> DataFrame:
    """Explode `files` into one row per page and `file`, with `date`, `time` and `size_bytes`."""
    page_columns = [name for name in pages_df.columns if name != "files"]
    return pages_df.select(*page_columns, inline("files")).select(
        *page_columns, col("path").alias("file"), *tokenize_details(col("details"))
    )


def _parse_entry_timestamp(entry: Column) -> Column:
    date, time, _ = tokenize_details(entry["details"])
    return let(struct(date, time), lambda parts: moment(parts["date"], parts["time"]))


def get_latest_timestamp(entries: Column) -> Column:
    """Return the latest timestamp among a page's entries."""
    return array_max(transform(entries, _parse_entry_timestamp))


def extract_linked_folders(pages_df: DataFrame) -> DataFrame:
    """Return one row per page `dir` and `child` folder, with its listed timestamp as `shown_at`."""
    entries_df = pages_df.select(
        "dir", explode(parse_folder_entries(col("html"))).alias("entry")
    )
    entry = col("entry")
    shown_at = _parse_entry_timestamp(entry).alias("shown_at")
    return entries_df.select("dir", entry["path"].alias("child"), shown_at)


def split_link_fragments(html: Column) -> Column:
    """Split the HTML into fragments, each containing one link and the text preceding it."""
    return regexp_extract_all(html, lit(rf"(?s)\G.*?{LINK}"), 0)


def _parse_link(fragment: Column, index: Column) -> Column:
    """Parse a fragment into the link's `pos`, `href`, `path` and preceding text (`lead`)."""
    without_close = left(fragment, length(fragment) - len(LINK_CLOSE))
    return let(
        substring_index(without_close, '"', -1),
        lambda href: struct(
            (index + 1).alias("pos"),
            href.alias("href"),
            extract_link_path(href).alias("path"),
            left(
                fragment, length(fragment) - length(href) - len(LINK_OPEN + LINK_CLOSE)
            ).alias("lead"),
        ),
    )


def _with_rejection_reason(link: Column) -> Column:
    """Add the link's rejection `reason`, ordering struct fields so that duplicates sort together."""
    is_valid_entry = link["lead"].rlike(rf"{DETAILS}\z") & (link["href"] != "")
    reason = (
        when(~is_valid_entry, "bad_details")
        .when(link["lead"].endswith(FOLDER_TAG), "folder")
        .when(
            ~coalesce(is_file_in_directory(link["path"], col("dir")), lit(False)),
            "outside",
        )
    )
    fields = (link[name].alias(name) for name in ("path", "pos", "href", "lead"))
    return struct(reason.alias("reason"), *fields)


def _mark_superseded(links: Column) -> Column:
    def mark_link(link: Column, index: Column) -> Column:
        next_link = get(links, index + 1)
        is_superseded = next_link["reason"].isNull() & (
            next_link["path"] == link["path"]
        )
        return link.withField(
            "reason", coalesce(link["reason"], when(is_superseded, "superseded"))
        )

    return transform(links, mark_link)


def _line_break_offsets(fragments: Column) -> Column:
    """Return each fragment's distance to the nearest preceding fragment with a line break."""
    break_flags = transform(
        fragments, lambda fragment: fragment.contains(LINE_BREAK).cast("int")
    )
    runs = split(array_join(break_flags, ""), "1")
    return flatten(transform(runs, lambda run: sequence(lit(1), length(run) + 1)))


def _with_details(link: Column, fragments: Column, break_offsets: Column) -> Column:
    # A line with several links starts in an earlier fragment. Avoid `slice`, which copies them all.
    index = link["pos"] - 1
    indices = sequence(index - break_offsets[index], index - 1)
    earlier_text = array_join(transform(indices, lambda i: get(fragments, i)), "")
    lead = link["lead"]
    preceding_text = when(lead.contains(LINE_BREAK), lead).otherwise(
        concat(earlier_text, lead)
    )
    return struct(
        link["pos"].cast("bigint").alias("pos"),
        link["href"].alias("href"),
        collapse_whitespace(substring_index(preceding_text, LINE_BREAK, -1)).alias(
            "details"
        ),
        link["reason"].alias("reason"),
    )


def extract_page_links(pages_df: DataFrame, rejected_only: bool = False) -> DataFrame:
    """Extract links (`pos`, `href`, `details`, `reason`) from successfully fetched pages.

    `details` is the text preceding the link on its line. `reason` is why the mirror rejects the
    link, or null for a listed file. Everything is computed within the page's row before exploding,
    which avoids a shuffle and a copy of the page for every link.
    """
    fragments = col("pieces")
    fragments_df = pages_df.filter(status_is_ok()).select(
        "listing_id",
        "dir",
        with_pushdown_barrier(split_link_fragments(col("html")).alias("pieces")),
    )
    fragments_df = fragments_df.select(
        "*", with_pushdown_barrier(_line_break_offsets(fragments).alias("reaches"))
    )
    links = let(
        sort_array(
            transform(transform(fragments, _parse_link), _with_rejection_reason)
        ),
        _mark_superseded,
    )
    if rejected_only:
        links = F.filter(links, lambda link: link["reason"].isNotNull())
    links_with_details = transform(
        links, lambda link: _with_details(link, fragments, col("reaches"))
    )
    return fragments_df.select("listing_id", inline(links_with_details))
