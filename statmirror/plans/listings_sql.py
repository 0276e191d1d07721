"""DuckDB reference queries for the index page jobs."""

from statmirror.defaults import BASE_URL
from statmirror.plans.shared_sql import (
    DETAILS_PATTERN,
    LINK_PATH,
    LISTINGS,
    IS_DIRECT_CHILD_FILE,
)

LINKS = rf"""
fragments AS (
    SELECT listing_id, dir, pieces, unnest(pieces) AS fragment,
        unnest(range(1, len(pieces) + 1)) AS pos
    FROM (
        SELECT *, regexp_extract_all(html, '(?s).*? <A HREF="[^"]*">') AS pieces
        FROM listing_pages WHERE status = 200
    )
), links AS (
    SELECT listing_id, dir, pos, regexp_extract(fragment, '"([^"]*)">$', 1) AS href,
        regexp_replace(array_to_string(pieces[:pos], ''), ' <A HREF="[^"]*">$', '') AS before,
        trim(regexp_replace(string_split(before, '<br>')[-1], '[\s\v]+', ' ', 'g'), ' ') AS details,
        {LINK_PATH} AS path
    FROM fragments
)"""

_FOLDERS_CTE = """
folders AS (
    SELECT dir, regexp_replace(path, '/$', '') AS child, moment AS shown_at
    FROM entries SEMI JOIN newest_answered USING (listing_id)
    WHERE size_bytes = '&lt;dir&gt;' AND path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dir, child ORDER BY pos DESC) = 1
)"""

PARSE_LISTING = f"""
WITH {LISTINGS}
SELECT listing_id, dir, file, '{BASE_URL}' || file AS url, date, time, size_bytes,
    moment AS modified_at
FROM page_files
"""

REJECTED_LINKS = f"""
WITH {LINKS}, judged AS (
    SELECT *, CASE WHEN href = '' OR NOT regexp_matches(before, '{DETAILS_PATTERN}$') THEN 'bad_details'
        WHEN ends_with(before, '&lt;dir&gt;') THEN 'folder'
        WHEN NOT {IS_DIRECT_CHILD_FILE} THEN 'outside' END AS fault
    FROM links
)
SELECT listing_id, pos, href, details, coalesce(fault,
    CASE WHEN pos < max(pos) OVER (PARTITION BY listing_id, path, fault) THEN 'superseded' END
) AS reason
FROM judged QUALIFY reason IS NOT NULL
"""

FILE_HISTORY = f"""
WITH {LISTINGS}, places AS (
    SELECT listing_id, row_number() OVER pages AS place, lead(snapshot_ts) OVER pages AS next_ts
    FROM good WINDOW pages AS (PARTITION BY dir ORDER BY snapshot_ts, listing_id)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY file, date, time, size_bytes ORDER BY place)
        AS run
    FROM page_files JOIN places USING (listing_id)
)
SELECT file, arg_min(listing_id, place) AS listing_id, date, time, size_bytes,
    min(snapshot_ts) AS valid_from, arg_max_null(next_ts, place) AS valid_to, count(*) AS pages
FROM runs GROUP BY file, date, time, size_bytes, run
"""

STALE_PARENT_DATES = f"""
WITH {LISTINGS}, {_FOLDERS_CTE}, actual AS (
    SELECT dir AS child, max(moment) AS actual_at
    FROM page_files SEMI JOIN newest_answered USING (listing_id) GROUP BY ALL
)
SELECT dir, child, shown_at, actual_at, actual_at > shown_at AS stale
FROM folders LEFT JOIN actual USING (child)
"""

CRAWL_DIRECTORY_TREE = f"""
WITH RECURSIVE {LISTINGS}, {_FOLDERS_CTE}, walks AS (
    SELECT dir, 0::BIGINT AS hops, dir AS start_dir FROM newest WHERE NOT contains(dir, '/')
    UNION
    SELECT child, hops + 1, start_dir FROM walks JOIN folders USING (dir)
    WHERE hops < (SELECT count(*) FROM newest)
)
SELECT dir, hops, start_dir, dir IN (SELECT dir FROM newest_answered) AS has_page
FROM walks QUALIFY row_number() OVER (PARTITION BY dir ORDER BY hops, start_dir) = 1
"""
