"""DuckDB SQL equivalents of the sync steps that do not unpack downloads."""

from statmirror.defaults import BASE_URL
from statmirror.plans.listings_sql import LINKS
from statmirror.plans.shared_sql import LISTINGS, OBJECTS

ACCEPTED_FETCHES = """
SELECT listing_id, url, status, status IS NOT DISTINCT FROM 200 AS accepted FROM listing_pages
"""

PAGE_FRAGMENTS = f"WITH {LINKS} SELECT listing_id, pos, fragment FROM fragments"

LINK_ADDRESSES = f"WITH {LINKS} SELECT listing_id, pos, href FROM links"

LINK_PATHS = f"WITH {LINKS} SELECT listing_id, pos, href, path FROM links"

LINK_DETAILS = f"WITH {LINKS} SELECT listing_id, pos, href, details FROM links"

LISTED_DETAILS = f"""
WITH {LISTINGS} SELECT file, date, time, size_bytes, moment AS modified_at FROM listed
"""

URLS_AND_KEYS = f"""
WITH {LISTINGS}
SELECT string_split(file, '/')[-1] AS name, '{BASE_URL}' || file AS url, file AS key FROM listed
"""

ALL_OBJECTS = f"WITH {OBJECTS} SELECT dir, file, bytes, last_modified FROM objects"

SYNCED_OBJECTS = (
    f"WITH {LISTINGS} SELECT * FROM ({ALL_OBJECTS}) SEMI JOIN listed USING (dir)"
)

NEW_FILES = f"""
WITH {LISTINGS}, {OBJECTS} SELECT dir, file FROM listed ANTI JOIN objects USING (file)
"""

EXISTING_FILES = f"""
WITH {LISTINGS}, {OBJECTS} SELECT dir, file FROM listed SEMI JOIN objects USING (file)
"""

ORPHANS = f"""
WITH {LISTINGS}, {OBJECTS}
SELECT dir, file FROM objects
WHERE dir IN (SELECT dir FROM listed) AND file NOT IN (SELECT file FROM listed)
"""

ORPHAN_KEYS = f"SELECT file AS key FROM ({ORPHANS})"

LISTED_WITH_MANIFEST = f"""
WITH {LISTINGS}
SELECT dir, file, l.date, l.time, l.size_bytes, m.date AS noted_date, m.time AS noted_time,
    m.size_bytes AS noted_size_bytes
FROM listed AS l LEFT JOIN stored_manifest AS m USING (dir, file)
"""
