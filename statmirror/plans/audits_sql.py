"""DuckDB reference queries for the mirror audits that do not need to unpack downloads."""

from statmirror.plans.shared_sql import LISTINGS, OBJECTS, as_timestamp

STORE_INVENTORY = f"""
WITH {OBJECTS}
SELECT d.dir, count(file) AS objects, count(*) FILTER (o.dir = d.dir) AS direct_objects,
    coalesce(sum(bytes), 0)::BIGINT AS bytes, max(last_modified) AS last_modified,
    d.dir || '/' IN (SELECT key FROM stored_objects) AS has_marker
FROM (SELECT DISTINCT dir FROM listing_pages) AS d
LEFT JOIN objects AS o ON starts_with(file, d.dir || '/')
GROUP BY d.dir
"""

COMPARE_KEY_SETS = f"""
WITH {LISTINGS}, {OBJECTS}
SELECT file AS key, CASE WHEN objects.dir IS NULL THEN 'source_only'
    WHEN listed.dir IS NULL THEN 'store_only' ELSE 'both' END AS side
FROM listed FULL JOIN objects USING (file)
"""

FIND_CHANGED_FILES = f"""
WITH {LISTINGS}, {OBJECTS}
SELECT dir, file, l.date IS DISTINCT FROM m.date AS date_changed,
    l.time IS DISTINCT FROM m.time AS time_changed,
    l.size_bytes IS DISTINCT FROM m.size_bytes AS size_changed,
    coalesce(l.moment < {as_timestamp("m.date", "m.time")}, false) AS went_back
FROM listed AS l JOIN stored_manifest AS m USING (dir, file)
WHERE file IN (SELECT file FROM objects) AND (date_changed OR time_changed OR size_changed)
"""

MIRROR_INTEGRITY_AUDIT = f"""
WITH {OBJECTS}
SELECT dir, file,
    CASE WHEN m.file IS NULL THEN 'untracked' WHEN o.file IS NULL THEN 'no_object'
        WHEN date IS NULL OR time IS NULL OR size_bytes IS NULL THEN 'incomplete_row'
        WHEN size_bytes <> bytes::VARCHAR THEN 'wrong_size' END AS problem,
    size_bytes, bytes AS actual_bytes
FROM objects AS o FULL JOIN stored_manifest AS m USING (dir, file)
WHERE problem IS NOT NULL
"""

MIRROR_FRESHNESS = f"""
WITH {LISTINGS}, {OBJECTS}, fetches AS (
    SELECT dir, g.listing_id AS good_id, count(*) AS pages,
        count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
        count(*) FILTER (status = 200 AND p.listing_id NOT IN (SELECT listing_id FROM good))
            AS empty,
        g.snapshot_ts AS last_good_at,
        count(*) FILTER (
            g.listing_id IS NULL OR (p.snapshot_ts, p.listing_id) > (g.snapshot_ts, g.listing_id)
        ) AS bad_since
    FROM listing_pages AS p LEFT JOIN newest_good AS g USING (dir)
    GROUP BY dir, g.listing_id, g.snapshot_ts
), dated AS (
    SELECT * EXCLUDE (good_id),
        (SELECT max(moment) FROM page_files WHERE listing_id = good_id) AS published_at,
        (SELECT max(last_modified) FROM objects WHERE objects.dir = fetches.dir) AS copied_at
    FROM fetches
)
SELECT *, published_at IS NOT NULL AND coalesce(copied_at < published_at, true) AS behind FROM dated
"""
