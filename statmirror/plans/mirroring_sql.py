"""DuckDB SQL equivalents of the mirroring jobs that do not decode downloads."""

from statmirror.defaults import BASE_URL
from statmirror.plans.shared_sql import LISTINGS, OBJECTS

SYNC_PLAN = f"""
WITH {LISTINGS}, {OBJECTS}, actions AS (
    SELECT dir, file,
        CASE WHEN file NOT IN (SELECT file FROM objects) THEN 'add'
            WHEN m.file IS NULL THEN 'repair'
            WHEN m.date = l.date AND m.time = l.time AND m.size_bytes = l.size_bytes THEN 'keep'
            ELSE 'update' END AS action
    FROM listed AS l LEFT JOIN stored_manifest AS m USING (dir, file)
    UNION ALL
    SELECT dir, file, 'delete' FROM objects
    WHERE dir IN (SELECT dir FROM listed) AND file NOT IN (SELECT file FROM listed)
)
SELECT *, CASE WHEN action IN ('add', 'repair', 'update') THEN '{BASE_URL}' || file END AS url
FROM actions
"""

SNAPSHOT_API = """
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC)
        AS age
    FROM api_responses
), kept AS (
    SELECT * FROM calls WHERE status = 200 AND body IS NOT NULL
    QUALIFY age = min(age) OVER (PARTITION BY endpoint)
)
SELECT endpoint, 'api/' || endpoint || '.json' AS key, kept.response_id, strlen(kept.body) AS bytes,
    sha256(kept.body) AS sha256, calls.status AS last_status, coalesce(kept.age = 1, false) AS fresh
FROM calls LEFT JOIN kept USING (endpoint) WHERE calls.age = 1
"""

EXPORT_MIRROR = """
SELECT key, octet_length(body) AS bytes, sha256(body) AS sha256, NULL::VARCHAR AS error,
    true AS verified
FROM stored_objects WHERE NOT ends_with(key, '/')
"""
