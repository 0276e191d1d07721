"""DuckDB reference queries for each streaming job's result after all input is processed."""

from statmirror.plans.shared_sql import DATA_FILES, LISTINGS, POPULATION

LISTING_CHANGES = f"""
WITH {LISTINGS}
SELECT dir, file, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    count(DISTINCT (date, time, size_bytes)) AS versions,
    NOT bool_or(listing_id IN (SELECT listing_id FROM newest_good)) AS gone
FROM page_files GROUP BY dir, file
"""

FETCH_OUTAGES = """
WITH failed AS (
    SELECT source, url, called_at, count(*) AS calls
    FROM (
        SELECT 'listing' AS source, url, snapshot_ts AS called_at, status FROM listing_pages
        UNION ALL SELECT 'api', url, fetched_at, status FROM api_responses
    )
    WHERE status IS DISTINCT FROM 200 GROUP BY ALL
), marked AS (
    SELECT *, coalesce(called_at > lag(called_at) OVER (PARTITION BY source, url ORDER BY called_at)
        + INTERVAL 30 MINUTE, true) AS opens
    FROM failed
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY source, url ORDER BY called_at) AS outage
    FROM marked
)
SELECT source, url, min(called_at) AS started_at, max(called_at) AS ended_at,
    sum(calls)::BIGINT AS failures
FROM numbered GROUP BY source, url, outage
"""

LATEST_FILE_FIGURES = f"""
WITH {DATA_FILES}
SELECT series_id, year, period, avg(value) AS value, file
FROM complete_rows JOIN data_files USING (file) WHERE ends_with(file, '.data.0.Current')
GROUP BY series_id, year, period, file, last_modified
QUALIFY row_number() OVER (
    PARTITION BY series_id, year, period ORDER BY last_modified DESC, file DESC
) = 1
"""

SNAPSHOT_STATISTICS = f"WITH {POPULATION} SELECT * FROM position_stats"

RELEASE_VOLUME = """
SELECT released_at::DATE AS release_day, count(*) AS delivered,
    count(DISTINCT (series_id, year, period, value, footnote_codes, released_at)) AS distinct_rows,
    count(*) FILTER (loaded_at > released_at + INTERVAL 24 HOUR) AS late_rows
FROM observations GROUP BY ALL
"""
