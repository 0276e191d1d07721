"""DuckDB SQL equivalents of the data quality checks that have exact results."""

from statmirror.plans.shared_sql import DATA_FILES, OBSERVATIONS

DATA_FILE_QUALITY = f"""
WITH {DATA_FILES}
SELECT file, count(*) FILTER (fields <= 5) AS data_rows, count(*) FILTER (fields > 5) AS over_long,
    count(*) FILTER (fields < 5) AS short_rows,
    count(*) FILTER (fields <= 5 AND value_text IS NULL) AS missing_values,
    count(*) FILTER (fields <= 5 AND value_text IS NOT NULL AND value IS NULL) AS bad_values,
    count(*) FILTER (fields <= 5 AND (series_id IS NULL OR year IS NULL OR period IS NULL))
        AS bad_keys
FROM data_files LEFT JOIN data_lines USING (file) GROUP BY file
"""

REPEATED_KEY_AUDIT = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, count(*) AS n, count(DISTINCT released_at) AS releases,
    count(DISTINCT value) AS distinct_values, min(value) AS low, max(value) AS high
FROM keyed GROUP BY ALL HAVING n > 1
"""

ANNUAL_ROW_CHECK = f"""
WITH {OBSERVATIONS}, means AS (
    SELECT series_id, year, period, avg(value) AS mean FROM usable
    WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY ALL
)
SELECT series_id, year, max(mean) FILTER (period = 'Q05') AS annual,
    count(*) FILTER (period <> 'Q05') AS quarters,
    CASE WHEN quarters = 4 THEN avg(mean) FILTER (period <> 'Q05') END AS quarter_mean,
    round(abs(annual - quarter_mean), 6) <= 0.5 AS agrees
FROM means GROUP BY series_id, year HAVING annual IS NOT NULL
"""

SERIES_GAPS = f"""
WITH {OBSERVATIONS}, present AS (
    SELECT DISTINCT series_id,
        year * 4 + list_position(['Q01', 'Q02', 'Q03', 'Q04'], period) - 1 AS n
    FROM usable WHERE n IS NOT NULL
), gaps AS (
    SELECT series_id, lag(n) OVER (PARTITION BY series_id ORDER BY n) + 1 AS low, n - 1 AS high
    FROM present QUALIFY low <= high
)
SELECT series_id, low >> 2 AS from_year, 'Q0' || ((low & 3) + 1) AS from_period,
    high >> 2 AS to_year, 'Q0' || ((high & 3) + 1) AS to_period, high - low + 1 AS quarters
FROM gaps
"""
