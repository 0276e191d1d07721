"""DuckDB SQL equivalents of the time series jobs."""

from statmirror.plans.shared_sql import OBSERVATIONS, YEARLY

YEARLY_SUMS = f"WITH {YEARLY} SELECT * FROM sums"

BEST_YEAR = f"WITH {YEARLY} SELECT * FROM best"

BEST_YEAR_LOOKUP = f"""
WITH {YEARLY}
SELECT 'year' AS lookup, * FROM best WHERE year = 2021
UNION ALL SELECT 'value', * FROM best WHERE value IN (13.3, 27.8)
UNION ALL SELECT 'series', * FROM best WHERE series_id = 'PRS30006032'
"""

TOP_SERIES_PER_YEAR = f"""
WITH {YEARLY}
SELECT year, series_id, value, rank() OVER (PARTITION BY year ORDER BY value DESC) AS rank
FROM sums QUALIFY rank <= 10
"""

SERIES_GROWTH = f"""
WITH {YEARLY}
SELECT series_id, year, value,
    round(value - max(value) OVER (by_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 6) AS change,
    avg(value) OVER (by_year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_3y,
    coalesce(value > max(value) OVER (by_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true) AS is_record
FROM sums WINDOW by_year AS (PARTITION BY series_id ORDER BY year)
"""

SERIES_PEAK = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, value FROM cleaned
WHERE series_id = 'PRS30006032' AND period = 'Q01'
ORDER BY value DESC NULLS LAST, year NULLS LAST LIMIT 1
"""

SERIES_ARGMAX = f"""
WITH {OBSERVATIONS}
SELECT * FROM quarterly QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY value DESC, year, period, released_at, loaded_at, footnote_codes NULLS LAST
) = 1
"""

CLEAN_OBSERVATIONS = f"""
WITH {OBSERVATIONS} SELECT * FROM cleaned WHERE period IS DISTINCT FROM 'Q05'
"""

ROW_COUNT_AUDIT = f"""
WITH {OBSERVATIONS}
SELECT count(*) AS total, count(*) FILTER (period IS DISTINCT FROM 'Q05') AS kept,
    count(*) FILTER (period = 'Q05') AS removed
FROM cleaned
"""

PERIOD_MEANS = f"""
WITH {OBSERVATIONS}
SELECT year, series_id, period, count(*) AS n, avg(value) AS value FROM usable GROUP BY ALL
"""

FOOTNOTED_OBSERVATIONS = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, value, footnote_codes FROM cleaned WHERE footnote_codes <> ''
"""

FILTER_OBSERVATIONS = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, value FROM cleaned
WHERE year >= 2013 AND value < 3000 AND starts_with(series_id, 'P')
"""

RANK_OBSERVATIONS = f"""
WITH {OBSERVATIONS}
SELECT row_number() OVER (
        ORDER BY value DESC NULLS LAST, year NULLS LAST, series_id NULLS LAST, period NULLS LAST
    ) AS position, series_id, year, period, value
FROM cleaned WHERE period IS DISTINCT FROM 'Q05'
"""
