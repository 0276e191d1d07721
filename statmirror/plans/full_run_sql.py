"""DuckDB reference query for the reports built from an unsynced mirror."""

from statmirror.plans.shared_sql import DATA_FILES, POPULATION, yearly_ctes

REPORTS_FROM_MIRROR = f"""
WITH {DATA_FILES}, {POPULATION},
counted AS (
    SELECT * FROM complete_rows WHERE ends_with(file, '.data.0.Current') AND period <> 'Q05'
), {yearly_ctes("counted")},
nation_stats AS (SELECT * FROM position_stats WHERE endpoint = 'api_data')
SELECT 'best_year' AS report, series_id AS subject, year, value FROM best
UNION ALL (
    SELECT 'series_peak', series_id, year, value FROM counted
    WHERE series_id = 'PRS30006032' AND period = 'Q01' ORDER BY value DESC, year LIMIT 1
)
UNION ALL SELECT 'rows_total', NULL, NULL, count(*) FROM current_rows
UNION ALL SELECT 'rows_removed', NULL, NULL, count(*) FROM current_rows WHERE period = 'Q05'
UNION ALL SELECT 'population_mean', 'api_data', NULL, max(mean) FROM nation_stats
UNION ALL SELECT 'population_stddev', 'api_data', NULL, max(stddev) FROM nation_stats
"""
