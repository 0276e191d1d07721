"""DuckDB SQL equivalents of the population jobs."""

from statmirror.plans.series_sql import SERIES_PEAK
from statmirror.plans.shared_sql import (
    OBSERVATIONS,
    POPULATION,
    YEARLY,
    with_population,
)

POPULATION_STATS = (
    f"WITH {POPULATION} SELECT endpoint, n, mean, stddev FROM position_stats"
)

POPULATION_STATS_BY_YEAR = f"""
WITH {POPULATION}
SELECT endpoint, avg(population) FILTER (year >= 2013) AS mean_since_2013,
    count(population) FILTER (year BETWEEN 2013 AND 2018) AS n,
    avg(population) FILTER (year BETWEEN 2013 AND 2018) AS mean,
    stddev_samp(population) FILTER (year BETWEEN 2013 AND 2018) AS stddev,
    list(pos ORDER BY pos) FILTER (year BETWEEN 2013 AND 2018)
        IS NOT DISTINCT FROM list(pos ORDER BY pos) FILTER (pos BETWEEN 2 AND 7)
        AS same_as_positions
FROM snapshots
LEFT JOIN (SELECT * FROM snapshot_records WHERE population IS NOT NULL) USING (endpoint)
GROUP BY endpoint
"""

VALIDATE_API_RESPONSES = f"""
WITH {POPULATION}, checks AS (
    SELECT response_id, count(*) AS n,
        count(*) FILTER (year IS NULL OR population IS NULL) AS nulls,
        count(DISTINCT year) AS years, count(*) FILTER (step <> 1) AS breaks,
        count(*) FILTER (pos BETWEEN 2 AND 7 AND year = 2020 - pos) AS in_place
    FROM (
        SELECT *, lag(year::HUGEINT) OVER (PARTITION BY response_id ORDER BY pos) - year AS step
        FROM records
    )
    GROUP BY ALL
)
SELECT response_id, endpoint,
    CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' WHEN document IS NULL THEN 'unreadable'
        WHEN n IS NULL THEN 'no_records' WHEN nulls > 0 THEN 'incomplete'
        WHEN years < n THEN 'repeated_year' WHEN breaks > 0 THEN 'out_of_sequence'
        WHEN in_place < 6 THEN 'shifted' ELSE 'ok' END AS verdict,
    coalesce(n, 0) AS records
FROM parsed LEFT JOIN checks USING (response_id)
"""

POPULATION_REVISIONS = f"""
WITH {POPULATION}
SELECT response_id, year, endpoint, lag(response_id) OVER calls AS previous_id,
    lag(population) OVER calls AS old_population, population AS new_population
FROM stated WINDOW calls AS (PARTITION BY endpoint, year ORDER BY fetched_at, response_id)
QUALIFY old_population <> new_population
"""

SERIES_POPULATION_REPORT = f"WITH {POPULATION} {with_population(f'({SERIES_PEAK})')}"

FIRST_QUARTER_POPULATION = f"""
WITH {OBSERVATIONS}, {POPULATION},
first_quarters AS (SELECT series_id, year, period, value FROM cleaned WHERE period = 'Q01')
{with_population("first_quarters")}
"""

BEST_YEAR_POPULATION = f"WITH {YEARLY}, {POPULATION} {with_population('best')}"

ALL_SERIES_PEAKS = f"""
WITH {OBSERVATIONS}, {POPULATION}, peaks AS (
    SELECT series_id, period, first(year ORDER BY value DESC, year) AS year, max(value) AS value
    FROM quarterly GROUP BY ALL
)
{with_population("peaks")}
"""

POPULATION_CORRELATION = f"""
WITH {YEARLY}, {POPULATION}
SELECT series_id, count(*) AS years,
    CASE WHEN min(value) < max(value) AND min(population) < max(population)
        THEN corr(value, population) END AS correlation
FROM sums JOIN nation_figures USING (year) GROUP BY series_id
"""

POPULATION_AS_RELEASED = f"""
WITH {OBSERVATIONS}, {POPULATION}, releases AS (
    SELECT DISTINCT series_id, year, released_at FROM cleaned
    WHERE series_id IS NOT NULL AND year IS NOT NULL
), calls AS (
    SELECT fetched_at, max(response_id) AS response_id FROM answered
    WHERE endpoint = 'api_data' GROUP BY ALL
)
SELECT series_id, year, released_at, response_id, population
FROM (SELECT * FROM releases ASOF LEFT JOIN calls ON released_at >= fetched_at)
LEFT JOIN stated USING (response_id, year)
"""

CENSUS_CROSS_CHECK = f"""
WITH {POPULATION}, census AS (
    SELECT endpoint, year, population FROM census_counts
    WHERE endpoint IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY endpoint, year ORDER BY published_at DESC, count_id DESC) = 1
)
SELECT endpoint, year, figures.population AS api_population, census.population AS census_population,
    (api_population::DOUBLE - census_population) / nullif(census_population, 0) AS deviation,
    CASE WHEN census_population IS NULL THEN 'not_in_census'
        WHEN api_population IS NULL THEN 'not_in_api'
        WHEN api_population = census_population THEN 'equal'
        WHEN abs(deviation) <= 0.001 THEN 'close' ELSE 'differs' END AS verdict
FROM figures FULL JOIN census USING (endpoint, year)
"""
