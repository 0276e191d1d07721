"""DuckDB reference queries for the ingest jobs."""

from statmirror.plans.shared_sql import (
    DATA_FILES,
    POPULATION,
    data_file_ctes,
    fixed_point_mean,
    round_to_six_places,
    trim_whitespace,
)

INGEST_OBSERVATIONS = f"WITH {DATA_FILES} SELECT * FROM data_rows"

INGEST_POPULATION = f"""
WITH {POPULATION} SELECT response_id, endpoint, pos, year, population FROM records
"""

READ_OBJECTS_TEXT = """
SELECT key, octet_length(body) AS bytes, try(decode(body)) IS NOT NULL AS is_utf8,
    try(decode(body)) AS text
FROM stored_objects WHERE NOT ends_with(key, '/')
"""

READ_CODE_LISTS = f"""
WITH files AS (
    SELECT key AS file, string_split(decode(body), chr(10)) AS lines
    FROM stored_objects WHERE ends_with(key, '.tsv')
), lines AS (
    SELECT file, string_split(lines[1], chr(9)) AS names, unnest(lines[2:]) AS line FROM files
), cells AS (
    SELECT file, names, string_split(line, chr(9)) AS cells, unnest(range(2, len(names) + 1)) AS i
    FROM lines WHERE {trim_whitespace("line")} <> ''
)
SELECT file, {trim_whitespace("names[1]")} AS code_name, {trim_whitespace("cells[1]")} AS code,
    {trim_whitespace("names[i]")} AS attribute, {trim_whitespace("cells[i]")} AS text
FROM cells
"""

_DATA_SUFFIX_PATTERN = r"\.data\.(0\.Current|1\.History|1\.AllData)"

FULL_HISTORY = f"""
WITH {data_file_ctes(_DATA_SUFFIX_PATTERN)}, means AS (
    SELECT regexp_replace(file, '{_DATA_SUFFIX_PATTERN}$', '') AS dataset, series_id, year, period,
        {round_to_six_places(fixed_point_mean("value"))} AS value,
        if(ends_with(file, '.Current'), 'current', 'history') AS source
    FROM complete_rows GROUP BY ALL
), catalogs AS (
    SELECT key[:-13] AS dataset,
        [[{trim_whitespace("cell")} FOR cell IN string_split(line, chr(9))]
            FOR line IN string_split(decode(body), chr(10))] AS lines
    FROM stored_objects WHERE ends_with(key, '.catalog.tsv')
), titles AS (
    SELECT dataset, cells[list_position(names, 'series_id')] AS series_id,
        nullif(cells[list_position(names, 'title')], '') AS title
    FROM (
        SELECT dataset, lines[1] AS names, unnest(lines[2:]) AS cells,
            unnest(range(len(lines) - 1)) AS number
        FROM catalogs
    )
    QUALIFY row_number() OVER (PARTITION BY dataset, series_id ORDER BY number) = 1
)
SELECT means.*, title FROM means LEFT JOIN titles USING (dataset, series_id)
QUALIFY source = min(source) OVER (PARTITION BY dataset, series_id, year, period)
"""
