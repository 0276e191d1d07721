"""DuckDB common table expressions (CTEs) shared by the SQL queries of several jobs."""

from statmirror.functions.text import MISSING_TOKENS

_WHITESPACE_PATTERN = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"
DETAILS_PATTERN = r"(\d{1,2}/\d{1,2}/\d{4})[\s\v]+(\d{1,2}:\d{2})[\s\v]+([AP]M)[\s\v]+(\d+|&lt;dir&gt;)"


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def as_bigint(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def as_double(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def as_timestamp(date_expr: str, time_expr: str) -> str:
    """Return SQL that parses a listing's date and time as a timestamp, or null if invalid."""
    return f"try_strptime({date_expr} || ' ' || {time_expr}, '%m/%d/%Y %I:%M %p')"


def fixed_point_mean(expr: str) -> str:
    """Return SQL for a 128-bit fixed-point mean in units of 1e-21, truncated towards zero."""
    millionths = f"CAST(CAST({expr} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT)"
    return f"(sum({millionths}) * 1000000000000000 // count({expr}))"


def round_to_six_places(expr: str) -> str:
    """Return SQL that rounds a fixed-point value in units of 1e-21 to six decimal places.

    Rounds half away from zero and compensates for the truncation in `fixed_point_mean`.
    """
    millionths = f"sign({expr}) * ((abs({expr}) + 500000000000100) // 1000000000000000)"
    return f"CAST({millionths} AS DOUBLE) / 1000000"


def yearly_ctes(table: str) -> str:
    """Build the `sums` (yearly sums) and `best` (maximum per series) CTEs from quarterly rows."""
    return f"""
sums AS (
    SELECT series_id, year, count(*) AS periods, {round_to_six_places("sum(mean)")} AS value
    FROM (SELECT series_id, year, period, {fixed_point_mean("value")} AS mean FROM {table} GROUP BY ALL)
    GROUP BY ALL
), best AS (
    SELECT series_id, year, value FROM sums QUALIFY value = max(value) OVER (PARTITION BY series_id)
)"""


OBSERVATIONS = f"""
cleaned AS (
    SELECT {trim_whitespace("series_id")} AS series_id, year, {trim_whitespace("period")} AS period,
        CASE WHEN isfinite(value) THEN value END AS value,
        {trim_whitespace("footnote_codes")} AS footnote_codes, released_at, loaded_at
    FROM observations
), keyed AS (
    SELECT * FROM cleaned WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
), usable AS (SELECT * FROM keyed WHERE value IS NOT NULL),
quarterly AS (SELECT * FROM usable WHERE period <> 'Q05')"""

YEARLY = f"{OBSERVATIONS}, {yearly_ctes('quarterly')}"


def _json_integer(member: str) -> str:
    path = f"""'$."{member}"'"""
    return f"""CASE WHEN json_type(record, {path}) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(record, {path}) AS BIGINT) END"""


POPULATION = f"""
parsed AS (
    SELECT *, CASE WHEN json_type(document, '$.data') = 'ARRAY'
        THEN json_extract(document, '$.data[*]') END AS data
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS document
        FROM api_responses
    )
), answered AS (SELECT * FROM parsed WHERE status = 200 AND body IS NOT NULL),
snapshots AS (
    SELECT endpoint, response_id FROM answered
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
), records AS (
    SELECT response_id, endpoint, fetched_at, pos,
        {_json_integer("ID Year")} AS year, {_json_integer("Population")} AS population
    FROM (SELECT *, unnest(data) AS record, unnest(range(len(data))) AS pos FROM answered)
), snapshot_records AS (
    SELECT endpoint, pos, year, population FROM records SEMI JOIN snapshots USING (response_id)
), stated AS (
    SELECT response_id, endpoint, fetched_at, year, arg_min(population, pos) AS population
    FROM records WHERE year IS NOT NULL AND population IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT endpoint, year, population FROM stated SEMI JOIN snapshots USING (response_id)
), nation_figures AS (SELECT year, population FROM figures WHERE endpoint = 'api_data'),
position_stats AS (
    SELECT endpoint, response_id, count(population) AS n, avg(population) AS mean,
        stddev_samp(population) AS stddev
    FROM snapshots
    LEFT JOIN (SELECT * FROM snapshot_records WHERE pos BETWEEN 2 AND 7) USING (endpoint)
    GROUP BY ALL
)"""


def with_population(table: str) -> str:
    """Build a query that adds the national `population` and `is_estimate`, joining on year."""
    return f"""
SELECT given.*, coalesce(population, estimate) AS population,
    nation_figures.population IS NULL AND estimate IS NOT NULL AS is_estimate
FROM {table} AS given
LEFT JOIN nation_figures USING (year) LEFT JOIN population_estimates USING (year)"""


_LATEST_PAGE_PREDICATE = "row_number() OVER (PARTITION BY dir ORDER BY snapshot_ts DESC, listing_id DESC) = 1"

LINK_PATH = """CASE WHEN contains(href, 'time.series/')
    THEN href[instr(href, 'time.series/') + 12:] END"""
IS_DIRECT_CHILD_FILE = """coalesce(starts_with(path, dir || '/') AND NOT contains(path[length(dir) + 2:], '/')
    AND path[length(dir) + 2:] NOT IN ('', '.', '..'), false)"""

LISTINGS = f"""
entries AS (
    SELECT *, {LINK_PATH} AS path, {as_timestamp("date", "time")} AS moment
    FROM (
        SELECT listing_id, dir, snapshot_ts, pos, e.date, e.clock || ' ' || e.half AS time,
            e.size AS size_bytes, e.href
        FROM (
            SELECT listing_id, dir, snapshot_ts, unnest(range(len(found))) AS pos,
                regexp_extract(unnest(found), '{DETAILS_PATTERN} <A HREF="([^"]+)">',
                    ['date', 'clock', 'half', 'size', 'href']) AS e
            FROM (
                SELECT *, regexp_extract_all(html, '{DETAILS_PATTERN} <A HREF="[^"]+">') AS found
                FROM listing_pages WHERE status = 200
            )
        )
    )
), page_files AS (
    SELECT listing_id, dir, snapshot_ts, path AS file, date, time, size_bytes, moment
    FROM entries WHERE size_bytes <> '&lt;dir&gt;' AND {IS_DIRECT_CHILD_FILE}
    QUALIFY row_number() OVER (PARTITION BY listing_id, path ORDER BY pos DESC) = 1
), newest AS (SELECT dir, listing_id FROM listing_pages QUALIFY {_LATEST_PAGE_PREDICATE}),
newest_answered AS (SELECT dir, listing_id FROM listing_pages WHERE status = 200 QUALIFY {_LATEST_PAGE_PREDICATE}),
good AS (SELECT DISTINCT dir, listing_id, snapshot_ts FROM page_files),
newest_good AS (SELECT * FROM good QUALIFY {_LATEST_PAGE_PREDICATE}),
listed AS (SELECT * FROM page_files SEMI JOIN newest USING (listing_id))"""

OBJECTS = """
objects AS (
    SELECT regexp_extract(key, '(?s)^(.*)/', 1) AS dir, key AS file, last_modified,
        octet_length(body) AS bytes
    FROM stored_objects WHERE NOT ends_with(key, '/')
)"""


def _field(position: int) -> str:
    trimmed = trim_whitespace(f"cells[{position}]")
    return f"CASE WHEN {trimmed} NOT IN {MISSING_TOKENS_SQL} THEN {trimmed} END"


def data_file_ctes(suffix_pattern: str) -> str:
    """Build `data_rows` and related CTEs from files whose key suffix matches `suffix_pattern`."""
    return rf"""
data_files AS (
    SELECT key AS file, last_modified, body FROM stored_objects
    WHERE regexp_matches(key, '{suffix_pattern}$')
), data_lines AS (
    SELECT *, {as_bigint("year_text")} AS year, {as_double("value_text")} AS value
    FROM (
        SELECT file, last_modified, len(cells) AS fields, {_field(1)} AS series_id,
            {_field(2)} AS year_text, {_field(3)} AS period, {_field(4)} AS value_text,
            {_field(5)} AS footnote_codes
        FROM (
            SELECT *, string_split(line, chr(9)) AS cells
            FROM (
                SELECT file, last_modified, unnest(string_split(decode(body), chr(10))[2:]) AS line
                FROM data_files
            )
            WHERE {trim_whitespace("line")} <> ''
        )
    )
), data_rows AS (
    SELECT file, series_id, year, period, value, footnote_codes FROM data_lines WHERE fields <= 5
), current_rows AS (SELECT * FROM data_rows WHERE ends_with(file, '.data.0.Current')),
complete_rows AS (
    SELECT * FROM data_rows
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
)"""


DATA_FILES = data_file_ctes(r"\.data\.(0\.Current|1\.History)")
