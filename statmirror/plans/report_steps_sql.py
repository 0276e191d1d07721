"""DuckDB SQL equivalents of the intermediate report steps."""

from statmirror.plans.shared_sql import (
    DATA_FILES,
    OBSERVATIONS,
    POPULATION,
    YEARLY,
    trim_whitespace,
    with_population,
)

CURRENT_ROWS = f"WITH {DATA_FILES} SELECT * FROM current_rows"

CURRENT_QUARTERS = f"{CURRENT_ROWS} WHERE period IS DISTINCT FROM 'Q05'"

QUARTERS_WITHOUT_FOOTNOTES = (
    f"SELECT * EXCLUDE (footnote_codes) FROM ({CURRENT_QUARTERS})"
)

HIGHEST_CURRENT_QUARTER = f"""
{QUARTERS_WITHOUT_FOOTNOTES} ORDER BY value DESC, year, series_id, period, file LIMIT 1
"""

FOOTNOTED_CURRENT_ROWS = f"{CURRENT_ROWS} WHERE footnote_codes IS NOT NULL"

SEARCHED_CURRENT_ROWS = f"""
SELECT * EXCLUDE (footnote_codes) FROM ({CURRENT_ROWS})
WHERE year >= 2013 AND value < 3000 AND starts_with(series_id, 'P')
"""

PARSED_NUMBERS = f"""
WITH {DATA_FILES} SELECT file, year_text, value_text, year, value FROM data_lines
"""

PARSED_BODIES = f"""
WITH {POPULATION}
SELECT response_id, document IS NOT NULL AS is_object, len(data) AS records FROM parsed
"""

SNAPSHOT_RECORDS = f"WITH {POPULATION} SELECT * FROM snapshot_records"

RECORDS_SINCE_2013 = f"{SNAPSHOT_RECORDS} WHERE year >= 2013"

RECORDS_OF_2020 = f"{SNAPSHOT_RECORDS} WHERE year = 2020"

REPORT_RECORDS = f"{SNAPSHOT_RECORDS} WHERE pos BETWEEN 2 AND 7"

RENAMED_RECORDS = f"""
SELECT endpoint AS area, year, population AS residents FROM ({SNAPSHOT_RECORDS})
"""

OVERALL_MEAN = f"SELECT avg(population) AS mean FROM ({REPORT_RECORDS})"

OVERALL_STDDEV = f"SELECT stddev_samp(population) AS stddev FROM ({REPORT_RECORDS})"

TRIMMED_OBSERVATIONS = f"""
SELECT * REPLACE ({trim_whitespace("series_id")} AS series_id, {trim_whitespace("period")} AS period,
    {trim_whitespace("footnote_codes")} AS footnote_codes)
FROM observations
"""

HEADLINE_FIRST_QUARTERS = f"""
WITH {OBSERVATIONS} SELECT * FROM cleaned WHERE series_id = 'PRS30006032' AND period = 'Q01'
"""

QUARTER_MEANS = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, count(*) AS n, avg(value) AS value FROM quarterly GROUP BY ALL
"""

QUARTER_TOTALS = f"""
WITH {OBSERVATIONS} SELECT series_id, year, period, sum(value) AS value FROM quarterly GROUP BY ALL
"""

LARGEST_SUMS = (
    f"WITH {YEARLY} SELECT series_id, max(value) AS value FROM sums GROUP BY ALL"
)

BEST_SUMS = f"WITH {YEARLY} SELECT * FROM sums SEMI JOIN best USING (series_id, year)"

QUARTERS_BY_VALUE = f"""
WITH {OBSERVATIONS}
SELECT series_id, year, period, value FROM quarterly ORDER BY value DESC, year, series_id, period
"""

HIGHEST_QUARTERS = f"{QUARTERS_BY_VALUE} LIMIT 10"

SUMS_WITH_POPULATION = f"""
WITH {YEARLY}, {POPULATION}
SELECT sums.*, population FROM sums LEFT JOIN nation_figures USING (year)
"""

SUMS_WITH_ESTIMATES = f"WITH {YEARLY}, {POPULATION} {with_population('sums')}"
