"""DuckDB SQL equivalents of the release and revision jobs."""

from statmirror.plans.shared_sql import (
    DATA_FILES,
    OBSERVATIONS,
    fixed_point_mean,
    round_to_six_places,
    yearly_ctes,
)

REFRESH_BEST_YEAR = f"""
WITH {OBSERVATIONS},
earlier AS (SELECT * FROM quarterly WHERE loaded_at < TIMESTAMP '2023-03-01'),
before AS (WITH {yearly_ctes("earlier")} SELECT * FROM best),
after AS (WITH {yearly_ctes("quarterly")} SELECT * FROM best)
SELECT series_id, year, before.value AS old_value, after.value AS new_value
FROM before FULL JOIN after USING (series_id, year)
WHERE old_value IS DISTINCT FROM new_value
"""

MERGE_RELEASES = f"""
WITH {OBSERVATIONS}
SELECT * FROM keyed QUALIFY row_number() OVER (
    PARTITION BY series_id, year, period
    ORDER BY released_at DESC, loaded_at DESC, value DESC NULLS LAST, footnote_codes NULLS LAST
) = 1
"""

REVISION_HISTORY = f"""
WITH {OBSERVATIONS}, published AS (
    SELECT series_id, year, period, released_at, {round_to_six_places(fixed_point_mean("value"))} AS new_value
    FROM usable GROUP BY ALL
), changed AS (
    SELECT *, lag(released_at) OVER figure AS previous_at, lag(new_value) OVER figure AS old_value
    FROM published WINDOW figure AS (PARTITION BY series_id, year, period ORDER BY released_at)
    QUALIFY old_value <> new_value
)
SELECT series_id, year, period, released_at, previous_at,
    row_number() OVER (PARTITION BY series_id, year, period ORDER BY released_at) AS revision,
    old_value, new_value
FROM changed
"""

CURRENT_VS_HISTORY = f"""
WITH {DATA_FILES}, means AS (
    SELECT file, series_id, year, period, {round_to_six_places(fixed_point_mean("value"))} AS value
    FROM complete_rows GROUP BY ALL
), pairs AS (
    SELECT file AS history_file, file[:-16] || '.data.0.Current' AS file
    FROM data_files WHERE ends_with(data_files.file, '.data.1.History')
)
SELECT c.file, c.series_id, c.year, c.period, c.value AS current_value, h.value AS history_value
FROM means AS c JOIN pairs USING (file)
LEFT JOIN means AS h
    ON h.file = history_file AND (h.series_id, h.year, h.period) = (c.series_id, c.year, c.period)
WHERE current_value IS DISTINCT FROM history_value
"""
