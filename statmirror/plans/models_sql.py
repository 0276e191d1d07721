"""DuckDB SQL equivalent of the linear population trend job."""

from statmirror.plans.shared_sql import POPULATION

POPULATION_TREND = f"""
WITH {POPULATION}
SELECT endpoint, count(*) AS years,
    regr_intercept(population, year - 2021) AS estimate_2021,
    regr_intercept(population, year - 2022) AS estimate_2022
FROM figures WHERE year <= 2020 GROUP BY endpoint HAVING years >= 2
"""
