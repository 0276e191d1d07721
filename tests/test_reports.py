"""Check the three reports against hand-computed results, and numeric precision on random data."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from statmirror.operators import frames, observations, population, yearly
from statmirror.sources import data_files
from tests.support import model
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_data_file, make_api_body, make_df

DATA_LINES = [
    "A\t2001\tQ01\t1.0\t",
    "A\t2001\tQ02\t2.0\t",
    "A\t2001\tQ05\t100.0\t",
    "A\t2002\tQ01\t4.0\t",
    "B\t2001\tQ01\t2.0\t",
    "B\t2001\tQ01\t4.0\t",
    "B\t2002\tQ01\t5.0\t",
    "C\t2001\tQ01\t1.5\t",
    "C\t2001\tQ02\t1.5\t",
    "C\t2002\tQ01\t3.0\t",
    "D\t2001\tQ01\tNA\t",
    "D\t2002\tQ01\t-1.0\t",
    "E\t2001\tQ05\t9.0\t",
    "F\t2001\tQ01\t0.1\t",
    "F\t2001\tQ02\t0.2\t",
    "F\t2002\tQ01\t0.3\t",
    "G\t2001\t\t7.0\t",
    "PRS30006032      \t 2018 \tQ01\t     0.5\t",
    "PRS30006032      \t2022\tQ01\t     5.5\tR",
    "PRS30006032      \t2022\tQ02\t     9.0\t",
]
POPULATION_BY_YEAR = [
    (2020, 190),
    (2019, 160),
    *((2018 - i, 150 - 10 * i) for i in range(6)),
]
OBSERVATION_SCHEMA = "series_id string, year bigint, period string, value double"


@pytest.fixture
def rows(spark):
    return data_files.parse_files(
        make_df(spark, "body binary", [(make_data_file(*DATA_LINES),)])
    ).rows


def test_best_year(rows):
    expected = [
        ("A", 2002, 4.0),
        ("B", 2002, 5.0),
        ("C", 2001, 3.0),
        ("C", 2002, 3.0),
        ("D", 2002, -1.0),
        ("F", 2001, 0.3),
        ("F", 2002, 0.3),
        ("PRS30006032", 2022, 14.5),
    ]
    assert_rows_equal(
        yearly.get_best_years(
            yearly.compute_yearly_sums(observations.get_quarterly_rows(rows))
        ),
        expected,
    )


def test_annual_filter_keeps_rows_with_missing_period(rows):
    assert_rows_equal(observations.count_annual_rows(rows), [(20, 18, 2)])
    assert_rows_equal(observations.count_annual_rows(rows.limit(0)), [(0, 0, 0)])


def test_population_falls_back_to_estimate_only_when_unpublished(spark, rows):
    peak_df = observations.get_peak_row(rows, "PRS30006032", "Q01").select(
        "year", "value"
    )
    published_df = make_df(spark, "year bigint, population bigint", POPULATION_BY_YEAR)
    estimates_df = make_df(
        spark, "year bigint, estimate bigint", [(2020, 1), (2022, 200)]
    )
    assert_rows_equal(
        population.attach_population(peak_df, published_df), [(2022, 5.5, None)]
    )
    years_df = make_df(spark, "year bigint", zip([2020, 2021, 2022, None]))
    assert_rows_equal(
        population.attach_population(years_df, published_df, estimates_df),
        [
            (2020, 190, False),
            (2021, None, False),
            (2022, 200, True),
            (None, None, False),
        ],
    )


def test_adding_a_year_shifts_positional_stats_but_not_year_range_stats(spark):
    bodies = [
        ("before", make_api_body(*POPULATION_BY_YEAR)),
        ("after", make_api_body((2021, 200), *POPULATION_BY_YEAR)),
    ]
    snapshots_df = make_df(spark, "endpoint string, body string", bodies)
    assert_rows_equal(
        population.compute_stats_by_position(snapshots_df, "endpoint"),
        [("before", 6, 125.0, 350**0.5), ("after", 6, 135.0, 350**0.5)],
    )
    assert_rows_equal(
        population.compute_stats_by_year(snapshots_df).drop("n", "stddev"),
        [("before", 137.5, 125.0, True), ("after", 1300 / 9, 125.0, False)],
    )


def test_census_comparison_classifies_deviations(spark):
    schema = "endpoint string, year bigint, population bigint"
    published_rows = [
        ("a", 1, 100),
        ("a", 2, 10_001),
        ("a", 3, 90),
        ("a", 4, 5),
        ("a", 5, 5),
    ]
    census_rows = [
        ("a", 1, 100),
        ("a", 2, 10_000),
        ("a", 3, 100),
        ("a", 4, 0),
        ("b", 5, 5),
    ]
    comparison_df = population.compare_with_census(
        make_df(spark, schema, published_rows), make_df(spark, schema, census_rows)
    )
    assert_rows_equal(
        comparison_df.select("year", "deviation", "verdict"),
        [
            (1, 0.0, "equal"),
            (2, 0.0001, "close"),
            (3, -0.1, "differs"),
            (4, None, "differs"),
            (5, None, "not_in_census"),
            (5, None, "not_in_api"),
        ],
    )


@pytest.mark.parametrize(("places", "limit"), [(3, 10**7), (6, 10**6), (7, 10)])
def test_sums_match_exact_arithmetic_for_reordered_and_duplicated_rows(
    spark, places, limit
):
    rng = random.Random(places)
    values_by_key = defaultdict(list)
    input_rows = []
    for year in range(400):
        for period in rng.sample(
            ["Q01", "Q02", "Q03", "Q04", "M01", "q01"], rng.randint(1, 6)
        ):
            for _ in range(rng.choice([1, 2, 3, 6, 16])):
                value = Fraction(
                    rng.randint(-limit * 10**places, limit * 10**places), 10**places
                )
                values_by_key["S", year, period].append(value)
                input_rows.append(("S", year, period, float(value)))
    for variant in (input_rows, rng.sample(input_rows * 2, 2 * len(input_rows))):
        sums = yearly.compute_yearly_sums(
            make_df(spark, OBSERVATION_SCHEMA, variant)
        ).collect()
        assert {
            (row.series_id, row.year): row.value for row in sums
        } == model.yearly_sums(values_by_key)


def test_sums_handle_decimal_overflow(spark):
    input_rows = [
        ("S", 1, "Q01", 1e200),
        ("S", 1, "Q02", 1e200),
        ("S", 2, "Q01", -1e40),
    ]
    sums_df = yearly.compute_yearly_sums(make_df(spark, OBSERVATION_SCHEMA, input_rows))
    assert_rows_equal(sums_df.select("year", "value"), [(1, 2e200), (2, -1e40)])


def test_trim_affects_only_strings_and_handles_special_column_names(spark):
    input_rows = [("\tx\n", 1, " y z "), (None, None, "  ")]
    df = make_df(spark, "a string, b bigint, c string", input_rows)
    trimmed_df = frames.strip_column_names(
        frames.trim_all_strings(df.toDF(" a.a", "b\xa0", "`c"))
    )
    assert trimmed_df.columns == ["a.a", "b", "`c"]
    assert_rows_equal(trimmed_df, [("x", 1, "y z"), (None, None, "")])


def test_colliding_or_missing_columns_raise_value_error(spark):
    df = spark.range(1).withColumn("id ", lit(1))
    with pytest.raises(ValueError, match="clash"):
        frames.strip_column_names(df)
    with pytest.raises(ValueError, match="footnotes"):
        frames.drop_columns(df, "footnotes")
