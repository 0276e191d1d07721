"""Test small cases against hand-computed expected results."""

import random
import time
from decimal import Decimal

import pytest

from statmirror.operators import sync, yearly
from statmirror.plans import (
    audits,
    listings,
    population,
    quality,
    releases,
    report_steps,
    series,
    sync_steps,
)
from statmirror.sources.mirror import ObjectStore
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    at,
    entry,
    make_api_body,
    make_directory_entry,
    make_df,
    make_observation,
    make_listing_page,
    make_api_response,
    make_stored_object,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, **tables), *args
    )


def make_january_date(day):
    return f"2022-01-{day:02}"


def test_file_history(run):
    pages = [
        make_listing_page(1, "a", entry("a/x", 1), fetched=make_january_date(1)),
        make_listing_page(2, "a", fetched=make_january_date(2), status=500),
        make_listing_page(3, "a", entry("a/x", 1), fetched=make_january_date(3)),
        make_listing_page(4, "a", entry("a/y", 1), fetched=make_january_date(4)),
        make_listing_page(
            5, "a", entry("a/x", 1), entry("a/y", 2), fetched=make_january_date(5)
        ),
    ]
    jan_1, jan_4, jan_5 = (at(make_january_date(day)) for day in (1, 4, 5))
    assert_rows_equal(
        run(listings.file_history, listing_pages=pages).drop("date", "time"),
        [
            ("a/x", 1, "1", jan_1, jan_4, 2),
            ("a/x", 5, "1", jan_5, None, 1),
            ("a/y", 4, "1", jan_4, jan_5, 1),
            ("a/y", 5, "2", jan_5, None, 1),
        ],
    )


def test_crawl_directory_tree(run):
    pages = [
        make_listing_page(1, "b", make_directory_entry("b/c/")),
        make_listing_page(2, "a", make_directory_entry("b/c/")),
        make_listing_page(
            3, "b/c", make_directory_entry("b/c/d/"), make_directory_entry("b/")
        ),
        make_listing_page(4, "lost/e", make_directory_entry("a/")),
    ]
    assert_rows_equal(
        run(listings.crawl_directory_tree, listing_pages=pages),
        [
            ("a", 0, "a", True),
            ("b", 0, "b", True),
            ("b/c", 1, "a", True),
            ("b/c/d", 2, "a", False),
        ],
    )


def test_mirror_freshness(run):
    pages = [
        make_listing_page(
            1,
            "a",
            entry("a/x", date="7/1/2021", time="1:05 PM"),
            fetched=make_january_date(1),
        ),
        make_listing_page(2, "a", fetched=make_january_date(2), status=None),
        make_listing_page(3, "a", fetched=make_january_date(3)),
        make_listing_page(4, "b", status=404),
    ]
    source_modified_at = at("2021-07-01 13:05")
    copied_at = at("2021-06-01")
    assert_rows_equal(
        run(
            audits.mirror_freshness,
            listing_pages=pages,
            stored_objects=[make_stored_object("a/x")],
        ),
        [
            (
                "a",
                3,
                1,
                1,
                at(make_january_date(1)),
                2,
                source_modified_at,
                copied_at,
                True,
            ),
            ("b", 1, 1, 0, None, 1, None, None, False),
        ],
    )


def test_series_gaps(run):
    records = [
        (2019, "Q03", 1.0),
        (2019, "Q05", 1.0),
        (2020, "Q01", None),
        (2020, "Q03", 1.0),
    ]
    rows = [make_observation("S", *record) for record in [*records, (2021, "Q01", 1.0)]]
    assert_rows_equal(
        run(quality.series_gaps, observations=rows),
        [("S", 2019, "Q04", 2020, "Q02", 3), ("S", 2020, "Q04", 2020, "Q04", 1)],
    )


def test_series_growth(run):
    sums = {2017: 2.0, 2018: 5.0, 2020: 5.0, 2021: 1.0}
    rows = [make_observation("S", year, "Q01", value) for year, value in sums.items()]
    assert_rows_equal(
        run(series.series_growth, observations=rows).drop("series_id"),
        [
            (2017, 2.0, None, 2.0, True),
            (2018, 5.0, 3.0, 3.5, True),
            (2020, 5.0, None, 5.0, False),
            (2021, 1.0, -4.0, 3.0, False),
        ],
    )


def test_revisions_within_and_across_days(run):
    values_by_day = {1: [1, 1, 2, 2], 2: [2], 3: [3, 4, 4, 5], 4: [5, 1], 5: [6]}
    rows = [
        make_observation(
            "S", 2020, "Q01", value, released=f"{make_january_date(day)} {hour:02}"
        )
        for day, values in values_by_day.items()
        for hour, value in enumerate(values)
    ]
    result_df = run(releases.revision_history, observations=rows)
    time_exprs = [
        f"day({column}) * 10 + hour({column})"
        for column in ("previous_at", "released_at")
    ]
    assert_rows_equal(
        result_df.selectExpr(
            "revision", *time_exprs, "int(old_value)", "int(new_value)"
        ),
        [
            (1, 11, 12, 1, 2),
            (2, 20, 30, 2, 3),
            (3, 30, 31, 3, 4),
            (4, 32, 33, 4, 5),
            (5, 40, 41, 5, 1),
            (6, 41, 50, 1, 6),
        ],
    )


def test_population_as_released(run):
    rows = [
        make_observation("S", 2020, "Q01", 1.0, released=make_january_date(day))
        for day in (1, 2, 4, 6)
    ]
    responses = [
        make_api_response(
            1, "api_data", make_api_body((2020, 10)), make_january_date(2)
        ),
        make_api_response(
            2, "api_data", make_api_body((2020, 20)), make_january_date(2)
        ),
        make_api_response(
            3, "api_data", make_api_body((2020, 30)), make_january_date(3), status=500
        ),
        make_api_response(
            4, "api_data", make_api_body((2019, 40)), make_january_date(5)
        ),
    ]
    result_df = run(
        population.population_as_released, observations=rows, api_responses=responses
    )
    assert_rows_equal(
        result_df.selectExpr("day(released_at)", "response_id", "population"),
        [(1, None, None), (2, 2, 20), (4, 2, 20), (6, 4, None)],
    )


def test_census_cross_check_uses_latest_count(run):
    api_body = make_api_body(*((year, 10_000) for year in range(2016, 2020)))
    counts = [
        (2016, 2, 10_000),
        (2016, 1, 7),
        (2017, 1, 7),
        (2017, 1, 10_005),
        (2018, 1, 1_000),
    ]
    counts += [(2019, 1, 10_000), (2019, 2, None), (2020, 1, 5), (None, 1, 5)]
    census_rows = [
        (n, "e", y, at(make_january_date(day)), count)
        for n, (y, day, count) in enumerate(counts)
    ]
    tables = {
        "api_responses": [make_api_response(1, "e", api_body)],
        "census_counts": census_rows,
    }
    assert_rows_equal(
        run(population.census_cross_check, **tables).select("year", "verdict"),
        enumerate(
            ["equal", "close", "differs", "not_in_census", "not_in_api"], start=2016
        ),
    )


@pytest.mark.parametrize("size", [10**9, 10**11])
def test_best_year_ties_are_preserved_for_large_sums(spark, size):
    rng = random.Random(size)
    values = [
        Decimal(rng.randrange(1000 * size, 4000 * size)) / 1000 for _ in range(400)
    ]
    pairs = list(zip(values[::2], values[1::2]))
    pairs.append((Decimal("106221081712.918"), Decimal("185937287901.766")))
    rows = [
        (f"S{index}", *record)
        for index, (a, b) in enumerate(pairs)
        for record in [
            (1, "Q01", float(a)),
            (1, "Q02", float(b)),
            (2, "Q01", float(a + b)),
        ]
        * 7
    ]
    df = make_df(
        spark, "series_id string, year bigint, period string, value double", rows
    )
    assert set(yearly.get_best_years(yearly.compute_yearly_sums(df)).collect()) == {
        (f"S{n}", year, float(sum(pair)))
        for n, pair in enumerate(pairs)
        for year in (1, 2)
    }


def test_sort_steps_return_ordered_rows(spark, generated_dir):
    values = [
        row.value
        for row in report_steps.sort_descending(spark, generated_dir).collect()
    ]
    keys = [
        row[:2] for row in report_steps.sort_by_keys(spark, generated_dir).collect()
    ]
    assert values and values == sorted(values, reverse=True)
    assert keys and keys == sorted(keys)


def test_last_link_in_each_fragment_is_extracted(run):
    pages = [
        make_listing_page(
            1, "a", ' <A HREF="/help" target=x>', entry("a/x"), ' <A HREF="/pub/y">'
        )
    ]
    expected_links = [(1, "/pub/time.series/a/x"), (2, "/pub/y")]
    for step in (sync_steps.text_between, sync_steps.align_listing_metadata):
        assert_rows_equal(
            run(step, listing_pages=pages).select("pos", "href"), expected_links
        )
    paths_df = run(
        sync_steps.text_after_marker,
        ["/pub/time.series/", "/pub/"],
        listing_pages=pages,
    )
    assert_rows_equal(paths_df.select("path"), [("a/x",), ("y",)])


def test_parse_time_scales_linearly_with_page_length(run):
    def measure_parse_seconds(num_lines):
        pages = [
            make_listing_page(1, "a", *['x <A HREF="a">y <A HREF="b"><br>'] * num_lines)
        ]
        links_df = run(sync_steps.align_listing_metadata, listing_pages=pages)
        start_time = time.perf_counter()
        assert_rows_equal(
            links_df.groupBy("details").count(),
            [("x", num_lines), ('x <A HREF="a">y', num_lines)],
        )
        return time.perf_counter() - start_time

    assert 30 * measure_parse_seconds(2_000) > measure_parse_seconds(32_000)


def test_unrelated_objects_are_not_read_as_endpoint_snapshots(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    unrelated_objects = [
        make_stored_object("api/docs/schema.json"),
        make_stored_object("api/index.json"),
    ]
    store.upsert(make_df(spark, "stored_objects", unrelated_objects))
    sync.store_snapshots(
        store,
        make_df(spark, "api_responses", [make_api_response(1, "north/east", "{}")]),
    )
    assert_rows_equal(
        sync.read_stored_snapshots(store.read(), store.endpoints.read()),
        [("north/east", "{}")],
    )
