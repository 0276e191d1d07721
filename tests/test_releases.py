"""Tests for incremental tables and for diffing a stored file against its next release."""

import statistics
from unittest.mock import Mock

import pytest

from statmirror.defaults import CURRENT_SUFFIX
from statmirror.operators.releases import BestYearReport, LatestReleases
from statmirror.plans import releases, releases_sql, series_sql
from statmirror.sources.loads import Journal, split_into_loads
from statmirror.sources.tables import read_table
from tests.support.awkward import HEADLINE_SERIES_ID, OBSERVATIONS
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.model import (
    MirrorModel,
    round_to_six_places,
    parse_observation_values,
)
from tests.support.rows import at, make_df, make_observation, write_tables


def test_release_diff_matches_model(spark, data_dir):
    model, expected = MirrorModel(data_dir), []
    for file, stored_body in model.objects.items():
        _, downloaded_body = model.download(file)
        if not file.endswith(CURRENT_SUFFIX) or downloaded_body is None:
            continue
        old_values, new_values = (
            {
                key: round_to_six_places(statistics.mean(v))
                for key, v in parse_observation_values(body).items()
            }
            for body in (stored_body, downloaded_body)
        )
        for key in old_values.keys() | new_values.keys():
            if old_values.get(key) != new_values.get(key):
                change_type = (
                    "added"
                    if key not in old_values
                    else "revised" if key in new_values else "removed"
                )
                expected.append(
                    (file, *key, change_type, old_values.get(key), new_values.get(key))
                )
    assert_rows_equal(releases.release_diff(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("kind", "arrivals"),
    [
        ("bigint", []),
        ("bigint", [5, 5]),
        ("bigint", [None]),
        ("bigint", [-(2**63), None, 0, 1, 2**63 - 1]),
        (
            "timestamp_ntz",
            [at(f"2021-03-14 0{hour}:30:00.000001") for hour in (1, 2, 3, 4)],
        ),
    ],
)
def test_every_row_is_in_exactly_one_load(spark, kind, arrivals):
    df = make_df(spark, f"arrival {kind}", zip(arrivals))
    loads = dict(split_into_loads(df, "arrival", 3))
    assert_rows_equal(
        df, [row for load_df in loads.values() for row in load_df.collect()]
    )


def test_journal_delivers_late_and_duplicate_rows_exactly_once(spark, tmp_path):
    def make_row(series_id, loaded_at, value=1.0):
        return make_observation(series_id, 2020, "Q01", value, loaded=loaded_at)

    initial = [
        make_row("S", "2022-01-01"),
        make_row(None, "2022-02-01", float("nan")),
        make_row("S", "2022-03-01"),
    ]
    appended = [
        make_row("equal", "2022-03-01"),
        make_row("older", "2021-06-01"),
        initial[0],
        initial[1],
        initial[1],
    ]
    journal = Journal(spark, str(tmp_path), "observations")
    for source_rows, expected in ((initial, initial), (initial + appended, appended)):
        (load,) = journal.waiting(make_df(spark, "observations", source_rows), 1)
        assert_rows_equal(load[1], expected)
        journal.deliver(*load)
    assert not journal.waiting(
        make_df(spark, "observations", appended + initial[1:]), 3
    )


def test_loads_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    observations_df = read_table(spark, awkward_dir, "observations")
    earlier_load, later_load = split_into_loads(observations_df, "loaded_at", 2)
    for load in (later_load, earlier_load, later_load):
        latest_releases = LatestReleases(spark, str(tmp_path))
        latest_releases.merge(*load)
        best_year_report = BestYearReport(spark, str(tmp_path))
        best_year_report.refresh(*load)
    assert_matches_sql(
        latest_releases.table.read(), releases_sql.MERGE_RELEASES, awkward_dir
    )
    assert_matches_sql(best_year_report.read(), series_sql.BEST_YEAR, awkward_dir)
    assert_rows_equal(
        latest_releases.quarantine.read().select("series_id", "year", "period"),
        [
            ("PD", None, "Q01"),
            ("PD", 2017, None),
            (None, 2017, "Q01"),
            (HEADLINE_SERIES_ID, None, "Q01"),
        ],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            releases.refresh_best_year, releases_sql.REFRESH_BEST_YEAR, id="refresh"
        ),
        pytest.param(releases.merge_releases, releases_sql.MERGE_RELEASES, id="merge"),
    ],
)
def test_incremental_run_matches_full_refresh(spark, awkward_dir, tmp_path, job, sql):
    job(
        spark,
        write_tables(tmp_path / "half", observations=OBSERVATIONS[1::2]),
        str(tmp_path),
    )
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)


def test_refresh_resumes_after_failed_report_upsert(spark, awkward_dir, tmp_path):
    observations_df = read_table(spark, awkward_dir, "observations")
    failing_report = BestYearReport(spark, str(tmp_path))
    failing_report.report.upsert = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        failing_report.catch_up(observations_df)
    restarted_report = BestYearReport(spark, str(tmp_path))
    restarted_report.catch_up(observations_df)
    assert_matches_sql(restarted_report.read(), series_sql.BEST_YEAR, awkward_dir)
