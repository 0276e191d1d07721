"""Tests for the side outputs of the ingest jobs. All malformed input is synthetic."""

import pytest

from statmirror.defaults import FileSuffixes
from statmirror.plans import ingest, report_steps
from statmirror.sources import data_files, reports
from statmirror.sources.reports import read_report
from tests.support import awkward, model
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    make_data_file,
    make_df,
    read_rows,
    make_stored_object,
    write_tables,
)


def test_malformed_lines_are_quarantined_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    file = "pr/pr.data.0.Current"
    first_run_rows = ingest.ingest_observations(
        spark, awkward_dir, output_dir
    ).collect()
    ingest.ingest_observations(spark, awkward_dir, output_dir)

    parsed = data_files.ParsedLines(read_report(spark, output_dir, "observations"))
    assert_rows_equal(parsed.rows, first_run_rows)
    assert_rows_equal(parsed.quarantined, [(file, "S1\t2020\tQ03\t9\t\t")])
    parse_errors_df = read_report(spark, output_dir, "unreadable_numbers")
    assert_rows_equal(
        parse_errors_df.filter("bad_years + bad_values > 0"), [(file, 3, 3)]
    )


def test_first_line_is_always_skipped_and_invalid_bytes_are_replaced(spark):
    body = b"A\t1\tQ01\t1\t\nB\xff\t2\tQ01\t2\t\xe9"
    parsed_df = data_files.parse_files(make_df(spark, "body binary", [(body,)])).rows
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert_rows_equal(
        parsed_df, [(f"B{replacement_char}", 2, "Q01", 2.0, replacement_char)]
    )


def test_file_split_across_partitions_parses_like_stored_object(
    spark, tmp_path, set_conf
):
    extra_lines = (f'"S{i}\t2020\tQ01\t{i}\t' for i in range(200))
    body = awkward.OLD_CURRENT_FILE + b"\n" + make_data_file(*extra_lines)
    (tmp_path / "pr.data.0.Current").write_bytes(body)
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    from_path_df = data_files.parse_lines(
        data_files.read_lines(spark, str(tmp_path))
    ).lines
    from_body_df = data_files.parse_files(
        make_df(spark, "body binary", [(body,)])
    ).lines
    assert from_path_df.rdd.getNumPartitions() > 1
    assert_rows_equal(from_path_df.drop("file"), from_body_df.collect())


def test_unparseable_responses_are_quarantined(spark, awkward_dir, tmp_path):
    ingest.ingest_population(spark, awkward_dir, str(tmp_path))
    records_df = read_report(spark, str(tmp_path), "population_records")
    bodies = {row[0]: row[-1] for row in awkward.API_RESPONSES}
    assert_rows_equal(
        records_df.filter("part = 'quarantine'").select("response_id", "body"),
        [
            (response_id, bodies[response_id])
            for response_id in (3, 7, 14, 15, 16, 17, 19)
        ],
    )


def test_inferred_schema_matches_standard_csv_reader(spark, data_dir):
    objects = read_rows(data_dir, "stored_objects")
    column_names, rows = model.parse_csv_files(
        obj["body"] for obj in objects if obj["key"].endswith(".csv")
    )
    type_checks = {
        "bigint": model.is_integer,
        "double": model.is_decimal,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "string": bool,
    }
    expected = []
    for name in column_names:
        cells = [row[name] for row in rows if name in row]
        dtype = (
            next(t for t, check in type_checks.items() if all(map(check, cells)))
            if cells
            else "double"
        )
        expected.append((name, dtype, len(cells), len(rows) - len(cells)))
    assert_rows_equal(ingest.read_csv_inferred(spark, data_dir), expected)


def test_extracts_are_written_with_inferred_types(spark, awkward_dir, tmp_path):
    ingest.read_csv_inferred(spark, awkward_dir, str(tmp_path))
    extracts_df = read_report(spark, str(tmp_path), "extracts").drop(
        "later", "unused", "_record"
    )
    assert extracts_df.dtypes == [
        ("Note", "string"),
        ("flag", "boolean"),
        ("id", "bigint"),
        ("n", "double"),
        ("note_", "string"),
    ]
    assert_rows_equal(
        extracts_df,
        [
            (None, True, 1, 2.0, 'a, "b"'),
            (None, False, 2, None, None),
            ("two\nlines", None, -7, 2.5, None),
            ("z", None, -7, 2.5, None),
            (None, None, None, None, "cut, short"),
        ],
    )


def test_wide_csv_is_fully_reported_and_split_across_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "COLUMNS_PER_TABLE", 2)
    extract = make_stored_object("pr/wide.csv", b"a,b,c,d,e\n1,2,3,4,x\n5,6,7,8,y\n")
    data_dir = write_tables(tmp_path / "data", stored_objects=[extract])
    assert ingest.read_csv_inferred(spark, data_dir, str(tmp_path)).count() == 5
    first_df, second_df, third_df = (
        read_report(spark, str(tmp_path), name)
        for name in ("extracts", "extracts_2", "extracts_3")
    )
    joined_df = (
        first_df.join(second_df, "_record").join(third_df, "_record").drop("_record")
    )
    assert_rows_equal(joined_df, [(1, 2, 3, 4, "x"), (5, 6, 7, 8, "y")])


@pytest.fixture
def datasets_dir(tmp_path):
    history_lines = [
        "S\t2019\tQ01\t1",
        "S\t2020\tQ01\t2",
        "T\t2019\tQ05\t3",
        "T\t2018\tQ01\tNA",
    ]
    current_lines = [
        "S  \t2020\tQ01\t0.000001",
        "S\t2020\tQ01\t0",
        "S\t2021\tQ01\t1\t\t",
    ]
    catalog = (
        b" title \tseries_id  \ttitle\r\nOne \tS \tx\r\n\r\nTwo\tS\r\n \tT\r\nLate\tT"
    )
    objects = [
        make_stored_object("a/a.data.1.AllData", make_data_file(*history_lines)),
        make_stored_object("a/a.data.0.Current", make_data_file(*current_lines)),
        make_stored_object("a/a.catalog.tsv", catalog),
        make_stored_object("b/b.data.1.History", make_data_file("S\t2000\tQ02\t-4")),
        make_stored_object("b/b.catalog.tsv", b"series_id\tTitle \tunit\nS\tOther\tkg"),
    ]
    return write_tables(tmp_path / "data", stored_objects=objects)


def test_full_history_prefers_current_values_and_first_titles(
    spark, datasets_dir, tmp_path
):
    history_df = ingest.build_full_history(spark, datasets_dir, str(tmp_path))
    expected = [
        ("a/a", "S", 2019, "Q01", 1.0, "history", "One"),
        ("a/a", "S", 2020, "Q01", 0.000001, "current", "One"),
        ("a/a", "T", 2019, "Q05", 3.0, "history", None),
        ("b/b", "S", 2000, "Q02", -4.0, "history", None),
    ]
    assert_rows_equal(history_df, expected)
    parsed = data_files.ParsedLines(
        read_report(spark, str(tmp_path), "full_history_lines")
    )
    assert_rows_equal(
        parsed.quarantined, [("a/a.data.0.Current", "S\t2021\tQ01\t1\t\t")]
    )


def test_file_suffixes_are_configurable(spark, datasets_dir):
    suffixes = FileSuffixes(current=(), history=(".AllData",))
    files_df = ingest.ingest_observations(spark, datasets_dir, endings=suffixes).select(
        "file"
    )
    assert_rows_equal(files_df, [("a/a.data.1.AllData",)] * 4)


def test_stored_headers_are_stripped(spark, datasets_dir):
    catalog_df = report_steps.strip_column_names(spark, datasets_dir)
    assert catalog_df.columns == ["file", "series_id", "title", "Title_", "unit"]
    assert_rows_equal(
        catalog_df.drop("file").filter("series_id = 'S'"),
        [
            ("S", "One", None, None),
            ("S", "Two", None, None),
            ("S", None, "Other", "kg"),
        ],
    )
