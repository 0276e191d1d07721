"""Compare JSON member extraction with Python's parser on synthetic valid and malformed bodies."""

import json
from decimal import Decimal

import pytest

from statmirror.plans import ingest, report_steps
from statmirror.sources.reports import read_report
from tests.support.compare import assert_rows_equal
from tests.support.rows import read_rows, make_api_response, write_tables

RESPONSE_BODIES = [
    '{"data": [{"n": 1, "N": "1", "pos": true}, 7, null, "{\\"n\\": 2}", {}, {"n": 2.5, "N": 3}]}',
    '{"about": 5, "\\u0061bout": [{"a": 1, "\\u0061": null, " a": " ~\\"\\\\\\n$1é ", "": "5~"}]}',
    '{"about": [{"big": 9223372036854775808, "least": -9223372036854775808, "zero": -0}]}',
    '{"about": [{"e": 1e2, "long": 0.12345678901234567890123456789012345678901, "t": "true"}]}',
    '{"about": [{"deep": {"k~": [1.0, "~", {"k": false}, null], "\\"": ""}, "list": []}]}',
    '{"data": {"n": 1}, "other": [{"n": 4, "tags": ["x"]}, {"n": "four", "tags": ["y"]}]}',
    '{"data": [{"n": 1}]} trailing',
    '{"data": [{"n": 01}]}',
    '{"data": [{1: 2}]}',
    '[{"data": [{"n": 1}]}]',
    '{"data": [{"n": 1}',
    None,
]
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def try_parse_json(text):
    try:
        return json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None


def describe_json_value(value):
    if type(value) is int and -(2**63) <= value < 2**63:
        return "integer", str(value), value
    text = {str: value, bool: str(value).lower()}.get(type(value))
    return JSON_TYPE_NAMES.get(type(value), "number"), text, value


def compute_expected_members(data_dir):
    bodies = {
        row["response_id"]: try_parse_json(row["body"])
        for row in read_rows(data_dir, "api_responses")
        if row["status"] == 200
    }
    return {
        (response_id, field, pos, name): describe_json_value(value)
        for response_id, body in bodies.items()
        for field in ("data", "about")
        if isinstance(body, dict) and isinstance(body.get(field), list)
        for pos, element in enumerate(body[field])
        if isinstance(element, dict)
        for name, value in element.items()
    }


@pytest.fixture(scope="module")
def bodies_dir(tmp_path_factory):
    rows = [
        make_api_response(i, f"e{i}", body) for i, body in enumerate(RESPONSE_BODIES)
    ]
    return write_tables(tmp_path_factory.mktemp("bodies"), api_responses=rows)


@pytest.mark.parametrize("tables", ["generated", "awkward", "bodies"])
def test_members_match_python_json_parser(request, spark, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    rows = ingest.ingest_api_members(spark, data_dir).collect()
    actual = {row[:4]: (row.kind, row.text, try_parse_json(row.json)) for row in rows}
    assert actual == compute_expected_members(data_dir) and len(actual) == len(rows) > 0


def test_table_has_row_per_element_and_column_per_member(spark, bodies_dir, tmp_path):
    ingest.ingest_api_members(spark, bodies_dir, str(tmp_path), ["data"])
    report_df = read_report(spark, str(tmp_path), "api_data").drop("response_id")
    assert report_df.dtypes[1:] == [
        ("N", "string"),
        ("n_", "double"),
        ("pos_", "boolean"),
    ]
    null_rows = [(pos, None, None, None) for pos in range(1, 5)]
    assert_rows_equal(report_df, [(0, "1", 1.0, True), *null_rows, (5, "3", 2.5, None)])


def test_supports_custom_field_and_schema(spark, bodies_dir, tmp_path):
    schema = "n int, tags array<string>"
    records = [(4, ["x"]), (None, ["y"])]
    expected = [(pos, *record) for pos, record in enumerate(records)]
    ingest.ingest_api_members(spark, bodies_dir, str(tmp_path), ["other"], schema)
    assert_rows_equal(
        read_report(spark, str(tmp_path), "api_other").drop("response_id"), expected
    )
    records_df = report_steps.read_json_records(spark, bodies_dir, "other", schema)
    assert_rows_equal(records_df.drop("endpoint"), expected)
    arrays_df = report_steps.parse_json(spark, bodies_dir, "other", schema).filter(
        "records > 0"
    )
    assert_rows_equal(arrays_df, [(5, True, 2, records)])
