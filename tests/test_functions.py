"""Test column functions on hand-picked and random inputs. The malformed text is synthetic."""

import gzip
import random
import sys
import zlib

from pyspark.sql.functions import col, lit

from statmirror.functions import envelope, markup, numbers, objects, text
from statmirror.functions.compression import unpack
from tests.support.rows import at, entry, make_directory_entry, make_df


def evaluate(spark, column_fn, inputs, *dtypes):
    """Map each input to the column function's result; inputs are tuples if given multiple dtypes."""
    dtypes = dtypes or ("string",)
    rows = inputs if len(dtypes) > 1 else zip(inputs)
    df = make_df(
        spark, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes)), list(rows)
    )
    results = df.select(column_fn(*map(col, df.columns))).collect()
    return {value: row[0] for value, row in zip(inputs, results, strict=True)}


def check(spark, column_fn, expected, *dtypes):
    assert evaluate(spark, column_fn, list(expected), *dtypes) == expected


def test_whitespace_constant_matches_unicode_whitespace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_strip_matches_python(spark):
    rng = random.Random(1)
    alphabet = (
        text.WHITESPACE
        + "    aZ!~~\x00\x7f\xe9\N{ZERO WIDTH SPACE}\N{GRINNING FACE}" * 2
    )
    samples = {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)}
    check(
        spark, text.strip, {None: None} | {sample: sample.strip() for sample in samples}
    )
    check(spark, text.has_content, {sample: bool(sample.strip()) for sample in samples})


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    samples = [
        b"",
        b"caf\xc3\xa9",
        b"caf\xe9\t1",
        b"\xff\xfe",
        b"a\xe2\x82",
        b"\xf0\x9f\x98\n",
    ]
    check(
        spark,
        text.decode_lenient,
        {b: b.decode(errors="replace") for b in samples},
        "binary",
    )


def test_extracts_substrings_by_delimiter(spark):
    expected_after = {"a/b/c": "b/c", "\xe9/": "", "abc": None, None: None}
    check(spark, lambda c: text.text_after_marker(c, "/"), expected_after)
    expected_between = {"x(a)(b)": "a", "()": "", ")(a": None, "a)": None}
    check(spark, lambda c: text.text_between(c, "(", ")"), expected_between)


def test_parses_only_valid_numeric_literals(spark):
    rejected = dict.fromkeys(
        ["", "+", "1,5", "0x10", "1d", "1\n", "NaN", "Infinity", "1e999"]
    )
    integers = {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    check(spark, numbers.parse_bigint, integers | rejected)
    decimals = {"1.": 1.0, "-.5": -0.5, "2E+2": 200.0, ".": None}
    check(spark, numbers.parse_double, decimals | rejected)


def test_parses_12_hour_timestamps(spark):
    expected = {
        ("3/4/2021", "12:05 AM"): at("2021-03-04 00:05"),
        ("03/04/2021", "12:05 PM"): at("2021-03-04 12:05"),
        ("2/29/2020", "09:15 PM"): at("2020-02-29 21:15"),
        ("3/14/2021", "2:30 AM"): at("2021-03-14 02:30"),
        ("2/29/2021", "9:15 AM"): None,
        ("1/1/0000", "9:15 AM"): None,
        ("3/4/2021", "0:15 AM"): None,
        ("3/4/2021", "13:15 PM"): None,
        ("3/4/2021", "9:60 AM"): None,
        (None, "9:15 AM"): None,
    }
    check(spark, markup.moment, expected, "string", "string")


def test_extracts_parent_and_ancestor_dirs_from_keys(spark):
    check(spark, objects.parent_dir, {"a/b/c": "a/b", "a/": "a", "top": "", "/x": ""})
    check(
        spark, objects.enclosing_dirs, {"a/b/c": ["a", "a/b"], "a/": ["a"], "top": []}
    )


def test_file_entries_include_only_files_in_listed_directory(spark):
    excluded_paths = ["pr/../x", "pr/..", "pr/.", "pr/", "pr/sub/x", "prices/x", "PR/x"]
    html = "".join(
        map(entry, ["pr/b", "pr/a%20b", "pr/b", *excluded_paths])
    ) + make_directory_entry("pr/sub")
    expected = {html: ["pr/a%20b", "pr/b"]}
    check(
        spark, lambda page: markup.parse_file_entries(page, lit("pr"))["path"], expected
    )


def test_parse_envelope_accepts_only_well_formed_json_objects(spark):
    valid = ["{}", ' {"data": 5}\n', '{"data": {"a": [1]}, "z": 1}', '{"data": ""}']
    valid += ['{"seal": "x"}']
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'data': []}",
    ]
    invalid += [
        '{"data": [],}',
        '{"data": [{"ID Year": NaN}]}',
        '{"data": [{}], "cut": [1,',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, lambda body: envelope.parse_envelope(body).isNotNull(), expected)


def test_parse_records_handles_duplicate_keys_and_escapes(spark):
    expected = {
        '{"data": [{"x": 1, "x": 2, "Population": 3}, {"Population": 4, "Population": 5}]}': [
            3,
            5,
        ],
        r'{"data": [{"a": "\\", "b": "\"", "Population": 1}, "{\"Population\": 2}"]}': [
            1,
            None,
        ],
        '{"data": [[{"Population": 1}], {"Population": {"a": 1}, "ID Year": 1}, ""]}': [
            None
        ]
        * 3,
    }
    check(spark, lambda body: envelope.parse_records(body)["population"], expected)


def test_decompresses_by_content_encoding(spark):
    content = bytes(range(256)) * 50
    compressed = gzip.compress(content)
    expected = {
        (compressed, "gzip"): content,
        (compressed + compressed, "gzip"): content + content,
        (zlib.compress(content), "deflate"): content,
        (gzip.compress(b""), "gzip"): b"",
        (compressed, None): compressed,
        (compressed, "identity"): compressed,
        (compressed[:-1], "gzip"): None,
        (compressed, "deflate"): None,
        (b"", "gzip"): None,
        (None, "gzip"): None,
    }
    check(spark, unpack, expected, "binary", "string")
