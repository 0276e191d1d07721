"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import gzip
import json
import zlib
from math import inf, nan

from tests.support.rows import (
    make_data_file,
    entry,
    make_api_body,
    make_directory_entry,
    make_manifest_row,
    make_observation,
    make_origin_file,
    make_listing_page,
    make_api_response,
    make_stored_object,
)

HEADLINE_SERIES_ID = "PRS30006032      "

OBSERVATIONS = [
    # Annual (Q05) rows are excluded even when padded; the match is case-sensitive.
    make_observation("A", 2013, "Q01", 1.0),
    make_observation("A ", 2013, "Q02", 2.0),
    make_observation("A", 2013, "\xa0Q05", 100.0),
    make_observation("\N{IDEOGRAPHIC SPACE}A\t", 2014, "Q01 ", 4.0),
    make_observation("A", 2016, "q05", 9.3),
    make_observation("A", 2016, "M01", 4.0),
    make_observation("a", 2021, "Q04", 27.8, " "),
    make_observation("ONLY_ANNUAL", 2013, "Q05", 9.0),
    # Sums that tie in decimal, and positive and negative rounding ties at the seventh decimal place.
    make_observation("TIE", 2013, "Q01", 0.1),
    make_observation("TIE", 2013, "Q02", 0.2),
    make_observation("TIE", 2014, "Q01", 0.3),
    *[
        make_observation("HALF", 2013, "Q01", value)
        for value in [1000.001] + [1000.0] * 15
    ],
    *[make_observation("HALF", 2014, "Q01", value) for value in [-0.001] + [0.0] * 15],
    # Missing and non-finite values.
    *[
        make_observation("PD", 2015, "Q01", value)
        for value in (None, nan, nan, inf, -inf)
    ],
    make_observation("PD", 2016, "Q01", -1.0, "\tR, see note\n"),
    make_observation("PD", None, "Q01", 5.0),
    make_observation("PD", 2017, None, 5.0),
    make_observation(None, 2017, "Q01", 5.0),
    make_observation("  ", 2017, "", 0.0),
    make_observation("  ", 2017, "", -0.0),
    make_observation('say "x",\ny\\', 2023, "Q01", 2.5),
    # Complete years on either side of the annual tolerance, then a multi-year gap.
    *[
        make_observation("FULL", y, f"Q0{q}", q + 0.1)
        for y in (2015, 2016)
        for q in (1, 2, 3, 4)
    ],
    make_observation("FULL", 2015, "Q05", 3.1),
    make_observation("FULL", 2016, "Q05", 3.101),
    make_observation("FULL", 2019, "Q02", 1.0),
    # Revisions within a day, across days and during the daylight saving time gap.
    make_observation(HEADLINE_SERIES_ID, 2022, "Q01", 5.5, "P", "2021-03-14 01:30"),
    make_observation(HEADLINE_SERIES_ID, 2022, "Q01", 5.0, "R", "2021-03-14 02:30"),
    make_observation(HEADLINE_SERIES_ID, 2022, "Q01", 5.0, "R", "2021-03-14 03:30"),
    make_observation(HEADLINE_SERIES_ID, 2022, "Q01", 5.5, "R", "2022-01-01 00:00"),
    make_observation(HEADLINE_SERIES_ID, 2022, "Q01", 5.5, None, "2022-01-01 00:00"),
    make_observation(
        HEADLINE_SERIES_ID,
        2023,
        "Q01",
        5.5,
        None,
        "2021-03-13 12:00",
        "2021-03-14 12:00",
    ),
    make_observation(
        HEADLINE_SERIES_ID,
        2023,
        "Q01",
        None,
        None,
        "2021-03-13 12:01",
        "2021-03-14 12:02",
    ),
    make_observation(HEADLINE_SERIES_ID, None, "Q01", 5.5),
    # Late-arriving data: an old release, a revision that demotes a best year, and a new series.
    make_observation(
        HEADLINE_SERIES_ID, 2022, "Q01", 1.0, None, "2021-02-01", "2023-03-01"
    ),
    make_observation("TIE", 2014, "Q01", 0.1, "R", "2023-03-02"),
    make_observation("NEW", 2020, "Q03", 7.0, None, "2023-03-03"),
]

_VALID_ROWS = [
    "S1  \t2020\tQ01\t  1.5\t",
    "S1\t 2020 \tQ02\t2.5\tR",
    "S1\t2020\tQ05\t50\t",
]
OLD_CURRENT_FILE = make_data_file(
    *_VALID_ROWS,
    "S1\t2019\tQ01\t4\t",
    "PRS30006032\t2019\tQ01\t3\t",
    "",
    " \t\xa0",
    "S1\t2020\tQ03\t9\t\t",
    "S1\t2020",
    "NA\t20x0\tQ01\t1,5\tnull",
    "S2\t+2021\tQ01\t-.5E+1\t",
    "S2\t99999999999999999999\tQ01\t1e999\t",
    "S2\t2020.0\tQ01\tInfinity\t",
    end="\r\n",
)
NEW_CURRENT_FILE = make_data_file(
    *_VALID_ROWS,
    "S1\t2020\tQ02\t3.5\t",
    "PRS30006032\t2022\tQ01\t8\t",
    "S1\t1\t2\t3\t4\t5",
    "",
)

PR_ENTRIES = [
    *(
        entry(f"pr/{name}")
        for name in "new same lost untracked broken partial cut _x".split()
    ),
    *(
        entry(f"pr/{name}")
        for name in "size date time padded incomplete a%20b+c SAME".split()
    ),
    entry("pr/empty", 0),
    entry("pr/pr.data.0.Current", 99, "12/31/2021", "12:05 AM"),
    entry("pr/twice", 1),
    entry("pr/twice", 2, "2/30/2021", "12:05 PM"),
    entry("pr/late", time="13:05 PM"),
    entry("pr/early", 1, "3/14/2021", "2:30 AM"),
    *(
        entry(path)
        for path in ("pr/../x", "pr/..", "pr/.", "pr/", "pr/sub/x", "prices/x")
    ),
    entry("pr/sizeless", "-"),
    ' 1/1/2020 1:00 AM 5 <A HREF="https://elsewhere.example/x">x</A>\r\n no break <A HREF="">y</A>',
    ' 1/1/2020 1:00 AM 5  <A HREF="/pub/time.series/pr/two_spaces">z</A><br>',
    make_directory_entry("pr/sub/", "1/1/2030"),
    make_directory_entry("pr/sub", "1/1/2020"),
    make_directory_entry("pr/nowhere/"),
]

LISTING_PAGES = [
    make_listing_page(
        1,
        "pr",
        entry("pr/same"),
        entry("pr/gone"),
        entry("pr/new"),
        fetched="2021-03-14 02:30",
    ),
    make_listing_page(
        2, "pr", entry("pr/same"), entry("pr/gone", 2), fetched="2021-03-14 02:30"
    ),
    make_listing_page(3, "pr", fetched="2021-03-15"),
    make_listing_page(4, "pr", *PR_ENTRIES, fetched="2022-01-01"),
    make_listing_page(
        5,
        "pr/sub",
        entry("pr/sub/x"),
        make_directory_entry("pr/"),
        make_directory_entry("deep/er/"),
    ),
    make_listing_page(
        6, "deep/er", make_directory_entry("pr/sub/"), make_directory_entry("deep/est/")
    ),
    make_listing_page(7, "ab", entry("ab/x"), make_directory_entry("pr/sub/")),
    # Failures 30 minutes apart, then just over 30; listing 20 arrives out of order.
    make_listing_page(8, "ab", entry("ab/y"), fetched="2022-03-13 01:45", status=503),
    make_listing_page(9, "ab", fetched="2022-03-13 02:45", status=None),
    make_listing_page(10, "ab", fetched="2022-03-13 03:15:00.000001", status=429),
    make_listing_page(11, "unlinked/dir", entry("unlinked/dir/x")),
    (*make_listing_page(12, "blank")[:-1], None),
    make_listing_page(20, "ab", fetched="2022-03-13 02:15", status=500),
    make_listing_page(
        21, "pr", entry("pr/same"), entry("pr/gone"), fetched="2021-07-01"
    ),
]

ORIGIN_FILES = [
    *(
        make_origin_file(f"pr/{name}", name.encode())
        for name in "lost untracked gone date a%20b+c".split()
    ),
    make_origin_file("pr/new", gzip.compress(b"new"), encoding="gzip"),
    make_origin_file("pr/size", zlib.compress(b"\x00\xff"), encoding="deflate"),
    make_origin_file("pr/time", b"as sent", encoding="br"),
    make_origin_file("pr/padded", None),
    make_origin_file("pr/incomplete", b"x", status=None),
    make_origin_file("pr/partial", b"par", status=206),
    make_origin_file("pr/cut", gzip.compress(b"cut short")[:-4], encoding="gzip"),
    make_origin_file("pr/same", gzip.compress(b"old"), encoding="gzip"),
    make_origin_file("pr/_x", b"odd"),
    make_origin_file("pr/empty", b""),
    make_origin_file("pr/twice", gzip.compress(b""), encoding="gzip"),
    make_origin_file(
        "pr/pr.data.0.Current", gzip.compress(NEW_CURRENT_FILE), encoding="gzip"
    ),
    make_origin_file("ab/ab.data.0.Current", make_data_file("S3\t2020\tQ01\t  1.0\tR")),
    make_origin_file("ab/x", b"x"),
]

STORED_OBJECTS = [
    *(
        make_stored_object(f"pr/{name}")
        for name in "same gone untracked size date time padded _x".split()
    ),
    *(
        make_stored_object(key)
        for key in ("pr/incomplete", "pr/.lock", "prices/x", "top", "ab/stray")
    ),
    *(
        make_stored_object(key, b"")
        for key in ("pr/", "pr/empty", "pr/sub/deeper/", "pr/sub/deeper/y")
    ),
    make_stored_object("pr/pr.data.0.Current", OLD_CURRENT_FILE),
    make_stored_object(
        "pr/pr.data.1.History",
        make_data_file("S1\t2020\tQ01\t1.5\t", "S1\t2020\tQ02\t2.4\t"),
    ),
    make_stored_object(
        "ab/ab.data.0.Current", make_data_file("S3\t2020\tQ01\t1\t"), "2022-06-01"
    ),
    make_stored_object("ab/ab.data.1.History", b""),
    make_stored_object(
        "cd/cd.data.0.Current",
        make_data_file("S1\t2020\tQ01\t7\t", "S1\t2020\tQ01\t8\t"),
    ),
    make_stored_object(
        "zz/zz.data.0.Current",
        make_data_file("S1\t2020\tQ02\t6\t", "S3\t2020\tQ01\t2\t"),
    ),
    make_stored_object("cd/latin.txt", "caf\xe9".encode("latin-1")),
    make_stored_object(
        "cd/marked.txt", "\N{ZERO WIDTH NO-BREAK SPACE} note\r\n".encode()
    ),
    make_stored_object(
        "cd/a.tsv",
        "code \t title\xa0\tn\r\n01\t x  y \r\n\r\n02\t\t2\textra\n02\t\t2".encode(),
    ),
    make_stored_object("cd/codes_only.tsv", b"code\n01\n"),
    make_stored_object("cd/empty.tsv", b""),
    make_stored_object(
        "cd/a.csv",
        b'id,n,flag,note\r\n1,2,true,"a, ""b"""\r\n\r\n2,NA,FALSE\r\n3,4,true,x,y',
    ),
    make_stored_object(
        "cd/b.csv", b'n,id,unused,Note\n2.5,-7,,"two\nlines"\n2.5,-7,"",z\n'
    ),
    make_stored_object("cd/cut.csv", b'note,id\n"cut, short'),
    make_stored_object("cd/header_only.csv", b"id,later\n"),
    make_stored_object("cd/empty.csv", b""),
]

STORED_MANIFEST = [
    *(make_manifest_row(f"pr/{name}") for name in "same gone lost stale _x".split()),
    make_manifest_row("pr/size", size="3"),
    make_manifest_row("pr/date", date="3/5/2021"),
    make_manifest_row("pr/time", time="9:14 AM"),
    make_manifest_row("pr/padded", date="03/04/2021"),
    make_manifest_row("pr/incomplete", time=None),
    make_manifest_row("pr/empty", size="0"),
    make_manifest_row("ab/stray", size="03"),
    ("elsewhere", *make_manifest_row("pr/untracked")[1:]),
]

_POPULATION_BY_YEAR = [(2020 - offset, 190 - offset * offset) for offset in range(8)]
_EDGE_CASE_RECORDS = [
    {"Population": 5, "ID Year": 2020, "extra": {"data": [1]}},
    None,
    7,
    json.dumps({"ID Year": 2018, "Population": 1}),
    {"ID Year": 2017.0, "Population": "withheld"},
    {"id year": 2016, "Population": 2**64},
    {"ID Year": "2015", "Population": 2**62},
]

API_RESPONSES = [
    make_api_response(
        1, "api_data", make_api_body((2022, 1), (2020, 180)), "2021-03-14 02:30"
    ),
    make_api_response(
        2, "api_data", make_api_body((2022, 2), (2020, 185)), "2021-03-14 02:30"
    ),
    make_api_response(3, "api_data", '{"data":[{"ID Year":2020,', "2021-03-14 03:00"),
    make_api_response(4, "api_data", make_api_body(*_POPULATION_BY_YEAR), "2021-06-01"),
    make_api_response(
        5,
        "api_data",
        make_api_body((2020, None), *_POPULATION_BY_YEAR, (2013, 1)),
        "2022-01-01",
    ),
    make_api_response(
        6, "api_data", make_api_body((2020, 9)), "2022-02-01", status=503
    ),
    make_api_response(7, "api_data", None, "2022-03-01"),
    make_api_response(8, "shifted", make_api_body((2021, 200), *_POPULATION_BY_YEAR)),
    make_api_response(9, "rising", make_api_body(*reversed(_POPULATION_BY_YEAR))),
    make_api_response(
        10, "repeats", make_api_body(*_POPULATION_BY_YEAR[:3], *_POPULATION_BY_YEAR[2:])
    ),
    make_api_response(
        11, "odd", json.dumps({"about": [], "data": _EDGE_CASE_RECORDS}, indent=2)
    ),
    make_api_response(12, "silent", None, status=None),
    make_api_response(13, "silent", "busy", status=429),
    make_api_response(14, "array", f"[{make_api_body(*_POPULATION_BY_YEAR)}]"),
    make_api_response(
        15, "trailing", make_api_body(*_POPULATION_BY_YEAR) + " and more"
    ),
    make_api_response(16, "no_array", '{"data": {"ID Year": 2020}, "after": 1}'),
    make_api_response(17, "no_data", '{"error": "caf\xe9 closed"}'),
    make_api_response(18, "empty", make_api_body()),
    make_api_response(19, "blank", ""),
    make_api_response(20, "api_data", make_api_body((2020, 180)), "2021-09-01"),
]

TABLES = {
    "observations": OBSERVATIONS,
    "listing_pages": LISTING_PAGES,
    "origin_files": ORIGIN_FILES,
    "stored_objects": STORED_OBJECTS,
    "stored_manifest": STORED_MANIFEST,
    "api_responses": API_RESPONSES,
    "population_estimates": [(2020, 999), (2021, 195), (2022, 200)],
}
