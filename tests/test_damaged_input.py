"""Fuzz tests comparing the parsers with pure-Python references on corrupted synthetic text."""

import json
import random
import re

from statmirror.functions.text import MISSING_TOKENS
from statmirror.operators import listings, population
from statmirror.sources.code_lists import unpivot_code_lists
from statmirror.sources.data_files import parse_files
from tests.support import awkward, model
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_api_body, make_df, make_listing_page

NUM_VARIANTS = 400


def make_corrupted_variants(text, fuzz_tokens):
    """Yield copies of the text with random spans deleted, duplicated or replaced by fuzz tokens."""
    rng = random.Random(1)
    for _ in range(NUM_VARIANTS):
        variant = text
        for _ in range(rng.randint(1, 1 + len(text) // 100)):
            start = rng.randrange(len(variant) + 1)
            source_start = rng.randrange(len(text))
            patch = rng.choice(
                [
                    text[:0],
                    text[source_start : source_start + 40],
                    *rng.choices(fuzz_tokens, k=4),
                ]
            )
            variant = (
                variant[:start]
                + patch
                + variant[start + rng.choice([0, 0, 0, 1, 3, 12]) :]
            )
        yield variant


def find_rejected_links(html):
    metadata_pattern = (
        r"\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}\s+[AP]M\s+(\d+|&lt;dir&gt;)"
    )
    sizes = {
        m.end(): m[1]
        for m in re.finditer(f'{metadata_pattern} <A HREF="[^"]+">', html, re.ASCII)
    }
    seen_paths = set()
    for pos, link in reversed(
        list(enumerate(re.finditer(' <A HREF="([^"]*)">', html), 1))
    ):
        path = link[1].partition("time.series/")[2]
        directory, _, name = path.rpartition("/")
        if link.end() not in sizes:
            reason = "bad_details"
        elif not sizes[link.end()].isdigit():
            reason = "folder"
        elif directory != "pr" or name in ("", ".", ".."):
            reason = "outside"
        elif path in seen_paths:
            reason = "superseded"
        else:
            seen_paths.add(path)
            continue
        prefix = html[: link.start()].rpartition("<br>")[2]
        yield pos, link[1], re.sub(r"\s+", " ", prefix, flags=re.ASCII).strip(
            " "
        ), reason


def test_corrupted_listing_pages_match_reference(spark):
    fuzz_tokens = [
        '"',
        '">',
        "<br>",
        " ",
        "\x0b",
        "\xa0",
        "/",
        "7",
        "\N{GRINNING FACE}",
        "time.series/",
    ]
    texts = list(
        make_corrupted_variants(
            make_listing_page(0, "pr", *awkward.PR_ENTRIES[15:])[-1], fuzz_tokens
        )
    )
    pages_df = make_df(
        spark,
        "listing_pages",
        [(*make_listing_page(n, "pr")[:-1], t) for n, t in enumerate(texts)],
    )
    files_df = listings.explode_listed_files(listings.get_valid_pages(pages_df)).drop(
        "dir", "snapshot_ts"
    )
    assert_rows_equal(
        files_df,
        [
            (listing_id, file, *metadata)
            for listing_id, html in enumerate(texts)
            for file, metadata in model.parse_listing_files(
                {"dir": "pr", "status": 200, "html": html}
            ).items()
        ],
    )
    assert_rows_equal(
        listings.extract_page_links(pages_df, rejected_only=True),
        [
            (listing_id, *link)
            for listing_id, html in enumerate(texts)
            for link in find_rejected_links(html)
        ],
    )


def parse_population_records(body):
    def get_bigint_field(record, name):
        value = record.get(name) if isinstance(record, dict) else None
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    try:
        data = json.loads(body).get("data")
    except (ValueError, AttributeError):
        return
    for pos, record in enumerate(data if isinstance(data, list) else []):
        yield pos, get_bigint_field(record, "ID Year"), get_bigint_field(
            record, "Population"
        )


def test_corrupted_api_responses_match_reference(spark):
    fuzz_tokens = [
        " ",
        "\n",
        "0",
        "-",
        ".0",
        "e2",
        "9" * 17,
        "null,",
        "[],",
        '"',
        "\\",
        '"ID Year": 1,',
    ]
    bodies = list(
        enumerate(
            make_corrupted_variants(
                make_api_body((2020, 190), (2019, 160)), fuzz_tokens
            )
        )
    )
    assert_rows_equal(
        population.explode_records(
            make_df(spark, "n bigint, body string", bodies), "n"
        ),
        [
            (response_id, *record)
            for response_id, body in bodies
            for record in parse_population_records(body)
        ],
    )


def parse_tsv_rows(body):
    header, *lines = body.decode(errors="replace").split("\n")
    rows = [header, *filter(str.strip, lines)]
    return [[field.strip() for field in row.split("\t")] for row in rows]


def test_corrupted_tsv_files_match_reference(spark):
    fuzz_tokens = [
        b"\t",
        b"\n",
        b"\r",
        b" ",
        b"\xc2\xa0",
        b"\xe2\x80",
        b"\xff",
        b"\x00",
        b'"',
        b"e",
    ]
    bodies = [
        (f"{n}.tsv", body)
        for n, body in enumerate(
            make_corrupted_variants(awkward.OLD_CURRENT_FILE, fuzz_tokens)
        )
    ]
    data_rows, unpivoted_rows = [], []
    for key, body in bodies:
        header, *rows = parse_tsv_rows(body)
        for row in rows:
            padded = row + [None] * max(5, len(header))
            unpivoted_rows += [
                (key, header[0], row[0], *pair) for pair in zip(header[1:], padded[1:])
            ]
            if len(row) <= 5:
                series_id, year, period, value, footnote = (
                    None if field in MISSING_TOKENS else field for field in padded[:5]
                )
                year = int(year) if year and model.is_integer(year) else None
                value = float(value) if value and model.is_decimal(value) else None
                data_rows.append((key, series_id, year, period, value, footnote))
    objects_df = make_df(spark, "key string, body binary", bodies)
    assert_rows_equal(parse_files(objects_df).rows, data_rows)
    assert_rows_equal(unpivot_code_lists(objects_df), unpivoted_rows)
