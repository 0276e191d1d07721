"""Pure-Python reference implementation of the mirror and reports, processing one file at a time."""

import csv
import gzip
import hashlib
import io
import math
import re
import statistics
import zlib
from collections import defaultdict
from fractions import Fraction

from statmirror.defaults import BASE_URL
from statmirror.functions.text import MISSING_TOKENS
from tests.support.rows import read_rows

_FILE_ENTRY = re.compile(
    r'(\d{1,2}/\d{1,2}/\d{4})\s+(\d{1,2}:\d{2})\s+([AP]M)\s+(\d+) <A HREF="([^"]+)">',
    re.ASCII,
)


def get_size_and_digest(body):
    return (
        (None, None) if body is None else (len(body), hashlib.sha256(body).hexdigest())
    )


def get_parent_dir(key):
    return key.rpartition("/")[0]


def decode_response_body(response):
    if response["status"] != 200 or response["body"] is None:
        return None
    decompress = {"gzip": gzip.decompress, "deflate": zlib.decompress}.get(
        response["content_encoding"]
    )
    try:
        return decompress(response["body"]) if decompress else response["body"]
    except (OSError, EOFError, zlib.error):
        return None


def parse_listing_files(page):
    files = {}
    if page["status"] == 200:
        for date, time, am_pm, size, href in _FILE_ENTRY.findall(page["html"] or ""):
            path = href.partition("time.series/")[2]
            directory, _, name = path.rpartition("/")
            if directory == page["dir"] and name not in ("", ".", ".."):
                files[path] = (date, f"{time} {am_pm}", size)
    return files


class MirrorModel:
    def __init__(self, data_dir, empty=False):
        pages = read_rows(data_dir, "listing_pages")
        self.pages = sorted(
            pages, key=lambda page: (page["snapshot_ts"], page["listing_id"])
        )
        self.newest = list({page["dir"]: page for page in self.pages}.values())
        self.answers = {row["url"]: row for row in read_rows(data_dir, "origin_files")}
        self.objects, self.manifest = {}, {}
        if not empty:
            for row in read_rows(data_dir, "stored_objects"):
                if not row["key"].endswith("/"):
                    self.objects[row["key"]] = row["body"]
            for row in read_rows(data_dir, "stored_manifest"):
                self.manifest[row["dir"], row["file"]] = (
                    row["date"],
                    row["time"],
                    row["size_bytes"],
                )

    def download(self, file):
        response = self.answers.get(BASE_URL + file, {"status": 404})
        return response["status"], decode_response_body(response)

    def sync(self, pages=None):
        """Sync listing pages in order and return each file's action, HTTP status and success flag."""
        results = {}
        for page in self.newest if pages is None else pages:
            directory, listed_files = page["dir"], parse_listing_files(page)
            if not listed_files:
                continue
            for file, metadata in listed_files.items():
                results[file] = self._sync_file(directory, file, metadata)
            for file in [
                f
                for f in self.objects
                if get_parent_dir(f) == directory and f not in listed_files
            ]:
                del self.objects[file]
                results[file] = ("delete", None, True)
            for key in [
                k
                for k in self.manifest
                if k[0] == directory and k[1] not in listed_files
            ]:
                del self.manifest[key]
        return results

    def _sync_file(self, directory, file, metadata):
        stored_metadata = self.manifest.get((directory, file))
        if file in self.objects and stored_metadata == metadata:
            return "keep", None, True
        action = (
            "add"
            if file not in self.objects
            else "update" if stored_metadata else "repair"
        )
        status, content = self.download(file)
        if content is not None:
            self.objects[file] = content
            self.manifest[directory, file] = metadata
        return action, status, content is not None

    def state(self):
        """Return the mirror state as (dir, file, digest, tracked, date, time, size) rows."""
        bodies = {
            (get_parent_dir(file), file): body for file, body in self.objects.items()
        }
        return [
            (*key, get_size_and_digest(bodies.get(key))[1], key in self.manifest)
            + self.manifest.get(key, (None, None, None))
            for key in bodies.keys() | self.manifest.keys()
        ]


def is_integer(text):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def is_decimal(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return bool(re.fullmatch(pattern, text)) and math.isfinite(float(text))


def round_to_six_places(number):
    return (
        math.copysign(math.floor(abs(number) * 10**6 + Fraction(1, 2)) / 10**6, number)
        + 0.0
    )


def parse_observation_values(*bodies):
    """Parse complete data file rows into exact values, grouped by series, year and period."""
    values = defaultdict(list)
    for body in bodies:
        for line in body.decode(errors="replace").split("\n")[1:]:
            fields = [field.strip() for field in line.split("\t")]
            if len(fields) in (4, 5) and not set(fields[:4]) & set(MISSING_TOKENS):
                series_id, year, period, value = fields[:4]
                if is_integer(year) and is_decimal(value):
                    values[series_id, int(year), period].append(Fraction(value))
    return values


def yearly_sums(values):
    sums = defaultdict(Fraction)
    for (series_id, year, period), period_values in values.items():
        if period != "Q05":
            sums[series_id, year] += statistics.mean(period_values)
    return {key: round_to_six_places(total) for key, total in sums.items()}


def find_best_years(values):
    sums = yearly_sums(values)
    max_by_series = defaultdict(lambda: -math.inf)
    for (series_id, _), total in sums.items():
        max_by_series[series_id] = max(max_by_series[series_id], total)
    return [
        (*key, total) for key, total in sums.items() if total == max_by_series[key[0]]
    ]


def read_observation_values(data_dir):
    """Return the exact values of valid observations, grouped by series, year and period."""
    values = defaultdict(list)
    for row in read_rows(data_dir, "observations"):
        series_id, year, period, value = (
            row[c] for c in ("series_id", "year", "period", "value")
        )
        if None not in (series_id, year, period, value) and math.isfinite(value):
            values[series_id.strip(), year, period.strip()].append(
                Fraction(repr(value))
            )
    return values


def parse_csv_files(bodies):
    """Return the CSV files' column names and their rows as dicts, omitting missing values."""
    column_names, rows = set(), []
    for body in bodies:
        header, *records = list(csv.reader(io.StringIO(body.decode(), newline=""))) or [
            []
        ]
        column_names.update(header)
        for record in records:
            if ",".join(record).strip() and len(record) <= len(header):
                fields = zip(header, record)
                rows.append(
                    {
                        name: value
                        for name, value in fields
                        if value not in MISSING_TOKENS
                    }
                )
    return column_names, rows
