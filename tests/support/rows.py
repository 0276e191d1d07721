"""Factory helpers for building input table rows in tests."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from statmirror.defaults import BASE_URL
from statmirror.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

DATE, TIME = "3/4/2021", "9:15 AM"
HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes"

at = datetime.fromisoformat


def make_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is an input table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def make_observation(
    series_id, year, period, value, footnote=None, released="2021-01-05", loaded=None
):
    return (
        series_id,
        year,
        period,
        value,
        footnote,
        at(released),
        at(loaded or released),
    )


def entry(path, size=1, date=DATE, time=TIME):
    return f' {date}  {time}   {size} <A HREF="/pub/time.series/{path}">name</A><br>'


def make_directory_entry(path, date=DATE, time=TIME):
    return entry(path, "&lt;dir&gt;", date, time)


def make_listing_page(
    listing_id, directory, *entries, fetched="2022-01-01", status=200
):
    html = f'<pre><A HREF="/pub/">[To Parent Directory]</A><br><br>{"".join(entries)}</pre>'
    return listing_id, directory, f"{BASE_URL}{directory}/", at(fetched), status, html


def make_origin_file(path, body, status=200, encoding=None):
    return BASE_URL + path, status, encoding, body


def make_stored_object(key, body=b"old", modified="2021-06-01"):
    return key, at(modified), body


def make_manifest_row(file, size="1", date=DATE, time=TIME):
    return file.rpartition("/")[0], file, date, time, size


def make_data_file(*lines, end="\n"):
    return end.join([HEADER, *lines]).encode()


def make_api_body(*pairs):
    return json.dumps(
        {
            "data": [
                {"ID Year": year, "Population": population}
                for year, population in pairs
            ]
        }
    )


def make_api_response(response_id, endpoint, body, fetched="2022-01-01", status=200):
    return (
        response_id,
        endpoint,
        f"https://api.example/{endpoint}",
        at(fetched),
        status,
        body,
    )
