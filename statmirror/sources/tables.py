"""The input tables and their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "observations": (
        "series_id string, year bigint, period string, value double, footnote_codes string, "
        "released_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "listing_pages": (
        "listing_id bigint, dir string, url string, snapshot_ts timestamp_ntz, status int, "
        "html string"
    ),
    "origin_files": "url string, status int, content_encoding string, body binary",
    "stored_objects": "key string, last_modified timestamp_ntz, body binary",
    "stored_manifest": "dir string, file string, date string, time string, size_bytes string",
    "api_responses": (
        "response_id bigint, endpoint string, url string, fetched_at timestamp_ntz, status int, "
        "body string"
    ),
    "population_estimates": "year bigint, estimate bigint",
    "census_counts": (
        "count_id bigint, endpoint string, year bigint, published_at timestamp_ntz, "
        "population bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
