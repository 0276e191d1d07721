"""Jobs that ingest mirrored files and API responses into typed tables.

Each job fully overwrites its output table, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline_outer,
    isnotnull,
    isnull,
    size,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from statmirror.defaults import ALL_SUFFIXES, DEFAULT_SUFFIXES, FileSuffixes
from statmirror.functions.envelope import parse_records
from statmirror.functions.objects import byte_count, has_suffix, is_object, strip_suffix
from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.operators.joins import materialize_and_join
from statmirror.operators.observations import OBSERVATION_KEY
from statmirror.operators.quality import count_lines
from statmirror.operators.releases import compute_edition_means
from statmirror.sources import api_members, extracts
from statmirror.sources.code_lists import unpivot_code_lists, read_series_titles
from statmirror.sources.data_files import (
    QUARANTINE,
    ROWS,
    select_data_files,
    ingest_files,
)
from statmirror.sources.publisher import status_is_ok
from statmirror.sources.reports import publish, publish_wide
from statmirror.sources.tables import read_table
from statmirror.sources.workspace import materialize, get_run_folder


def ingest_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endings: FileSuffixes = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Load all mirrored data files into one typed table with whitespace trimmed.

    Over-long lines are quarantined, and `unreadable_numbers` counts the non-numeric years and
    values in each file.
    """
    output_dir = get_run_folder(spark, output_dir)
    files_df = select_data_files(read_table(spark, data_dir, "stored_objects"), endings)
    ingest_result = ingest_files(files_df, output_dir, "observations")
    error_counts_df = count_lines(ingest_result).select(
        "file", "bad_years", "bad_values"
    )
    publish(error_counts_df, output_dir, "unreadable_numbers")
    return ingest_result.rows


def build_full_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endings: FileSuffixes = ALL_SUFFIXES,
) -> DataFrame:
    """Combine each dataset's history file, current file and catalog into full-length series.

    Each observation is the mean of its rows in the current file, falling back to the history file;
    `source` records which was used. Over-long lines are quarantined in `full_history_lines`.
    """
    output_dir = get_run_folder(spark, output_dir)
    objects_df = read_table(spark, data_dir, "stored_objects")
    file = col("file")
    parsed_df = ingest_files(
        select_data_files(objects_df, endings), output_dir, "full_history_lines"
    ).rows
    parsed_df = parsed_df.withColumn(
        "dataset", strip_suffix(file, [*endings.current, *endings.history])
    )
    means_df = compute_edition_means(
        parsed_df, "dataset", has_suffix(file, endings.current)
    )
    with_titles_df = materialize_and_join(
        means_df,
        read_series_titles(objects_df, endings.catalog),
        ["dataset", "series_id"],
    )
    history_df = with_titles_df.select(
        "dataset",
        *OBSERVATION_KEY,
        coalesce("new_value", "old_value").alias("value"),
        when(isnull("new_value"), "history").otherwise("current").alias("source"),
        "title",
    )
    return publish(history_df, output_dir, "full_history")


def ingest_api_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = ("data", "about"),
    schema: StructType | str | None = None,
) -> DataFrame:
    """Return every member of the records in the API response arrays, regardless of name or type.

    Each array is also published as `api_<field>`, with one row per element. Its columns come from
    `schema` if given, otherwise from all members found. A member that does not match its type
    becomes null without affecting the others.
    """
    output_dir = get_run_folder(spark, output_dir)
    responses_df = read_table(spark, data_dir, "api_responses").filter(status_is_ok())
    elements_df = materialize(api_members.explode_array_elements(responses_df, fields))
    for field in fields:
        field_df = elements_df.filter(col("field") == field)
        table_name = f"api_{quote(field, safe='')}"
        member_cols = api_members.build_member_columns(field_df, schema)
        publish_wide(
            field_df, api_members.ELEMENT_KEY, member_cols, output_dir, table_name
        )
    return api_members.explode_members(elements_df)


def ingest_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all API responses into a table of records, preserving each record's position.

    Responses with status 200 but no parseable record array are quarantined.
    """
    responses_df = read_table(spark, data_dir, "api_responses").filter(status_is_ok())
    is_malformed = isnull("records")
    flattened_df = (
        responses_df.select(
            "*", with_pushdown_barrier(parse_records(col("body")).alias("records"))
        )
        .filter(is_malformed | (size("records") > 0))
        .select(
            "response_id",
            "endpoint",
            when(is_malformed, col("body")).alias("body"),
            when(is_malformed, QUARANTINE).otherwise(ROWS).alias("part"),
            inline_outer("records"),
        )
    )
    published_df = publish(
        flattened_df, output_dir, "population_records", split_by="part"
    )
    return published_df.filter(col("part") == ROWS).drop("body", "part")


def read_objects_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every mirrored object verbatim as UTF-8 text; `text` is null for invalid UTF-8."""
    objects_df = read_table(spark, data_dir, "stored_objects").filter(
        is_object(col("key"))
    )
    return objects_df.withColumn(
        "text", try_validate_utf8(col("body").cast("string"))
    ).select(
        "key",
        byte_count(col("body")).alias("bytes"),
        isnotnull("text").alias("is_utf8"),
        "text",
    )


def read_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mirrored CSV extracts as one typed table and return the inferred schema."""
    output_dir = get_run_folder(spark, output_dir)
    records_df = materialize(
        extracts.extract_records(read_table(spark, data_dir, "stored_objects"))
    )
    schema_df = publish(
        extracts.infer_columns(records_df), output_dir, "extract_columns"
    )
    data_df = records_df.filter(isnotnull("cells"))
    typed_cols = extracts.build_typed_columns(schema_df)
    publish_wide(data_df, [extracts.RECORD_ID], typed_cols, output_dir, "extracts")
    return schema_df


def read_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mirrored code lists as one lookup table with trimmed names and cells."""
    lookup_df = unpivot_code_lists(read_table(spark, data_dir, "stored_objects"))
    return publish(lookup_df, output_dir, "code_lists")
