"""Flatten JSON arrays in API responses into DataFrames without requiring a predefined schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, inline, inline_outer, posexplode, when
from pyspark.sql.types import DataType, StructType

from statmirror.functions.members import (
    to_json_text,
    get_json_type,
    extract_named_arrays,
    to_scalar_text,
    get_typed_member,
)
from statmirror.operators.frames import ColumnLabels

ELEMENT_KEY = ("response_id", "pos")


def explode_array_elements(responses_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode the arrays named in `fields` into one row per `element`, with `field` and `pos`."""
    arrays_df = responses_df.select(
        "response_id", inline_outer(extract_named_arrays(col("body"), fields))
    )
    elements_df = arrays_df.select("response_id", "field", posexplode("elements"))
    return elements_df.withColumn("pos", col("pos").cast("long")).withColumnRenamed(
        "col", "element"
    )


def explode_members(elements_df: DataFrame) -> DataFrame:
    """Explode JSON object elements into one row per `member`, with `kind`, `text` and `json`."""
    value = col("value")
    return elements_df.select("response_id", "field", "pos", inline("element")).select(
        "response_id",
        "field",
        "pos",
        col("name").alias("member"),
        get_json_type(value).alias("kind"),
        to_scalar_text(value).alias("text"),
        to_json_text(value).alias("json"),
    )


def _infer_member_types(elements_df: DataFrame) -> Iterator[tuple[str, DataType]]:
    """Return each member's name and the narrowest data type that fits all its values."""

    def has_only_types(*json_types: str) -> Column:
        return bool_and(col("kind").isin("null", *json_types))

    inferred_type = (
        when(has_only_types("string"), "string")
        .when(has_only_types("integer"), "bigint")
        .when(has_only_types("integer", "number"), "double")
        .when(has_only_types("boolean"), "boolean")
        .otherwise("string")
    )
    types_df = (
        explode_members(elements_df)
        .groupBy("member")
        .agg(inferred_type)
        .orderBy("member")
    )
    return (
        (name, DataType.fromDDL(type_name))
        for name, type_name in types_df.toLocalIterator()
    )


def build_member_columns(
    elements_df: DataFrame, schema: StructType | str | None
) -> Iterator[Column]:
    """Yield a typed column for each field in `schema`, inferring the schema if it is None."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    member_types = (
        _infer_member_types(elements_df)
        if schema is None
        else ((f.name, f.dataType) for f in schema)
    )
    labels = ColumnLabels(ELEMENT_KEY)
    for name, data_type in member_types:
        yield get_typed_member(col("element"), name, data_type).alias(
            labels.claim(name)
        )
