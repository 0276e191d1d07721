"""The population API's JSON answer: `{"data": [{"ID Year": 2020, "Population": 190}, ...]}`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from statmirror.functions.rowwise import deduplicate_by_key, let

RECORDS_FIELD = "data"

_END_SENTINEL = "end of body"
_RECORD_SCHEMA = "`ID Year` variant, `Population` variant"
_ESCAPES = r'\\\\|\\"|\\u0022'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _mask_escaped_quotes(body: Column) -> Column:
    """Mask escaped quotes and backslashes so a string containing JSON isn't parsed as a record."""
    return when(body.contains("\\"), regexp_replace(body, _ESCAPES, "_")).otherwise(
        body
    )


def _parse_json_object(body: Column, *fields: StructField) -> Column:
    """Parse the given fields into a struct, or return null if the body is not a JSON object.

    Spark's parser ignores trailing text after the closing brace. To detect it, the body is parsed
    as the first of two array elements and is valid only if the second is the expected sentinel.
    """
    sentinel = xxhash64(body)
    suffix = format_string(f',{{"{_END_SENTINEL}":%d}}]', sentinel)
    schema = ArrayType(StructType([*fields, StructField(_END_SENTINEL, LongType())]))
    return let(
        from_json(
            concat(lit("["), _mask_escaped_quotes(body), suffix), schema, _STRICT_JSON
        ),
        lambda parsed: when(get(parsed, 1)[_END_SENTINEL] == sentinel, get(parsed, 0)),
    )


def is_json_object(body: Column) -> Column:
    """Check whether the body is a single valid JSON object with no trailing content."""
    return _parse_json_object(body).isNotNull()


def parse_envelope(body: Column, field: str = RECORDS_FIELD) -> Column:
    """Parse the body into a struct whose `field` holds the record array, if present.

    Returns null if the body is not a JSON object. Records are kept as strings and parsed
    individually, so a malformed record doesn't affect the others.
    """
    return _parse_json_object(body, StructField(field, ArrayType(StringType())))


def _variant_to_bigint(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def extract_envelope_records(envelope: Column, field: str = RECORDS_FIELD) -> Column:
    """Return (`pos`, `year`, `population`) structs in order, or null if there is no record array.

    A year or population is null unless it is a 64-bit JSON integer.
    """
    return transform(
        transform(
            envelope[field], lambda text: from_json(text, _RECORD_SCHEMA, _STRICT_JSON)
        ),
        lambda record, pos: struct(
            pos.cast("bigint").alias("pos"),
            _variant_to_bigint(record["ID Year"]).alias("year"),
            _variant_to_bigint(record["Population"]).alias("population"),
        ),
    )


def parse_records(body: Column, field: str = RECORDS_FIELD) -> Column:
    """Parse a response body into an array of records."""
    return extract_envelope_records(parse_envelope(body, field), field)


def parse_yearly_population(body: Column) -> Column:
    """Return the first valid (`year`, `population`) struct for each year, oldest year first."""
    valid_records = F.filter(
        parse_records(body),
        lambda r: r["year"].isNotNull() & r["population"].isNotNull(),
    )
    ranked_records = transform(
        valid_records,
        lambda r: struct(
            r["year"].alias("year"),
            (-r["pos"]).alias("priority"),
            r["population"].alias("population"),
        ),
    )
    return transform(
        deduplicate_by_key(ranked_records, "year"), lambda r: r.dropFields("priority")
    )
