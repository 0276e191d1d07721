"""Parse JSON record members with arbitrary names and types.

When parsing values as strings, Spark cannot distinguish the string "1" from the number 1, and it
rounds long numbers. To avoid this, every string and number is first rewritten as a type-tagged
string: `"a"` becomes `"~a"`, and `1.50` becomes `"1.50~"`. Member names are tagged as strings too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from statmirror.functions.envelope import is_json_object
from statmirror.functions.numbers import parse_bigint
from statmirror.functions.rowwise import deduplicate_by_key, let

_TAG = "~"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_STRING_CONTENT})"|(-?\d[\d.eE+-]*+)'
_TAGGED = rf'("){_TAG}({_STRING_CONTENT}")|"([^"]+){_TAG}"'


def _parse_object_members(tagged_object: Column) -> Column:
    """Return structs of `name` and tagged `value`, sorted by name, keeping the last per name."""
    entries = transform(
        map_entries(from_json(tagged_object, "map<string, string>")),
        lambda entry, pos: struct(
            substr(entry["key"], lit(2)).alias("name"),
            pos.alias("place"),
            entry["value"].alias("value"),
        ),
    )
    return deduplicate_by_key(entries, "name")


def extract_named_arrays(body: Column, fields: Sequence[str]) -> Column:
    """Extract the top-level arrays named in `fields` as structs of `field` and `elements`.

    Each element is an array of its members' `name` and tagged `value`, or null if the element is
    not an object. Returns null if the body is not a JSON object.
    """
    tagged = regexp_replace(body, _STRING_OR_NUMBER, f'"$2{_TAG}$1"')
    arrays = F.filter(
        _parse_object_members(when(is_json_object(body), tagged)),
        lambda entry: entry["name"].isin(*fields) & entry["value"].startswith("["),
    )
    return transform(
        arrays,
        lambda entry: struct(
            entry["name"].alias("field"),
            transform(
                from_json(entry["value"], "array<string>"),
                lambda element: when(
                    element.startswith("{"), _parse_object_members(element)
                ),
            ).alias("elements"),
        ),
    )


def _parse_tagged_integer(value: Column) -> Column:
    return parse_bigint(substring_index(value, _TAG, 1))


def get_json_type(value: Column) -> Column:
    """Return the JSON type name of a tagged value.

    One of `null`, `boolean`, `integer` (fits in 64 bits), `number`, `string`, `array` or `object`.
    """
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(_parse_tagged_integer(value).isNotNull(), "integer")
        .otherwise("number")
    )


def to_scalar_text(value: Column) -> Column:
    """Convert a tagged string, integer or boolean to plain text; other types become null."""
    return (
        when(value.startswith(_TAG), substr(value, lit(2)))
        .when(value.isin("true", "false"), value)
        .otherwise(_parse_tagged_integer(value).cast("string"))
    )


def to_json_text(value: Column) -> Column:
    """Serialize a tagged value back to JSON, preserving the original number literals."""
    quoted = regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")
    tagged = when(value.startswith(_TAG) | value.endswith(_TAG), quoted).otherwise(
        value
    )
    return coalesce(regexp_replace(tagged, _TAGGED, "$1$2$3"), lit("null"))


def get_typed_member(element: Column, name: str, data_type: DataType) -> Column:
    """Parse the named member as `data_type`, or return null if it is missing or incompatible."""
    value = get(F.filter(element, lambda entry: entry["name"] == name), 0)["value"]
    wrapped = let(value, lambda v: concat(lit('{"v":'), to_json_text(v), lit("}")))
    return from_json(wrapped, StructType([StructField("v", data_type)]))["v"]


def parse_typed_records(body: Column, field: str, schema: StructType | str) -> Column:
    """Parse the array `field` into structs of `schema`. An invalid member doesn't affect others."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return transform(
        get(extract_named_arrays(body, [field]), 0)["elements"],
        lambda element: struct(
            *(
                get_typed_member(element, f.name, f.dataType).alias(f.name)
                for f in schema
            )
        ),
    )
