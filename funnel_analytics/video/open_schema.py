"""Schema inference and flattening for JSON records whose fields are not known in advance.

Each record is stored as `fields`, an array of `(key, type, text)`. A single aggregation infers the
keys and types, so building the wide table is a plain projection with no pivot or shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import to_json_string, parse_object_members
from funnel_analytics.functions.times import parse_iso_timestamp

# Fail on more distinct fields than Spark can plan for, which means a source is using IDs as keys.
MAX_FIELDS = 100_000

# Integer size classes, each mapped to the narrowest Spark type that holds it exactly.
_INTEGER_TYPES = {
    "small": "bigint",
    "long": "bigint",
    "decimal": "decimal(38,0)",
    "huge": "string",
}
_MAX_EXACT_DOUBLE_INT = 2**53


def field(name: str) -> Column:
    """Return the named entry of `fields`, with its `type` and `text`, or null if it is missing."""
    return F.get("fields", (F.array_position("fields.key", name) - 1).cast("int"))


def extract_number(member: Column) -> Column:
    """Return a field's value if it is a JSON number, else null. Quoted numbers count as strings."""
    return F.when(member["type"] == "number", member["text"].try_cast("double"))


def extract_json(member: Column) -> Column:
    """Return a field's value as a JSON string, or null for a JSON null."""
    return F.when(member["type"] == "string", to_json_string(member["text"])).otherwise(
        member["text"]
    )


def distinct_fields(members: Column) -> Column:
    """Deduplicate object members by key, keeping the last occurrence."""
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), member["key"]) == F.size(keys) - index

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )


def flatten_fields(members: Column) -> Column:
    """Flatten nested objects of any depth into members with dot-separated keys.

    Arrays are kept intact and empty objects are dropped. Objects are expanded one level at a time,
    so the cost per record is O(length * depth).
    """

    def expand_member(member: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField(
                "key", F.concat(member["key"], F.lit("."), child["key"])
            )

        children = parse_object_members(
            F.concat(F.lit("["), member["text"], F.lit("]"))
        )[0]
        expanded = F.when(member["type"] == "object", F.transform(children, prefix_key))
        return expanded.otherwise(F.array(member))

    def flatten_one_level(acc: Column, _depth: Column) -> Column:
        has_nested = F.array_contains(acc["type"], "object")
        return F.when(has_nested, F.flatten(F.transform(acc, expand_member))).otherwise(
            acc
        )

    # The number of opening braces is an upper bound on the nesting depth.
    max_depth = F.regexp_count(F.concat_ws("", members["text"]), F.lit(r"\{"))
    iterations = F.array_repeat(F.lit(0), max_depth)
    return F.aggregate(iterations, members, flatten_one_level, distinct_fields)


def expand_fields_to_columns(
    records: DataFrame, keep_columns: Sequence[str], times: Collection[str] = ()
) -> DataFrame:
    """Return one column per field, followed by `keep_columns`, which override same-named fields.

    Fields named in `times` are parsed as timestamps. Nested values (which Parquet cannot store when
    empty) and mixed-type fields become strings. Integers never lose precision.
    """
    field_types = (
        _infer_field_types(records, keep_columns).limit(MAX_FIELDS + 1).collect()
    )
    if len(field_types) > MAX_FIELDS:
        raise ValueError(f"the records have more than {MAX_FIELDS:,} distinct fields")
    used_names = {name.lower() for name in keep_columns}
    columns = []
    for name, value_types in sorted(field_types):
        text = F.try_element_at("texts", F.lit(name))
        value = (
            parse_iso_timestamp(text)
            if name in times
            else text.try_cast(_resolve_column_type(set(value_types)))
        )
        columns.append(value.alias(_unique_column_name(name, used_names)))
    text_by_key = F.map_from_arrays("fields.key", "fields.text")
    return records.withColumn("texts", text_by_key).select(*columns, *keep_columns)


def _infer_field_types(records: DataFrame, excluded_keys: Sequence[str]) -> DataFrame:
    """Return each field's key and the set of value types observed for it."""
    text = F.col("text")
    value_type = (
        F.when((F.col("type") != "number") | ~text.rlike(r"\A-?\d+\z"), F.col("type"))
        .when(
            text.try_cast("bigint").between(
                -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
            ),
            "small",
        )
        .when(text.try_cast("bigint").isNotNull(), "long")
        .when(text.try_cast("decimal(38,0)").isNotNull(), "decimal")
        .otherwise("huge")
    )
    return (
        records.select(F.inline("fields"))
        .filter(~F.col("key").isin(list(excluded_keys)))
        .select("key", value_type.alias("kind"))
        .distinct()
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _resolve_column_type(value_types: set[str]) -> str:
    value_types = value_types - {"null"}
    if value_types and value_types <= _INTEGER_TYPES.keys():
        return [
            spark_type
            for size_class, spark_type in _INTEGER_TYPES.items()
            if size_class in value_types
        ][-1]
    if value_types and value_types <= {"small", "number"}:
        return "double"
    return "boolean" if value_types == {"boolean"} else "string"


def _unique_column_name(name: str, used_names: set[str]) -> str:
    """Append underscores until `name` is unique. Unlike JSON keys, column names ignore case."""
    while not name or name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name
