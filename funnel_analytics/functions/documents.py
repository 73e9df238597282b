"""Strict JSON parsing for documents with fixed or dynamic schemas.

Spark's VARIANT type is avoided on purpose: it decodes text with the JVM's default charset, which
corrupts non-ASCII characters on a Java 17 executor without a UTF-8 locale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from funnel_analytics.functions.planning import prevent_inlining

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_unread",
}

# Map a JSON value's first character to its type; any other character indicates a number.
_JSON_START_CHARS = '{["tfn'
_JSON_TYPES = ["number", "object", "array", "string", "boolean", "boolean", "null"]

# Matches the rest of a JSON string after its opening quote.
_STRING_END_PATTERN = r'((?:[^"\\]++|\\.)*+")'
# Matches JSON text up to and including the next bracket outside a string. The \G anchor prevents
# repeated scans of the text after the last bracket.
_NEXT_BRACKET_PATTERN = r'\G(?:[^"\[\]{}]++|"' + _STRING_END_PATTERN + r")*+[\[\]{}]"


def with_json_type(df: DataFrame) -> DataFrame:
    """Add the `json_type` of `body`, which is null unless the body is exactly one JSON value.

    Spark's parser ignores content after the first value. To detect it, the body is embedded as both
    an array element and an object value, followed by its hash. Only a single JSON value is valid in
    both positions, so the parser reaches the hash only if the body is valid.
    """
    checksum = F.xxhash64("body").cast("string")
    body_parts = F.lit('{"a":['), "body", F.lit('],"b":'), "body"
    envelope = F.concat(*body_parts, F.lit(',"seal":"'), checksum, F.lit('"}'))
    is_json = parse_json_strict(envelope, "seal string")["seal"] == checksum
    first_char = F.regexp_extract("body", r"\S", 0)
    return df.withColumn(
        "_opening", prevent_inlining(F.when(is_json, first_char))
    ).select(*df.columns, _infer_json_type(F.col("_opening")).alias("json_type"))


def with_document(df: DataFrame, schema: DataType) -> DataFrame:
    """Add `json_type` and parse `body` with `schema` into `document`; mistyped fields are null."""
    document = F.when(F.isnotnull("json_type"), parse_json_strict("body", schema))
    return with_json_type(df).withColumn("document", prevent_inlining(document))


def parse_json_strict(text: Column | str, schema: DataType | str) -> Column:
    """Parse JSON with `from_json`, rejecting non-standard syntax. String fields accept any value."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_top_levels(text: Column, schema: str, levels: int) -> Column:
    """Parse valid JSON of any depth with a schema that uses strings below its first `levels`.

    Spark cannot return a value as text if it is nested more than 1,000 levels deep. In that case,
    the nested values are converted to strings and the document is parsed again.
    """

    def with_fallback(parsed: Column) -> Column:
        reparsed = parse_json_strict(_stringify_nested_json(text, levels), schema)
        return F.when(parsed["_unread"].isNull(), parsed["value"]).otherwise(reparsed)

    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.transform(
        F.array(parse_json_strict(wrapped, f"value {schema}, _unread string")),
        with_fallback,
    )[0]


def to_json_string(text: Column) -> Column:
    """Encode text as a quoted and escaped JSON string."""
    json_array = F.to_json(F.array(text))
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)


def keys_of(text: Column) -> Column:
    """Return the top-level keys of a valid JSON object, regardless of nesting depth."""
    members = parse_json_top_levels(text, "map<string,string>", levels=1)
    return F.coalesce(F.json_object_keys(text), F.map_keys(members))


def is_object() -> Column:
    """Check whether the body is a JSON object; never returns null."""
    return F.col("json_type").eqNullSafe("object")


def is_object_array(objects: Column | None = None) -> Column:
    """Check whether the body is an array of only objects. Pass `objects` if already parsed."""
    objects = (
        parse_json_strict("body", "array<struct<>>") if objects is None else objects
    )
    only_objects = F.forall(objects, lambda element: element.isNotNull())
    return F.col("json_type").eqNullSafe("array") & only_objects.eqNullSafe(True)


def is_object_or_null(path: str) -> Column:
    """Check whether a field declared as a struct in `document` is an object, JSON null or absent."""
    return (
        F.isnotnull(f"document.{path}")
        | F.get_json_object("body", f"$.{path}").isNull()
    )


def parse_object_array(path: str, element_schema: DataType) -> Column:
    """Return the array of objects at `path` in `document`, with null for non-object elements.

    Spark nulls the whole array if any element is not an object. Only in that case are the elements
    parsed individually.
    """
    raw_elements = parse_json_strict(
        F.get_json_object("body", f"$.{path}"), "array<string>"
    )

    def parse_element(text: Column) -> Column:
        return F.when(text.startswith("{"), parse_json_strict(text, element_schema))

    return F.coalesce(f"document.{path}", F.transform(raw_elements, parse_element))


def has_key(field: str, key: str) -> Column:
    """Check whether the object in the body's top-level `field` has `key`, even with a null value."""
    body = F.when(is_object(), F.col("body"))
    members = parse_json_top_levels(
        body, f"struct<{field} map<string,string>>", levels=2
    )[field]
    return F.map_contains_key(members, key)


def parse_object_members(json_array: Column) -> Column:
    """Parse a valid JSON array of objects into one array of `(key, type, text)` per object.

    `text` is the content of a string, null for a JSON null, and the JSON text of any other value.
    Spark returns the same text for the string "1" and the number 1, so every string is first
    prefixed with an extra quote, which is removed after the type has been inferred.
    """

    def parse_member(entry: Column) -> Column:
        value = entry["value"]
        first_char = F.coalesce(F.substring(value, 1, 1), F.lit("n"))
        text = (
            F.when(first_char == '"', F.substr(value, F.lit(2)))
            .when(
                value.contains('"'),
                F.regexp_replace(value, r'"\\"' + _STRING_END_PATTERN, '"$1'),
            )
            .otherwise(value)
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            _infer_json_type(first_char).alias("type"),
            text.alias("text"),
        )

    prefixed_json = F.regexp_replace(json_array, '"' + _STRING_END_PATTERN, r'"\\"$1')
    parsed = parse_json_top_levels(prefixed_json, "array<map<string,string>>", levels=2)
    return F.transform(
        parsed, lambda members: F.transform(F.map_entries(members), parse_member)
    )


def _stringify_nested_json(text: Column, levels: int) -> Column:
    """Convert each array or object nested `levels` deep in valid JSON text to a JSON string."""

    def scan_token(acc: Column, token: Column) -> Column:
        is_opening = F.right(token, F.lit(1)).isin("[", "{").cast("int")
        depth = acc["depth"] + 2 * is_opening - 1
        end = acc["end"] + F.octet_length(token)
        is_boundary = F.least(depth, acc["depth"]) == levels
        offsets = F.when(
            is_boundary, F.array_append(acc["cuts"], end - is_opening)
        ).otherwise(acc["cuts"])
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def stringify(json_text: Column) -> Column:
        def slice_bytes(start: Column, stop: Column) -> Column:
            return F.substring(json_text.cast("binary"), start + 1, stop - start).cast(
                "string"
            )

        def quote_if_nested(segment: Column, index: Column) -> Column:
            return F.when(index % 2 == 1, to_json_string(segment)).otherwise(segment)

        def join_segments(acc: Column) -> Column:
            bounds = F.array_prepend(acc["cuts"], 0), F.array_append(
                acc["cuts"], acc["end"]
            )
            return F.array_join(
                F.transform(F.zip_with(*bounds, slice_bytes), quote_if_nested), ""
            )

        initial_state = F.expr(
            "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
        )
        tokens = F.regexp_extract_all(json_text, F.lit(_NEXT_BRACKET_PATTERN), 0)
        return F.aggregate(tokens, initial_state, scan_token, join_segments)

    return F.transform(F.array(text), stringify)[0]


def _infer_json_type(first_char: Column) -> Column:
    return F.get(F.lit(_JSON_TYPES), F.position(first_char, F.lit(_JSON_START_CHARS)))
