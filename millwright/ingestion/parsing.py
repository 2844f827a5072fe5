"""Strict parsing of JSON source files, either newline-delimited (NDJSON) or a single array of objects.

Spark's JSON reader is too permissive for an audited load. It drops undeclared keys, ignores content after the first
value, and returns only one record for an NDJSON file read in multiline mode. This module instead parses the text
into maps of untyped values and reports each parse error as a ``problem`` with its location in the file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reads listed objects into chunks: FileStore.read for files, or as_pieces for a snapshot table.
Reader = Callable[[DataFrame], DataFrame]

NDJSON = "ndjson"
ARRAY = "array"
BAD_EXTENSION = "bad_extension"
UNREADABLE = "unreadable"
BAD_ENCODING = "bad_encoding"
EMPTY = "empty"
RECORD_PROBLEM_RANK = 3

_REJECTION_REASONS = {
    BAD_EXTENSION: "the name does not end in .json or .ndjson",
    BAD_ENCODING: "the content is not valid UTF-8",
    EMPTY: "the file is blank",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# From the end of the previous match, captures everything before the next string or number value, then that value.
_NEXT_VALUE_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+)(?:"({_STRING_BODY_PATTERN})"|((?>{_JSON_NUMBER_PATTERN}))(?!\s*+:))'
# Prepended to strings and appended to numbers so that both can be parsed as strings without losing the original
# JSON type or any numeric precision.
_TYPE_MARKER = "'"


def has_json_extension(name: Column) -> Column:
    return name.rlike(r"(?i)\.(nd)?json\z")


def read_json(files_df: DataFrame, read_chunks: Reader) -> DataFrame:
    """Read files with a JSON extension into chunks. Other files are not opened and get one row with null content."""
    is_json = has_json_extension(F.col("name"))
    return read_chunks(files_df.filter(is_json)).unionByName(
        files_df.filter(~is_json).select("name"), allowMissingColumns=True
    )


def classify_json_chunk() -> Column:
    """Return a chunk's rejection code, or else its JSON layout, detected from the content rather than the extension."""
    return (
        F.when(~has_json_extension(F.col("name")), BAD_EXTENSION)
        .when(F.col("read_error").isNotNull(), UNREADABLE)
        .when(~F.is_valid_utf8(F.col("content").cast("string")), BAD_ENCODING)
        .when(F.col("opening") == F.lit(b""), EMPTY)
        .when(F.col("opening") == F.lit(b"{"), NDJSON)
        .otherwise(ARRAY)
    )


def parse_json_records(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks into one row per record with its raw ``keys`` and ``values``. Each chunk yields at least one row.

    Placeholder rows have null keys. ``problem`` is set wherever the file is malformed, and ``layout`` is the chunk's
    classification. ``number`` is the 1-based line or element number relative to the chunk's ``offset``, or null for
    file-level errors. Read values with :func:`json_value_text` and :func:`json_value_type`.
    """
    layout, text = F.col("layout"), F.col("text")
    is_ndjson = layout == NDJSON
    is_array = layout == ARRAY
    classified_df = chunks_df.withColumn("layout", classify_json_chunk())
    content = F.col("content").cast("string")
    documents = F.when(is_ndjson, F.split(content, "\n")).when(
        is_array, F.array(content)
    )
    metadata_columns = ["name", "offset", "layout", "read_error"]
    lines_df = classified_df.select(
        *metadata_columns, F.posexplode_outer(documents).alias("line", "text")
    )

    # Parse each NDJSON line as an array too: a blank line yields no elements and a valid line yields exactly one.
    array_text = F.when(is_ndjson, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )
    parsed_df = _parse_array_of_objects(lines_df.withColumn("text", array_text))
    is_malformed = F.isnull("objects") | (is_ndjson & (F.size("objects") > 1))
    elements = F.posexplode_outer("objects").alias("element", "record")
    records_df = parsed_df.withColumn("malformed", is_malformed).select(
        *metadata_columns, "line", "malformed", elements
    )

    error_message = F.coalesce(
        *(
            F.when(layout == code, reason)
            for code, reason in _REJECTION_REASONS.items()
        ),
        "read_error",
        F.when(
            F.col("malformed") & is_array,
            "the content is not exactly one JSON array of objects",
        ),
        F.when(
            F.col("malformed") | (F.isnotnull("element") & F.isnull("record")),
            "not exactly one JSON object",
        ),
    )
    return records_df.select(
        "name",
        "layout",
        "offset",
        (F.when(is_ndjson, F.col("line")).otherwise(F.col("element")) + 1).alias(
            "number"
        ),
        F.map_keys("record").alias("keys"),
        F.map_values("record").alias("values"),
        error_message.alias("problem"),
    )


def value_of(key: Column) -> Column:
    """Return the last value for ``key`` in a :func:`parse_json_records` row, or null if the key is absent."""
    return F.get(
        "values",
        F.size("values") - F.array_position(F.reverse("keys"), key).cast("int"),
    )


def json_value_text(value: Column) -> Column:
    """Return a parsed value without its type marker: strings unescaped, other values as written in the source."""
    text = F.substr(value, F.lit(2))
    number = F.substring_index(value, _TYPE_MARKER, 1)
    return (
        F.when(value.startswith(_TYPE_MARKER), text)
        .when(value.endswith(_TYPE_MARKER), number)
        .otherwise(value)
    )


def json_value_type(value: Column) -> Column:
    """Return the type of a parsed value: ``null``, ``text``, ``number`` or ``other``."""
    marked_type = F.when(value.startswith(_TYPE_MARKER), "text").when(
        value.endswith(_TYPE_MARKER), "number"
    )
    return marked_type.when(value.isNull(), "null").otherwise("other")


def is_nested(value: Column) -> Column:
    """Return whether a parsed value is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def place() -> Column:
    """Format ``layout``, ``offset`` and ``number`` as a line or array element location, or null if there is none."""
    unit = F.when(F.col("layout") == NDJSON, "line ").otherwise("element ")
    offset_suffix = F.when(
        F.col("offset") > 0,
        F.concat(F.lit(" from byte "), F.col("offset").cast("string")),
    ).otherwise("")
    return F.concat(unit, F.col("number").cast("string"), offset_suffix)


def precedence() -> Column:
    """Rank a file's errors. A file-level error, ranked below :data:`RECORD_PROBLEM_RANK`, suppresses all later ones."""
    layout = F.col("layout")
    file_level_rank = (
        F.when(layout == UNREADABLE, 0)
        .when(layout == BAD_ENCODING, 1)
        .when(F.isnull("number"), 2)
    )
    return file_level_rank.otherwise(RECORD_PROBLEM_RANK)


def _parse_array_of_objects(df: DataFrame) -> DataFrame:
    """Add ``objects``, which is null unless ``text`` is exactly one JSON array of objects.

    ``from_json`` stops after the first value and silently ignores trailing content. To detect that, append a sentinel
    derived from the text's hash and accept the result only if the parser reached the sentinel.
    """
    marked_text = F.regexp_replace(
        "text", _NEXT_VALUE_PATTERN, f'$1"$3{_TYPE_MARKER}$2"'
    )
    text_with_sentinel = F.concat(
        F.lit("["), marked_text, F.lit(',[{"'), "seal", F.lit('":0}]]')
    )
    parsed_arrays = F.from_json(
        text_with_sentinel, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    reached_sentinel = F.map_contains_key(F.get(F.get("parts", 1), 0), F.col("seal"))
    return (
        df.withColumn("seal", F.xxhash64("text").cast("string"))
        .withColumn("parts", parsed_arrays)
        .withColumn("objects", F.when(reached_sentinel, F.get("parts", 0)))
    )
