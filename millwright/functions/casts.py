"""Safe casts for raw input strings. Invalid values become null instead of failing the job.

Spark's built-in casts are too permissive for a data feed ("4d" as a number, "2025-06" as a date), so each
cast is guarded by a pattern that defines the accepted formats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Non-ISO date formats used in source files. The last one is month-first.
OTHER_DATE_FORMATS = ("yyyy/MM/dd", "yyyyMMdd", "MM/dd/yyyy")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++(\.0)? *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|\z)"


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and an optional ``.0`` suffix."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("long")
    )


def to_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in plain, decimal or scientific notation, such as ``7``, ``7.00`` or ``7e3``.

    Works directly on the digits and exponent to avoid rounding. Values with a nonzero fractional part become null.
    """
    normalized = F.lower(F.trim(text))
    mantissa = F.substring_index(normalized, "e", 1)
    digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    exponent = F.when(
        normalized.contains("e"),
        F.substring_index(normalized, "e", -1).try_cast("double"),
    ).otherwise(0)
    num_zeros = (
        F.length(F.substring_index(mantissa, ".", 1)) + exponent - F.length(digits)
    )
    expanded = F.concat(
        digits,
        F.repeat(F.lit("0"), F.when(num_zeros.between(0, 18), num_zeros).cast("int")),
    )
    parsed = (
        F.when(digits.isin("", "+", "-"), F.lit("0"))
        .otherwise(expanded)
        .try_cast("long")
    )
    return F.coalesce(to_integer(text), F.when(text.rlike(_NUMBER_PATTERN), parsed))


def to_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent. Decimal commas yield null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def to_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring anything after a ``T`` or space so time zones cannot shift it."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN),
        F.substring(F.ltrim(text), 1, 10).try_cast("date"),
    )


def to_lenient_date(
    text: Column, formats: Sequence[str] = OTHER_DATE_FORMATS
) -> Column:
    """Parse an ISO date, falling back to ``formats``, which consist of ``yyyy``, ``MM``, ``dd`` and separators."""
    return F.coalesce(
        to_iso_date(text), *(_to_formatted_date(F.trim(text), fmt) for fmt in formats)
    )


def _to_formatted_date(text: Column, fmt: str) -> Column:
    if sorted(re.findall("y+|M+|d+", fmt)) != ["MM", "dd", "yyyy"]:
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each, unlike {fmt!r}"
        )
    pattern = re.sub("[yMd]", "[0-9]", re.escape(fmt))
    parts = [
        F.substring(text, fmt.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    return F.when(text.rlike(rf"\A{pattern}\z"), to_iso_date(F.concat_ws("-", *parts)))


def to_local_time(text: Column) -> Column:
    """Parse an ISO date and optional time as ``timestamp_ntz``, without time zone conversion."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin("true", "false"), normalized == "true")


_CASTS_BY_TYPE = {
    LongType(): to_integer,
    DoubleType(): to_number,
    DateType(): to_iso_date,
    TimestampNTZType(): to_local_time,
    BooleanType(): to_boolean,
}


def to_declared_type(text: Column, data_type: DataType) -> Column:
    """Cast text to a column's declared type. String columns are returned unchanged."""
    return text if data_type == StringType() else _CASTS_BY_TYPE[data_type](text)
