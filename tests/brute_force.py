"""Pure-Python, file-by-file reference implementation of the file validation rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from millwright.schema.declaration import TableSpec
from millwright.schema.tables import LANDING_FILES, STAGING_TABLES
from tests.awkward import RAW_PREFIX, STORE_URI
from tests.support import read_stored_rows


class Number(str):
    """A JSON number preserved as its source text."""


def waiting_files(data_dir: str) -> list[tuple[TableSpec, dict]]:
    """Return a (table spec, file) pair for each file pending ingestion."""
    return [
        (spec, file)
        for file in read_stored_rows(data_dir, LANDING_FILES)
        for spec in STAGING_TABLES
        if file["name"].startswith(f"{RAW_PREFIX}{spec.name}/")
        and not file["name"].endswith("/")
    ]


def archived_files(data_dir: str) -> Iterator[tuple[dict, str, datetime]]:
    """Yield each archived file with the original source URI and archive timestamp parsed from its name."""
    for file in read_stored_rows(data_dir, LANDING_FILES):
        match = re.fullmatch(
            r"processed/(.*)_(\d{8}T\d{6})\.([^.]*)", file["name"], re.DOTALL
        )
        try:
            archived_ts = datetime.strptime(
                match[2] if match else "", "%Y%m%dT%H%M%S"
            ).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        yield file, f"{STORE_URI}raw/{match[1]}.{match[3]}", archived_ts


def accepted_rows(data_dir: str, table: TableSpec) -> list[dict]:
    """Return the typed records from all of a table's accepted files."""
    return [
        row
        for spec, file in waiting_files(data_dir)
        if spec == table
        for row in load(file, spec) or ()
    ]


def parse(file: dict) -> list[dict] | None:
    """Parse a file as NDJSON or a JSON array of objects. Return None if its content or extension is invalid."""

    def decode(text: str):
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=int
        )

    try:
        text = file["content"].decode("utf-8")
        if text.lstrip(" \t\r\n").startswith("{"):
            records = [decode(line) for line in text.split("\n") if line.strip(" \t\r")]
        else:
            records = decode(text)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (
        records
        if is_valid and file["name"].lower().endswith((".json", ".ndjson"))
        else None
    )


def load(file: dict, spec: TableSpec) -> list[dict] | None:
    """Return a file's typed records under the strict policy, or None if the file is rejected."""
    records = parse(file)
    if records is None or any(
        set(record) - set(spec.column_names) for record in records
    ):
        return None
    try:
        rows = [
            {c.name: _convert(record.get(c.name), c.data_type) for c in spec.columns}
            for record in records
        ]
    except (ValueError, ArithmeticError):
        return None
    return (
        None
        if any(row[c.name] is None for row in rows for c in spec.columns if c.required)
        else rows
    )


def _convert(value, data_type: DataType):
    if value is None:
        return None
    if data_type == DateType():
        return _date(value)
    if data_type == StringType() and isinstance(value, bool):
        return json.dumps(value)
    if not isinstance(value, str):
        raise ValueError(value)
    if data_type == StringType():
        return "".join(value)
    number = Decimal(value)
    if data_type == DoubleType() and math.isfinite(number):
        return float(number)
    if data_type == LongType() and number == int(number) and -(2**63) <= number < 2**63:
        return int(number)
    raise ValueError(value)


def _date(value) -> date | None:
    match = isinstance(value, str) and re.match(r" *(\d{4}-\d\d-\d\d)([T ]|\Z)", value)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
