"""Classes for declaring table schemas and constraints."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A bound is a number, a date, or a date relative to the as-of date: "today", "-30d", "-1m", "-2y".
Bound = float | date | str

# Spark types for the type names in a declaration file. Any other name (str, text, email, ...) maps to StringType.
TYPE_NAMES = {
    "int_seq": LongType(),
    "int": LongType(),
    "float": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "bool": BooleanType(),
}


@dataclass(frozen=True)
class ForeignKey:
    """The table and column referenced by a foreign key."""

    table: str
    column: str


@dataclass(frozen=True)
class ColumnSpec:
    """A column's data type, description and constraints."""

    name: str
    data_type: DataType
    description: str = ""
    required: bool = True
    primary_key: bool = False
    foreign_key: ForeignKey | None = None
    choices: tuple[str, ...] = ()
    minimum: Bound | None = None
    maximum: Bound | None = None

    @classmethod
    def from_mapping(cls, name: str, config: Mapping[str, Any]) -> ColumnSpec:
        """Build a column spec from a parsed declaration. Key columns are required even when marked nullable."""
        primary_key = bool(config.get("primary_key"))
        foreign_key = (
            ForeignKey(**config["foreign_key"]) if config.get("foreign_key") else None
        )
        return cls(
            name=name,
            data_type=TYPE_NAMES.get(config.get("dtype"), StringType()),
            description=config.get("description", ""),
            required=primary_key
            or foreign_key is not None
            or not config.get("nullable"),
            primary_key=primary_key,
            foreign_key=foreign_key,
            choices=tuple(config.get("choices", ())),
            minimum=config.get("min"),
            maximum=config.get("max"),
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns. ``newest_by`` lists the date columns used to select the latest version per key."""

    name: str
    description: str
    columns: tuple[ColumnSpec, ...]
    newest_by: tuple[str, ...] = ()

    @classmethod
    def from_mapping(cls, name: str, config: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from a parsed YAML or JSON declaration."""
        columns = (
            ColumnSpec.from_mapping(column, options or {})
            for column, options in config["columns"].items()
        )
        return cls(
            name,
            config.get("description", ""),
            tuple(columns),
            tuple(config.get("newest_by", ())),
        )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def keys(self) -> list[str]:
        return [column.name for column in self.columns if column.primary_key]

    @property
    def schema(self) -> StructType:
        """The Spark schema, with column comments. Files cannot enforce NOT NULL, so the loader enforces it."""
        return StructType(
            [
                StructField(c.name, c.data_type, metadata={"comment": c.description})
                for c in self.columns
            ]
        )

    def with_columns(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return TableSpec(
            self.name, self.description, self.columns + columns, self.newest_by
        )


def read_declarations(path: str) -> tuple[TableSpec, ...]:
    """Load table specs from the ``tables`` key of a JSON or YAML file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        document = json.loads(text)
    else:
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "YAML declarations need PyYAML; install it or declare the tables in JSON"
            ) from error
        document = yaml.safe_load(text)
    return tuple(
        TableSpec.from_mapping(name, config)
        for name, config in document["tables"].items()
    )
