"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.models.queries import int_ordens_servico_enriched
from millwright.registry import sql_statement
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import ALL_TABLES
from tests.awkward import NOON, RAW_PREFIX, as_bytes


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries using the table's schema. Missing columns default to null."""
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def write_data_dir(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    """Write a Parquet file for every table. Tables missing from ``tables`` are written empty."""
    for spec in ALL_TABLES:
        pq.write_table(
            arrow_table(spec, tables.get(spec, ())),
            data_dir / f"{spec.name}.parquet",
            row_group_size=100,
        )
    return str(data_dir)


def upload(
    root: Path, files: Mapping[str, str | bytes], table: str = "ordens_servico"
) -> None:
    """Write files to a table's directory in the landing store at ``root``."""
    for name, content in files.items():
        path = root / RAW_PREFIX / table / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(as_bytes(content))


def landing_objects(
    files: Mapping[str, str | bytes], prefix: str = RAW_PREFIX
) -> list[dict]:
    """Build landing store snapshot rows for the given files."""
    return [
        {"name": prefix + name, "updated_ts": NOON, "content": as_bytes(content)}
        for name, content in files.items()
    ]


def read_stored_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection


def query_enriched_orders(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the current orders and their attributes available as the ``enriched`` CTE."""
    statement = f"WITH enriched AS (FROM ({sql_statement(int_ordens_servico_enriched)})) {query}"
    return connect_duckdb(data_dir).sql(statement).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect a result as dictionaries, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    cells_floats_last = sorted(
        enumerate(row), key=lambda cell: isinstance(cell[1], float)
    )
    return [
        (index, value is not None, 0 if value is None else value)
        for index, value in cells_floats_last
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and float rounding error."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(tuple(row.values())))
        for rows in (actual, expected)
    )
    for got, wanted in zip(*sorted_results, strict=True):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            map(_same_value, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
