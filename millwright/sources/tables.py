"""Read declared tables from a data directory containing one ``<table>.parquet`` per table.

Pass ``catalog:<namespace>`` in place of a data directory to read the tables from that catalog namespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.schema.declaration import TableSpec
from millwright.schema.tables import STAGING_TABLES

Tables = Mapping[str, DataFrame]

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(
            f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}"
        ).select(*table.column_names)
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four staging tables, keyed by table name."""
    return {table.name: read_table(spark, data_dir, table) for table in STAGING_TABLES}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report. Uses Arrow to bypass Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_small_dataframe(spark, [], table.schema.toDDL())
