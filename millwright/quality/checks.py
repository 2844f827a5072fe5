"""Column-level data quality checks. A check returns its violations, and passes when there are none.

Nulls fail only :class:`NotNull`, so each defect is reported once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.flags import any_of
from millwright.operators.lookup import lookup, materialize_lookup
from millwright.operators.union import union_all
from millwright.schema.declaration import ForeignKey, TableSpec
from millwright.session import run_concurrently
from millwright.sources.scratch import write_with_metrics, temporary_results
from millwright.sources.tables import Tables
from millwright.sources.warehouse import Warehouse

QUALITY_LAYER = "quality"
VIOLATIONS_TABLE = "test_violations"

_CHECK_NAME_SCHEMA = (
    "struct<table_name: string, column_name: string, test_name: string>"
)


@dataclass(frozen=True)
class Check(ABC):
    """An assertion on ``column`` of ``table``."""

    kind: ClassVar[str]
    table: str
    column: str

    def __str__(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""

    def failure_counts(self, tables: Tables) -> DataFrame:
        """Return rows whose ``failures`` sum to the violation count, which can be cheaper than listing violations."""
        return self.violations(tables).select(F.lit(1).alias("failures"))

    def value_counts(self, tables: Tables) -> DataFrame:
        """Count the ``occurrences`` of each non-null value in the column."""
        non_null_df = tables[self.table].filter(F.col(self.column).isNotNull())
        return non_null_df.groupBy(self.column).agg(F.count("*").alias("occurrences"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that each row passes or fails independently, so failing rows can be quarantined."""

    @abstractmethod
    def flag(self, df: DataFrame, flag_col: str, tables: Tables) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for failing rows."""

    def violations(self, tables: Tables) -> DataFrame:
        return (
            self.flag(tables[self.table], "_fails", tables)
            .filter("_fails")
            .drop("_fails")
        )


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Reports one violation per row in which the column is null."""

    kind = "not_null"

    def flag(self, df: DataFrame, flag_col: str, tables: Tables) -> DataFrame:
        return df.withColumn(flag_col, F.col(self.column).isNull())


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Reports one referential integrity violation per row whose foreign key is missing from the parent table.

    Rows are joined to the small set of orphan keys rather than to the parent table, which grows with the data.
    """

    kind = "relationships"
    parent: ForeignKey

    def flag(self, df: DataFrame, flag_col: str, tables: Tables) -> DataFrame:
        orphan_keys_df = materialize_lookup(
            self._unknown_values(df, tables).select(
                self.column, F.lit(True).alias(flag_col)
            )
        )
        return lookup(df, orphan_keys_df, [self.column]).fillna({flag_col: False})

    def failure_counts(self, tables: Tables) -> DataFrame:
        return self._unknown_values(tables[self.table], tables).select(
            F.col("occurrences").alias("failures")
        )

    def _unknown_values(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent.table]
            .select(F.col(self.parent.column).alias(self.column))
            .distinct()
        )
        return self.value_counts({self.table: df}).join(
            parent_keys_df, self.column, "left_anti"
        )


@dataclass(frozen=True)
class Unique(Check):
    """Reports one violation per duplicated value."""

    kind = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return self.value_counts(tables).filter(F.col("occurrences") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one violation per distinct value that is not in ``values``."""

    kind = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables: Tables) -> DataFrame:
        return self.value_counts(tables).filter(~F.col(self.column).isin(*self.values))


def count_failures(checks: Sequence[Check], tables: Tables) -> dict[Check, int]:
    """Count the violations of every check in a single query, without stopping at the first failure.

    Each check reads only its own column. A table's not-null checks share one scan, which skips row groups whose
    statistics show no nulls.
    """
    count_dfs = [
        df.select("_check", F.lit(1).alias("failures"))
        for df in _null_violations(checks, tables)
    ]
    count_dfs += [
        check.failure_counts(tables).withColumn("_check", F.lit(i))
        for i, check in _other_checks(checks)
    ]
    failures = (
        dict(union_all(count_dfs).groupBy("_check").sum("failures").collect())
        if checks
        else {}
    )
    return {check: failures.get(index, 0) for index, check in enumerate(checks)}


def record_failures(
    warehouse: Warehouse, checks: Sequence[Check], tables: Tables
) -> dict[Check, int]:
    """Like :func:`count_failures`, but also replace ``quality.test_violations`` with each violating row as JSON.

    The violations are counted where they are stored, so no check is evaluated twice.
    """
    keys = [(check.table, check.column, check.kind) for check in checks]
    key_col = F.array(*(F.struct(*map(F.lit, key)) for key in keys)).cast(
        f"array<{_CHECK_NAME_SCHEMA}>"
    )[F.col("_check")]

    def serialize_rows(df: DataFrame) -> DataFrame:
        row_json = F.to_json(
            F.struct(*df.drop("_check")), {"ignoreNullFields": "false"}
        )
        return df.select("_check", row_json.alias("violation"))

    def run_check(indexed_check: tuple[int, Check]) -> DataFrame:
        return (
            indexed_check[1]
            .violations(tables)
            .withColumn("_check", F.lit(indexed_check[0]))
        )

    def write(df: DataFrame) -> DataFrame:
        violations_df = df.select(key_col.alias("name"), "violation").select(
            "name.*", "violation"
        )
        description = "The violating rows of each check that failed in the last run."
        return warehouse.replace(
            QUALITY_LAYER, VIOLATIONS_TABLE, violations_df, description
        )

    with temporary_results(warehouse.spark):
        violation_dfs = [
            *_null_violations(checks, tables),
            *run_concurrently(warehouse.spark, run_check, _other_checks(checks)),
        ]
        counts = (
            F.count(F.when(F.col("_check") == index, 1)) for index in range(len(checks))
        )
        return dict(
            zip(
                checks,
                write_with_metrics(
                    union_all(map(serialize_rows, violation_dfs)), counts, write
                )[1],
                strict=True,
            )
        )


def _null_violations(checks: Sequence[Check], tables: Tables) -> Iterator[DataFrame]:
    """Yield each table's not-null violations. A row appears once per failed check, whose index is in ``_check``."""
    for table in dict.fromkeys(
        check.table for check in checks if isinstance(check, NotNull)
    ):
        predicates = {
            i: F.isnull(c.column)
            for i, c in enumerate(checks)
            if isinstance(c, NotNull) and c.table == table
        }
        check_index = F.explode(
            F.array(*(F.when(is_null, index) for index, is_null in predicates.items()))
        )
        yield tables[table].filter(any_of(predicates.values())).withColumn(
            "_check", check_index
        ).dropna(subset=["_check"])


def _other_checks(checks: Sequence[Check]) -> list[tuple[int, Check]]:
    return [
        (index, check)
        for index, check in enumerate(checks)
        if not isinstance(check, NotNull)
    ]


def key_checks(table: TableSpec) -> list[Check]:
    """Return not-null checks for a table's declared keys, and referential integrity checks for its foreign keys."""
    keys = [
        column for column in table.columns if column.primary_key or column.foreign_key
    ]
    foreign_key_checks = (
        Relationship(table.name, key.name, key.foreign_key)
        for key in keys
        if key.foreign_key
    )
    return [*(NotNull(table.name, key.name) for key in keys), *foreign_key_checks]


def with_failed_checks(
    table: str, checks: Iterable[RowCheck], tables: Tables, df: DataFrame | None = None
) -> DataFrame:
    """Apply a table's checks to ``df`` (by default the table itself), and list each row's ``failed_checks``."""
    df = tables[table] if df is None else df
    columns, failure_arrays = df.columns, []
    for index, check in enumerate(check for check in checks if check.table == table):
        df = check.flag(df, f"_fails_{index}", tables)
        check_name = F.struct(
            F.lit(check.kind).alias("test_name"),
            F.lit(check.column).alias("column_name"),
        )
        failure_arrays.append(
            F.array_repeat(check_name, F.col(f"_fails_{index}").cast("int"))
        )
    empty_array = F.array().cast(
        "array<struct<test_name: string, column_name: string>>"
    )
    return df.select(
        *columns, F.concat(empty_array, *failure_arrays).alias("failed_checks")
    )
