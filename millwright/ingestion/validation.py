"""File-level validation: a single invalid record rejects its entire file without affecting other files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.flags import concat_true_flag_names
from millwright.ingestion import conform
from millwright.ingestion.conform import STRICT_RULES, LoadRules, NullPolicy
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.ingestion.parsing import parse_json_records, place, precedence
from millwright.operators.lookup import lookup, materialize_lookup
from millwright.operators.union import union_all
from millwright.schema.declaration import TableSpec
from millwright.sources.files import as_pieces
from millwright.sources.scratch import materialize


@dataclass(frozen=True)
class ValidatedFiles:
    """Validation results for the files of one or more tables.

    ``verdicts`` has one row per file: ``table_name``, ``name``, ``records``, ``relaxed_columns``, and an
    ``error_message`` if the file was rejected.
    """

    records: DataFrame
    verdicts: DataFrame
    rejected: DataFrame

    def rows(self, table_name: str) -> DataFrame:
        """Return the ``typed`` records from a table's accepted files, with file ``name``, ``offset`` and ``number``."""
        table_records = self.records.filter(
            (F.col("table_name") == table_name) & F.isnotnull("nulled")
        )
        rows = table_records.select(
            F.col(f"`typed_{table_name}`").alias("typed"), "name", "offset", "number"
        )
        return lookup(rows, self.rejected, ["name"], "left_anti")


def validate_files(
    chunks_by_table: Mapping[TableSpec, DataFrame], rules: LoadRules = STRICT_RULES
) -> ValidatedFiles:
    """Validate each table's JSON chunks against its schema, and accept or reject each file.

    Records for all tables are parsed once and materialized together. Only aggregates are grouped by file, so this
    scales to files of any size.
    """
    validated_dfs = (
        validate_records(chunks, spec, rules)
        .withColumns({"table_name": F.lit(spec.name), "problem": F.get("problems", 0)})
        .withColumnRenamed("typed", f"typed_{spec.name}")
        for spec, chunks in chunks_by_table.items()
    )
    records = materialize(
        union_all(validated_dfs).drop("problems"), "parsed", "table_name"
    )
    chunk_stats = records.groupBy(
        "table_name", "name", "layout", "offset", "nulled", "problem"
    ).agg(F.count("nulled").alias("records"), F.min("number").alias("number"))
    error_sort_key = F.when(
        F.isnotnull("problem"), F.struct(precedence(), "offset", "number", "problem")
    )
    relaxed_cols = F.array_remove(
        F.array_distinct(F.split(F.concat_ws(",", F.collect_set("nulled")), ",")), ""
    )
    by_file = chunk_stats.groupBy("table_name", "name").agg(
        F.sum("records").alias("records"),
        F.array_join(F.sort_array(relaxed_cols), ",").alias("relaxed_columns"),
        F.min_by(F.concat_ws(": ", place(), "problem"), error_sort_key).alias(
            "error_message"
        ),
    )
    results = materialize(by_file, "verdicts")
    return ValidatedFiles(
        records,
        results,
        materialize_lookup(results.dropna(subset=["error_message"]).select("name")),
    )


def get_accepted_records(
    objects: DataFrame, spec: TableSpec, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the rows that a strict load of a store snapshot would add to one table, with their ``source_file``."""
    files = layout.waiting(objects).filter(F.col("table_name") == spec.name)
    rows = validate_files({spec: as_pieces(files)}).rows(spec.name)
    return rows.select(
        "typed.*", layout.source_file(F.col("name")).alias("source_file")
    )


def validate_records(
    chunks: DataFrame, spec: TableSpec, rules: LoadRules = STRICT_RULES
) -> DataFrame:
    """Return the rows of :func:`parse_json_records` with ``typed`` values and any validation errors in ``problems``.

    ``nulled`` lists a record's required columns that have no value. It is null for rows that do not represent a record.
    """
    conformed = conform.conform_json(
        parse_json_records(chunks), spec, rules.date_formats
    ).select(
        "parsed.*",
        "typed",
        concat_true_flag_names(conform.unloadable(spec)).alias("unloadable"),
        F.when(
            F.isnotnull("delivered"), concat_true_flag_names(conform.nulled(spec))
        ).alias("nulled"),
    )
    error_exprs = [
        F.col("problem"),
        F.when(
            F.size("undeclared") > 0,
            F.concat(F.lit("undeclared keys "), F.to_json("undeclared")),
        ),
        _format_column_error("a value of the wrong type in ", "unloadable"),
        *(
            [_format_column_error("no valid value in required ", "nulled")]
            if rules.nulls is NullPolicy.STRICT
            else []
        ),
    ]
    errors = F.when(
        F.isnotnull(F.coalesce(*error_exprs)),
        F.array_except(F.array(*error_exprs), F.array(F.lit(None))),
    )
    return conformed.withColumn("problems", errors).drop(
        "problem", "undeclared", "unloadable"
    )


def _format_column_error(prefix: str, names_col: str) -> Column:
    return F.when(F.col(names_col) != "", F.concat(F.lit(prefix), names_col))
