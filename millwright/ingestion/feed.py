"""Load a feed whose records are already split into string columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.casts import OTHER_DATE_FORMATS, to_lenient_date
from millwright.functions.flags import any_of, concat_true_flag_names
from millwright.functions.times import MICROS_PER_SECOND
from millwright.ingestion import conform
from millwright.ingestion.conform import NullPolicy
from millwright.ingestion.layout import DEFAULT_LAYOUT
from millwright.ingestion.staging import LoadReport, StagingArea
from millwright.operators.lookup import lookup, materialize_lookup
from millwright.quality.quarantine import Split, split_table
from millwright.schema import labels
from millwright.schema.declaration import TableSpec
from millwright.sources.warehouse import Warehouse


def cast_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = OTHER_DATE_FORMATS
) -> DataFrame:
    """Cast string columns to dates, counting the non-null values that failed to parse in ``dates_lost``."""
    non_null_count = sum(F.col(column).isNotNull().cast("int") for column in columns)
    date_exprs = {column: to_lenient_date(F.col(column), formats) for column in columns}
    converted_df = df.withColumn("_delivered", non_null_count).withColumns(date_exprs)
    return converted_df.withColumn(
        "dates_lost", F.col("_delivered") - non_null_count
    ).drop("_delivered")


def filter_conforming_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the records that pass strict validation, with columns cast to their declared types."""
    valid_df = conform.conform_text(df, spec).filter(_is_conforming(spec))
    return valid_df.select(*valid_df.drop("typed", "delivered").columns, "typed.*")


def _is_conforming(spec: TableSpec) -> Column:
    return ~any_of([*conform.unloadable(spec).values(), *conform.nulled(spec).values()])


def split_clean_and_quarantine(
    warehouse: Warehouse, table: str, df: DataFrame, spec: TableSpec
) -> Split:
    """Cast and validate each record, writing valid ones to ``clean.<table>`` and the rest to ``quarantine.<table>``.

    Quarantined records keep their raw strings in ``delivered`` and list ``failed_columns`` and ``missing_columns``.
    An invalid date in an optional column is also listed as failed, but it becomes null and the record stays valid.
    """
    conformed_df = conform.conform_text(df, spec)
    validated_df = conformed_df.select(
        *conformed_df.drop("typed").columns,
        "typed.*",
        concat_true_flag_names(conform.failed(spec)).alias("failed_columns"),
        concat_true_flag_names(conform.check_missing_required(spec)).alias(
            "missing_columns"
        ),
        _is_conforming(spec).alias("conforms"),
    )
    output_df = validated_df.withColumn(
        "delivered", F.when(~F.col("conforms"), F.col("delivered"))
    )
    return split_table(warehouse, table, output_df, F.col("conforms"), ["delivered"])


def validate_source_files(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the validation status of each ``source_file`` under the strict and relaxed policies.

    ``bad_records`` counts records with a non-date cast failure, which both policies reject. ``null_records`` counts
    those with a null required column, which the relaxed policy accepts by making the ``relaxed_columns`` nullable.
    """
    null_checks = conform.nulled(spec)
    summary_df = (
        conform.conform_text(df, spec)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("records"),
            F.count_if(any_of(conform.unloadable(spec).values())).alias("bad_records"),
            F.count_if(any_of(null_checks.values())).alias("null_records"),
            concat_true_flag_names(
                {name: F.bool_or(is_null) for name, is_null in null_checks.items()}
            ).alias("relaxed_columns"),
        )
    )

    def get_status(rejected_count: Column) -> Column:
        return F.when(rejected_count == 0, labels.SUCCESS).otherwise(labels.ERROR)

    bad_count = F.col("bad_records")
    null_count = F.col("null_records")
    return summary_df.withColumns(
        {
            "strict_status": get_status(bad_count + null_count),
            "relaxed_status": get_status(bad_count),
        }
    )


def load_source_files(
    staging: StagingArea,
    records_df: DataFrame,
    validation_df: DataFrame,
    spec: TableSpec,
    policy: NullPolicy,
    run_ts: datetime,
    domain: str = DEFAULT_LAYOUT.domain,
) -> LoadReport:
    """Append records from the files that pass :func:`validate_source_files` under ``policy``, and audit all files."""
    is_accepted = F.col(f"{policy.value}_status") == labels.SUCCESS
    accepted_df = lookup(
        records_df,
        materialize_lookup(validation_df.filter(~is_accepted).select("source_file")),
        ["source_file"],
        "left_anti",
    )
    load_id = staging.new_load_id(math.ceil(run_ts.timestamp()) * MICROS_PER_SECOND)
    staging.tables[spec.name].write(
        load_id,
        conform.conform_text(accepted_df, spec).select("typed.*", "source_file"),
    )

    reason = F.format_string(
        "%d record(s) with a bad value, %d lacking a required one",
        "bad_records",
        "null_records",
    )
    audit_df = validation_df.withColumns(
        {"table_name": F.lit(spec.name), "error_message": F.when(~is_accepted, reason)}
    )
    return staging.commit(load_id, audit_df, domain, run_ts)
