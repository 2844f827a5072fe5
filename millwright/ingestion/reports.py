"""Read-only reports on the landing store, covering its contents, duplicate uploads and schema drift.

``objects`` is a snapshot table of the store. Reports that parse files also accept the output of
:meth:`FileStore.list` instead, together with that store's ``read`` method.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.times import MICROS_PER_SECOND
from millwright.ingestion import parsing
from millwright.ingestion.conform import STRICT_RULES, LoadRules
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.ingestion.parsing import Reader
from millwright.ingestion.staging import with_load_history
from millwright.ingestion.validation import validate_records
from millwright.operators.asof import asof_join
from millwright.operators.lookup import lookup, with_group_totals
from millwright.operators.union import union_all
from millwright.schema import labels
from millwright.sources.files import FileStore, as_pieces
from millwright.sources.scratch import materialize
from millwright.sources.tables import create_small_dataframe

JSON_VALUE_TYPES = ("null", "text", "number", "other")


def classify_landing_objects(
    store: FileStore, objects: DataFrame, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Assign each listed object a ``verdict``: ``ignored``, ``folder``, a rejection reason, or its JSON layout.

    Only incoming files with a JSON extension are read.
    """
    name = F.col("name")
    chunks = store.read(
        layout.waiting(objects).filter(parsing.has_json_extension(name))
    )
    verdict = F.col("verdict")
    read_error = F.when(verdict.isin(parsing.UNREADABLE, parsing.BAD_ENCODING), verdict)
    classified_files = (
        chunks.withColumn("verdict", parsing.classify_json_chunk())
        .groupBy("name")
        .agg(F.coalesce(F.max(read_error), F.max(verdict)).alias("verdict"))
    )
    skip_reason = F.when(F.isnull("table_name"), "ignored").when(
        name.endswith("/"), "folder"
    )
    return (
        objects.withColumn("table_name", layout.table_of(name))
        .join(classified_files, "name", "left")
        .withColumn(
            "verdict", F.coalesce(verdict, skip_reason, F.lit(parsing.BAD_EXTENSION))
        )
        .select("name", "table_name", "size_bytes", "verdict")
    )


def find_pending_files(
    objects: DataFrame, audit_log: DataFrame, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the incoming files that the next run will attempt, with their load history from the audit log."""
    files = layout.waiting(objects).withColumn(
        "source_file", layout.source_file(F.col("name"))
    )
    pending = with_load_history(files, audit_log).filter("NOT loaded")
    return pending.select(
        "name", "table_name", "updated_ts", "failed_attempts", "name_loaded_before"
    )


def build_archive_names(
    objects: DataFrame, archived_at: datetime, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the name that each incoming JSON file would get if archived at ``archived_at``."""
    name = F.col("name")
    files = layout.waiting(objects).filter(parsing.has_json_extension(name))
    return files.select(
        "name",
        "table_name",
        layout.archive_name(name, archived_at).alias("archive_name"),
    )


def find_duplicate_uploads(
    objects: DataFrame, layout: LandingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find incoming files identical to an earlier upload for the same table, which would duplicate rows in staging.

    Files are compared by a SHA-256 digest of their full content, so the bytes are read once and never shuffled.
    """
    files = layout.waiting(objects).select(
        "name",
        "table_name",
        "updated_ts",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    grouped = with_group_totals(
        files.filter(F.col("size_bytes") > 0),
        ["table_name", "digest"],
        original_name=F.min_by("name", F.struct("updated_ts", "name")),
        copies=F.count("*"),
    )
    duplicates = grouped.filter(F.col("name") != F.col("original_name"))
    return duplicates.select(
        "name", "table_name", "original_name", "size_bytes", "copies"
    )


def summarize_load_errors(
    objects: DataFrame,
    layout: LandingLayout = DEFAULT_LAYOUT,
    read: Reader = as_pieces,
    rules: LoadRules = STRICT_RULES,
) -> DataFrame:
    """List the distinct errors in each incoming file that a load would reject, with their counts and first locations.

    The audit log records only the first error per file, so without this report a sender would fix one error only to
    hit the next. A file-level error is counted once and suppresses the file's other errors.
    """
    incoming = layout.waiting(objects)
    chunks = {
        spec: parsing.read_json(incoming.filter(F.col("table_name") == spec.name), read)
        for spec in layout.tables
    }
    validated = union_all(
        validate_records(chunks[spec], spec, rules).select(
            "name", "layout", "offset", "number", "problems"
        )
        for spec in layout.tables
    )
    # With a plain explode, Spark would infer a filter and inline the entire parsing expression into it many times.
    errors = validated.withColumn("problem", F.explode_outer("problems")).dropna(
        subset=["problem"]
    )
    by_chunk = errors.groupBy("name", "layout", "offset", "problem")
    chunk_errors = by_chunk.agg(
        F.count("*").alias("occurrences"), F.min("number").alias("number")
    )
    file_errors = chunk_errors.groupBy(
        "name", "problem", parsing.precedence().alias("precedence")
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min_by(parsing.place(), F.struct("offset", "number")).alias("first_place"),
    )
    return (
        with_group_totals(file_errors, ["name"], first=F.min("precedence"))
        .filter("precedence = first")
        .select(
            "name",
            layout.table_of(F.col("name")).alias("table_name"),
            "problem",
            F.when(
                F.col("precedence") == parsing.RECORD_PROBLEM_RANK, F.col("occurrences")
            )
            .otherwise(1)
            .alias("occurrences"),
            "first_place",
        )
    )


def detect_schema_drift(
    objects: DataFrame, layout: LandingLayout = DEFAULT_LAYOUT, read: Reader = as_pieces
) -> DataFrame:
    """Count values by JSON type for each declared column and each key found in the parseable incoming files.

    An undeclared field that appears as often as a declared one is missing suggests a rename. Text values in a
    numeric column suggest a type change.
    """
    # Each parsed row also emits an entry with a null field, used to count the file's records and errors.
    fields = F.transform(
        F.array_distinct("keys"),
        lambda key: _field_kind_struct(
            key, parsing.json_value_type(parsing.value_of(key))
        ),
    )
    row_kind = F.when(F.isnotnull("problem"), "problem").when(
        F.isnotnull("keys"), "record"
    )
    entries = F.array_append(
        F.coalesce(fields, F.array()),
        _field_kind_struct(F.lit(None).cast("string"), row_kind),
    )
    kinds = (*JSON_VALUE_TYPES, "record", "problem")
    by_file = materialize(
        parsing.parse_json_records(
            read(
                layout.waiting(objects).filter(
                    parsing.has_json_extension(F.col("name"))
                )
            )
        )
        .select("name", F.inline(entries))
        .groupBy("name", "field")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_values")
                for kind in kinds
            )
        ),
        "fields-by-file",
    )
    malformed = by_file.filter(F.col("problem_values") > 0).select("name")
    observed = lookup(by_file, malformed, ["name"], "left_anti").withColumn(
        "table_name", layout.table_of(F.col("name"))
    )
    declared = create_small_dataframe(
        objects.sparkSession,
        (
            (table.name, column, True)
            for table in layout.tables
            for column in table.column_names
        ),
        "table_name string, field string, declared boolean",
    )
    by_table = (
        union_all([observed, declared])
        .groupBy("table_name", "field")
        .agg(
            (F.count("declared") > 0).alias("declared"),
            F.count("name").alias("files"),
            *(
                F.zeroifnull(F.sum(f"{kind}_values")).alias(f"{kind}_values")
                for kind in kinds
            ),
        )
    )
    type_counts = [F.col(f"{kind}_values") for kind in JSON_VALUE_TYPES]
    absent_count = (F.col("records") - sum(type_counts)).alias("absent_values")
    field_stats = with_group_totals(
        by_table, ["table_name"], records=F.sum("record_values")
    ).dropna(subset=["field"])
    return field_stats.select(
        "table_name", "field", "declared", "files", absent_count, *type_counts
    )


def _field_kind_struct(field: Column, kind: Column) -> Column:
    return F.struct(field.alias("field"), kind.alias("kind"))


def reconcile_archive_counts(
    objects: DataFrame,
    audit_log: DataFrame,
    layout: LandingLayout = DEFAULT_LAYOUT,
    read: Reader = as_pieces,
) -> DataFrame:
    """Compare each archived file's actual record count with the count in the audit log.

    File names can be reused, so each file is matched to the latest successful load up to and including the second of
    its archive timestamp.
    """
    archived = layout.archived(objects)
    record_counts = (
        parsing.parse_json_records(read(archived))
        .groupBy("name")
        .agg(F.when(F.count("problem") == 0, F.count("keys")).alias("records"))
    )
    successful_loads = (
        audit_log.filter(F.col("status") == labels.SUCCESS)
        .groupBy("source_file", "run_ts")
        .agg(F.max("rows_ingested").alias("logged_rows"))
    )
    end_of_second = F.timestamp_micros(
        F.unix_micros("archived_ts") + (MICROS_PER_SECOND - 1)
    )
    archive_times = archived.select(
        "name", "source_file", "archived_ts", end_of_second.alias("end_of_second")
    )
    verdict = (
        F.when(F.isnull("records"), "unreadable")
        .when(F.isnull("logged_rows"), "unlogged")
        .when(F.col("records") != F.col("logged_rows"), "mismatch")
        .otherwise("ok")
    )
    return (
        asof_join(
            archive_times, successful_loads, ["source_file"], "end_of_second", "run_ts"
        )
        .join(record_counts, "name")
        .select(
            "name",
            "source_file",
            "archived_ts",
            "records",
            "logged_rows",
            verdict.alias("verdict"),
        )
    )


def summarize_file_date_ranges(audit_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the stored row count and date range of each audited order file, to help spot misparsed date formats."""
    file_stats = orders.groupBy("source_file").agg(
        F.count("*").alias("rows_ingested"),
        F.min("data_abertura").alias("first_opening"),
        F.max("data_abertura").alias("last_opening"),
        F.count("data_conclusao").alias("closing_dates"),
        F.max("data_conclusao").alias("last_closing"),
    )
    is_accepted = F.col("status") == labels.SUCCESS
    counts = {
        column: F.when(is_accepted, F.zeroifnull(column))
        for column in ("rows_ingested", "closing_dates")
    }
    return (
        audit_log.select("source_file", "status")
        .join(file_stats, "source_file", "left")
        .withColumns(counts)
    )
