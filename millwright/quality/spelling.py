"""Normalize labels that differ from an accepted value only in case, accents or surrounding spaces.

The marts compare labels exactly, so each variant would otherwise appear as a separate sector or type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.quality.rules import find_unexpected_labels
from millwright.schema.declaration import TableSpec
from millwright.sources.tables import Tables


def canonical_label(label: Column, choices: Sequence[str]) -> Column:
    """Return the choice that matches the trimmed label, ignoring case and accents, or null if none matches."""
    collated = F.collate(F.trim(label), "UNICODE_CI_AI")
    return F.coalesce(
        F.when(label.isin(*choices), label),
        *(F.when(collated == choice, choice) for choice in choices),
    )


def normalize_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize the spec's categorical columns that are present in ``df``. Unmatched labels are left unchanged."""
    categorical_columns = [
        column
        for column in spec.columns
        if column.choices and column.name in df.columns
    ]
    normalized = {
        c.name: F.coalesce(canonical_label(F.col(c.name), c.choices), c.name)
        for c in categorical_columns
    }
    return df.withColumns(normalized)


def suggest_label_corrections(specs: Sequence[TableSpec], tables: Tables) -> DataFrame:
    """Return each unexpected label with the ``declared_value`` that :func:`normalize_labels` maps it to, or null."""
    suggestions = (
        F.when(
            (F.col("table_name") == spec.name) & (F.col("column_name") == column.name),
            canonical_label(F.col("bad_value"), column.choices),
        )
        for spec in specs
        for column in spec.columns
        if column.choices
    )
    return find_unexpected_labels(specs, tables).withColumn(
        "declared_value", F.coalesce(*suggestions)
    )
