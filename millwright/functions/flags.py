"""Helpers for combining row-level boolean conditions and listing those that are true."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def get_true_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    empty = F.array().cast("array<string>")
    name_arrays = (
        F.when(condition, F.array(F.lit(name))).otherwise(empty)
        for name, condition in conditions.items()
    )
    return F.concat(empty, *name_arrays)


def concat_true_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
