"""Exact arithmetic on amounts rounded to two decimal places, so rankings do not depend on summation order.

A double can have over 300 digits, while Spark decimals are limited to 38. Each amount is therefore split into as many
decimal parts as the largest amount in the data requires. Realistic amounts need one part, stored as a plain decimal.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer digits per part. Leaves enough precision to sum a quadrillion parts without overflow.
_DIGITS_PER_PART = 18
_PART_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class ExactAmounts:
    """An order-preserving encoding of amounts as decimals or as arrays of ``parts`` decimals.

    The first part is the most significant and carries the sign; the others are never negative.
    """

    parts: int

    @classmethod
    def wide_enough_for(cls, df: DataFrame, *columns: str) -> ExactAmounts:
        """Return an encoding with enough parts for every finite value in the given columns."""
        max_values = df.agg(
            *(
                F.max(F.when(F.abs(column) < math.inf, F.abs(column)))
                for column in columns
            )
        ).first()
        return cls(
            len(str(int(max(value or 0 for value in max_values)))) // _DIGITS_PER_PART
            + 1
        )

    def of(self, *columns: str) -> Column:
        """Sum the columns, each rounded half up to two decimal places. Return null unless all are finite."""
        return self.join(
            sum(parts[1:], parts[0]) for parts in zip(*map(self._parts_of, columns))
        )

    def total(self, value: Column, factor: Column | int = 1) -> Column:
        """Return the aggregate sum of the values, each multiplied by a small integer factor."""
        return self.join(F.sum(part * factor) for part in self.split(value))

    def combination(self, *terms: tuple[int, Column]) -> Column:
        """Return the linear combination of ``(factor, value)`` terms, where factors are small integers."""
        scaled = (
            [part * factor for part in self.split(value)] for factor, value in terms
        )
        return self.join(sum(parts[1:], parts[0]) for parts in zip(*scaled))

    def split(self, value: Column) -> Sequence[Column]:
        """Split a value into parts that can be summed separately and recombined with :meth:`join`."""
        return [value] if self.parts == 1 else [value[i] for i in range(self.parts)]

    def join(self, parts: Iterable[Column]) -> Column:
        """Combine parts into one value, carrying any overflow into the more significant parts."""
        first, *rest = (part.cast(_PART_TYPE) for part in parts)
        if not rest:
            return first

        def propagate_carry(state: Column, part: Column) -> Column:
            remainder = F.pmod(
                part + state["carry"], F.lit(10**_DIGITS_PER_PART)
            ).cast(_PART_TYPE)
            return make_state(
                (part + state["carry"] - remainder) / 10**_DIGITS_PER_PART,
                F.array_prepend(state["lower"], remainder),
            )

        def make_state(carry: Column, lower: Column) -> Column:
            return F.struct(
                carry.cast(_PART_TYPE).alias("carry"),
                lower.cast(f"array<{_PART_TYPE}>").alias("lower"),
            )

        def finish(state: Column) -> Column:
            return F.array_prepend(
                state["lower"], (first + state["carry"]).cast(_PART_TYPE)
            )

        return F.when(
            first.isNotNull(),
            F.aggregate(
                F.array(*rest[::-1]),
                make_state(F.lit(0), F.array()),
                propagate_carry,
                finish,
            ),
        )

    def to_double(self, value: Column) -> Column:
        """Convert a value to the nearest double."""
        if self.parts == 1:
            return value.cast("double")
        sign = F.when(value[0] < 0, -1).otherwise(1)
        magnitude = self.join(part * sign for part in self.split(value))
        padded = F.transform(
            magnitude,
            lambda part, i: F.lpad(
                part.cast("string"),
                F.when(i > 0, _DIGITS_PER_PART + 3).otherwise(39),
                "0",
            ),
        )
        return (
            F.regexp_replace(F.array_join(padded, ""), r"\.00(?=.)", "").cast("double")
            * sign
        )

    def _parts_of(self, column: str) -> list[Column]:
        magnitude = F.abs(column)
        if self.parts == 1:
            return [
                F.when(magnitude < math.inf, F.col(column)).cast(
                    f"decimal({_DIGITS_PER_PART + 2},2)"
                )
            ]
        # Casting a large double to string gives scientific notation, e.g. "1.25E40".
        mantissa, exponent = (
            F.substring_index(magnitude.cast("string"), "E", side) for side in (1, -1)
        )
        expanded = F.concat(
            F.rpad(F.replace(mantissa, F.lit(".")), exponent.try_cast("int") + 1, "0"),
            F.lit(".00"),
        )
        text = F.when(
            magnitude < 1e30, magnitude.try_cast(_PART_TYPE).cast("string")
        ).when(magnitude < math.inf, expanded)
        digits = F.lpad(text, self.parts * _DIGITS_PER_PART + 3, "0")
        lengths = [_DIGITS_PER_PART] * (self.parts - 1) + [_DIGITS_PER_PART + 3]
        sign = F.when(F.col(column) < 0, -1).otherwise(1)
        return [
            F.substring(digits, i * _DIGITS_PER_PART + 1, length).cast(_PART_TYPE)
            * sign
            for i, length in enumerate(lengths)
        ]
