"""Work order business rules shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.schema import labels


def order_cost() -> Column:
    """Return the spare parts cost plus the labour cost, or null if either is null."""
    return F.col("custo_pecas") + F.col("custo_mao_obra")


def opening_month() -> Column:
    """Return the first day of the order's opening month, which is its reporting period."""
    return F.trunc("data_abertura", "month")


def is_corrective() -> Column:
    """Return true for corrective maintenance orders, which repair a failure."""
    return F.col("tipo_manutencao") == labels.CORRECTIVE


def is_failure() -> Column:
    """Return true for corrective orders that have an equipment ID and an opening date."""
    return (
        is_corrective()
        & F.col("equipamento_id").isNotNull()
        & F.col("data_abertura").isNotNull()
    )


def is_finished() -> Column:
    """Return true if the order's status is finished. A closing date alone does not imply completion."""
    return F.col("status") == labels.FINISHED


def is_completed_preventive() -> Column:
    """Return true for finished preventive maintenance orders."""
    return (F.col("tipo_manutencao") == labels.PREVENTIVE) & is_finished()


def is_open() -> Column:
    """Return true if the order is in progress or awaiting spare parts."""
    return F.col("status").isin(*labels.OPEN_STATUSES)


def has_valid_interval() -> Column:
    """Return true if the order is finished, has both dates, and was not closed before it was opened."""
    return is_finished() & (F.col("data_conclusao") >= F.col("data_abertura"))


def repair_hours() -> Column:
    """Return the downtime hours for finished orders of any type, otherwise null. Their mean is the MTTR."""
    return F.when(is_finished(), F.col("horas_parada"))
