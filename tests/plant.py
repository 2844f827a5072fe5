"""A plant dataset small enough to verify by hand. All technician names and contact details are fictional."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.schema.declaration import TableSpec
from millwright.schema.tables import EQUIPMENT, MAINTENANCE_TYPES, ORDERS, TECHNICIANS
from tests.support import make_dataframe


def _day(month: int, day: int) -> date:
    return date(2025, month, day)


ROWS = {
    EQUIPMENT: [
        (1, "EQ-1-old", "Caldeira", "Utilidades", "Acme", date(2018, 1, 1), "B"),
        (1, "EQ-1", "Caldeira", "Produção", "Acme", date(2020, 1, 1), "A"),
        (2, "EQ-2", "Chillers", "Logística", "Beta", date(2019, 6, 1), "C"),
        (3, "EQ-3", "Transformador", "Utilidades", "Beta", date(2021, 3, 1), "A"),
    ],
    TECHNICIANS: [
        (1, "Tec Um", "Elétrica", "0015550001", "t1@example.com", "Senior"),
        (1, "Tec Um", "Elétrica", "0015550001", "t1@example.com", "Senior"),
        (2, "Tec Dois", "Mecânica", "0015550002", "t2@example.com", "Junior"),
        (3, "Tec Tres", "Automação", "0015550003", "t3@example.com", "Pleno"),
    ],
    ORDERS: [
        # A closed version supersedes an open one with the same opening date.
        (
            1,
            1,
            1,
            "Corretiva",
            "Alta",
            _day(1, 10),
            None,
            4,
            100,
            150,
            None,
            "Em Andamento",
        ),
        (
            1,
            1,
            1,
            "Corretiva",
            "Alta",
            _day(1, 10),
            _day(1, 12),
            10,
            100,
            200,
            "troca",
            "Finalizada",
        ),
        (
            2,
            1,
            1,
            "Corretiva",
            "Média",
            _day(1, 31),
            _day(2, 2),
            20,
            300,
            400,
            None,
            "Finalizada",
        ),
        # A version with a later opening date supersedes a closed one. Cancelled orders are still counted.
        (
            3,
            1,
            2,
            "Preventiva",
            "Baixa",
            _day(1, 20),
            _day(1, 21),
            1,
            10,
            100,
            None,
            "Finalizada",
        ),
        (
            3,
            1,
            2,
            "Preventiva",
            "Baixa",
            _day(2, 1),
            None,
            6,
            0,
            100,
            None,
            "Cancelada",
        ),
        # Exact duplicates.
        (
            4,
            2,
            2,
            "Preditiva",
            "Baixa",
            _day(2, 15),
            None,
            8,
            50,
            150,
            None,
            "Aguardando Peças",
        ),
        (
            4,
            2,
            2,
            "Preditiva",
            "Baixa",
            _day(2, 15),
            None,
            8,
            50,
            150,
            None,
            "Aguardando Peças",
        ),
        # Orphan order: its asset is missing from the equipment table.
        (
            5,
            99,
            2,
            "Corretiva",
            "Emergencial",
            _day(2, 20),
            _day(2, 21),
            1,
            10,
            110,
            None,
            "Finalizada",
        ),
    ],
    MAINTENANCE_TYPES: [("c", "Corretiva"), ("c", "Corretiva"), ("p", "Preventiva")],
}


def tables() -> dict[TableSpec, list[dict]]:
    """Return the rows of each staging table as dictionaries."""
    return {
        spec: [dict(zip(spec.column_names, row, strict=True)) for row in rows]
        for spec, rows in ROWS.items()
    }


def staged(spark: SparkSession, with_orphan: bool = True) -> dict[str, DataFrame]:
    """Return the four staging DataFrames by table name. All checks pass when the orphan order is excluded."""
    dfs = {
        spec.name: make_dataframe(spark, spec, rows) for spec, rows in tables().items()
    }
    return (
        dfs if with_orphan else dfs | {ORDERS.name: dfs[ORDERS.name].filter("id != 5")}
    )
