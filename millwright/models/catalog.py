"""Catalog of published models, with their layers, inputs, and table and column descriptions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame

from millwright.models import marts
from millwright.models.current import TECHNICIAN_ATTRIBUTES, enriched_orders
from millwright.schema.tables import EQUIPMENT, MAINTENANCE_TYPES, ORDERS, TECHNICIANS
from millwright.sources.tables import Tables
from millwright.sources.warehouse import Warehouse

INTERMEDIATE = "intermediate"
MARTS = "marts"

# Staging columns inherit their declared descriptions; ``id`` uses the one from the orders table.
COLUMN_DESCRIPTIONS = {
    **{
        c.name: c.description
        for table in (EQUIPMENT, TECHNICIANS, MAINTENANCE_TYPES, ORDERS)
        for c in table.columns
    },
    "ano_mes": "First day of the month in which the orders were opened.",
    "total_os": "Number of work orders, whatever their status.",
    "total_os_corretivas": "Number of corrective orders, that is, of failures.",
    "total_os_concluidas": "Number of finished orders.",
    "horas_parada_total": "Hours of downtime over all orders.",
    "mttr": "Mean time to repair: the mean downtime of finished orders, in hours.",
    "taxa_recorrencia": "Corrective orders as a share of all orders, from 0 to 1.",
    "custo_pecas_total": "Spend on spares.",
    "custo_mao_obra_total": "Spend on labour.",
    "custo_mao_obra_medio": "Mean labour cost of an order.",
    "custo_total": "Spares plus labour, over the orders that have both costs.",
    "custo_medio_por_os": "Mean of spares plus labour, over the orders that have both costs.",
    "tempo_medio_atendimento": "Mean downtime of an order, in hours.",
}


@dataclass(frozen=True)
class Model:
    """A named transformation of staging tables or upstream models, listed in ``inputs`` in argument order."""

    name: str
    layer: str
    description: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_sql(
        cls,
        name: str,
        layer: str,
        description: str,
        sql: str,
        /,
        **column_descriptions: str,
    ) -> Model:
        """Create a model from Spark SQL that references its input tables in braces: ``FROM {ordens_servico}``."""
        inputs = tuple(
            dict.fromkeys(table for _, table, _, _ in Formatter().parse(sql) if table)
        )

        def run_query(*tables: DataFrame) -> DataFrame:
            return tables[0].sparkSession.sql(
                sql, **dict(zip(inputs, tables, strict=True))
            )

        return cls(name, layer, description, inputs, run_query, column_descriptions)

    def rows(self, tables: Tables) -> DataFrame:
        """Apply the transformation to the model's inputs, looked up by name in ``tables``."""
        return self.transform(*(tables[name] for name in self.inputs))

    def publish(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the model's table, including its descriptions, and return the stored data."""
        descriptions = {**COLUMN_DESCRIPTIONS, **self.column_descriptions}
        return warehouse.replace(
            self.layer, self.name, df, self.table_description, descriptions
        )

    @property
    def table_description(self) -> str:
        """The model's description followed by the names of its input tables."""
        return f"{self.description} Made from {', '.join(self.inputs)}."


ENRICHED_ORDERS = Model(
    "int_ordens_servico_enriched",
    INTERMEDIATE,
    "The current version of each work order, with its equipment and its technician.",
    (ORDERS.name, EQUIPMENT.name, TECHNICIANS.name),
    enriched_orders,
)
TYPE_LOOKUP = Model(
    "int_tipo_manutencao",
    INTERMEDIATE,
    "The lookup of maintenance types exactly as staged, repeats included.",
    (MAINTENANCE_TYPES.name,),
    lambda types_df: types_df.select(*MAINTENANCE_TYPES.column_names),
)
ASSET_DOWNTIME = Model(
    "int_equipamentos_parada",
    INTERMEDIATE,
    "Downtime, mean time to repair and failure recurrence of each asset that has orders.",
    (ENRICHED_ORDERS.name,),
    marts.asset_downtime,
)
DOWNTIME_MART = Model(
    "fct_equipamentos_parada",
    MARTS,
    "Which equipment is down the most, and how long its repairs take.",
    (ENRICHED_ORDERS.name,),
    lambda enriched_df: marts.asset_downtime(enriched_df, *marts.ASSET_LABELS),
)
COST_MART = Model(
    "fct_facilities_custos",
    MARTS,
    "Maintenance spend for each sector, opening month and maintenance type.",
    (ENRICHED_ORDERS.name,),
    marts.cost_mart,
)
TECHNICIAN_MART = Model(
    "fct_tecnicos_performance",
    MARTS,
    "Finished orders, labour cost and mean service time of each technician who has orders.",
    (ENRICHED_ORDERS.name,),
    lambda enriched_df: marts.technician_performance(
        enriched_df, *TECHNICIAN_ATTRIBUTES
    ),
)

# Each step depends only on staging and earlier steps, so models within a step can be built in parallel.
BUILD_STEPS = (
    (ENRICHED_ORDERS, TYPE_LOOKUP),
    (ASSET_DOWNTIME, COST_MART, TECHNICIAN_MART, DOWNTIME_MART),
)
MODELS = {model.name: model for step in BUILD_STEPS for model in step}


def derive_from_enriched(enriched_df: DataFrame) -> dict[str, DataFrame]:
    """Return the enriched orders and all downstream models, keyed by name, without publishing them."""
    tables = {ENRICHED_ORDERS.name: enriched_df}
    for model in (ASSET_DOWNTIME, DOWNTIME_MART, COST_MART, TECHNICIAN_MART):
        tables[model.name] = model.rows(tables)
    return tables
