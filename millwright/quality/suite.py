"""The 18 checks run on every build: nine on staging to validate model inputs, and nine on the built marts."""

from millwright.models.catalog import COST_MART, DOWNTIME_MART, TECHNICIAN_MART
from millwright.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from millwright.schema import labels
from millwright.schema.declaration import ForeignKey
from millwright.schema.tables import EQUIPMENT, MAINTENANCE_TYPES, ORDERS, TECHNICIANS

# Staging retains every ingested record, so its keys are not expected to be unique.
SOURCE_CHECKS = (
    NotNull(EQUIPMENT.name, "id"),
    NotNull(TECHNICIANS.name, "id"),
    NotNull(ORDERS.name, "id"),
    NotNull(ORDERS.name, "equipamento_id"),
    NotNull(ORDERS.name, "tecnico_id"),
    Relationship(ORDERS.name, "equipamento_id", ForeignKey(EQUIPMENT.name, "id")),
    Relationship(ORDERS.name, "tecnico_id", ForeignKey(TECHNICIANS.name, "id")),
    NotNull(MAINTENANCE_TYPES.name, "id_tipo"),
    NotNull(MAINTENANCE_TYPES.name, "tipo_manutencao"),
)

MART_CHECKS = (
    NotNull(COST_MART.name, "setor"),
    NotNull(COST_MART.name, "ano_mes"),
    NotNull(COST_MART.name, "tipo_manutencao"),
    AcceptedValues(COST_MART.name, "tipo_manutencao", labels.MAINTENANCE_TYPES),
    NotNull(DOWNTIME_MART.name, "equipamento_id"),
    Unique(DOWNTIME_MART.name, "equipamento_id"),
    AcceptedValues(DOWNTIME_MART.name, "criticidade", labels.CRITICALITIES),
    NotNull(TECHNICIAN_MART.name, "tecnico_id"),
    Unique(TECHNICIAN_MART.name, "tecnico_id"),
)

ALL_CHECKS = SOURCE_CHECKS + MART_CHECKS
