"""Categorical labels in the maintenance data. Comparisons are sensitive to case, whitespace and accents."""

# Maintenance types. A corrective order represents an equipment failure.
PREVENTIVE = "Preventiva"
CORRECTIVE = "Corretiva"
PREDICTIVE = "Preditiva"
MAINTENANCE_TYPES = (PREVENTIVE, CORRECTIVE, PREDICTIVE)

# Work-order statuses.
FINISHED = "Finalizada"
IN_PROGRESS = "Em Andamento"
AWAITING_SPARES = "Aguardando Peças"
CANCELLED = "Cancelada"
STATUSES = (FINISHED, IN_PROGRESS, AWAITING_SPARES, CANCELLED)
OPEN_STATUSES = (IN_PROGRESS, AWAITING_SPARES)

# Work-order priorities, lowest first.
PRIORITIES = ("Baixa", "Média", "Alta", "Emergencial")

# Equipment types, plant sectors, and criticality classes from highest to lowest.
EQUIPMENT_KINDS = (
    "Motor Trifásico",
    "Bomba Centrífuga",
    "Compressor de Ar",
    "Painel Elétrico",
    "Chillers",
    "Caldeira",
    "Transformador",
    "Elevador de Carga",
)
SECTORS = ("Produção", "Utilidades", "Logística", "Administrativo", "Infraestrutura")
CRITICALITIES = ("A", "B", "C")
MOST_CRITICAL = CRITICALITIES[0]

# Technicians' specialties and seniority levels.
SPECIALTIES = ("Mecânica", "Elétrica", "Hidráulica", "Refrigeração", "Automação")
SENIORITIES = ("Junior", "Pleno", "Senior")

# File ingestion statuses.
SUCCESS = "SUCCESS"
ERROR = "ERROR"
