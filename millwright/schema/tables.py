"""Table specs for the four staging tables and the supporting operational tables."""

from dataclasses import replace

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from millwright.schema import labels
from millwright.schema.declaration import ColumnSpec, ForeignKey, TableSpec

BYTES = BinaryType()
DATE = DateType()
INSTANT = TimestampType()
INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()

EQUIPMENT = TableSpec(
    "equipamentos",
    "Equipment records as delivered; a reinstalled asset has several.",
    (
        ColumnSpec("id", INTEGER, "Identifier of the asset.", primary_key=True),
        ColumnSpec("tag_ativo", TEXT, "Tag on the asset's nameplate."),
        ColumnSpec(
            "nome_equipamento",
            TEXT,
            "Kind of equipment.",
            choices=labels.EQUIPMENT_KINDS,
        ),
        ColumnSpec(
            "setor",
            TEXT,
            "Plant sector in which the asset stands.",
            choices=labels.SECTORS,
        ),
        ColumnSpec("fabricante", TEXT, "Manufacturer."),
        ColumnSpec(
            "data_instalacao",
            DATE,
            "Day of installation.",
            minimum="-10y",
            maximum="-2y",
        ),
        ColumnSpec(
            "criticidade",
            TEXT,
            "Criticality, from A (high) to C.",
            choices=labels.CRITICALITIES,
        ),
    ),
    newest_by=("data_instalacao",),
)

TECHNICIANS = TableSpec(
    "tecnicos",
    "Technician records as delivered; they carry no date.",
    (
        ColumnSpec("id", INTEGER, "Identifier of the technician.", primary_key=True),
        ColumnSpec("nome_completo", TEXT, "Technician's full name."),
        ColumnSpec(
            "especialidade", TEXT, "Technician's trade.", choices=labels.SPECIALTIES
        ),
        ColumnSpec("telefone", TEXT, "Phone number, in free form."),
        ColumnSpec("email_corporativo", TEXT, "Work e-mail address."),
        ColumnSpec(
            "nivel_experiencia",
            TEXT,
            "Technician's seniority.",
            choices=labels.SENIORITIES,
        ),
    ),
)

ORDERS = TableSpec(
    "ordens_servico",
    "Work orders, one row for each delivered version.",
    (
        ColumnSpec("id", INTEGER, "Identifier of the work order.", primary_key=True),
        ColumnSpec(
            "equipamento_id",
            INTEGER,
            "Asset worked on.",
            foreign_key=ForeignKey("equipamentos", "id"),
        ),
        ColumnSpec(
            "tecnico_id",
            INTEGER,
            "Technician in charge.",
            foreign_key=ForeignKey("tecnicos", "id"),
        ),
        ColumnSpec(
            "tipo_manutencao",
            TEXT,
            "Type of maintenance.",
            choices=labels.MAINTENANCE_TYPES,
        ),
        ColumnSpec(
            "prioridade", TEXT, "Priority of the order.", choices=labels.PRIORITIES
        ),
        ColumnSpec(
            "data_abertura", DATE, "Day of opening.", minimum="-2y", maximum="-1m"
        ),
        ColumnSpec(
            "data_conclusao",
            DATE,
            "Day of closing.",
            required=False,
            minimum="-1m",
            maximum="today",
        ),
        ColumnSpec(
            "horas_parada",
            NUMBER,
            "Hours for which the asset was down.",
            minimum=0.5,
            maximum=120,
        ),
        ColumnSpec("custo_pecas", NUMBER, "Cost of spares.", minimum=0, maximum=15000),
        ColumnSpec(
            "custo_mao_obra", NUMBER, "Cost of labour.", minimum=100, maximum=5000
        ),
        ColumnSpec(
            "descricao_servico", TEXT, "Free-text account of the work.", required=False
        ),
        ColumnSpec("status", TEXT, "Status of the order.", choices=labels.STATUSES),
    ),
    newest_by=("data_abertura", "data_conclusao"),
)

MAINTENANCE_TYPES = TableSpec(
    "tipo_manutencao",
    "Lookup of maintenance types as delivered.",
    (
        ColumnSpec("id_tipo", TEXT, "Code of the maintenance type.", primary_key=True),
        ColumnSpec(
            "tipo_manutencao",
            TEXT,
            "Type of maintenance.",
            choices=labels.MAINTENANCE_TYPES,
        ),
    ),
)

STAGING_TABLES = (EQUIPMENT, TECHNICIANS, ORDERS, MAINTENANCE_TYPES)

# Example of a custom table spec; not one of the standard tables.
FORMER_ORDERS = TableSpec(
    "ordens_servico_antigas",
    "Work orders from a former system, which always have a description.",
    tuple(
        replace(column, required=column.name != "data_conclusao")
        for column in ORDERS.columns
    ),
    ORDERS.newest_by,
)

AUDIT_LOG = TableSpec(
    "ingestion_logs",
    "One row for each finished attempt to load a file.",
    (
        ColumnSpec("run_ts", INSTANT, "When the run started."),
        ColumnSpec("domain", TEXT, "Data domain that the file was delivered to."),
        ColumnSpec("table_name", TEXT, "Staging table that the file was meant for."),
        ColumnSpec("source_file", TEXT, "URI of the delivered file."),
        ColumnSpec(
            "rows_ingested",
            INTEGER,
            "Records loaded; null for a rejected file.",
            required=False,
        ),
        ColumnSpec(
            "status",
            TEXT,
            "Outcome of the attempt.",
            choices=(labels.SUCCESS, labels.ERROR),
        ),
        ColumnSpec("error_message", TEXT, "Why the file was rejected.", required=False),
    ),
)

LANDING_FILES = TableSpec(
    "landing_files",
    "A snapshot of the landing store, one row for each object.",
    (
        ColumnSpec(
            "name", TEXT, "Path of the object within the store.", primary_key=True
        ),
        ColumnSpec("updated_ts", INSTANT, "When the object was uploaded."),
        ColumnSpec("content", BYTES, "The object's bytes."),
    ),
)

FILE_ARRIVALS = TableSpec(
    "file_arrivals",
    "Notifications from the landing store, delivered at least once.",
    (
        ColumnSpec("event_id", INTEGER, "Identifier of the notification."),
        ColumnSpec(
            "name", TEXT, "Path of the object that was written.", required=False
        ),
        ColumnSpec("ts", INSTANT, "When the notification was received."),
    ),
)

RAW_ORDER_RECORDS = TableSpec(
    "raw_order_records",
    "A feed of work-order records that are split into fields but not yet typed.",
    (
        ColumnSpec(
            "record_id",
            INTEGER,
            "Number given to the record on receipt.",
            primary_key=True,
        ),
        ColumnSpec("source_file", TEXT, "URI of the delivery."),
        ColumnSpec("received_ts", INSTANT, "When the delivery was received."),
        *(
            ColumnSpec(column.name, TEXT, column.description, required=False)
            for column in ORDERS.columns
        ),
    ),
)

ALL_TABLES = (
    *STAGING_TABLES,
    AUDIT_LOG,
    LANDING_FILES,
    FILE_ARRIVALS,
    RAW_ORDER_RECORDS,
)
