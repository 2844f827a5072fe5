"""Small edge-case tables with nulls, ties, duplicates, skewed keys, extreme values and malformed files.

All data is synthetic, including the contact details and the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

from millwright.schema import labels
from millwright.schema.declaration import TableSpec
from millwright.schema.tables import (
    AUDIT_LOG,
    EQUIPMENT,
    FILE_ARRIVALS,
    LANDING_FILES,
    MAINTENANCE_TYPES,
    ORDERS,
    RAW_ORDER_RECORDS,
    TECHNICIANS,
)

RAW_PREFIX = "raw/gestao_manutencao_industrial/"
PROCESSED_PREFIX = "processed/gestao_manutencao_industrial/"
STORE_URI = "store://landing/"
NOON = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
EXTREME_IDS = [0, -1, 2**53 + 1, 2**63 - 1, 2**63 - 2, -(2**63)]

ORDER_RECORD = {
    "id": 1,
    "equipamento_id": 1,
    "tecnico_id": 1,
    "tipo_manutencao": "Corretiva",
    "prioridade": "Média",
    "data_abertura": "2025-03-01",
    "data_conclusao": "2025-03-02",
    "horas_parada": 1.5,
    "custo_pecas": 10,
    "custo_mao_obra": 200.25,
    "descricao_servico": "troca de óleo",
    "status": "Finalizada",
}
EQUIPMENT_RECORD = {
    "id": 1,
    "tag_ativo": "CA-1",
    "nome_equipamento": "Caldeira",
    "setor": "Logística",
    "fabricante": "Acme",
    "data_instalacao": "2025-12-30",
    "criticidade": "A",
}
TECHNICIAN_RECORD = {
    "id": 1,
    "nome_completo": "Aaa Um",
    "especialidade": "Elétrica",
    "telefone": "0015550001",
    "email_corporativo": "t1@example.com",
    "nivel_experiencia": "Pleno",
}


def order_json(**overrides: str | None) -> str:
    """Serialize a valid order record, overriding fields with raw JSON text. An override of None omits the field."""
    values = {
        key: json.dumps(value, ensure_ascii=False)
        for key, value in ORDER_RECORD.items()
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}' for key, text in values.items() if text is not None
        )
        + "}"
    )


VALID_ORDER_JSON = order_json()

# Order files that load successfully, keyed by file name.
ACCEPTED_FILES = {
    "id with an exponent.json": order_json(id="9.007199254740993e15"),
    "sent at 10:30.json": VALID_ORDER_JSON,
    "lines.json": f"{VALID_ORDER_JSON}\n{VALID_ORDER_JSON}\n",
    "array.ndjson": f"[{VALID_ORDER_JSON},\n {order_json(id='2')}]",
    "UPPER.JSON": f"\r\n \t{VALID_ORDER_JSON}\r\n\r\n{order_json(id='3')}",
    "empty array.json": " [ ]\n",
    "deep/er/still/revisão.v2.json": order_json(
        id="900", data_abertura='"2025-12-31T23:59:59-03:00"'
    ),
    "_hidden.json": order_json(
        id="4.0", equipamento_id='"2"', tecnico_id="3e0", horas_parada='"2.5"'
    ),
    ".dotted/k=v/a:b [1]*%20+#?.json": order_json(
        id="9223372036854775807.0", custo_pecas="1.25E2"
    ),
    "double//slash.json": order_json(
        id="-9223372036854775808", data_conclusao=None, descricao_servico=None
    ),
    "../../../../escape.json": order_json(
        id="901", data_conclusao='"2025-02-30"', descricao_servico="null"
    ),
    "both.json": order_json(
        id="902", data_conclusao="20250302", descricao_servico='""'
    ),
    "both.json/inner.json": order_json(
        id="903", data_conclusao='{"day": 2}', descricao_servico="12345678.50"
    ),
    f"{'long' * 70}.json": order_json(
        id="904", descricao_servico="true", status="7.0", prioridade="-0"
    ),
    "line\nbreak.json": order_json(
        id="905",
        descricao_servico=r'"{\"a\": [1]}\n\u00e9\ud83d\ude00\\ \"status\": 1"',
    ),
    "separators.json": order_json(id="906", descricao_servico='"a\u2028b\u0085c"'),
    "repeated key.json": order_json(id='"bad"', status="null")[:-1]
    + ', "id": 907, "status": "Cancelada"}',
    "escaped key.json": order_json(id="908").replace('"status"', r'"st\u0061tus"'),
    "year one.json": order_json(
        id="909", data_abertura='"0001-01-01"', data_conclusao='"0000-01-01"'
    ),
}

# Order files that are rejected, keyed by file name.
REJECTED_FILES = {
    "id next to zero.json": order_json(id="1e-25"),
    "nested repeated key.json": '{"id":1,"meta":{"a":1,"a":2}}',
    "table.csv": VALID_ORDER_JSON,
    "packed.json.gz": VALID_ORDER_JSON,
    "no extension": VALID_ORDER_JSON,
    "trailing.json\n": VALID_ORDER_JSON,
    "zero.json": "",
    "blank.json": " \r\n\t\n",
    "form feed.json": f"\f{VALID_ORDER_JSON}",
    "latin1.json": VALID_ORDER_JSON.encode("latin-1"),
    "marked.json": f"\ufeff{VALID_ORDER_JSON}",
    "cut.json": f"{VALID_ORDER_JSON}\n{VALID_ORDER_JSON[:40]}",
    "cut array.json": f"[{VALID_ORDER_JSON},{VALID_ORDER_JSON}",
    "junk after line.json": f"{VALID_ORDER_JSON} end",
    "junk after array.json": f"[{VALID_ORDER_JSON}] end",
    "closed twice.json": f"[{VALID_ORDER_JSON}]]",
    "two arrays.json": f"[{VALID_ORDER_JSON}],[{VALID_ORDER_JSON}]",
    "forged end.json": f'{VALID_ORDER_JSON}],[{{"0":0}}]] end',
    "doubled.json": VALID_ORDER_JSON + VALID_ORDER_JSON,
    "comma between.json": f"{VALID_ORDER_JSON},{VALID_ORDER_JSON}",
    "return between.json": f"{VALID_ORDER_JSON}\r{VALID_ORDER_JSON}",
    "trailing comma.json": f"[{VALID_ORDER_JSON},]",
    "pretty.json": json.dumps(ORDER_RECORD, indent=2),
    "array on a line.json": f"{VALID_ORDER_JSON}\n[{VALID_ORDER_JSON}]",
    "null on a line.json": f"{VALID_ORDER_JSON}\nnull",
    "null element.json": f"[{VALID_ORDER_JSON}, null]",
    "number element.json": f"[{VALID_ORDER_JSON}, 6]",
    "text element.json": f'[{VALID_ORDER_JSON}, ""]',
    "nested array.json": f"[[{VALID_ORDER_JSON}]]",
    "just null.json": "null",
    "just text.json": '""',
    "single quotes.json": VALID_ORDER_JSON.replace('"', "'"),
    "raw tab.json": order_json(descricao_servico='"a\tb"'),
    "not a number.json": order_json(horas_parada="NaN"),
    "quoted infinity.json": order_json(horas_parada='"Infinity"'),
    "too large.json": order_json(horas_parada="1e999"),
    "leading zero.json": order_json(status="01"),
    "extra key.json": order_json(turno="null"),
    "recased key.json": VALID_ORDER_JSON.replace('"status"', '"Status"'),
    "empty key.json": VALID_ORDER_JSON[:-1] + ', "": [1]}',
    "empty object.json": "{}",
    "fraction id.json": order_json(id="7.5"),
    "huge id.json": order_json(id="9223372036854775808"),
    "boolean id.json": order_json(id="true"),
    "decimal comma.json": order_json(custo_pecas='"12,5"'),
    "nested text.json": order_json(descricao_servico='{"a": 1}'),
    "nested number.json": order_json(custo_pecas="[1]"),
    "null id.json": f"{VALID_ORDER_JSON}\n{order_json(id='null')}",
    "no status.json": order_json(status=None),
    "bad opening.json": order_json(data_abertura='"2025-06"'),
}


def as_bytes(content: str | bytes) -> bytes:
    return content if isinstance(content, bytes) else content.encode()


def tables(seed: int) -> dict[TableSpec, list[dict]]:
    """Generate rows for all eight tables, deterministically for a given seed."""
    generator = _RowGenerator(seed)
    files = generator.landing_files()
    file_names = [file["name"] for file in files]
    return {
        ORDERS: generator.orders(),
        EQUIPMENT: generator.with_copies([generator.asset() for _ in range(50)]),
        TECHNICIANS: generator.with_copies([generator.technician() for _ in range(40)]),
        MAINTENANCE_TYPES: generator.with_copies(
            [
                {
                    "id_tipo": code,
                    "tipo_manutencao": generator.label(labels.MAINTENANCE_TYPES),
                }
                for code in ["a", "a", "", None]
            ]
        ),
        LANDING_FILES: files,
        RAW_ORDER_RECORDS: [
            generator.raw_record(record_id)
            for record_id in [*range(1, 400), *EXTREME_IDS]
        ],
        FILE_ARRIVALS: generator.arrivals(file_names),
        AUDIT_LOG: generator.with_copies(
            [generator.attempt(file_names) for _ in range(400)]
        ),
    }


class _RowGenerator(random.Random):
    def mostly(self, typical, *edge_cases, share: float = 0.15):
        return self.choice(edge_cases) if self.random() < share else typical

    def key(self, max_id: int) -> int | None:
        """Generate a skewed ID, with one hot key covering about a third of the rows."""
        return self.mostly(
            self.mostly(self.randint(1, max_id), 1, share=1 / 3), None, *EXTREME_IDS
        )

    def label(self, choices: tuple[str, ...]) -> str | None:
        label = self.choice(choices[:3])
        return self.mostly(
            label,
            None,
            "",
            label.upper(),
            f"{label} ",
            "N/D",
            "\uff5e",
            "\U0001f527",
            *choices,
        )

    def day(self) -> date | None:
        typical = self.choice(
            [date(2024, 1, 1), date(2025, 10, 1), date(2026, 1, 1)]
        ) + timedelta(self.randint(-100, 10))
        return self.mostly(
            typical,
            None,
            None,
            date(1, 1, 2),
            date(1582, 10, 10),
            date(2024, 2, 29),
            date(9999, 1, 1),
        )

    def amount(self) -> float | None:
        return self.mostly(
            self.randint(1, 9_000) / 100,
            None,
            None,
            0.0,
            -12.5,
            0.004,
            1.005,
            2.675,
            1e9 + 0.01,
            3e14,
        )

    def moment(self) -> datetime:
        before_epoch = datetime.fromtimestamp(-90, timezone.utc)
        base = self.mostly(
            NOON, NOON.replace(hour=23, minute=50), NOON.replace(2023), before_epoch
        )
        step = self.choice([15, 15, 900, 86_400])
        seconds = step * self.randint(-12, 12)
        return base + timedelta(
            seconds=seconds, microseconds=self.mostly(0, 1, -1, 500_000, share=0.4)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5 + 1)
        return self.sample(rows, len(rows))

    def order(self) -> dict:
        open_date = self.day()
        return {
            "id": self.key(900),
            "equipamento_id": self.key(30),
            "tecnico_id": self.key(25),
            "tipo_manutencao": self.label(labels.MAINTENANCE_TYPES),
            "prioridade": self.label(labels.PRIORITIES),
            "data_abertura": open_date,
            "data_conclusao": self.mostly(
                open_date and open_date + timedelta(self.randint(-1, 6)),
                None,
                self.day(),
            ),
            "horas_parada": self.amount(),
            "custo_pecas": self.amount(),
            "custo_mao_obra": self.amount(),
            "descricao_servico": self.choice(
                [
                    None,
                    "",
                    "  ",
                    "\t",
                    "42",
                    "Troca de ÓLEO",
                    " troca\tde \r\nóleo ",
                    "troca de oleo",
                ]
                + ['selo "b"\\ 🔧' * 300]
            ),
            "status": self.mostly(
                labels.FINISHED, self.label(labels.STATUSES), share=0.6
            ),
        }

    def orders(self) -> list[dict]:
        """Generate orders, including many near-duplicates that differ in a single column."""
        rows = [self.order() for _ in range(900)]
        changes = [
            (self.choice(rows), self.choice(ORDERS.column_names + ["id"] * 3))
            for _ in range(400)
        ]
        return self.with_copies(
            rows + [{**row, column: self.order()[column]} for row, column in changes]
        )

    def asset(self) -> dict:
        return {
            "id": self.key(36),
            "tag_ativo": self.label(("CA-1", "CA-2", "ÇA-3")),
            "nome_equipamento": self.label(labels.EQUIPMENT_KINDS),
            "setor": self.label(labels.SECTORS),
            "fabricante": self.label(("Acme", "Beta")),
            "data_instalacao": self.choice(
                [date(2016, 1, 1), date(2024, 1, 1), self.day()]
            ),
            "criticidade": self.label(labels.CRITICALITIES),
        }

    def technician(self) -> dict:
        email_id = self.randint(1, 70)
        phone_suffix = self.randint(10, 80)
        return {
            "id": self.key(30),
            "nome_completo": self.label(("Tec Um", "Tec Dois", "Éle Três")),
            "especialidade": self.label(labels.SPECIALTIES),
            "telefone": self.choice(
                [
                    f"(00) 5550-{phone_suffix}",
                    f"005550{phone_suffix}",
                    f"05550{phone_suffix}",
                    "٠٠٥٥٥٠١٢",
                    None,
                ]
            ),
            "email_corporativo": self.choice(
                [f"t{email_id}@example.com", f" T{email_id}@Example.com ", "none", None]
            ),
            "nivel_experiencia": self.label(labels.SENIORITIES),
        }

    def raw_record(self, record_id: int) -> dict:
        def generate_raw_id() -> str | None:
            value = self.key(40)
            edge_cases = [
                f" {value} ",
                f"{value}.0",
                f"+00{value}",
                f"{value}.00",
                f"{value}\n",
                "9" * 19,
                "1e3",
            ]
            edge_cases += ["", "٣", None]
            return self.mostly(str(value), *edge_cases)

        def generate_raw_amount() -> str | None:
            edge_cases = [
                " -.5 ",
                "5.",
                "+1E-2",
                "1,5",
                "4d",
                "NaN",
                "Infinity",
                "1e999",
                "0x1",
                "\t1",
                ".",
                None,
            ]
            return self.mostly("12.5", *edge_cases)

        def generate_raw_date() -> str | None:
            typical = f"2025-0{self.randint(5, 7)}-01"
            edge_cases = [
                f" {typical}T23:00-03:00",
                f"{typical} x\ny",
                f"{typical}\n",
                f"{typical}x",
                "2025/06/02",
                "20250603",
            ]
            edge_cases += [
                "06/04/2025",
                "13/04/2025",
                "2025-6-1",
                "2025-06",
                "2025-02-30",
                "0000-01-01",
                "",
                None,
            ]
            return self.mostly(typical, *edge_cases, share=0.3)

        return {
            **self.order(),
            **{
                column: generate_raw_id()
                for column in ("id", "equipamento_id", "tecnico_id")
            },
            **{
                column: generate_raw_amount()
                for column in ("horas_parada", "custo_pecas", "custo_mao_obra")
            },
            **{
                column: generate_raw_date()
                for column in ("data_abertura", "data_conclusao")
            },
            "record_id": record_id,
            "source_file": f"{STORE_URI}feed/{self.key(200)}.json",
            "received_ts": self.moment(),
        }

    def landing_files(self) -> list[dict]:
        order_files = ACCEPTED_FILES | REJECTED_FILES
        timestamps = [
            "20250630T120000",
            "20250630T120015",
            "20250701T120000",
            "20250230T120000",
            "20250630T240000",
        ]
        contents = {
            **{
                f"{RAW_PREFIX}ordens_servico/{name}": content
                for name, content in order_files.items()
            },
            **{
                "{0}ordens_servico/{2}_{1}{3}{4}".format(
                    PROCESSED_PREFIX, self.choice(timestamps), *name.rpartition(".")
                ): content
                for name, content in order_files.items()
            },
            **{
                f"{PROCESSED_PREFIX}ordens_servico/lines_{ts}.json": f"{VALID_ORDER_JSON}\n{VALID_ORDER_JSON}"
                for ts in timestamps
            },
            f"{RAW_PREFIX}equipamentos/a.json": json.dumps(
                [EQUIPMENT_RECORD | {"id": key} for key in (1, 2, 3, 500)]
            ),
            f"{RAW_PREFIX}equipamentos/old.json": json.dumps(
                EQUIPMENT_RECORD | {"id": 500, "data_instalacao": "2001-01-01"}
            ),
            f"{RAW_PREFIX}equipamentos/an order.json": VALID_ORDER_JSON,
            f"{RAW_PREFIX}tecnicos/a.json": json.dumps(
                TECHNICIAN_RECORD | {"telefone": 15550001}
            ),
            f"{RAW_PREFIX}tipo_manutencao/bad.json": '{"id_tipo": "x"}',
            f"{RAW_PREFIX}tecnicos/": "",
            f"{RAW_PREFIX}tecnicos/folder.json/": "x",
            f"{RAW_PREFIX}tecnicos": VALID_ORDER_JSON,
            f"{RAW_PREFIX}stray.json": VALID_ORDER_JSON,
            f"{RAW_PREFIX}Ordens_servico/a.json": VALID_ORDER_JSON,
            f"{RAW_PREFIX}ordens_servico_antigas/a.json": VALID_ORDER_JSON,
            f"copy/{RAW_PREFIX}ordens_servico/a.json": VALID_ORDER_JSON,
            f"/{RAW_PREFIX}ordens_servico/a.json": VALID_ORDER_JSON,
            "": VALID_ORDER_JSON,
        }
        return [
            {"name": name, "updated_ts": self.moment(), "content": as_bytes(text)}
            for name, text in contents.items()
        ]

    def file_name(self, file_names: list[str]) -> str:
        return self.mostly(self.choice(file_names), file_names[0], share=1 / 3)

    def arrivals(self, file_names: list[str]) -> list[dict]:
        name_by_id = {
            event_id: self.mostly(self.file_name(file_names), None, "", RAW_PREFIX)
            for event_id in [*range(1, 200), *EXTREME_IDS]
        }
        event_ids = self.choices(list(name_by_id), k=300)
        return self.with_copies(
            [
                {
                    "event_id": event_id,
                    "name": name_by_id[event_id],
                    "ts": self.moment(),
                }
                for event_id in event_ids
            ]
        )

    def attempt(self, file_names: list[str]) -> dict:
        return {
            "run_ts": self.moment(),
            "domain": self.mostly("gestao_manutencao_industrial", "other"),
            "table_name": self.mostly("ordens_servico", "tecnicos", "", share=0.3),
            "source_file": STORE_URI + self.file_name(file_names),
            "rows_ingested": self.choice([None, 0, 1, 2, -3]),
            "status": self.mostly(
                self.choice([labels.SUCCESS, labels.ERROR]), "success", ""
            ),
            "error_message": self.choice([None, "", "z", "é"]),
        }
