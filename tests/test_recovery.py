"""Test warehouse maintenance: adding a table, recovering a blocked refresh, restoring staging and month-end closes.

The malformed file contents and values are synthetic.
"""

import json
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from millwright.incremental.closes import close_months
from millwright.incremental.queries import month_end_cost_closes
from millwright.ingestion import feed
from millwright.ingestion.conform import NullPolicy
from millwright.ingestion.loader import Loader
from millwright.ingestion.queries import (
    conform_order_records,
    restore_staging_from_archive,
)
from millwright.ingestion.restore import restore_staging
from millwright.ingestion.staging import StagingArea
from millwright.periods import AS_OF_TIME
from millwright.plans.queries import recover_blocked_refresh, refresh_with_added_table
from millwright.plans.recovery import Recovery
from millwright.schema.tables import EQUIPMENT, LANDING_FILES, ORDERS, RAW_ORDER_RECORDS
from millwright.sources.files import FileStore
from tests import brute_force, plant
from tests.awkward import (
    EQUIPMENT_RECORD,
    NOON,
    ORDER_RECORD,
    PROCESSED_PREFIX,
    VALID_ORDER_JSON,
    order_json,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    landing_objects,
    collect_sorted_tuples,
    upload,
    write_data_dir,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
LATE_ASSET = json.dumps(EQUIPMENT_RECORD | {"id": 99})


def raw_record(
    record_id: int,
    file_name: str = "a",
    received: date = MARCH,
    **overrides: str | None,
) -> dict:
    received_ts = datetime(
        received.year, received.month, received.day, tzinfo=timezone.utc
    )
    fields = {name: str(value) for name, value in ORDER_RECORD.items()} | overrides
    return {
        "record_id": record_id,
        "source_file": file_name,
        "received_ts": received_ts,
        **fields,
    }


def test_added_table_is_loaded_and_validated_with_standard_tables(spark, tmp_path):
    files = {
        "ordens_servico_antigas/a.json": f"{order_json(equipamento_id='99')}\n{order_json(tecnico_id='8')}",
        "ordens_servico_antigas/undescribed.json": order_json(descricao_servico=None),
        "equipamentos/a.json": LATE_ASSET,
    }
    input_dir = write_data_dir(
        tmp_path, plant.tables() | {LANDING_FILES: landing_objects(files)}
    )
    report = collect_sorted_tuples(refresh_with_added_table(spark, input_dir))
    assert len(report) == 14
    assert (
        "ordens_servico",
        "equipamento_id",
        "relationships",
        0,
        0,
        8,
        0,
        True,
    ) in report
    assert [row[1:] for row in report if row[0] == "ordens_servico_antigas"] == [
        ("equipamento_id", "not_null", 1, 1, 2, 0, True),
        ("equipamento_id", "relationships", 1, 1, 2, 0, True),
        ("id", "not_null", 1, 1, 2, 0, True),
        ("tecnico_id", "not_null", 1, 1, 2, 0, True),
        ("tecnico_id", "relationships", 1, 1, 2, 1, False),
    ]


def test_blocked_refresh_publishes_after_recovery(spark, tmp_path):
    files = {
        "ordens_servico/a.json": f"{order_json(id='6')}\n{order_json(id='7', tecnico_id='8')}",
        "ordens_servico/bad.json": "{",
        "equipamentos/a.json": LATE_ASSET,
    }
    input_dir = write_data_dir(
        tmp_path, plant.tables() | {LANDING_FILES: landing_objects(files)}
    )
    assert collect_sorted_tuples(recover_blocked_refresh(spark, input_dir)) == [
        ("equipamentos", 5, 0, 0, 0),
        ("fct_equipamentos_parada", 3, None, None, None),
        ("fct_facilities_custos", 5, None, None, None),
        ("fct_tecnicos_performance", 2, None, None, None),
        ("int_equipamentos_parada", 3, None, None, None),
        ("int_ordens_servico_enriched", 6, None, None, None),
        ("int_tipo_manutencao", 3, None, None, None),
        ("ordens_servico", 9, 1, 1, 1),
        ("tecnicos", 4, 0, 0, 0),
        ("tipo_manutencao", 3, 0, 0, 0),
    ]


def test_recovery_quarantines_files_and_rows_with_reasons_and_is_idempotent(
    spark, warehouse, tmp_path
):
    upload(
        tmp_path,
        {"bad.json": "{", "orphans.json": f"{VALID_ORDER_JSON}\n{VALID_ORDER_JSON}"},
    )
    loader = Loader(FileStore(spark, str(tmp_path)), warehouse)
    loader.run()
    for attempt in range(2):
        recovery = Recovery(loader)
        assert not any(recovery.recover(AS_OF_TIME + timedelta(attempt)).values())

    (rejected_file,) = tmp_path.rglob("bad*")
    assert (
        rejected_file
        == tmp_path
        / "rejected/gestao_manutencao_industrial/ordens_servico/bad_20260101T000000.json"
    )
    assert rejected_file.read_text() == "{"
    assert collect_sorted_tuples(recovery.files.read(), "error_message") == [
        ("line 1: not exactly one JSON object",)
    ]
    quarantined_df = (
        recovery.quarantine[ORDERS.name]
        .read()
        .select("id", F.sort_array("failed_checks.column_name"))
    )
    assert (
        collect_sorted_tuples(quarantined_df)
        == [(1, ["equipamento_id", "tecnico_id"])] * 2
    )
    assert loader.staging.read()[ORDERS.name].count() == 0


def test_restored_orders_match_archived_records(spark, data_dir):
    expected = [
        {
            "archive_name": file["name"],
            "record_no": record_no,
            "source_file": source,
            "archived_ts": archived_ts,
            **row,
        }
        for file, source, archived_ts in brute_force.archived_files(data_dir)
        if file["name"].startswith(f"{PROCESSED_PREFIX}ordens_servico/")
        and archived_ts <= AS_OF_TIME
        for record_no, row in enumerate(brute_force.load(file, ORDERS) or (), start=1)
    ]
    assert_same_rows(restore_staging_from_archive(spark, data_dir), expected)


def test_restore_respects_cutoff_numbers_records_across_splits_and_is_idempotent(
    spark, warehouse, tmp_path
):
    (archive_dir := tmp_path / PROCESSED_PREFIX / "ordens_servico").mkdir(parents=True)
    (archive_dir / "a_20260101T000000.json").write_text(
        "\n\n".join(order_json(id=str(10 * n)) for n in range(1, 9))
    )
    (archive_dir / "a_20260101T000001.json").write_text(VALID_ORDER_JSON)
    (archive_dir / "b_20250101T000000.json").write_text(f"{VALID_ORDER_JSON}\n{{")
    for _ in range(2):
        staging = restore_staging(
            FileStore(spark, str(tmp_path), piece_bytes=700), warehouse, AS_OF_TIME
        )
    assert collect_sorted_tuples(
        staging.tables[ORDERS.name].read(), "record_no", "id"
    ) == [(n, 10 * n) for n in range(1, 9)]
    assert collect_sorted_tuples(staging.log.read(), "status", "rows_ingested") == [
        ("ERROR", None)
    ] * 2 + [("SUCCESS", 8)]
    assert len(list(archive_dir.iterdir())) == 3


def test_month_end_close_uses_latest_versions_received_by_cutoff(spark, tmp_path):
    records = [
        raw_record(
            1,
            received=JANUARY,
            data_abertura="2025-01-05",
            custo_pecas="1",
            custo_mao_obra="0",
        ),
        raw_record(
            2,
            received=FEBRUARY,
            data_abertura="2025-02-05",
            custo_pecas="2",
            custo_mao_obra="0",
        ),
        raw_record(
            3,
            received=MARCH,
            data_abertura="2025-01-09",
            custo_pecas="4",
            custo_mao_obra="0",
        ),
        raw_record(
            4,
            received=MARCH,
            id="2",
            data_abertura="2025-02-09",
            custo_pecas="8",
            custo_mao_obra="0",
        ),
        raw_record(5, received=date(2025, 4, 1), id="x"),
    ]
    closes = month_end_cost_closes(
        spark, write_data_dir(tmp_path, {RAW_ORDER_RECORDS: records})
    )
    assert collect_sorted_tuples(
        closes,
        "close_month",
        "ano_mes",
        "total_os",
        "custo_total",
        "custo_medio_por_os",
    ) == [
        (JANUARY, JANUARY, 1, 1, 1),
        (FEBRUARY, FEBRUARY, 1, 2, 2),
        (MARCH, FEBRUARY, 2, 10, 5),
    ]


def test_closed_month_is_immutable(spark, warehouse):
    first_df = make_dataframe(spark, ORDERS, [{"id": 1}]).withColumn(
        "received_ts", F.lit(NOON)
    )
    later_df = make_dataframe(spark, ORDERS, [{"id": 2}]).withColumn(
        "received_ts", F.lit(NOON + timedelta(1))
    )
    for deliveries in (first_df, first_df.union(later_df), first_df.union(later_df)):
        closes = close_months(
            warehouse, deliveries, make_dataframe(spark, EQUIPMENT, [])
        )
    assert collect_sorted_tuples(closes, "close_month", "total_os") == [
        (date(2025, 6, 1), 1),
        (date(2025, 7, 1), 2),
    ]


def test_quarantined_record_preserves_raw_text(spark, tmp_path):
    conform_order_records(
        spark,
        write_data_dir(
            tmp_path, {RAW_ORDER_RECORDS: [raw_record(1), raw_record(2, id=" 1,5")]}
        ),
    )
    quarantined_df = spark.table("quarantine.order_records").selectExpr(
        "record_id", "id", "delivered.id AS text", "failed_columns"
    )
    assert collect_sorted_tuples(quarantined_df) == [(2, None, " 1,5", "id")]
    assert collect_sorted_tuples(
        spark.table("clean.order_records"), "record_id", "id"
    ) == [(1, 1)]


def test_relaxed_load_accepts_nulls_but_rejects_files_with_invalid_values(
    spark, warehouse
):
    rows = [
        raw_record(1, "a"),
        raw_record(2, "a", id="2", status=None),
        raw_record(3, "b"),
        raw_record(4, "b", id="x"),
    ]
    records = make_dataframe(spark, RAW_ORDER_RECORDS, rows)
    staging = StagingArea(warehouse, [ORDERS])
    feed.load_source_files(
        staging,
        records,
        feed.validate_source_files(records, ORDERS),
        ORDERS,
        NullPolicy.RELAXED,
        NOON,
    )
    assert collect_sorted_tuples(staging.read()[ORDERS.name], "id", "status") == [
        (1, "Finalizada"),
        (2, None),
    ]
    assert collect_sorted_tuples(
        staging.log.read(), "source_file", "rows_ingested", "relaxed_columns"
    ) == [
        ("a", 2, "status"),
        ("b", None, None),
    ]
