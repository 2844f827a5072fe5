"""Test the file-parsing queries against a pure Python reference implementation."""

from collections import Counter, defaultdict
from functools import partial

import pytest

from millwright.incremental.queries import (
    cost_mart_restatements,
    merge_equipment_register,
    merge_work_orders,
)
from millwright.incremental.restatements import compute_cost_changes
from millwright.ingestion import queries
from millwright.ingestion.reports import detect_schema_drift, summarize_load_errors
from millwright.models.queries import fct_equipamentos_parada, fct_facilities_custos
from millwright.periods import AS_OF_TIME
from millwright.plans.queries import (
    refresh_blocking_on_errors,
    refresh_marts_from_landing,
)
from millwright.registry import sql_statement
from millwright.schema.tables import (
    AUDIT_LOG,
    EQUIPMENT,
    LANDING_FILES,
    ORDERS,
    STAGING_TABLES,
)
from millwright.sources.files import as_pieces
from millwright.sources.tables import read_table
from millwright.streaming.queries import stream_refresh_on_arrival
from tests import brute_force
from tests.awkward import RAW_PREFIX, VALID_ORDER_JSON, STORE_URI, order_json
from tests.brute_force import accepted_rows, waiting_files
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    landing_objects,
    query_enriched_orders,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
    write_data_dir,
)


def test_each_pending_file_gets_one_audit_row(spark, data_dir):
    expected = []
    for spec, file in waiting_files(data_dir):
        rows = brute_force.load(file, spec)
        expected.append(
            {
                "run_ts": AS_OF_TIME,
                "domain": "gestao_manutencao_industrial",
                "table_name": spec.name,
                "source_file": STORE_URI + file["name"],
                "rows_ingested": None if rows is None else len(rows),
                "status": "ERROR" if rows is None else "SUCCESS",
                "error_message": rows is None,
            }
        )
    audit_rows = collect_dicts(queries.ingest_landing_files(spark, data_dir))
    assert_same_rows(
        [row | {"error_message": bool(row["error_message"])} for row in audit_rows],
        expected,
    )


def test_accepted_order_files_are_staged_as_typed_rows(spark, data_dir):
    assert_same_rows(
        queries.ingest_work_orders(spark, data_dir), accepted_rows(data_dir, ORDERS)
    )


def test_resumed_ingestion_loads_files_exactly_once(spark, data_dir):
    loads = [
        entry
        for entry in read_stored_rows(data_dir, AUDIT_LOG)
        if entry["status"] == "SUCCESS"
    ]
    expected = []
    for spec, file in waiting_files(data_dir):
        rows = brute_force.load(file, spec)
        is_loaded = any(
            e["source_file"] == STORE_URI + file["name"]
            and e["run_ts"] >= file["updated_ts"]
            for e in loads
        )
        outcome = "SKIPPED" if is_loaded else "FAILED" if rows is None else "LOADED"
        expected.append(
            {
                "name": file["name"],
                "table_name": spec.name,
                "outcome": outcome,
                "rows_staged": len(rows) if outcome == "LOADED" else 0,
                "tried_in_last_run": outcome == "FAILED",
            }
        )
    assert_same_rows(queries.ingest_resume_after_stop(spark, data_dir), expected)


def test_default_refresh_reports_row_counts_and_rebuild_status(spark, data_dir):
    outcomes = Counter(
        (spec, brute_force.load(file, spec) is None)
        for spec, file in waiting_files(data_dir)
    )
    all_loaded = not any(failed for _, failed in outcomes)
    expected = [
        {
            "table_name": spec.name,
            "rows_before": len(read_stored_rows(data_dir, spec)),
            "files_loaded": outcomes[spec, False],
            "files_failed": outcomes[spec, True],
            "rows_after": len(read_stored_rows(data_dir, spec))
            + len(accepted_rows(data_dir, spec)),
            "load_status": "ok" if all_loaded else "error",
            "rebuild_started": all_loaded,
        }
        for spec in STAGING_TABLES
    ]
    assert_same_rows(refresh_blocking_on_errors(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "mart"),
    [
        (refresh_marts_from_landing, fct_equipamentos_parada),
        (stream_refresh_on_arrival, fct_facilities_custos),
    ],
)
def test_refreshed_mart_includes_existing_and_incoming_rows(
    spark, data_dir, tmp_path, job, mart
):
    all_rows = {
        spec: read_stored_rows(data_dir, spec) + accepted_rows(data_dir, spec)
        for spec in STAGING_TABLES
    }
    expected = (
        connect_duckdb(write_data_dir(tmp_path, all_rows))
        .sql(sql_statement(mart))
        .to_arrow_table()
    )
    assert_same_rows(job(spark, data_dir), expected)


def test_restatements_match_diff_of_two_full_builds(spark, data_dir, tmp_path):
    all_rows = {
        spec: read_stored_rows(data_dir, spec) + accepted_rows(data_dir, spec)
        for spec in STAGING_TABLES
    }
    decimal_costs_sql = """
        SELECT setor, date_trunc('month', data_abertura)::DATE, tipo_manutencao,
            count(*), sum(spares), sum(labour), sum(spares + labour), count(spares + labour)
        FROM (
            SELECT *, custo_pecas::VARCHAR::DECIMAL(30, 2) AS spares, custo_mao_obra::VARCHAR::DECIMAL(30, 2) AS labour
            FROM enriched
        ) GROUP BY ALL
    """
    old_mart, new_mart = (defaultdict(lambda: [None] * 5) for _ in range(2))
    for mart, input_dir in [
        (old_mart, data_dir),
        (new_mart, write_data_dir(tmp_path, all_rows)),
    ]:
        for *values, total, cost_count in map(
            dict.values, query_enriched_orders(input_dir, decimal_costs_sql).to_pylist()
        ):
            mart[tuple(values[:3])] = [
                *values[3:],
                total,
                float(total) / cost_count if cost_count else None,
            ]
    expected = [
        (
            *key,
            *(
                float((after or 0) - (before or 0))
                for before, after in zip(old_mart[key], new_mart[key])
            ),
        )
        for key in {*old_mart, *new_mart}
        if old_mart[key] != new_mart[key]
    ]
    assert Counter(
        collect_sorted_tuples(cost_mart_restatements(spark, data_dir))
    ) == Counter(expected)


def test_moving_cost_from_spares_to_labour_is_a_restatement(spark):
    versions = [
        {"id": 1, "custo_pecas": 500.0, "custo_mao_obra": 0.0},
        {"id": 1, "custo_pecas": 100.0, "custo_mao_obra": 400.0},
    ]
    old_df, new_df = (make_dataframe(spark, ORDERS, [version]) for version in versions)
    equipment_df = make_dataframe(spark, EQUIPMENT, [])
    assert collect_sorted_tuples(
        compute_cost_changes(old_df, equipment_df, new_df, equipment_df)
    ) == [(None, None, None, 0, -400, 400, 0, 0)]


def test_dry_run_reports_errors_for_exactly_the_rejected_files(spark, data_dir):
    pending_files = waiting_files(data_dir)
    rejected = {
        (file["name"], spec.name)
        for spec, file in pending_files
        if brute_force.load(file, spec) is None
    }
    assert (
        set(
            collect_sorted_tuples(
                queries.rejected_file_problems(spark, data_dir), "name", "table_name"
            )
        )
        == rejected
    )


def test_dry_run_reports_all_errors_in_a_file(spark, tmp_path):
    # The invalid lines are synthetic test data.
    lines = [
        VALID_ORDER_JSON,
        order_json(id='"x"'),
        "{",
        order_json(status=None),
        order_json(id="1.5"),
        order_json(turno="1"),
    ]
    file = {
        "name": f"{RAW_PREFIX}ordens_servico/a.json",
        "updated_ts": AS_OF_TIME,
        "content": "\n".join(lines).encode(),
    }
    errors_df = queries.rejected_file_problems(
        spark, write_data_dir(tmp_path, {LANDING_FILES: [file]})
    )
    assert collect_sorted_tuples(
        errors_df, "first_place", "problem", "occurrences"
    ) == [
        ("line 2", "a value of the wrong type in id", 2),
        ("line 3", "not exactly one JSON object", 1),
        ("line 4", "no valid value in required status", 1),
        ("line 6", 'undeclared keys ["turno"]', 1),
    ]


def test_dry_run_reports_each_record_level_and_file_level_error_once(spark):
    # The invalid files are synthetic test data.
    files = {
        "a.json": order_json(turno="1", custo_pecas='"abc"', status="null"),
        "b.json": f"{VALID_ORDER_JSON}\n".encode("latin-1") * 9,
    }
    landing_df = make_dataframe(
        spark, LANDING_FILES, landing_objects(files, f"{RAW_PREFIX}ordens_servico/")
    )
    assert collect_sorted_tuples(
        summarize_load_errors(landing_df, read=partial(as_pieces, piece_bytes=500)),
        "problem",
        "occurrences",
    ) == [
        ("a value of the wrong type in custo_pecas", 1),
        ("no valid value in required status", 1),
        ("the content is not valid UTF-8", 1),
        ('undeclared keys ["turno"]', 1),
    ]


def deduplicate_by_id(rows, spec):
    def sort_key(row):
        date_keys = [
            (row[name] is None, -row[name].toordinal() if row[name] else 0)
            for name in spec.newest_by
        ]
        return date_keys + [
            (value is None, 0 if value is None else value) for value in row.values()
        ]

    return {row["id"]: row for row in sorted(rows, key=sort_key, reverse=True)}


@pytest.mark.parametrize(
    ("job", "spec"),
    [(merge_work_orders, ORDERS), (merge_equipment_register, EQUIPMENT)],
)
def test_merge_keeps_top_ranked_row_per_id(spark, data_dir, job, spec):
    existing = deduplicate_by_id(read_stored_rows(data_dir, spec), spec)
    expected = []
    for key, row in deduplicate_by_id(
        [*existing.values(), *accepted_rows(data_dir, spec)], spec
    ).items():
        outcome = (
            "INSERTED"
            if key not in existing
            else "UNCHANGED" if row == existing[key] else "UPDATED"
        )
        previous = (
            {"previous_setor": existing.get(key, {}).get("setor")}
            if spec == EQUIPMENT
            else {}
        )
        expected.append({**row, "outcome": outcome, **previous})
    assert_same_rows(job(spark, data_dir), expected)


def test_schema_drift_counts_value_types_per_field(spark, data_dir):
    type_names = {type(None): "null", str: "text", brute_force.Number: "number"}
    expected = []
    for table in STAGING_TABLES:
        files = [
            brute_force.parse(file) or []
            for spec, file in waiting_files(data_dir)
            if spec == table
        ]
        records = [record for file in files for record in file]
        for field in set(table.column_names).union(*records):
            type_counts = Counter(
                type_names.get(type(r[field]), "other") if field in r else "absent"
                for r in records
            )
            expected.append(
                {
                    "table_name": table.name,
                    "field": field,
                    "declared": field in table.column_names,
                    "files": sum(
                        any(field in record for record in file) for file in files
                    ),
                    **{
                        f"{kind}_values": type_counts[kind]
                        for kind in ("absent", "null", "text", "number", "other")
                    },
                }
            )
    assert_same_rows(queries.schema_drift_report(spark, data_dir), expected)


def test_schema_drift_is_independent_of_chunk_size(spark, awkward_dir):
    landing_df = read_table(spark, awkward_dir, LANDING_FILES)
    assert_same_rows(
        detect_schema_drift(landing_df, read=partial(as_pieces, piece_bytes=50)),
        detect_schema_drift(landing_df),
    )


def test_archive_is_reconciled_with_latest_load_as_of_archive_timestamp(
    spark, data_dir
):
    audit_rows = [
        entry
        for entry in read_stored_rows(data_dir, AUDIT_LOG)
        if entry["status"] == "SUCCESS"
    ]
    expected = []
    for file, source, archived_ts in brute_force.archived_files(data_dir):
        records = brute_force.parse(file)
        record_count = None if records is None else len(records)
        loads = [
            e
            for e in audit_rows
            if e["source_file"] == source
            and e["run_ts"].replace(microsecond=0) <= archived_ts
        ]
        loads.sort(
            key=lambda e: (
                e["run_ts"],
                e["rows_ingested"] is not None,
                e["rows_ingested"] or 0,
            )
        )
        logged_count = loads[-1]["rows_ingested"] if loads else None
        findings = {
            "unreadable": record_count is None,
            "unlogged": logged_count is None,
            "mismatch": record_count != logged_count,
        }
        expected.append(
            {
                "name": file["name"],
                "source_file": source,
                "archived_ts": archived_ts,
                "records": record_count,
                "logged_rows": logged_count,
                "verdict": next(
                    (verdict for verdict, applies in findings.items() if applies), "ok"
                ),
            }
        )
    assert_same_rows(queries.reconcile_archive_with_audit(spark, data_dir), expected)
