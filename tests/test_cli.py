"""Tests for the CLI and the table declarations it reads."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from millwright.cli import main
from millwright.quality.rules import resolve_bound, validate
from millwright.registry import all_queries
from millwright.schema.declaration import TableSpec
from tests.awkward import EQUIPMENT_RECORD, VALID_ORDER_JSON, TECHNICIAN_RECORD
from tests.support import sample_dir, collect_sorted_tuples, upload


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_guide_documents_all_queries():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE) == list(all_queries())


def test_query_writes_output(spark, tmp_path):
    output = str(tmp_path / "share")
    assert (
        main(
            [
                "query",
                "kpi_maintenance_type_share",
                "--data",
                sample_dir("sf0.001"),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).groupBy().sum("percentual").first()[
        0
    ] == pytest.approx(100)


def test_exit_code_reflects_refresh_status(spark, tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace-prefix",
        "cli_",
    ]
    load_args = [*warehouse_args, "--landing", str(tmp_path / "store")]
    upload(tmp_path / "store", {"a.json": VALID_ORDER_JSON})
    assert main(["load", *load_args]) == 0
    assert main(["build", *warehouse_args]) == 1

    upload(tmp_path / "store", {"a.json": json.dumps(EQUIPMENT_RECORD)}, "equipamentos")
    upload(tmp_path / "store", {"a.json": json.dumps([TECHNICIAN_RECORD])}, "tecnicos")
    assert main(["refresh", *load_args]) == 0
    assert collect_sorted_tuples(
        spark.table("cli_marts.fct_facilities_custos"), "setor", "custo_total"
    ) == [("Logística", 210.25)]

    for table in ("cli_marts.fct_facilities_custos", "cli_staging.ingestion_logs"):
        spark.sql(f"DROP TABLE {table}")
    statement = "SELECT setor, (SELECT count(*) FROM cli_staging.ingestion_logs) n FROM cli_marts.fct_facilities_custos"
    assert (
        main(["sql", *warehouse_args, "--output", str(tmp_path / "answer"), statement])
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Logística", 3)
    ]

    assert (
        main(
            [
                "query",
                "fct_tecnicos_performance",
                *warehouse_args,
                "--output",
                str(tmp_path / "mart"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "mart")), "tecnico_id", "nome_completo"
    ) == [(1, "Aaa Um")]
    assert (
        len(
            list(
                (
                    tmp_path / "tables" / "cli_marts" / "fct_tecnicos_performance"
                ).iterdir()
            )
        )
        == 2
    )


def test_check_reports_errors_without_moving_files(spark, tmp_path, capsys):
    # The malformed file is synthetic test data.
    upload(
        tmp_path,
        {
            "good.json": VALID_ORDER_JSON,
            "bad.json": f"{VALID_ORDER_JSON}\n{{",
            "table.csv": "id",
        },
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert main(["check", "--landing", str(tmp_path)]) == 1
    stdout = capsys.readouterr().out
    assert all(substring in stdout for substring in ("bad.json", "line 2", "table.csv"))
    assert "good.json" not in stdout
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_load_reads_table_specs_from_declaration_file(spark, tmp_path):
    declarations = tmp_path / "tables.json"
    declarations.write_text(
        json.dumps({"tables": {"meters": {"columns": {"reading": {"dtype": "float"}}}}})
    )
    upload(tmp_path, {"a.json": '{"reading": "1.5"}', "b.json": "{}"}, "meters")
    load_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace-prefix",
        "declared_",
        "--landing",
        str(tmp_path),
    ]
    assert (
        main(["load", *load_args, "--declarations", str(declarations), "--relaxed"])
        == 0
    )
    assert collect_sorted_tuples(spark.table("declared_staging.meters"), "reading") == [
        (None,),
        (1.5,),
    ]


def test_declared_table_is_refreshed_and_stale_marts_are_detected_without_build(
    spark, tmp_path
):
    foreign_key_spec = {
        "dtype": "int",
        "foreign_key": {"table": "equipamentos", "column": "id"},
    }
    (declarations := tmp_path / "tables.json").write_text(
        json.dumps({"tables": {"meters": {"columns": {"asset": foreign_key_spec}}}})
    )
    common_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace-prefix",
        "fifth_",
        "--declarations",
        str(declarations),
    ]
    upload(tmp_path, {"a.json": '{"asset": 1}\n{"asset": 2}'}, "meters")
    upload(tmp_path, {"a.json": json.dumps(EQUIPMENT_RECORD)}, "equipamentos")
    upload(tmp_path, {"a.json": json.dumps(TECHNICIAN_RECORD)}, "tecnicos")
    assert main(["refresh", *common_args, "--landing", str(tmp_path)]) == 1
    upload(tmp_path, {"a.json": VALID_ORDER_JSON})
    assert main(["load", *common_args, "--landing", str(tmp_path)]) == 0

    assert main(["test", *common_args, "--output", str(tmp_path / "report")]) == 1
    failed_df = spark.read.parquet(str(tmp_path / "report")).filter("NOT passed")
    assert collect_sorted_tuples(
        failed_df, "table_name", "test_name", "rows_checked", "failures"
    ) == [
        ("fct_equipamentos_parada", "matches_staging", 0, 1),
        ("fct_facilities_custos", "matches_staging", 0, 1),
        ("fct_tecnicos_performance", "matches_staging", 0, 1),
        ("meters", "relationships", 2, 1),
    ]


def test_relative_bounds_resolve_against_as_of_date(spark):
    bounds = ["today", "-30d", "-1m", "-1M", "+2y", "2020-02-02"]
    resolved = (
        spark.range(1)
        .select(*(resolve_bound(bound, date(2024, 3, 31)) for bound in bounds))
        .first()
    )
    expected = [
        "2024-03-31",
        "2024-03-01",
        "2024-02-29",
        "2024-02-29",
        "2026-03-31",
        "2020-02-02",
    ]
    assert [day.isoformat() for day in resolved] == expected


def test_range_check_supports_open_ended_range(spark):
    spec = TableSpec.from_mapping(
        "meters", {"columns": {"reading": {"dtype": "float", "nullable": 1, "min": 0}}}
    )
    readings_df = spark.createDataFrame([(-1.0,), (0.0,), (1e9,), (None,)], spec.schema)
    assert collect_sorted_tuples(validate([spec], {"meters": readings_df})) == [
        ("meters", "reading", "range", 4, 1)
    ]
