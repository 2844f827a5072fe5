"""Tests for the models, data quality checks and quality gate, using a hand-verified plant dataset."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from millwright.incremental.compaction import compact_table
from millwright.models.catalog import MODELS, Model, derive_from_enriched
from millwright.models.current import current_orders, enrich_orders
from millwright.models.queries import fct_equipamentos_parada
from millwright.plans.build import build_from_passing_rows, build_models
from millwright.plans.kpi_tables import KPI_MODELS, PROJECT_WITH_KPIS
from millwright.plans.project import STANDARD_PROJECT
from millwright.quality.checks import AcceptedValues, NotNull, Unique, count_failures
from millwright.quality.queries import data_tests_report
from millwright.quality.reconciliation import reconcile_marts
from millwright.registry import all_queries, sql_statement
from millwright.schema.tables import ORDERS
from millwright.sources.tables import read_staging
from millwright.sources.warehouse import RETAINED_VERSIONS, Warehouse
from tests import plant
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)


def test_marts_match_expected_values(spark, warehouse):
    report = build_models(warehouse, plant.staged(spark), gated=False)

    assert collect_sorted_tuples(
        warehouse.read("marts", "fct_equipamentos_parada")
    ) == [
        (1, "EQ-1", "Caldeira", "Produção", "A", 3, 2, 36, 15, pytest.approx(2 / 3)),
        (2, "EQ-2", "Chillers", "Logística", "C", 1, 0, 8, None, 0),
        (99, None, None, None, None, 1, 1, 1, 1, 1),
    ]
    assert collect_sorted_tuples(warehouse.read("marts", "fct_facilities_custos")) == [
        (None, date(2025, 2, 1), "Corretiva", 1, 10, 110, 120, 120),
        ("Logística", date(2025, 2, 1), "Preditiva", 1, 50, 150, 200, 200),
        ("Produção", date(2025, 1, 1), "Corretiva", 2, 400, 600, 1000, 500),
        ("Produção", date(2025, 2, 1), "Preventiva", 1, 0, 100, 100, 100),
    ]
    assert collect_sorted_tuples(
        warehouse.read("marts", "fct_tecnicos_performance")
    ) == [
        (1, "Tec Um", "Elétrica", "Senior", 2, 600, 300, 15),
        (2, "Tec Dois", "Mecânica", "Junior", 1, 360, 120, 5),
    ]
    assert warehouse.read("intermediate", "int_tipo_manutencao").count() == 3
    assert len(report.failures) == 18
    assert {str(check): report.failures[check] for check in report.failed_checks} == {
        "relationships(ordens_servico.equipamento_id)": 1,
        "not_null(fct_facilities_custos.setor)": 1,
    }


def test_failed_source_check_skips_downstream_models_and_preserves_tables(
    spark, warehouse
):
    first_report = build_models(warehouse, plant.staged(spark, with_orphan=False))
    assert set(first_report.built) == set(MODELS)
    assert not first_report.failed_checks

    second_report = build_models(warehouse, plant.staged(spark))
    assert set(second_report.built) == {"int_tipo_manutencao"}
    assert collect_sorted_tuples(
        warehouse.read("marts", "fct_equipamentos_parada"), "equipamento_id"
    ) == [(1,), (2,)]


def test_failed_mart_check_does_not_roll_back_write(spark, warehouse):
    staged = plant.staged(spark, with_orphan=False)
    staged["equipamentos"] = staged["equipamentos"].withColumn(
        "criticidade", F.lower("criticidade")
    )
    staged["tipo_manutencao"] = staged["tipo_manutencao"].withColumn(
        "id_tipo", F.lit(None).cast("string")
    )

    assert collect_sorted_tuples(build_models(warehouse, staged).summary(spark)) == [
        ("fct_equipamentos_parada", "marts", "BUILT", 0, 2, 1),
        ("fct_facilities_custos", "marts", "BUILT", 0, 3, 0),
        ("fct_tecnicos_performance", "marts", "BUILT", 0, 2, 0),
        ("int_equipamentos_parada", "intermediate", "BUILT", 0, 2, None),
        ("int_ordens_servico_enriched", "intermediate", "BUILT", 0, 4, None),
        ("int_tipo_manutencao", "intermediate", "SKIPPED", 1, None, None),
    ]


def test_quarantine_preserves_all_rows_and_passes_quality_gate(spark, warehouse):
    report = build_from_passing_rows(warehouse, plant.staged(spark))

    assert set(report.built) == set(MODELS)
    assert not report.failed_checks
    (quarantined_row,) = collect_dicts(warehouse.read("quarantine", "ordens_servico"))
    assert (quarantined_row["id"], quarantined_row["table_name"]) == (
        5,
        "ordens_servico",
    )
    assert quarantined_row["failed_checks"] == [
        {"test_name": "relationships", "column_name": "equipamento_id"}
    ]
    assert warehouse.read("clean", "ordens_servico").count() == 7
    assert warehouse.read("quarantine", "tecnicos").count() == 0


def test_unique_and_accepted_values_count_distinct_values_and_ignore_nulls(spark):
    tables = {
        "t": spark.createDataFrame(
            [(value,) for value in ["a", "a", "a", "A", "A", "", None, None]],
            "v string",
        )
    }
    checks = [Unique("t", "v"), AcceptedValues("t", "v", ("a",))]
    assert list(count_failures(checks, tables).values()) == [2, 2]
    assert collect_sorted_tuples(checks[1].violations(tables)) == [("", 1), ("A", 2)]


def test_failed_checks_persist_violations(spark, awkward_dir):
    check_key = ["table_name", "column_name", "test_name"]
    failed_df = data_tests_report(spark, awkward_dir).filter("NOT passed")
    violations_df = spark.table("quality.test_violations")
    assert collect_sorted_tuples(
        violations_df.groupBy(*check_key).count()
    ) == collect_sorted_tuples(failed_df, *check_key, "failures")
    order_without_id = violations_df.filter(
        "table_name = 'ordens_servico' AND column_name = 'id'"
    ).first()
    assert json.loads(order_without_id.violation)["id"] is None


def test_downtime_mart_is_sorted_by_downtime_descending(spark, awkward_dir):
    hours = [
        row.horas_parada_total
        for row in fct_equipamentos_parada(spark, awkward_dir).collect()
    ]
    assert hours == sorted(hours, key=lambda value: (value is None, -(value or 0)))
    assert spark.table("marts.fct_equipamentos_parada").count() == len(hours)


def test_reconciliation_detects_join_fan_out(spark):
    staged = plant.staged(spark)
    current_df = current_orders(staged["ordens_servico"])
    enriched_df = enrich_orders(current_df, staged["equipamentos"], staged["tecnicos"])
    models_with_duplicate = derive_from_enriched(
        enriched_df.unionByName(enriched_df.filter("id = 2"))
    )
    assert not any(
        row.balanced
        for row in reconcile_marts(current_df, models_with_duplicate).collect()
    )


def test_compaction_separates_superseded_versions(spark, warehouse):
    compacted = compact_table(warehouse, plant.staged(spark)["ordens_servico"], ORDERS)
    counts = collect_sorted_tuples(compacted.current, "id", "deliveries", "versions")
    assert counts == [(1, 2, 2), (2, 1, 1), (3, 2, 2), (4, 2, 1), (5, 1, 1)]
    assert collect_sorted_tuples(compacted.superseded, "id", "status") == [
        (1, "Em Andamento"),
        (3, "Finalizada"),
    ]


def test_failed_write_preserves_published_table(spark, warehouse):
    warehouse.replace("marts", "numbers", spark.range(3), "It's three numbers.")
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            "marts",
            "numbers",
            spark.range(9).filter("id < 8 OR raise_error('disk on fire')"),
            "Nine.",
        )
    assert warehouse.read("marts", "numbers").count() == 3
    assert (
        spark.catalog.getTable(warehouse.table_name("marts", "numbers")).description
        == "It's three numbers."
    )


def test_table_supports_schema_evolution_and_survives_catalog_drop(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), prefix="shape_")
    warehouse.replace(" marts ", "numbers", spark.range(3), "Numbers.")
    warehouse.replace(
        "marts",
        "numbers",
        spark.range(2).withColumn("half", F.col("id") / 2),
        "Numbers.",
    )
    assert collect_sorted_tuples(spark.table("shape_marts.numbers")) == [
        (0, 0.0),
        (1, 0.5),
    ]
    spark.sql("DROP TABLE shape_marts.numbers")
    assert collect_sorted_tuples(warehouse.read("marts", "numbers")) == [
        (0, 0.0),
        (1, 0.5),
    ]
    assert warehouse.table_name(None, "numbers") == "default.numbers"


def test_job_prunes_only_its_own_old_versions(spark, tmp_path):
    previous_job_dir = tmp_path / "kept_marts" / "numbers" / "20250101t000000000000-0"
    spark.range(1).write.parquet(str(previous_job_dir))

    for count in range(RETAINED_VERSIONS + 2):
        warehouse = Warehouse(spark, str(tmp_path), prefix="kept_")
        warehouse.replace("marts", "numbers", spark.range(count), "Numbers.")
    assert previous_job_dir.exists()
    assert len(list(previous_job_dir.parent.iterdir())) == 1 + RETAINED_VERSIONS
    assert warehouse.read("marts", "numbers").count() == RETAINED_VERSIONS + 1


def test_warehouse_root_defaults_to_spark_warehouse_dir(spark):
    assert Warehouse.of_session(spark).root.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_description_and_schema_changes_preserve_table_properties(spark, warehouse):
    name = warehouse.table_name("marts", "numbers")
    warehouse.replace("marts", "numbers", spark.range(1), "Numbers.")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (steward = 'planning')")
    warehouse.replace(
        "marts",
        "numbers",
        spark.range(1).withColumn("one", F.lit(1)),
        "More.",
        {"id": "A number."},
    )

    assert ("steward", "planning") in collect_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {name}")
    )
    assert spark.catalog.getTable(name).description == "More."
    assert spark.table(name).schema["id"].metadata["comment"] == "A number."
    assert collect_sorted_tuples(spark.table(name)) == [(0, 1)]


def test_replace_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace(None, "managed_numbers", spark.range(5), "Numbers.")
    assert spark.table("managed_numbers").count() == 2


def test_custom_sql_model_is_built_checked_documented_and_gated(spark, warehouse):
    sql = "SELECT setor, sum(total_os) AS orders FROM {fct_facilities_custos} GROUP BY setor"
    model = Model.from_sql(
        "fct_setores", "marts", "Orders by sector.", sql, orders="Number of orders."
    )
    project = STANDARD_PROJECT.extended(model, checks=[NotNull("fct_setores", "setor")])
    assert (
        "fct_setores"
        not in build_models(warehouse, plant.staged(spark), project=project).built
    )

    report = build_models(warehouse, plant.staged(spark), gated=False, project=project)
    name = warehouse.table_name("marts", "fct_setores")
    assert collect_sorted_tuples(spark.table(name)) == [
        (None, 1),
        ("Logística", 1),
        ("Produção", 3),
    ]
    assert report.failures[NotNull("fct_setores", "setor")] == 1
    assert (
        spark.catalog.getTable(name).description
        == "Orders by sector. Made from fct_facilities_custos."
    )
    assert all(column.description for column in spark.catalog.listColumns(name))


def test_published_kpis_match_reports_without_reading_staged_orders(
    spark, warehouse, awkward_dir
):
    staged = read_staging(spark, awkward_dir)
    built = build_models(
        warehouse, staged, gated=False, project=PROJECT_WITH_KPIS
    ).built
    for model in KPI_MODELS:
        kpi_df, statement = warehouse.read(model.layer, model.name), sql_statement(
            all_queries()[model.name]
        )
        assert_same_rows(
            kpi_df, connect_duckdb(awkward_dir).sql(statement).to_arrow_table()
        )
        assert all(column.metadata.get("comment") for column in kpi_df.schema)
        assert not set(model.rows({**staged, **built}).inputFiles()) & set(
            staged[ORDERS.name].inputFiles()
        )
