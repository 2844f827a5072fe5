"""Test reports against hand-calculated results for the sample plant dataset and for boundary cases."""

from collections import Counter
from datetime import date, timedelta

import pytest

from millwright.analytics import queries
from millwright.schema.tables import ORDERS
from tests import plant
from tests.support import collect_sorted_tuples, write_data_dir

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

EXPECTED_KPIS = {
    queries.kpi_sector_cost: [
        ("month", None, 2025, 2, 120),
        ("month", "Logística", 2025, 2, 200),
        ("month", "Produção", 2025, 1, 1_000),
        ("month", "Produção", 2025, 2, 100),
        ("year", None, 2025, None, 120),
        ("year", "Logística", 2025, None, 200),
        ("year", "Produção", 2025, None, 1_100),
    ],
    queries.kpi_mean_order_cost_by_sector: [
        (None, 1, 1, 120),
        ("Logística", 1, 1, 200),
        ("Produção", 3, 3, 1_100 / 3),
    ],
    queries.kpi_maintenance_type_share: [
        ("Corretiva", 3, 60),
        ("Preditiva", 1, 20),
        ("Preventiva", 1, 20),
    ],
    queries.kpi_open_versus_completed: [
        (JANUARY, 2, 0, 0, 0, 0, 2),
        (FEBRUARY, 1, 0, 1, 1, 0, 3),
    ],
    queries.kpi_equipment_mttr: [(1, 12, 15), (2, 8, None), (99, 1, 1)],
    queries.kpi_downtime_by_sector_and_equipment: [
        ("equipment", None, 99, 1),
        ("equipment", "Logística", 2, 8),
        ("equipment", "Produção", 1, 36),
        ("sector", None, None, 1),
        ("sector", "Logística", None, 8),
        ("sector", "Produção", None, 36),
        ("total", None, None, 45),
    ],
    queries.kpi_monthly_failure_recurrence: [
        (1, JANUARY, 2),
        (1, FEBRUARY, 0),
        (2, FEBRUARY, 0),
        (99, FEBRUARY, 1),
    ],
    queries.kpi_critical_equipment_top_mttr: [
        (1, 1, "EQ-1", "Caldeira", "Produção", 15)
    ],
    queries.kpi_technician_monthly_completions: [(1, JANUARY, 2), (2, FEBRUARY, 1)],
    queries.kpi_labour_cost_by_specialty: [("Elétrica", 2, 300), ("Mecânica", 3, 120)],
    queries.kpi_service_time_by_seniority: [("Junior", 3, 5), ("Senior", 2, 15)],
}


@pytest.fixture(scope="module")
def plant_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("plant"), plant.tables())


@pytest.fixture
def with_orders(tmp_path):
    """Return a function that writes orders to a data directory, assigning sequential IDs starting at 1."""
    return lambda orders: write_data_dir(
        tmp_path,
        {
            ORDERS: [
                {"id": order_id, **row} for order_id, row in enumerate(orders, start=1)
            ]
        },
    )


def failure(day: int, asset: int = 1, **others) -> dict:
    return {
        "equipamento_id": asset,
        "tipo_manutencao": "Corretiva",
        "data_abertura": JANUARY + timedelta(day),
        **others,
    }


def make_downtime_orders(*hours_by_asset: list[float]) -> list[dict]:
    return [
        failure(0, asset, horas_parada=hours)
        for asset, asset_hours in enumerate(hours_by_asset, start=1)
        for hours in asset_hours
    ]


@pytest.mark.parametrize("indicator", EXPECTED_KPIS)
def test_kpi_matches_expected_values_for_sample_plant(spark, plant_dir, indicator):
    assert Counter(collect_sorted_tuples(indicator(spark, plant_dir))) == Counter(
        EXPECTED_KPIS[indicator]
    )


def test_rolling_counts_look_back_29_and_89_days(spark, with_orders):
    counts = queries.rolling_failure_counts(
        spark, with_orders(map(failure, [0, 29, 30, 89, 90, 90]))
    )
    expected = [(1, 1, 1), (2, 2, 2), (3, 2, 3), (4, 1, 4), (5, 3, 5), (6, 3, 5)]
    assert (
        collect_sorted_tuples(counts, "id", "failures_30d", "failures_90d") == expected
    )


def test_failure_1_to_30_days_after_repair_counts_as_rework(spark, with_orders):
    gaps = [0, 1, 30, 31]
    repairs = [
        failure(-2, gap, tecnico_id=gap, status="Finalizada", data_conclusao=JANUARY)
        for gap in gaps
    ]
    rates = queries.technician_rework_rate(
        spark, with_orders(repairs + [failure(gap, gap) for gap in gaps])
    )
    assert collect_sorted_tuples(rates) == [
        (0, 1, 0, 0),
        (1, 1, 1, 1),
        (30, 1, 1, 1),
        (31, 1, 0, 0),
    ]


def test_pareto_cutoff_is_exactly_80_percent(spark, with_orders):
    ranking = queries.downtime_pareto(
        spark, with_orders(make_downtime_orders([0.7], [0.1], [0.095, 0.004, -5.0]))
    )
    assert collect_sorted_tuples(
        ranking, "equipamento_id", "horas_parada_total", "place", "vital_few"
    ) == [
        (1, 0.7, 1, True),
        (2, 0.1, 2, True),
        (3, 0.1, 3, False),
    ]


def test_cost_outliers_exclude_upper_fence_and_include_extreme_values(
    spark, with_orders
):
    costs = [10.0] * 4 + [20.0] * 5 + [50.0, 50.005, 1e30]
    input_dir = with_orders(
        {"custo_pecas": cost, "custo_mao_obra": 0.0} for cost in costs
    )
    outliers = collect_sorted_tuples(
        queries.cost_outliers(spark, input_dir),
        "id",
        "custo_total",
        "q1",
        "q3",
        "fence",
    )
    assert outliers == [(11, 50.01, 10, 20, 50), (12, 1e30, 10, 20, 50)]


@pytest.mark.parametrize(
    "ranking", [queries.downtime_pareto, queries.worst_equipment_per_sector]
)
@pytest.mark.parametrize("absurd", [1e30, 1e300])
def test_ranking_preserves_two_decimal_precision_with_extreme_values(
    spark, with_orders, ranking, absurd
):
    ranked_df = ranking(
        spark, with_orders(make_downtime_orders([absurd], [absurd, 0.01], [5.0]))
    )
    assert collect_sorted_tuples(
        ranked_df, "place", "equipamento_id", "horas_parada_total"
    ) == [(1, 2, absurd), (2, 1, absurd), (3, 3, 5)]
