"""Test fitted models against exact solutions where available, and on held-out data otherwise."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwright.learning import downtime, queries
from millwright.learning.effects import fit_crossed_effects
from millwright.learning.forecast import fit, compare_forecast_to_actuals
from millwright.learning.themes import compute_downtime_by_theme
from millwright.periods import shift_month
from millwright.schema import labels
from millwright.schema.tables import EQUIPMENT, ORDERS, STAGING_TABLES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    query_enriched_orders,
    collect_dicts,
    sample_dir,
    read_stored_rows,
    collect_sorted_tuples,
    write_data_dir,
)


def ridge_effects(rows: list[tuple], penalty: float) -> dict:
    """Solve the ridge normal equations for (factor 1, factor 2, value) rows and return the first factor's effects."""
    levels = list({(factor, row[factor]) for row in rows for factor in (0, 1)})
    level_index = {level: index for index, level in enumerate(levels)}
    design = np.zeros((len(rows), len(levels)))
    for index, row in enumerate(rows):
        design[index, [level_index[0, row[0]], level_index[1, row[1]]]] = 1
    targets = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(levels)), design.T @ targets
    )
    return {
        key: effect
        for (factor, key), effect in zip(levels, effects, strict=True)
        if factor == 0
    }


def test_time_factors_match_exact_ridge_solution(spark, data_dir):
    observations = query_enriched_orders(
        data_dir,
        """SELECT tecnico_id, equipamento_id,
            ln(horas_parada) - avg(ln(horas_parada)) OVER (PARTITION BY tipo_manutencao)
        FROM enriched
        WHERE status = 'Finalizada' AND horas_parada > 0 AND equipamento_id IS NOT NULL AND tecnico_id IS NOT NULL""",
    )
    rows = [tuple(row.values()) for row in observations.to_pylist()]
    exact_effects = ridge_effects(rows, 10)
    fitted = collect_dicts(queries.adjusted_technician_time(spark, data_dir))
    assert len(fitted) == len(exact_effects)
    for row in fitted:
        assert row["total_os"] == sum(
            technician == row["tecnico_id"] for technician, _, _ in rows
        )
        assert row["time_factor"] == pytest.approx(
            math.exp(exact_effects[row["tecnico_id"]]), rel=0.002
        )


def test_effects_converge_when_technicians_and_assets_are_nearly_collinear(spark):
    rng = random.Random(1)
    technician_ids = [rng.choice([0, 0, *range(12)]) for _ in range(6_000)]
    rows = [
        (tech_id, tech_id + (rng.random() < 0.02), rng.gauss(tech_id / 4, 0.3))
        for tech_id in technician_ids
    ]
    df = spark.createDataFrame(rows, "person long, asset long, y double")
    fitted = dict(
        collect_sorted_tuples(
            fit_crossed_effects(df, "person", "asset", "y", 10), "person", "effect"
        )
    )
    assert fitted == pytest.approx(ridge_effects(rows, 10), abs=1e-3)


def test_weibull_fit_maximises_likelihood(spark, data_dir):
    intervals = query_enriched_orders(
        data_dir,
        """SELECT kind, next_day IS NOT NULL AS failed, coalesce(next_day, DATE '2026-01-01') - day AS days
        FROM (SELECT *, lead(day) OVER (PARTITION BY equipamento_id ORDER BY day) AS next_day FROM (
            SELECT DISTINCT equipamento_id, nome_equipamento AS kind, data_abertura AS day FROM enriched
            WHERE tipo_manutencao = 'Corretiva' AND equipamento_id IS NOT NULL AND data_abertura < '2026-01-01'
        ))""",
    ).to_pylist()
    kinds = {row["kind"] for row in intervals}
    failure_times = {
        kind: [
            row["days"] for row in intervals if row["kind"] == kind and row["failed"]
        ]
        for kind in kinds
    }
    models = {
        row["nome_equipamento"]: row
        for row in collect_dicts(queries.weibull_failure_fit(spark, data_dir))
    }
    assert set(models) == {
        kind
        for kind, days in failure_times.items()
        if len(days) >= 30 and len(set(days)) > 1
    }

    def log_likelihood(kind, shape, scale):
        log_hazard_sum = sum(
            math.log(shape / scale) + (shape - 1) * math.log(days / scale)
            for days in failure_times[kind]
        )
        return log_hazard_sum - sum(
            (row["days"] / scale) ** shape for row in intervals if row["kind"] == kind
        )

    for kind, model in models.items():
        assert model["failures"] == len(failure_times[kind])
        assert model["censored"] == sum(
            row["kind"] == kind and not row["failed"] for row in intervals
        )
        param_grid = [
            (model["shape"] * a, model["scale_days"] * b)
            for a in (0.9999, 1, 1.0001)
            for b in (0.9999, 1, 1.0001)
        ]
        assert max(param_grid, key=lambda params: log_likelihood(kind, *params)) == (
            model["shape"],
            model["scale_days"],
        )


def test_held_out_repairs_get_finite_positive_predictions(spark, data_dir):
    predictions_df = queries.predict_downtime_hours(spark, data_dir)
    holdout_filter = (
        "status = 'Finalizada' AND horas_parada > 0 AND data_abertura >= '2025-10-01'"
    )
    expected = query_enriched_orders(
        data_dir, f"SELECT id, horas_parada FROM enriched WHERE {holdout_filter}"
    )
    assert_same_rows(predictions_df.drop("predicted_hours"), expected)
    assert all(
        0 < hours < math.inf
        for (hours,) in collect_sorted_tuples(predictions_df, "predicted_hours")
    )


def test_downtime_model_outperforms_group_median_baseline(spark):
    data_dir = sample_dir("sf0.01")
    baseline_mae = query_enriched_orders(
        data_dir,
        """SELECT avg(abs(horas_parada - guess)) FROM (
            SELECT horas_parada, data_abertura < '2025-10-01' AS past, coalesce(
                median(horas_parada) FILTER (past) OVER (PARTITION BY tipo_manutencao, nome_equipamento),
                median(horas_parada) FILTER (past) OVER ()
            ) AS guess
            FROM enriched WHERE status = 'Finalizada' AND horas_parada > 0
        ) WHERE NOT past""",
    )[0][0].as_py()
    predictions = queries.predict_downtime_hours(spark, data_dir).toPandas()
    assert (
        predictions.horas_parada - predictions.predicted_hours
    ).abs().mean() <= 0.95 * baseline_mae


def test_rare_category_keeps_its_effect_at_high_cardinality(spark, tmp_path):
    is_rare = F.col("id") >= 60_000
    constant_features = {
        name: F.lit("same") for name in downtime.CATEGORICAL_COLUMNS
    } | {name: F.lit(1) for name in downtime.ID_COLUMNS}
    repairs_df = spark.range(60_060).withColumns(
        constant_features | {"horas_parada": F.when(is_rare, 16.0).otherwise(1.0)}
    )
    repairs_df = repairs_df.withColumn(
        "nome_equipamento",
        F.when(is_rare, -1).otherwise(F.col("id") % 600).cast("string"),
    )
    downtime.train(repairs_df, str(tmp_path))
    assert downtime.score(
        repairs_df.where(is_rare), str(tmp_path)
    ).first().predicted_hours == pytest.approx(8, rel=0.02)


def test_risk_model_scores_every_asset_with_history(spark, data_dir):
    scored_df = queries.predict_failure_risk(spark, data_dir)
    expected = query_enriched_orders(
        data_dir,
        """SELECT equipamento_id,
            count(*) FILTER (tipo_manutencao = 'Corretiva' AND data_abertura < '2025-12-01') AS past_failures,
            count(*) FILTER (tipo_manutencao = 'Corretiva' AND data_abertura BETWEEN '2025-12-01' AND '2025-12-31') > 0
                AS failed
        FROM enriched WHERE equipamento_id IS NOT NULL GROUP BY ALL HAVING min(data_abertura) < '2025-12-01'""",
    )
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_tuples(scored_df, "risk"))


def area_under_curve(scores: pd.Series, outcomes: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_meets_auc_and_calibration_thresholds(spark):
    scored = queries.predict_failure_risk(spark, sample_dir("sf0.01")).toPandas()
    assert (
        area_under_curve(scored.risk, scored.failed)
        >= area_under_curve(scored.past_failures, scored.failed) - 0.02
    )
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.1)


def test_classifier_predicts_valid_type_for_orders_outside_training_set(
    spark, data_dir
):
    predictions_df = queries.classify_maintenance_type(spark, data_dir)
    expected = query_enriched_orders(
        data_dir,
        f"""SELECT id, tipo_manutencao FROM enriched WHERE trim(descricao_servico, ' ') <> ''
            AND (tipo_manutencao IN {labels.MAINTENANCE_TYPES} AND data_abertura < '2025-10-01') IS NOT TRUE""",
    )
    assert_same_rows(predictions_df.drop("predicted_type"), expected)
    assert {
        label for (label,) in collect_sorted_tuples(predictions_df, "predicted_type")
    } <= set(labels.MAINTENANCE_TYPES)


def test_classifier_meets_accuracy_threshold(spark):
    predictions = queries.classify_maintenance_type(
        spark, sample_dir("sf0.01")
    ).toPandas()
    labelled = predictions[predictions.tipo_manutencao.isin(labels.MAINTENANCE_TYPES)]
    assert (labelled.tipo_manutencao == labelled.predicted_type).mean() >= 0.75


@pytest.mark.parametrize("past_orders", [0, 1])
def test_models_handle_empty_or_minimal_training_data(spark, tmp_path, past_orders):
    order = {
        "equipamento_id": 1,
        "status": labels.FINISHED,
        "horas_parada": 4.0,
        "descricao_servico": "selo",
    }
    train_rows = [
        {
            **order,
            "id": 1,
            "data_abertura": date(2025, 9, 30),
            "tipo_manutencao": labels.PREVENTIVE,
        }
    ]
    holdout_rows = [
        {
            **order,
            "id": 2,
            "data_abertura": date(2025, 11, 5),
            "descricao_servico": "42",
        }
    ]
    data_dir = write_data_dir(
        tmp_path, {ORDERS: train_rows[:past_orders] + holdout_rows}
    )

    expected_hours = pytest.approx(4.0) if past_orders else None
    assert collect_sorted_tuples(queries.predict_downtime_hours(spark, data_dir)) == [
        (2, 4.0, expected_hours)
    ]
    expected_label = labels.PREVENTIVE if past_orders else None
    assert collect_sorted_tuples(
        queries.classify_maintenance_type(spark, data_dir)
    ) == [(2, None, expected_label)]
    assert 0 < queries.predict_failure_risk(spark, data_dir).first().risk <= 0.5
    assert collect_sorted_tuples(queries.equipment_segments(spark, data_dir)) == [
        (1, past_orders + 1, 0)
    ]


def test_predictions_have_no_target_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    tables = {spec: read_stored_rows(data_dir, spec) for spec in STAGING_TABLES}
    for order in tables[ORDERS]:
        if order["data_abertura"] and order["data_abertura"] >= date(2025, 10, 1):
            order.update(
                {
                    name: order[name] and order[name] * 7
                    for name in ("horas_parada", "custo_pecas")
                }
            )
    perturbed_dir = write_data_dir(tmp_path, tables)
    target_cols = {
        queries.predict_downtime_hours: "horas_parada",
        queries.forecast_sector_cost: "custo_total",
    }
    for query, target_col in target_cols.items():
        assert_same_rows(
            query(spark, perturbed_dir).drop(target_col),
            query(spark, data_dir).drop(target_col),
        )


def test_segmentation_converges_to_compact_clusters(spark, data_dir, tmp_path):
    profiles = query_enriched_orders(
        data_dir,
        """SELECT equipamento_id, count(*) AS total_os, ln(count(*)) AS a,
            count(*) FILTER (tipo_manutencao = 'Corretiva') / count(*) AS b,
            ln(1 + greatest(sum(horas_parada), 0)) AS c, ln(1 + greatest(sum(custo_pecas + custo_mao_obra), 0)) AS d
        FROM enriched WHERE equipamento_id IS NOT NULL GROUP BY equipamento_id""",
    )
    segments_df = queries.equipment_segments(
        spark, data_dir, str(tmp_path / "profiles")
    )
    assert_same_rows(
        segments_df.drop("segment"), profiles.select(["equipamento_id", "total_os"])
    )
    if len(profiles) < 40:
        return
    assets = profiles.to_pandas().merge(segments_df.toPandas())
    features = assets[list("abcd")]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(assets.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    saved_profiles = (
        pd.read_parquet(tmp_path / "profiles").set_index("segment").sort_index()
    )
    assert saved_profiles.to_numpy() == pytest.approx(
        np.c_[assets.groupby("segment").size(), features.groupby(assets.segment).mean()]
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == assets.segment).mean() >= 0.98
    assert (
        squared_distances[assets.index, assets.segment].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_forecast_covers_every_sector_with_history(spark, data_dir):
    forecast_df = queries.forecast_sector_cost(spark, data_dir)
    expected = query_enriched_orders(
        data_dir,
        """SELECT setor, ano_mes,
            coalesce(sum(cost) FILTER (date_trunc('month', data_abertura) = ano_mes), 0) AS custo_total,
            coalesce(sum(cost) FILTER (data_abertura BETWEEN '2024-10-01' AND '2025-09-30'), 0) / 12 AS baseline
        FROM (
            SELECT *, custo_pecas + custo_mao_obra AS cost,
                unnest(['2025-10-01', '2025-11-01', '2025-12-01'])::DATE AS ano_mes
            FROM enriched
        )
        GROUP BY setor, ano_mes HAVING min(data_abertura) < '2025-10-01'""",
    )
    assert_same_rows(forecast_df.drop("forecast"), expected)
    assert all(
        0 <= cost < math.inf
        for (cost,) in collect_sorted_tuples(forecast_df, "forecast")
    )


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.1", 0.9), ("sf0.01", 1.25)])
def test_forecast_outperforms_mean_baseline_on_large_plant_and_is_comparable_on_small_plant(
    spark, scale, allowed
):
    result = queries.forecast_sector_cost(spark, sample_dir(scale)).toPandas()
    errors = (
        result[["forecast", "baseline"]].sub(result.custo_total, axis=0).abs().sum()
    )
    assert errors.forecast <= allowed * errors.baseline


def test_forecast_recovers_trend_and_seasonality_despite_outlier(spark):
    def synthetic_cost(offset):
        days = (shift_month(cutoff, offset + 1) - shift_month(cutoff, offset)).days
        return (
            1_000
            * days
            * math.exp(0.08 * offset / 12 + 0.2 * math.cos(offset * math.pi / 6))
        )

    cutoff = date(2025, 10, 1)
    monthly_costs = {offset: synthetic_cost(offset) for offset in range(-24, 3)} | {
        -20: synthetic_cost(-20) * 90
    }
    rows = [
        ("a", shift_month(cutoff, offset), cost, 0.0)
        for offset, cost in monthly_costs.items()
    ]
    costs_df = spark.createDataFrame(
        rows, "setor string, ano_mes date, custo_total double, variance double"
    )
    result = compare_forecast_to_actuals(fit(costs_df, cutoff), costs_df).toPandas()
    assert list(result.forecast) == pytest.approx(list(result.custo_total), rel=0.005)


def test_forecast_captures_annual_peak_and_uses_older_history(spark):
    def run_forecast(cost_three_years_ago):
        monthly_costs = {
            offset: 3_000.0 if offset % 12 == 1 else 1_000.0 for offset in range(-48, 0)
        } | {-36: cost_three_years_ago}
        rows = [
            ("a", shift_month(cutoff, offset), cost, 0.0)
            for offset, cost in monthly_costs.items()
        ]
        costs_df = spark.createDataFrame(
            rows, "setor string, ano_mes date, custo_total double, variance double"
        )
        return [
            cost
            for _, cost in collect_sorted_tuples(
                compare_forecast_to_actuals(fit(costs_df, cutoff), costs_df),
                "ano_mes",
                "forecast",
            )
        ]

    cutoff = date(2025, 10, 1)
    base_forecast = run_forecast(1_000.0)
    assert base_forecast == pytest.approx([1_000, 3_000, 1_000], rel=0.05)
    assert run_forecast(1_100.0)[0] > base_forecast[0]


def test_themes_extract_key_phrases_and_ignore_boilerplate(spark):
    descriptions_by_asset = {
        1: [
            "Chamado aberto: VÁLVULA DE ALÍVIO travou",
            "Chamado aberto; trinca no refratário",
        ],
        2: ["Chamado aberto. " + "ok; " * 3_000 + "selo mecânico", None],
    }
    orders = [
        dict(
            equipamento_id=asset,
            tipo_manutencao=labels.CORRECTIVE,
            horas_parada=hours,
            descricao_servico=text,
        )
        for asset, descriptions in descriptions_by_asset.items()
        for hours, text in zip((3.0, 1.0), descriptions, strict=True)
        for _ in range(4)
    ]
    equipment = [
        {"id": 1, "nome_equipamento": "Caldeira"},
        {"id": 2, "nome_equipamento": "Chillers"},
    ]
    orders_with_ids = [
        order | {"id": order_id} for order_id, order in enumerate(orders)
    ]
    themes_df = compute_downtime_by_theme(
        make_dataframe(spark, ORDERS, orders_with_ids),
        make_dataframe(spark, EQUIPMENT, equipment),
    )
    assert collect_sorted_tuples(
        themes_df, "nome_equipamento", "theme", "total_os", "downtime_share"
    ) == [
        ("Caldeira", "trinca no refratário", 4, 0.25),
        ("Caldeira", "válvula de alívio", 4, 0.75),
        ("Chillers", None, 4, 0.25),
        ("Chillers", "selo mecânico", 4, 0.75),
    ]


def test_themes_count_each_failure_exactly_once(spark, data_dir):
    totals_df = (
        queries.failure_themes(spark, data_dir)
        .groupBy("nome_equipamento")
        .sum("total_os", "horas_parada_total")
    )
    expected = query_enriched_orders(
        data_dir,
        """SELECT nome_equipamento AS kind, count(*) AS orders, sum(horas_parada) AS hours
        FROM enriched WHERE tipo_manutencao = 'Corretiva' GROUP BY ALL""",
    )
    assert_same_rows(totals_df.toDF("kind", "orders", "hours"), expected)
