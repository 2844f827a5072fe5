"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millwright.analytics.queries import (
    approx_assets_served,
    approx_downtime_and_cost_quantiles,
)
from millwright.operators.frequent import frequent_values
from millwright.quality.queries import approx_dominant_keys
from millwright.schema.tables import ORDERS
from tests.support import query_enriched_orders, read_stored_rows, collect_sorted_tuples


def test_distinct_asset_and_technician_counts_are_within_tolerance(spark, data_dir):
    counts = query_enriched_orders(
        data_dir,
        """SELECT grain, setor, date_trunc(grain, data_abertura)::DATE,
            count(*), count(DISTINCT equipamento_id), count(DISTINCT tecnico_id)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM enriched)
        WHERE data_abertura IS NOT NULL GROUP BY ALL""",
    )
    exact = {
        row[:3]: row[3:] for row in (tuple(row.values()) for row in counts.to_pylist())
    }
    estimated = collect_sorted_tuples(approx_assets_served(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        assert row[3] == exact[row[:3]][0]
        assert row[4:] == pytest.approx(exact[row[:3]][1:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = query_enriched_orders(
        data_dir,
        """SELECT nome_equipamento, measure, list(amount ORDER BY amount) AS amounts
        FROM enriched UNPIVOT (amount FOR measure IN (horas_parada, custo_pecas, custo_mao_obra)) GROUP BY ALL""",
    )
    exact = {
        (row["nome_equipamento"], row["measure"]): row["amounts"]
        for row in groups.to_pylist()
    }
    estimated = collect_sorted_tuples(
        approx_downtime_and_cost_quantiles(spark, data_dir)
    )
    assert len(estimated) == len(exact)
    for equipment_name, measure, count, *quantiles in estimated:
        amounts = exact[equipment_name, measure]
        rank_tolerance = 0.005 * count + 1
        assert count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def assert_dominant_values(estimated: list[tuple], values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count > 0.001 * total} <= {
        row[0] for row in estimated
    }
    for value, estimated_count, reported_total in estimated:
        assert reported_total == total
        assert counts[value] >= 0.0005 * total
        assert abs(estimated_count - counts[value]) <= 0.0005 * total


def test_dominant_keys_are_within_error_bounds(spark, data_dir):
    estimated = collect_sorted_tuples(approx_dominant_keys(spark, data_dir))
    orders = read_stored_rows(data_dir, ORDERS)
    for column in ("id", "equipamento_id", "tecnico_id"):
        assert_dominant_values(
            [row[1:] for row in estimated if row[0] == column],
            [row[column] for row in orders],
        )


def test_frequent_values_are_within_error_bounds_when_sketch_overflows(spark):
    # Values 0 to 39 each account for between almost 0% and 0.17% of rows. Nearly all other rows are unique.
    is_hot_key = (F.col("id") % 600 < 40) & (
        F.pmod(F.hash("id"), 40) <= F.col("id") % 600
    )
    key = F.when(is_hot_key, F.col("id") % 600).otherwise(F.col("id"))
    df = spark.range(600_000, numPartitions=6).select(key.alias("k"))
    estimated = collect_sorted_tuples(
        frequent_values(df, ["k"], 0.001).drop("column_name")
    )
    assert_dominant_values(estimated, df.toArrow()["k"].to_pylist())
