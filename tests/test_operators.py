"""Test generic operators against plain Python on heavily partitioned data, and check their plans for skew handling."""

import random
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.models.current import current_orders, enriched_orders
from millwright.operators.asof import asof_join
from millwright.operators.components import connected_components
from millwright.operators.intervals import with_chain_start
from millwright.operators.latest import keep_latest
from millwright.operators.lookup import lookup, with_group_totals
from millwright.operators.quantiles import (
    interpolated_quantile,
    nearest_rank_quantile,
    value_positions,
)
from millwright.operators.running import Ordering, last_before, max_before, total_before
from millwright.schema.tables import EQUIPMENT, ORDERS, TECHNICIANS
from millwright.session import overridden
from millwright.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, executed_plan, collect_sorted_tuples


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 13,
    }
    with overridden(spark, no_coalesce_conf):
        yield


@pytest.fixture
def chance():
    return random.Random(3)


def random_skewed_key(rng):
    return rng.choice([None, 5, 5, rng.randint(1, 20), rng.randint(1, 20)])


def test_keep_latest_breaks_ties_by_other_columns_ascending_nulls_last(spark):
    rows = [
        (1, 5, None, "a"),
        (1, 5, "z", None),
        (1, 5, "z", "é"),
        (1, 5, "z", "z"),
        (1, None, "a", "a"),
    ]
    rows += [(None, 1, "x", "x"), (None, 2, "y", "y")]
    versions = spark.createDataFrame(rows, "k int, day int, a string, b string")
    assert collect_sorted_tuples(keep_latest(versions, ["k"], ["day"])) == [
        (None, 2, "y", "y"),
        (1, 5, "z", "z"),
    ]


@pytest.mark.parametrize(
    "column", ["id", "tecnico_id", "data_conclusao", "custo_pecas", "status"]
)
def test_column_pruning_does_not_change_current_order_values(
    spark, awkward_dir, column
):
    orders = read_table(spark, awkward_dir, ORDERS)
    assert_same_rows(
        current_orders(orders, column), current_orders(orders).select(column)
    )


def test_redelivery_and_row_order_do_not_change_current_orders(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, ORDERS)
    assert_same_rows(
        current_orders(orders.unionByName(orders).orderBy(F.rand(1))),
        current_orders(orders),
    )


def test_deduplication_limits_before_shuffle_and_prunes_columns(spark, awkward_dir):
    plan = executed_plan(
        current_orders(read_table(spark, awkward_dir, ORDERS), "tipo_manutencao")
    )
    assert "row_number(), 1, Partial" in plan
    assert "descricao_servico" not in plan


def test_enrichment_uses_no_python_udfs(spark, awkward_dir):
    enriched = enriched_orders(
        *read_tables(spark, awkward_dir, ORDERS, EQUIPMENT, TECHNICIANS)
    )
    assert "Python" not in executed_plan(enriched.select("setor", "especialidade"))


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    join_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5_000).alias("k")
    facts_df = spark.range(150_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    lookup_df = keep_latest(
        spark.range(10_000).select((F.col("id") % 5_000).alias("k"), "id"),
        ["k"],
        ["id"],
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with overridden(spark, skew_conf):
        assert "skew=true" in executed_plan(
            lookup(facts_df, lookup_df, ["k"])
            .groupBy("k")
            .agg(F.max("payload"), F.max("id"))
        )


def test_small_group_totals_are_broadcast_without_shuffling_rows(spark):
    df = spark.range(100_000).select(
        (F.col("id") % 3).alias("k"), F.xxhash64("id").alias("payload")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = executed_plan(
            with_group_totals(df, ["k"], highest=F.max("payload")).filter(
                "payload = highest - 1"
            )
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(None,), (1,)], "k int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "k int, word string"
    )
    assert collect_sorted_tuples(lookup(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "one"),
    ]
    assert collect_sorted_tuples(lookup(df, lookup_df, ["k"], match_nulls=True)) == [
        (None, "none"),
        (1, "one"),
    ]


@pytest.mark.parametrize(
    ("keys", "bounded"), [(["k"], False), ([], False), (["k"], True)]
)
def test_running_aggregates_span_partitions(spark, many_slices, chance, keys, bounded):
    rows = [
        (
            random_skewed_key(chance),
            step,
            chance.randint(-9, 9) if step % 70 < 9 else None,
        )
        for step in range(600)
    ]
    expected, values_by_key = [], {}
    for key, step, value in rows:
        seen = values_by_key.setdefault(key if keys else None, [])
        expected.append(
            (step, sum(seen), max(seen, default=None), seen[-1] if seen else None)
        )
        seen += [] if value is None else [value]

    ordering = Ordering(keys, ["step"], bounded)
    value = F.col("v")
    sliced = ordering.slice(spark.createDataFrame(rows, "k int, step int, v int"))
    result = ordering.running(
        sliced,
        total=total_before(value),
        high=max_before(value),
        last=last_before(value),
    )
    assert collect_sorted_tuples(result, "step", "total", "high", "last") == expected


def test_hot_key_is_distributed_across_partitions(spark, many_slices):
    ordering = Ordering(["k"], ["id"])
    df = spark.range(30_000).withColumn(
        "k", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    running_counts = ordering.running(ordering.slice(df), before=total_before(F.lit(1)))
    partition_stats = (
        running_counts.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("before"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 30_000 / 6


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_event(spark, many_slices, chance, forward):
    def random_date():
        return chance.choice(
            [None, *(date(1969, 12, 1) + timedelta(offset) for offset in range(60))]
        )

    rows = [(row_id, random_skewed_key(chance), random_date()) for row_id in range(400)]
    events = list({(random_skewed_key(chance), random_date()) for _ in range(60)})
    expected = []
    for row_id, key, as_of in rows:
        event_days = [
            day
            for event_key, day in events
            if None not in (key, as_of, day) and event_key == key
        ]
        later = [day for day in event_days if day >= as_of]
        earlier = [day for day in event_days if day <= as_of]
        expected.append(
            (
                row_id,
                min(later, default=None) if forward else max(earlier, default=None),
            )
        )

    left = spark.createDataFrame(rows, "n int, k int, asked date")
    right = spark.createDataFrame(events, "k int, held date")
    assert (
        collect_sorted_tuples(
            asof_join(left, right, ["k"], "asked", "held", forward), "n", "held"
        )
        == expected
    )


def test_overlapping_interval_chains_span_partitions(spark, many_slices, chance):
    starts = sorted(chance.sample(range(3_000), 400))
    intervals = [
        (start, start + chance.choice([0, 3, 8, 8, 600 if start % 50 == 0 else 1]))
        for start in starts
    ]
    expected, chain_start, max_end = [], None, -1
    for start, end in intervals:
        chain_start = start if start > max_end else chain_start
        max_end = max(max_end, end)
        expected.append((start, end, chain_start))
    result = with_chain_start(
        spark.createDataFrame(intervals, "start int, end int"),
        [],
        "start",
        F.col("end"),
    )
    assert collect_sorted_tuples(result) == expected


def test_exact_quantiles(spark, many_slices, chance):
    rows = sorted(
        (random_skewed_key(chance) or 0, chance.randint(0, 50)) for _ in range(500)
    )
    positions = value_positions(
        spark.createDataFrame(rows, "k int, v int"), ["k"], F.col("v")
    )
    result = positions.groupBy("k").agg(
        nearest_rank_quantile(0.25).alias("a"), interpolated_quantile(0.9).alias("b")
    )
    groups = {
        key: [value for _, value in group]
        for key, group in groupby(rows, lambda row: row[0])
    }
    assert collect_sorted_tuples(result) == [
        (
            key,
            np.quantile(values, 0.25, method="inverted_cdf"),
            pytest.approx(np.quantile(values, 0.9)),
        )
        for key, values in groups.items()
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark, chance):
    path_nodes = chance.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (7_000, 7_000)]
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(501, 600), 999], 500)
        | {-1: -3, -2: -3}
    )
    assert collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected.items())
