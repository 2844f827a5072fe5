"""Tests for keyed tables, merges and incremental aggregates, covering replays, failure recovery and retractions."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from millwright.incremental.marts import IncrementalCostMart, IncrementalDowntime
from millwright.incremental.merge import CurrentRecords
from millwright.ingestion.staging import StagingArea
from millwright.models.current import current_orders, with_equipment
from millwright.models.marts import asset_downtime, cost_mart
from millwright.operators.batches import split_into_batches
from millwright.schema.tables import EQUIPMENT, ORDERS
from millwright.sources.keyed import KeyedTable
from millwright.sources.scratch import new_scratch_dir
from millwright.sources.tables import read_tables
from tests.support import assert_same_rows, make_dataframe, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def order(order_id, opening_date, cost=1.0, **overrides):
    costs = {"custo_pecas": cost, "custo_mao_obra": 0.0}
    return {
        "id": order_id,
        "equipamento_id": 1,
        "data_abertura": opening_date,
        **costs,
        **overrides,
    }


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, snapshot_every
):
    table = KeyedTable(spark, str(tmp_path), "k int, v string", ["k"], snapshot_every)
    batches = [
        [(1, "a", 1), (None, "n", 1), (9, "never there", -1)],
        [(1, "a", -1), (1, "b", 1), (2, "x", 1)],
        [(None, "n", -1)],
        [],
        [(2, "x", -1), (None, "back", 1)],
        [(3, "c", 1)],
    ]
    assert table.read().count() == 0
    for batch_id, changes in enumerate(batches):
        table.commit(
            batch_id, spark.createDataFrame(changes, "k int, v string, sign int")
        )
    table.upsert(1, spark.createDataFrame([(1, "replayed")], "k int, v string"))

    assert collect_sorted_tuples(table.read()) == [(None, "back"), (1, "b"), (3, "c")]
    assert collect_sorted_tuples(table.read(before=3)) == [(1, "b"), (2, "x")]


def test_keyed_table_prunes_history_and_rejects_reads_of_expired_changes(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), "id long", ["id"], snapshot_every=2).upsert(
        0, spark.range(1)
    )
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], snapshot_every=2)
    for batch_id in range(1, 8):
        table.upsert(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))

    retained_batch_ids = sorted(
        int(path.name.partition("-")[0]) for path in (tmp_path / "changes").iterdir()
    )
    assert retained_batch_ids == [0, 4, 5, 6, 7]
    assert table.read().count() == 8
    assert table.read(before=6).count() == 6
    assert collect_sorted_tuples(table.changes(5), "id") == [(5,), (6,), (7,)]
    with pytest.raises(ValueError, match="no longer reaches"):
        table.changes(3)


def test_single_key_batch_reads_and_compacts_one_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], snapshot_every=1)
    table.upsert(0, spark.range(0, 5 << 20, 1 << 18))
    single_key_df = spark.range(3 << 20, (3 << 20) + 1)
    matched_df = table.rows_with_keys_of(single_key_df)
    assert collect_sorted_tuples(matched_df) == [(3 << 20,)]
    assert {
        file.split("/")[-2] for file in matched_df.inputFiles() if "/changes/" in file
    } == {"key_range=3"}

    table.upsert(1, single_key_df.selectExpr("id + 1 AS id"))
    assert [path.name for path in tmp_path.glob("snapshots/*/key_range=*")] == [
        "key_range=3"
    ]
    assert table.read().count() == 21


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    target = CurrentRecords(spark, str(tmp_path), ORDERS)
    target.merge(0, make_dataframe(spark, ORDERS, [order(1, JANUARY)]))
    batch_df = make_dataframe(spark, ORDERS, [order(1, MARCH), order(2, MARCH)])
    with pytest.raises(Exception, match="executor lost"):
        target.merge(
            1,
            batch_df.repartition(2).filter(
                "id + spark_partition_id() < 2 OR raise_error('executor lost')"
            ),
        )
    assert collect_sorted_tuples(target.read(), "id", "data_abertura") == [(1, JANUARY)]

    assert collect_sorted_tuples(target.merge(1, batch_df), "id", "sign") == [
        (1, -1),
        (1, 1),
        (2, 1),
    ]
    assert target.merge(2, batch_df).count() == 0
    assert (
        target.merge(3, make_dataframe(spark, ORDERS, [order(1, FEBRUARY)])).count()
        == 0
    )


def test_cost_mart_rewrites_only_affected_months(spark, tmp_path):
    mart = IncrementalCostMart(
        spark,
        str(tmp_path),
        make_dataframe(spark, EQUIPMENT, [{"id": 1, "setor": "Produção"}]),
    )
    mart.apply(
        0, make_dataframe(spark, ORDERS, [order(1, JANUARY), order(2, FEBRUARY)])
    )

    updated_equipment_df = make_dataframe(
        spark, EQUIPMENT, [{"id": 1, "setor": "Logística"}]
    )
    resumed_mart = IncrementalCostMart(spark, str(tmp_path), updated_equipment_df)
    resumed_mart.apply(
        resumed_mart.next_batch(),
        make_dataframe(spark, ORDERS, [order(1, MARCH, cost=None)]),
    )

    assert collect_sorted_tuples(
        resumed_mart.totals.table.changes(1), "ano_mes", "sign"
    ) == [(JANUARY, -1), (MARCH, 1)]
    assert collect_sorted_tuples(
        resumed_mart.read(), "setor", "ano_mes", "custo_total"
    ) == [
        ("Produção", FEBRUARY, 1.0),
        ("Produção", MARCH, None),
    ]


@pytest.mark.parametrize("typo", [9e12, 1e300])
def test_retracting_outlier_restores_cent_precision(spark, tmp_path, typo):
    mart = IncrementalCostMart(
        spark, str(tmp_path), make_dataframe(spark, EQUIPMENT, [])
    )
    mart.apply(
        0,
        make_dataframe(
            spark, ORDERS, [order(1, JANUARY, 0.01), order(2, JANUARY, typo)]
        ),
    )
    assert mart.read().first().custo_total == pytest.approx(typo)
    mart.apply(
        1,
        make_dataframe(spark, ORDERS, [order(2, JANUARY, 0.02, data_conclusao=MARCH)]),
    )
    assert mart.read().first().custo_total == 0.03


def test_correcting_outlier_preserves_large_amount_in_same_group(spark, tmp_path):
    mart = IncrementalCostMart(
        spark, str(tmp_path), make_dataframe(spark, EQUIPMENT, [])
    )
    mart.apply(
        0,
        make_dataframe(
            spark, ORDERS, [order(1, JANUARY, 2e13), order(2, JANUARY, 1e30)]
        ),
    )
    mart.apply(
        1, make_dataframe(spark, ORDERS, [order(2, JANUARY, 5.0, data_conclusao=MARCH)])
    )
    assert mart.read().first().custo_total == 2e13 + 5


def test_incremental_marts_match_full_rebuild_after_catch_up(
    spark, warehouse, awkward_dir, tmp_path
):
    orders_df, equipment_df = read_tables(spark, awkward_dir, ORDERS, EQUIPMENT)
    staging = StagingArea(warehouse)
    table_batches = (
        split_into_batches(df, 2, *df.columns) for df in (orders_df, equipment_df)
    )
    for new_orders_df, new_equipment_df in zip(*table_batches, strict=True):
        staging.adopt({ORDERS.name: new_orders_df, EQUIPMENT.name: new_equipment_df})
        costs = IncrementalCostMart(
            spark, str(tmp_path / "costs"), staging.read()[EQUIPMENT.name]
        )
        costs.catch_up(staging)
    costs.catch_up(staging)
    assert_same_rows(
        costs.read(),
        cost_mart(with_equipment(current_orders(orders_df), equipment_df, "setor")),
    )

    downtime = IncrementalDowntime(spark, str(tmp_path / "downtime"))
    downtime.catch_up(staging)
    assert_same_rows(downtime.read(), asset_downtime(current_orders(orders_df)))


def test_equipment_upsert_reassigns_orders_to_new_sector(spark, tmp_path):
    mart = IncrementalCostMart(
        spark,
        str(tmp_path),
        make_dataframe(spark, EQUIPMENT, [{"id": 1, "setor": "Produção"}]),
    )
    mart.apply(
        0,
        make_dataframe(
            spark,
            ORDERS,
            [order(1, JANUARY, 5.0), order(2, JANUARY, 7.0, equipamento_id=2)],
        ),
    )
    records = [
        {"id": 1, "setor": "Logística", "data_instalacao": MARCH},
        {"id": 2, "setor": "Utilidades"},
    ]
    for _ in range(2):
        mart.apply_equipment(1, make_dataframe(spark, EQUIPMENT, records))
    assert collect_sorted_tuples(mart.read(), "setor", "custo_total") == [
        ("Logística", 5.0),
        ("Utilidades", 7.0),
    ]


ORDER_VERSIONS = st.fixed_dictionaries(
    {
        "id": st.sampled_from([None, 1, 2, 3]),
        "equipamento_id": st.sampled_from([None, 1, 2]),
        "tipo_manutencao": st.sampled_from([None, "Corretiva"]),
        "data_abertura": st.sampled_from([None, JANUARY, MARCH]),
        "horas_parada": st.sampled_from([None, -1.5, 0.1, 7.0]),
        "status": st.sampled_from([None, "Cancelada", "Finalizada"]),
    }
)


@search(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(ORDER_VERSIONS, min_size=3, max_size=8), min_size=2, max_size=3
    )
)
def test_arbitrary_batching_matches_full_rebuild(spark, batches):
    mart = IncrementalDowntime(spark, new_scratch_dir(spark, "downtime"))
    for batch_id, batch in enumerate(batches):
        mart.apply(batch_id, make_dataframe(spark, ORDERS, batch))
    all_orders_df = make_dataframe(
        spark, ORDERS, [row for batch in batches for row in batch]
    )
    assert_same_rows(mart.read(), asset_downtime(current_orders(all_orders_df)))
