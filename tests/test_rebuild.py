"""Test that an incremental refresh shuffles only changed rows and produces the same tables as a full rebuild."""

import pytest

from millwright.ingestion.loader import Loader
from millwright.models.catalog import ENRICHED_ORDERS, Model
from millwright.operators.membership import flag_possible_matches
from millwright.plans.build import build_models
from millwright.plans.refresh import refresh
from millwright.schema.tables import ORDERS, STAGING_TABLES
from millwright.sources.files import FileStore
from tests import awkward, plant
from tests.support import assert_same_rows, make_dataframe, collect_sorted_tuples


@pytest.fixture
def loader(spark, warehouse, tmp_path):
    return Loader(FileStore(spark, str(tmp_path)), warehouse)


def refresh_and_compare(loader: Loader) -> None:
    actual = refresh(loader, keep_going=True).build.built[ENRICHED_ORDERS.name]
    expected = ENRICHED_ORDERS.rows(loader.staging.read())
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_new_order_does_not_reshuffle_existing_orders(spark, loader, monkeypatch):
    orders = [plant.tables()[ORDERS][0] | {"id": order_id} for order_id in range(2_000)]
    loader.staging.adopt(
        plant.staged(spark) | {ORDERS.name: make_dataframe(spark, ORDERS, orders[1:])}
    )
    refresh(loader, keep_going=True)
    original_publish = Model.publish
    shuffled_row_counts = []

    def publish_spy(model, warehouse, rows):
        if model.name == ENRICHED_ORDERS.name:
            rows.collect()
            shuffled_row_counts.append(
                count_shuffled_rows(rows._jdf.queryExecution().executedPlan())
            )
        return original_publish(model, warehouse, rows)

    monkeypatch.setattr(Model, "publish", publish_spy)
    loader.staging.adopt({ORDERS.name: make_dataframe(spark, ORDERS, orders[:1])})
    refresh_and_compare(loader)
    assert 0 < sum(shuffled_row_counts) < 20


def test_refresh_applies_order_equipment_and_technician_updates(spark, loader):
    tables = awkward.tables(seed=7)
    for batch in range(3):
        loader.staging.adopt(
            {
                spec.name: make_dataframe(spark, spec, tables[spec][batch::3])
                for spec in STAGING_TABLES
            }
        )
        refresh_and_compare(loader)


def test_separate_build_or_dropped_load_forces_full_rebuild(spark, warehouse, loader):
    orders = loader.staging.tables[ORDERS.name]
    loader.staging.adopt(plant.staged(spark))
    refresh(loader, keep_going=True)
    build_models(warehouse, plant.staged(spark, with_orphan=False))
    loader.staging.adopt({ORDERS.name: make_dataframe(spark, ORDERS, [{"id": 77}])})
    refresh_and_compare(loader)
    spark.sql(
        f"ALTER TABLE {orders.name} DROP PARTITION (load_id = '{max(orders.published_loads())}')"
    )
    refresh_and_compare(loader)


@pytest.mark.parametrize(("cells", "most"), [(1, 1_001), (1_024, 110)])
def test_membership_filter_has_no_false_negatives_at_any_size(spark, cells, most):
    df = make_dataframe(
        spark, ORDERS, ({"id": key} for key in [None, *range(1_000)])
    ).select("id")
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    flagged_df = flag_possible_matches(df, keys_df, "id", "wanted", cells)
    assert flagged_df.count() == 1_001
    candidates = collect_sorted_tuples(flagged_df.filter("wanted"), "id")
    assert set(collect_sorted_tuples(keys_df)) <= set(candidates)
    assert len(candidates) <= most
