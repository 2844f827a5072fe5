"""Test that the pre-join Bloom filter never drops a matching row."""

import pickle

from millwright.llm.sieve import apply_bloom_filter
from tests.support import collect_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-20_000, 20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    filtered_rows = set(
        collect_sorted_tuples(apply_bloom_filter(df, keys_df.union(keys_df), "key"))
    )
    assert filtered_rows >= set(collect_sorted_tuples(keys_df))
    assert len(filtered_rows) < 4_040


def test_empty_key_set_filters_out_all_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").count() == 0


def test_broadcast_size_is_small_for_few_keys(spark, monkeypatch):
    broadcast = spark.sparkContext.broadcast
    sizes = []

    def record_size_and_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_size_and_broadcast)
    assert (
        apply_bloom_filter(spark.range(5_000), spark.range(1_000), "id").count()
        == 1_000
    )
    assert 0 < sum(sizes) < 50_000
