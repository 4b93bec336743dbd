"""Test that a batch's data-skipping filters cost less than reading the rows they skip."""

from patronage.streaming.buckets import build_bucket_filter, in_buckets
from patronage.streaming.key_ranges import filter_by_key_ranges
from tests.support import rows_shuffled


def test_key_ranges_are_computed_without_shuffling_keys(spark, monkeypatch):
    stored_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "string(1000000 + id) AS key"
    )
    original_collect = type(stored_df).collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(stored_df),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        filtered_df = filter_by_key_ranges(
            stored_df, stored_df.filter("id < 10000"), "key"
        )

    assert 0 < sum(map(rows_shuffled, collected_dfs)) < 100
    assert filtered_df.count() == 10_000


def test_buckets_are_pruned_only_when_most_can_be_skipped(spark):
    stored_df = in_buckets(spark.range(20_000), "id")

    def count_matching_rows(batch_size: int) -> int:
        return stored_df.filter(
            build_bucket_filter(spark.range(batch_size), "id")
        ).count()

    assert count_matching_rows(0) == 0
    assert 20 <= count_matching_rows(20) < 300
    assert count_matching_rows(5000) == 20_000
