import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from patronage.llm import tasks
from patronage.llm.components import connected_components
from tests.llm.corpora import table


def test_chunks_are_bounded_by_bytes(spark):
    df = table(spark, [(i, "x" * 1000) for i in range(100)] + [(100, "x" * 50_000)], 1)
    sizes_df = tasks.map_chunks(
        df, lambda chunk: {"n": [chunk.num_rows]}, "n long", 10_000
    )
    counts = [row.n for row in sizes_df.collect()]
    assert sum(counts) == 101 and max(counts) <= 11


def test_tree_aggregation_sums_vectors_across_partitions(spark):
    df = spark.range(0, 1000, 1, 70)
    total = tasks.sum_over_chunks(
        df, lambda chunk: np.bincount(chunk["id"].to_numpy() % 3), 3
    )
    assert total.tolist() == [334, 333, 333]


def test_group_aggregates_spread_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(9000).withColumn("key", F.expr("if(id < 8000, -1, id)"))
    joined_df = tasks.with_group_aggregates(
        df, "key", "id", having="n > 1", n="count(*)"
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id(), "n").count().collect()
    assert (
        {row.n for row in partition_counts}
        == {8000}
        == {sum(row["count"] for row in partition_counts)}
    )
    assert max(row["count"] for row in partition_counts) < 2500


def test_connected_components_of_path_ring_and_star(spark, small_chunks):
    nodes = list(range(-500, 2500))
    random.Random(1).shuffle(nodes)
    path = nodes[:600]
    ring = nodes[600:900]
    star = nodes[900:]
    edges = [
        *zip(path, path[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], n) for n in star),
    ]
    actual = connected_components(
        table(spark, edges * 2, 5, "a long, b long")
    ).collect()
    expected = [
        (n, min(component))
        for component in (path, ring, star)
        for n in component
        if n != min(component)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(9000).withColumn("key", F.expr("if(id < 3000, -1, id)"))
    lookup_df = spark.range(-1, 8000).selectExpr("id AS key", "2 * id AS found")
    joined_df = tasks.salted_join(df, lookup_df, "key", "id").filter("found = 2 * key")
    partition_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 8000 and max(partition_counts) < 1.6 * np.median(
        partition_counts
    )


def test_parquet_checkpoint_keeps_size_estimate_bounded_across_iterations(spark):
    df = spark.range(100)
    for _ in range(4):
        df = tasks.checkpoint_to_parquet(df.join(df.alias("again"), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_checkpoint_removes_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    counts_df = spark.range(0, 9000, 1, 4).groupBy(F.expr("id % 3")).count()
    counts_df.collect()
    assert list_shuffle_files() - files_before
    checkpointed_df = tasks.checkpoint(counts_df)
    assert not list_shuffle_files() - files_before
    assert [row["count"] for row in checkpointed_df.collect()] == [3000] * 3
