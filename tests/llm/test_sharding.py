import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from patronage.llm import sharding
from patronage.llm.sharding import ShardingConfig
from tests.llm.corpora import sort_rows, edge_case_rows, generate_prose, table


def shard_by_exact_duplicates(documents):
    return sharding.assign_balanced_shards(
        documents, sharding.link_exact_duplicates(documents)
    ).collect()


def get_relative_shard_sizes(assignments):
    """Assert that slots are contiguous and return each shard's byte size relative to the mean."""
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    for shard in shard_sizes:
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots)))
    return [
        size * len(shard_sizes) / shard_sizes.total() for size in shard_sizes.values()
    ]


def test_colocates_duplicates_in_balanced_shards_regardless_of_partitioning(spark):
    rows = [(i, generate_prose(i % 400, 10 + i % 400 % 50)) for i in range(900)]
    rows += [(i, generate_prose(i, 30)) for i in range(900, 1300)]
    assignments = shard_by_exact_duplicates(table(spark, rows, 2))
    assert sort_rows(assignments) == sort_rows(
        shard_by_exact_duplicates(table(spark, rows[::-1], 7))
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == 800
    assert get_relative_shard_sizes(assignments) == pytest.approx([1] * 8, abs=0.02)


def test_assigns_every_edge_case_row(spark):
    assignments = shard_by_exact_duplicates(table(spark, edge_case_rows()))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(expected)
    assert len(get_relative_shard_sizes(assignments)) == 8


def test_shards_stay_balanced_with_skewed_duplicate_texts_and_rows(spark):
    rows = [(i, "a copy" * 5 if i % 2 else f"{i:030}") for i in range(2000)]
    assignments = shard_by_exact_duplicates(
        table(spark, rows + [(-1, "repeat" * 5)] * 1000)
    )
    assert get_relative_shard_sizes(assignments) == pytest.approx([1] * 8, abs=0.021)


def test_finds_communities_under_tight_balance_constraints(spark):
    rng = random.Random(5)
    pairs = [
        (i, i // 25 * 25 + rng.randrange(25)) for i in range(1000) for _ in range(5)
    ]
    pairs += [
        (None, 1),
        (1, 5000),
        *((rng.randrange(1000), i) for i in range(0, 1000, 10)),
    ]
    links = table(spark, pairs, schema="doc_id long, linked_id long")
    documents = table(spark, [(i, "text") for i in range(1000)])
    assignments = sharding.assign_balanced_shards(
        documents, links, ShardingConfig(shards=4, sweeps=10)
    )
    assert sharding.count_cross_shard_links(assignments, links) < 0.15 * len(pairs)
    assert get_relative_shard_sizes(assignments.collect()) == pytest.approx(
        [1] * 4, abs=0.021
    )


def test_approves_offsetting_moves_and_rejects_lowest_gain():
    # Columns: source shard, target shard, gain, tiebreaker, bytes.
    moves = np.array([[0, 1, 5, 0, 30], [0, 1, 1, 0, 30], [1, 0, 2, 0, 29]])
    shard_sizes = np.array([100, 100])
    assert sharding.approve_moves(moves, shard_sizes, 200, 0.02).tolist() == [
        True,
        False,
        True,
    ]
    assert shard_sizes.tolist() == [99, 101]


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    documents = table(spark, edge_case_rows())
    empty_links = table(spark, [], schema="doc_id long, linked_id long")
    assignments = sharding.assign_balanced_shards(
        documents, empty_links, ShardingConfig(shards=3)
    )
    sharding.write_shards(documents, assignments, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert written_df.select("shard", "slot").distinct().count() == len(expected)


@pytest.mark.parametrize(("texts", "copies"), [(200, 20), (64, 100)])
def test_no_group_is_split_when_all_texts_are_duplicates(spark, texts, copies):
    rows = [(i, generate_prose(i % texts, 50)) for i in range(texts * copies)]
    assignments = shard_by_exact_duplicates(table(spark, rows))
    assert len({(row.text_crc32, row.shard) for row in assignments}) == texts
    assert get_relative_shard_sizes(assignments) == pytest.approx([1] * 8, abs=0.02)


def test_balances_1000_shards_without_splitting_groups(spark):
    documents = spark.range(120_000).selectExpr(
        "id AS doc_id", "lpad(id DIV 2, 9, '0') AS text"
    )
    links = sharding.link_exact_duplicates(documents)
    assignments = sharding.assign_balanced_shards(
        documents, links, ShardingConfig(shards=1000)
    )
    shard_by_doc = dict(assignments.select("doc_id", "shard").collect())
    assert all(shard_by_doc[i] == shard_by_doc[i + 1] for i in range(0, 120_000, 2))
    assert list(Counter(shard_by_doc.values()).values()) == pytest.approx(
        [120] * 1000, rel=0.02
    )


def test_splits_only_one_of_nine_equal_groups(spark):
    assignments = shard_by_exact_duplicates(
        table(spark, [(i, f"text {i % 9}") for i in range(1800)])
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == 8 + 8
    assert get_relative_shard_sizes(assignments) == pytest.approx([1] * 8, abs=0.021)


@pytest.mark.parametrize(("levels", "moves"), [(0, 1000), (2, 1000), (0, 2)])
def test_finds_minimum_bisection_of_small_graph(spark, monkeypatch, levels, moves):
    monkeypatch.setattr(sharding, "_MOVES_PER_SWEEP", moves)
    pairs = [(a, b) for a, b in combinations(range(12), 2) if a % 2 == b % 2] + [(0, 1)]
    min_cut = min(
        sum((a in half) != (b in half) for a, b in pairs)
        for half in combinations(range(12), 6)
    )
    links = table(spark, pairs, schema="doc_id long, linked_id long")
    documents = table(spark, [(i, "") for i in range(12)])
    config = ShardingConfig(2, 0.34, levels)
    assert (
        sharding.count_cross_shard_links(
            sharding.assign_balanced_shards(documents, links, config), links
        )
        == min_cut
    )


def test_counts_cross_shard_links_with_hot_key_on_either_side(spark, many_tasks):
    shard_by_doc = {doc_id: doc_id % 5 for doc_id in range(900)}
    links = [link for i in range(1, 1000) for link in ((0, i), (i, 0), (i, i // 2))] + [
        (None, 1)
    ]
    expected = sum(
        shard_by_doc[a] != shard_by_doc[b]
        for a, b in links
        if a in shard_by_doc and b in shard_by_doc
    )
    assignments = table(spark, shard_by_doc.items(), schema="doc_id long, shard int")
    links_df = table(spark, links, schema="doc_id int, linked_id int")
    assert sharding.count_cross_shard_links(assignments, links_df) == expected
    assert sharding.count_cross_shard_links(assignments, links_df.limit(0)) == 0
