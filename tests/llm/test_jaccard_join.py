import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from patronage.llm import jaccard_join
from patronage.llm.jaccard_join import SimilarityConfig
from tests.llm.corpora import (
    sort_rows,
    ascii_lower,
    edge_case_rows,
    generate_prose,
    table,
    word_ngrams,
    words_of,
)


def shingles(text, width):
    words = words_of(ascii_lower(text))
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def find_similar_pairs(shingle_sets, threshold):
    exact_threshold = Fraction(str(threshold))
    return [
        (a, b)
        for a, b in combinations(set(shingle_sets), 2)
        if len(a & b) >= exact_threshold * len(a | b)
    ]


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    clusters = {shingle_set: {shingle_set} for shingle_set in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets, similarity.threshold):
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    for (doc_id, _), shingle_set in zip(rows, shingle_sets):
        ids = [
            i
            for (i, _), other in zip(rows, shingle_sets)
            if other in clusters[shingle_set] and i is not None
        ]
        yield doc_id, len(shingle_set), (
            min(ids, default=None) if shingle_set else doc_id
        )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"new{rng.randrange(40)}"]
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate texts that are derived from each other by small edits and share boilerplate phrases."""
    rng = random.Random(seed)
    texts = [
        f"{generate_prose(i, rng.randint(5, 120))} {generate_prose(i % 3, 6)}"
        for i in range(10, 25)
    ]
    for _ in range(300):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.5)]
)
def test_clusters_match_brute_force(spark, similarity, small_chunks, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_FIRST_PARTNERS", 1)
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    rows = generate_near_duplicates(similarity.width) + edge_case_rows()
    clusters_df = jaccard_join.near_duplicate_groups(table(spark, rows), similarity)
    actual = clusters_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows, similarity))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 0.8), SimilarityConfig(2, 0.6)]
)
def test_pairs_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(7)
    pairs_df, members_df = jaccard_join.similar_pairs(table(spark, rows), similarity)
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    sets_by_id = {
        bytes(row.set_id): shingle_sets[row.doc_id] for row in members_df.collect()
    }
    actual = [
        (sets_by_id[bytes(a)], sets_by_id[bytes(b)], jaccard)
        for a, b, jaccard in pairs_df.collect()
    ]
    expected = find_similar_pairs(shingle_sets, similarity.threshold)
    assert len(actual) == len(expected) > 100
    assert {frozenset(pair[:2]) for pair in actual} == set(map(frozenset, expected))
    assert all(jaccard == len(a & b) / len(a | b) for a, b, jaccard in actual)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
    ]
    clusters_df = jaccard_join.near_duplicate_groups(
        table(spark, rows), SimilarityConfig(4, 0.85)
    )
    assert {row.doc_id: row.component_id for row in clusters_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_prefix_is_extended_only_when_it_prunes_candidates():
    short_phrases = np.array([40, 40, 70, 70, 130, 130, *[300] * 200])
    one_long_passage = np.full(206, 40)
    assert jaccard_join.choose_min_prefix_matches(short_phrases, 203) == 3
    assert jaccard_join.choose_min_prefix_matches(one_long_passage, 203) == 1


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    """Copies with two edits match only the few other copies edited at the same position."""
    rng, rows = random.Random(3), []
    for doc_id in range(3000):
        words = generate_prose("original", 125).split()
        for position in rng.sample(range(5, 120), 1 + doc_id % 2):
            words[position] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words)))
    original_verify = jaccard_join._PrefixJoin.verified
    candidate_counts = []

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verified", count_and_verify)
    clusters = jaccard_join.near_duplicate_groups(table(spark, rows)).collect()
    assert {row.component_id for row in clusters} == {0}
    assert sum(candidate_counts) < 25 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose("text", 100)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated = jaccard_join.drop_near_duplicates(
        table(spark, rows + [(7, "other")])
    ).collect()
    assert sort_rows(deduplicated) == [(5, text), (7, "other"), (8, None), (9, None)]


def test_deduplication_shuffles_texts_once(spark, many_tasks, tmp_path, capsys):
    table(spark, [(1, "a"), (2, "a")]).write.parquet(str(tmp_path / "documents"))
    jaccard_join.drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    ).explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    ), "one for the texts, one for the keys"
