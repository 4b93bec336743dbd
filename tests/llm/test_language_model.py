import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import hidden_markov, language_model
from patronage.llm.hidden_markov import Tables
from patronage.llm.language_model import LanguageModel, TrainingConfig
from tests.llm.corpora import (
    ascii_lower,
    edge_case_rows,
    generate_prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, index_by_key


@pytest.mark.parametrize("segment", [1, 2, 1024])
def test_forward_backward_matches_sum_over_all_paths(monkeypatch, segment):
    monkeypatch.setattr(hidden_markov, "_SEGMENT", segment)
    rng = np.random.default_rng(0)
    model = Tables(*(rng.dirichlet(np.ones(3), shape) for shape in (None, 3, 4)))
    sequences = [[0, 1, 2], [3], [2, 2, 0, 1, 3], [1, 0, 3]]
    likelihoods = []
    counts = Tables.from_vector(np.zeros(24), 3)
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        path_probs = [
            model.starts[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[emission] for emission in zip(symbols, path))
            for path in paths
        ]
        likelihoods.append(math.log10(sum(path_probs)))
        for path, posterior in zip(paths, np.array(path_probs) / sum(path_probs)):
            counts.starts[path[0]] += posterior
            np.add.at(counts.transitions, (list(path[:-1]), list(path[1:])), posterior)
            np.add.at(counts.emissions, (symbols, list(path)), posterior)

    batch = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert hidden_markov.log_likelihoods(model, *batch) == pytest.approx(
        likelihoods, rel=1e-12
    )
    actual = hidden_markov.expected_counts(model, *batch)
    assert actual.as_vector() == pytest.approx(counts.as_vector(), rel=1e-5)


def test_segmenting_long_sequences_preserves_hidden_state(monkeypatch):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 9000, 1, 3072, 40])
    sticky_transitions = 0.9996 * np.eye(4) + 0.0001
    model = Tables(
        np.array([0.7, 0.1, 0.1, 0.1]),
        sticky_transitions,
        rng.dirichlet([500] * 6, 4).T,
    )
    batch = rng.integers(0, 6, lengths.sum()), lengths

    def run_forward_backward():
        counts = hidden_markov.expected_counts(model, *batch).as_vector()
        steps = hidden_markov._SegmentedSequences(model, *batch).layout.steps
        return hidden_markov.log_likelihoods(model, *batch), counts, len(steps)

    segmented = run_forward_backward()
    monkeypatch.setattr(hidden_markov, "_SEGMENT", 9000)
    likelihoods, counts, n_steps = run_forward_backward()
    assert segmented[0] == pytest.approx(likelihoods, rel=1e-12)
    assert segmented[1] == pytest.approx(counts, rel=1e-3)
    assert (segmented[2], n_steps) == (1024, 9000)


def test_counts_and_base_scores_match_brute_force(spark, small_chunks):
    rows = [(i, generate_prose(i, i)) for i in range(80)] + edge_case_rows()
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    tokenized_docs = [[*words_of(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        }
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out)
    ]
    config = TrainingConfig(states=4, iterations=1)
    scored_df = language_model.score_documents(
        table(spark, rows), F.col("doc_id") % 3 == 0, config
    )
    assert_same_rows(scored_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_learns_word_order_from_training_rows_only(spark):
    rng = random.Random(0)
    word_classes = [
        ["the", "a"],
        [f"{c}{c}noun" for c in "bcdfg"],
        [f"{c}{c}verb" for c in "hjklm"],
    ]
    texts = [
        [rng.choice(word_class) for _ in range(20) for word_class in word_classes]
        for _ in range(220)
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    shuffled = [(1000 + i, " ".join(rng.sample(texts[i], 60))) for i in range(200, 220)]

    def score_rows(rows, iterations, partitions=3):
        documents = table(spark, rows, partitions)
        config = TrainingConfig(iterations=iterations)
        scored_df = language_model.score_documents(
            documents, F.col("doc_id") >= 200, config
        )
        return index_by_key(scored_df, "doc_id")

    initial = score_rows(rows, 0)
    trained = score_rows(rows + shuffled, 4)
    without_shuffled = score_rows(rows, 4, partitions=1)
    assert sum(trained[i]["score"] - initial[i]["score"] for i in range(200)) > 0
    for i in range(200, 220):
        assert (
            trained[i]["score"]
            > trained[i]["base_score"] + 5
            > trained[1000 + i]["score"] + 5
        )
        assert trained[i]["score"] == pytest.approx(
            without_shuffled[i]["score"], rel=1e-4
        )


def test_saved_model_scores_match_held_out_scores(spark, tmp_path):
    train_rows = [(1000 + i, generate_prose(i, 40)) for i in range(60)] + [
        (2000, None),
        (2001, "É\x0bÉ A\xa0a"),
    ]
    unseen_rows = [
        (i, generate_prose(-i, 30)) for i in range(100, 110)
    ] + edge_case_rows()
    config = TrainingConfig(4, 1)
    language_model.train(table(spark, train_rows), config).save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    word_counts = Counter(
        word for _, text in train_rows for word in [*words_of(ascii_lower(text)), ""]
    )
    assert dict(model.vocabulary.collect()) == word_counts

    held_out = F.expr("nvl(doc_id NOT BETWEEN 1000 AND 2001, true)")
    combined_df = language_model.score_documents(
        table(spark, train_rows + unseen_rows), held_out, config
    )
    conflicting_df = with_conflicting_columns(table(spark, unseen_rows)).withColumn(
        "occurrences", F.lit(7)
    )
    actual_df = model.score(conflicting_df)
    expected_df = combined_df.filter("held_out").drop("held_out")
    sorted_results = (
        df.orderBy("doc_id", "n_tokens", "score").collect()
        for df in (actual_df, expected_df)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-4
        )
    assert model.score(table(spark, [])).isEmpty()


def test_scores_all_documents_with_empty_training_set(spark):
    documents = table(spark, [(1, "a b"), (2, None)])
    for row in language_model.score_documents(documents, F.lit(True)).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert -math.inf < row.score < 0
