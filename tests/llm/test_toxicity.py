import math
import random
from functools import partial

import numpy as np
import pytest

from patronage.llm import ordinal, toxicity
from tests.llm.corpora import sort_rows, edge_case_rows, generate_prose, table

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, n_insults):
    """Generate a text containing `n_insults` variants of a synthetic insult."""
    rng = random.Random(seed)
    words = generate_prose(seed, rng.randint(30, 200)).split()
    words += [f"Zorg{rng.randrange(10**6)}" for _ in range(n_insults)]
    rng.shuffle(words)
    return " ".join(words)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    dense = rng.exponential(1, (20_000, 4)) * (rng.random((20_000, 4)) < 0.4)
    weights = np.array([2, 0, 0.7, 1.3])
    thresholds = np.array([0.5, 1.5, 3.5])
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = ordinal.SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape)
    loss_fn = partial(ordinal.misfit, features, ranks, 1)
    fitted_params = np.concatenate(
        ordinal.fit(loss_fn, np.bincount(ranks), np.full(4, 0.1))
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_of_held_out_texts(spark):
    grades = {i: max(i % 6 - 2, 0) for i in range(600)}
    documents = table(
        spark,
        [(i, generate_toxic_text(i, [0, 1, 4, 16][g])) for i, g in grades.items()],
    )
    labels = table(
        spark, [(i, g) for i, g in grades.items() if i < 400], schema=LABELS_SCHEMA
    )
    model = toxicity.train(
        documents, labels, training=toxicity.TrainingConfig(max_labels=300)
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for row in toxicity.score(documents.filter("doc_id >= 400"), model).collect():
        assert (row.grade, row.toxic) == (grades[row.doc_id], grades[row.doc_id] > 0)
        assert row.expected_severity == pytest.approx(grades[row.doc_id], abs=0.3)


def test_refines_binary_labels_and_keeps_edge_case_rows(spark):
    rows = [(i, generate_toxic_text(i, i % 9 if i % 4 == 0 else 0)) for i in range(300)]
    label_rows = [(i, int("Zorg" in text)) for i, text in rows[:200]]
    labels = table(
        spark,
        label_rows + [(4, 0), (None, 1), (9001, None), (77777, 1)],
        schema=LABELS_SCHEMA,
    )
    documents = table(spark, rows + edge_case_rows())
    model = toxicity.train(documents, labels)
    assert model.grades.tolist() == [0, 1, 2]
    clean_rows = [row for row in rows if "Zorg" not in row[1]] + edge_case_rows()
    assert sort_rows(toxicity.drop_toxic(documents, model).collect()) == sort_rows(
        clean_rows
    )
    test_df = table(
        spark, [(count, generate_toxic_text(1, count)) for count in (0, 1, 3, 20)]
    )
    severities = [
        row.expected_severity
        for row in sorted(toxicity.score(test_df, model).collect())
    ]
    assert (
        severities == sorted(severities)
        and severities[0] < 0.1
        and severities[-1] > 1.8
    )


@pytest.mark.parametrize(
    "marks", [[], [(9004, 0)], [(9004, 1)], [(9004, 0), (9005, 0), (9006, 1)]]
)
def test_uninformative_labels_drop_no_rows(spark, marks):
    documents = table(spark, edge_case_rows()[:7])
    model = toxicity.train(documents, table(spark, marks, schema=LABELS_SCHEMA))
    assert toxicity.drop_toxic(documents, model).count() == 7


def test_fit_is_local_minimum_of_reference_loss():
    rng = np.random.default_rng(1)
    dense = rng.exponential(1, (150, 12)) * (rng.random((150, 12)) < 0.3)
    ranks = np.searchsorted([1, 3], dense[:, :4].sum(axis=1) + rng.logistic(size=150))
    counts = rng.integers(1, 4, 150)
    penalties = rng.uniform(0, 9, 12)

    def reference_loss(params):
        weights = params[:12]
        thresholds = [-50, *params[12:], 50]
        loss = penalties @ weights + ordinal.RIDGE / 2 * weights @ weights
        for row, rank, count in zip(dense, ranks, counts):
            lower, upper = (
                1 / (1 + math.exp(row @ weights - t))
                for t in thresholds[rank : rank + 2]
            )
            loss -= count * math.log(upper - lower)
        return loss

    features = ordinal.SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape)
    loss_fn = partial(ordinal.misfit, features, ranks, counts)
    optimum = np.concatenate(
        ordinal.fit(loss_fn, np.bincount(ranks, counts), penalties)
    )
    perturbed = [
        optimum + sign * step for step in 0.01 * np.eye(14) for sign in (1, -1)
    ]
    assert 0 < np.count_nonzero(optimum[:12]) < 12
    assert all(
        reference_loss(params) > reference_loss(optimum)
        for params in perturbed
        if params[:12].min() >= 0
    )


def test_learns_1000_distinct_insults(spark):
    # The insults are synthetic strings of random letters.
    rng = random.Random(0)
    insults = ["".join(rng.choices("cdfjpqvwxyz", k=9)) for _ in range(1000)]
    rows = [
        (i, f"{generate_prose(i, 25)} {insults[i // 2 % 1000] * (i % 2)}")
        for i in range(22_000)
    ]
    documents = table(spark, rows)
    labels = [(i, i % 2) for i in range(20_000)]
    model = toxicity.train(documents, table(spark, labels, schema=LABELS_SCHEMA))
    held_out = toxicity.score(documents.filter("doc_id >= 20000"), model).collect()
    assert [row.doc_id for row in held_out if row.toxic != row.doc_id % 2] == []


def test_sampling_keeps_rare_grade_and_distributed_fit_matches_local(spark):
    documents = table(
        spark, [(i, generate_toxic_text(i, 3 * (i < 5))) for i in range(2000)]
    )
    labels = table(spark, [(i, 2 * (i < 5)) for i in range(2000)], schema=LABELS_SCHEMA)
    severities = []
    for local_entries in (10**6, 0):
        config = toxicity.TrainingConfig(
            max_labels=100, min_texts=5, local_entries=local_entries
        )
        scores = toxicity.score(
            documents, toxicity.train(documents, labels, training=config)
        )
        severities.append([row.expected_severity for row in sorted(scores.collect())])
    assert [severity > 1 for severity in severities[0]] == [i < 5 for i in range(2000)]
    assert severities[1] == pytest.approx(severities[0], abs=1e-3)


def test_probability_of_one_half_is_not_toxic(spark):
    model = toxicity.SeverityModel(
        np.empty(0, np.uint64), np.zeros(1), np.zeros(1), np.arange(2)
    )
    assert toxicity.score(table(spark, [(1, "text")]), model).collect() == [
        (1, 0.5, 0.5, 0, False)
    ]
