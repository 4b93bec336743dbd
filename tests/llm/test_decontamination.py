import math
import random
import re

import pytest

from patronage.llm import decontamination
from patronage.llm.decontamination import ContaminationThresholds
from tests.llm.corpora import (
    sort_rows,
    ascii_lower,
    edge_case_rows,
    generate_prose,
    table,
    word_ngrams,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(rows, items, limits):
    item_ids_by_ngram = {}
    for item_id, text in items:
        width = min(
            limits.match_words, math.ceil(limits.item_share * len(tokenize(text)))
        )
        for ngram in word_ngrams(tokenize(text), width) if width else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for position, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(position, position + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        clean_words = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids)
        ), clean_words


def assert_matches_brute_force(spark, rows, items, limits):
    benchmark = table(spark, items, 2, ITEMS_SCHEMA)
    report = decontamination.remove_benchmark_passages(
        table(spark, rows), benchmark, limits
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, tokenize(r.text)) for r in report
    ]
    assert sort_rows(actual) == sort_rows(brute_force_overlap(rows, items, limits))


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationThresholds(),
        ContaminationThresholds(match_words=7, item_share=0.7),
        ContaminationThresholds(automaton_bytes=300),
    ],
)
def test_overlapping_items_with_small_vocabulary(spark, limits):
    rng = random.Random(limits.match_words)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "a,", "b"], k=n_words))

    items = [(i, random_text(rng.randint(6, 18))) for i in range(25)]
    assert_matches_brute_force(
        spark, [(i, random_text(i % 45)) for i in range(200)], items, limits
    )


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationThresholds(),
        ContaminationThresholds(automaton_bytes=100, automata_per_pass=2),
    ],
)
def test_edge_case_documents_and_items(spark, limits):
    shared_text = generate_prose("shared", 40)
    items = [
        (1, shared_text),
        (1, shared_text),
        (10, shared_text[40:]),
        (None, "One!"),
        (3, None),
        (4, "?!"),
    ]
    assert_matches_brute_force(
        spark, edge_case_rows(), items + [(5, "日本語 😀")], limits
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    clean_df = decontamination.decontaminate(
        table(spark, edge_case_rows()), table(spark, [], 1, ITEMS_SCHEMA)
    )
    assert sort_rows(clean_df.collect()) == sort_rows(edge_case_rows())


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item = " ".join(f"q{i}" for i in range(15))
    clean_text = generate_prose("own", 30)
    nine_words = item[: item.index(" q9")]
    rows = [
        (1, f"{clean_text} {item.upper().replace(' ', ', ')}. End"),
        (2, item),
        (3, nine_words),
    ]
    documents = table(spark, rows)
    benchmark = table(spark, [(1, item)], 1, ITEMS_SCHEMA)
    report = decontamination.remove_benchmark_passages(documents, benchmark).collect()
    assert {row.doc_id: row.longest_match for row in report} == {1: 15, 2: 15, 3: 0}
    clean_rows = decontamination.decontaminate(documents, benchmark).collect()
    assert sort_rows(clean_rows) == [(1, f"{clean_text} End"), (3, nine_words)]


def test_multiple_automata_use_single_scan_without_shuffle(spark, tmp_path, capsys):
    items = [(i, generate_prose(i, 1 + i % 40)) for i in range(400)]
    rows = [
        (i, f"{generate_prose(-i, 30)} {items[i * 7][1]} {generate_prose(i + 0.5, 5)}")
        for i in range(50)
    ]
    limits = ContaminationThresholds(automaton_bytes=3000)
    assert_matches_brute_force(spark, rows, items, limits)

    table(spark, rows).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    decontamination.decontaminate(
        documents, table(spark, items, 2, ITEMS_SCHEMA), limits
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
