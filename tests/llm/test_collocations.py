import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from patronage.llm.collocations import MiningConfig, collocations, frequent_phrases
from tests.llm.corpora import (
    ascii_lower,
    edge_case_rows,
    table,
    word_ngrams,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
MINING_CONFIG = MiningConfig(min_count=5, sample_share=0.5)


def corpus():
    rng = random.Random(3)
    parts = [
        *"a b c D é É z".split(),
        "New York",
        "new\tyork  city hall",
        "\U0001f600 x",
        "ｚ y",
    ]
    parts += [f"w{n}" for n in range(60)] + list(".,;:!?\n\v\f\r")
    languages = ["en", "en", None, "und", "", "two\nlines"]
    texts = [
        (i, " ".join(rng.choices(parts, k=i % 90))) for i in range(900)
    ] + edge_case_rows()
    return [(*row, rng.choice(languages)) for row in texts]


def count_ngrams(rows, widths):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            counts.update(
                (lang, ngram)
                for n in range(1, widths + 1)
                for ngram in word_ngrams(words, n)
            )
    return counts


def brute_force_collocations(rows, config, top_k):
    counts = count_ngrams(rows, config.max_words)
    rows_by_lang = {}
    max_superphrase_counts = Counter()
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    for (lang, words), count in candidates.items():
        for subphrase in (
            ngram for n in range(2, len(words)) for ngram in word_ngrams(words, n)
        ):
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        if 100 * max_superphrase_counts[lang, words] < 80 * count:
            row = (
                " ".join(words),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
            rows_by_lang.setdefault(lang, []).append(row)
    for lang, lang_rows in sorted(rows_by_lang.items()):
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(lang_rows[:top_k], 1))


@pytest.mark.parametrize(
    ("mining", "top"), [(MINING_CONFIG, 2000), (replace(MINING_CONFIG, max_words=6), 7)]
)
def test_ranking_matches_brute_force(spark, many_tasks, mining, top):
    documents = with_conflicting_columns(table(spark, corpus(), schema=SCHEMA))
    actual = collocations(documents, mining, top=top)
    assert sorted(actual.collect()) == list(
        brute_force_collocations(corpus(), mining, top)
    )
    assert {dtype for _, dtype in actual.drop("lang", "phrase").dtypes} == {"bigint"}


@pytest.mark.parametrize(
    ("changes", "passes"),
    [
        ({"sample_share": 0}, 4),
        ({"sample_share": 1}, 1),
        ({"filter_bytes": 8}, 1),
        ({"caution": 4, "filter_bytes": 400}, None),
    ],
    ids=["nothing proposed", "all proposed", "filter overfull", "many failures"],
)
def test_sampling_affects_only_the_number_of_passes(
    spark, small_chunks, changes, passes
):
    documents = table(spark, corpus(), schema=SCHEMA)
    actual = frequent_phrases(documents, replace(MINING_CONFIG, **changes)).collect()
    counts = count_ngrams(corpus(), MINING_CONFIG.max_words).items()
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in counts
        if n >= MINING_CONFIG.min_count
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    actual_passes = max(row["pass"] for row in actual)
    assert actual_passes == passes if passes else actual_passes > 1


def test_handles_overlaps_thresholds_and_missing_language(spark):
    texts = ["ha " * 31] + ["Hot dog stand"] * 32 + ["hot dog"] * 8 + ["rare pair"] * 29
    actual = collocations(table(spark, list(enumerate(texts))))
    assert sorted(actual.collect()) == [
        ("und", 1, "ha ha", 30, 31, 31, 201, 967_741),
        ("und", 2, "hot dog stand", 32, 40, 32, 201, 888_888),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (1, " .")]], ids=["empty", "blank"]
)
def test_empty_or_blank_corpus_returns_no_phrases(spark, rows):
    assert collocations(table(spark, rows)).collect() == []


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    large_count = 2**62
    counts = {
        "": 2 * large_count - 1,
        "a": large_count + 3,
        "b": large_count + 3,
        "a b": large_count + 2,
        "b a": 7,
        "a b a": 7,
    }
    schema = "lang string, phrase string, occurrences long"
    phrases_df = table(spark, [("en", *row) for row in counts.items()], schema=schema)
    monkeypatch.setattr(
        "patronage.llm.collocations.frequent_phrases", lambda *_: phrases_df
    )
    actual = collocations(table(spark, [])).select("rank", "phrase", "l", "r", "score")
    assert sorted(actual.collect()) == [
        (1, "a b", large_count + 3, large_count + 3, 999_999),
        (2, "a b a", large_count + 3, 7, 0),
    ]
