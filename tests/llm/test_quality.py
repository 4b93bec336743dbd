import math
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from patronage.llm import quality
from patronage.llm.vocabulary import MULTILINGUAL_BYTE_BPE, PIECE_BPE, Vocabulary
from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    generate_prose,
    table,
    word_ngrams,
    words_of,
)
from tests.support import index_by_key

MIN_SPREAD = {"chars_per_token": 0.03, "byte_fallback": 0.02, "entropy": 0.012}
GREEK_SYLLABLES = "κα λο μι θε ρα νι ον ες τερ βου"


@pytest.fixture(scope="module")
def vocabularies(spark, tokenizer_dir):
    return [Vocabulary(spark, file) for file in (PIECE_BPE, MULTILINGUAL_BYTE_BPE)]


def compute_base_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        i + j
        for i, w in enumerate(word_ngrams(words, 3))
        if trigram_counts[w] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def brute_force_verdicts(rows):
    """Yield whether each row passes the base checks and is within its peer group's IQR bounds.

    Quartiles are computed directly from the peer rows' metrics.
    """
    valid_rows = [row for row in rows if not row.base_failed]
    known_script_rows = [row for row in valid_rows if row.script != "other"]
    for row in rows:
        language_peers = [
            peer
            for peer in valid_rows
            if row.lang is not None and peer.lang == row.lang
        ]
        script_peers = [peer for peer in known_script_rows if peer.script == row.script]
        peers = next(
            (group for group in (language_peers, script_peers) if len(group) >= 30),
            known_script_rows,
        )
        passes = not row.base_failed
        for metric, min_spread in MIN_SPREAD.items():
            for column in (f"{metric}_0", f"{metric}_1") if passes else ():
                values = (
                    np.rint(2000 * np.log1p([peer[column] for peer in peers])) / 2000
                )
                q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
                margin = 3 * max(q3 - q1, min_spread)
                passes &= q1 - margin <= math.log1p(row[column]) <= q3 + margin
        yield passes


def test_base_counts_match_brute_force(spark, vocabularies):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "a #b\n\n \na #b\na #b \n \n<a>|",
        " ".join(unique_words),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:25] + ["x"] * 25),
        " ".join(unique_words[:24] + ["x"] * 26),
        *(generate_prose(i, 80, "a b") for i in range(20)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = quality.evaluate_quality(table(spark, rows), vocabularies).collect()
    expected = [compute_base_counts(*row) for row in rows]
    assert sort_rows((*row[:6], row.base_failed) for row in actual) == sort_rows(
        expected
    )
    assert [row.kept for row in actual] == list(brute_force_verdicts(actual))


def test_token_metrics_match_reference_tokenizer(spark, vocabularies, tokenizer_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(str(tokenizer_dir / PIECE_BPE))
    text = "the cat and the dog ᚠᚢᚦ and the bird"
    ids = tokenizer.encode(text)
    entropy = -sum(n / len(ids) * math.log(n / len(ids)) for n in Counter(ids).values())
    (row,) = quality.evaluate_quality(table(spark, [(1, text)]), vocabularies).collect()
    assert row.chars_per_token_0 == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert (
        0
        < row.byte_fallback_0
        == pytest.approx(sum(map(tokenizer.is_byte, ids)) / len(ids))
    )
    assert row.entropy_0 == pytest.approx(entropy / math.log(len(ids)))


def test_outlier_bounds_are_computed_per_language_or_script(spark, vocabularies):
    rows = [(i, generate_prose(i, 60 + 9 * i), "en") for i in range(60)]
    rows += [
        (100 + i, generate_prose(i, 100, GREEK_SYLLABLES), "el") for i in range(40)
    ]
    rows += [
        (200, generate_prose("a", 100, GREEK_SYLLABLES), None),
        (201, generate_prose("b", 20_000), "rare"),
    ]
    # Synthetic texts, deliberately corrupted.
    corrupted_texts = {
        300: generate_prose("c", 100, GREEK_SYLLABLES),
        301: generate_prose("d", 100).upper().replace(" ", "!#! "),
        302: generate_prose("e", 100).replace("a", "ᚠ"),
        303: generate_prose("f", 100).replace(" ", " | | "),
    }
    rows += [(doc_id, text, "en") for doc_id, text in corrupted_texts.items()]
    documents = table(spark, rows, schema="doc_id long, text string, lang string")
    results = quality.evaluate_quality(documents, vocabularies).collect()
    assert [row.kept for row in results] == list(brute_force_verdicts(results))
    results_by_id = index_by_key(results, "doc_id")
    assert {doc_id for doc_id, row in results_by_id.items() if not row["kept"]} == set(
        corrupted_texts
    )
    assert "byte_fallback_0" in results_by_id[302]["out_of_band"]
    assert "entropy_0" in results_by_id[303]["out_of_band"]
    assert results_by_id[200]["script"] == "greek"


@pytest.mark.parametrize(("n_prose", "n_junk"), [(200, 20), (12, 60)])
def test_rejects_random_symbols_without_language_column(
    spark, vocabularies, n_prose, n_junk
):
    # The junk texts are synthetic.
    rng = random.Random(0)
    junk_texts = [
        "".join(rng.choices("#*$%&|<>0123456789    ", k=600)) for _ in range(n_junk)
    ]
    rows = list(
        enumerate([generate_prose(i, 100) for i in range(n_prose)] + junk_texts)
    )
    results = sorted(
        quality.evaluate_quality(table(spark, rows), vocabularies).collect()
    )
    assert [row.kept for row in results] == [True] * n_prose + [False] * n_junk
    assert {(row.base_failed, row.judged_by) for row in results[n_prose:]} == {
        (False, "corpus")
    }
