import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import substring_dedup, tasks
from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    generate_prose,
    table,
    word_ngrams,
    words_of,
)


def brute_force_dedup(rows, width):
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in word_ngrams(words_of(text), width) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for position, ngram in enumerate(word_ngrams(words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(position, position + width))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, width):
    result_rows = substring_dedup.cut_duplicate_spans(
        table(spark, rows, 5), width
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, width))
    assert all(
        sum(end - start for start, end in r.removed_spans) == r.n_removed
        for r in result_rows
    )


def test_matches_brute_force_on_shared_passages_and_edge_cases(spark):
    passages = [generate_prose(f"passage{n}", n) for n in (12, 13, 14, 60)]
    rows = [
        (
            i,
            f"{generate_prose(i, i % 30)} {passages[i % 4]}\n{generate_prose(-i, i % 7)}",
        )
        for i in range(120)
    ]
    assert_matches_brute_force(spark, rows + edge_case_rows(), 13)


@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_brute_force_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [(i, " ".join(rng.choices("ab", k=60))) for i in range(60)]
    assert_matches_brute_force(spark, rows, width)


def test_matches_brute_force_with_oversized_buckets(spark, small_chunks, monkeypatch):
    monkeypatch.setattr(tasks, "bucket_count", lambda *_: 3)
    passages = [
        f"{generate_prose('everywhere', 20)} {generate_prose(f'often{n}', 30)}"
        for n in range(40)
    ]
    rows = [
        (i, f"{generate_prose(i, 25)} {passages[i % 40]} {generate_prose(-i, 3)}")
        for i in range(150)
    ]
    assert_matches_brute_force(spark, rows + rows[:9], 13)


def test_common_phrase_does_not_cause_bucket_skew():
    texts = [
        f"{generate_prose(i, 9)} {generate_prose('phrase', 12)} {generate_prose(-i, 9)}"
        for i in range(1, 2000)
    ]
    ids = np.arange(len(texts))
    chunk = pa.record_batch({"doc_id": ids, "text_key": ids * 7, "text": texts})
    hot_minimisers = substring_dedup._profile_chunk(chunk, 13)["minimiser"][0].view(
        np.uint64
    )

    def get_max_bucket_share(hot_minimisers):
        payloads = substring_dedup._chunk_to_payloads(chunk, 13, 100, hot_minimisers)
        sizes = Counter(dict(zip(payloads["bucket"], map(len, payloads["strings"]))))
        return max(sizes.values()) / sizes.total()

    assert (
        get_max_bucket_share(hot_minimisers)
        < 0.02
        < 0.08
        < get_max_bucket_share(hot_minimisers[:0])
    )


def test_rewrites_only_texts_with_duplicate_spans(spark):
    passage = generate_prose("passage", 20)
    rows = [
        (1, passage + "  ", 0),
        (2, f"Own words.\n{passage} End", 0),
        (3, passage, 0),
    ]
    documents = table(
        spark, rows + [(4, None, 0)], schema="doc_id long, text string, n_chars int"
    )
    extra_columns = [
        "timestamp('2020-01-01') AS at",
        "map(1, array(2.5)) AS nested",
        "NULL AS nothing",
    ]
    documents = documents.selectExpr("*", *extra_columns)
    deduplicated_df = substring_dedup.deduplicate_substrings(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    actual = sort_rows(deduplicated_df.collect())
    assert [row[:3] for row in actual] == [
        rows[0],
        (2, "Own words.\nEnd", 14),
        (4, None, 0),
    ]
    assert all(row[3:] == documents.first()[3:] for row in actual)
