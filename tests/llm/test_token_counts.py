import math
import random
from collections import Counter
from itertools import chain

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from patronage.llm import token_counts
from patronage.llm import vocabulary as vocabularies
from patronage.llm.vocabulary import PIECE_BPE, Vocabulary
from tests.llm.corpora import sort_rows, edge_case_rows, generate_prose, table


def assert_matches_reference_encoder(reference_encode, vocabulary, texts):
    ids, lengths = vocabulary.encoder().encode_texts(pa.array(texts, pa.string()))
    expected = list(map(reference_encode, texts))
    assert (ids.tolist(), lengths.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


def test_cached_word_encoding_matches_full_text_encoding(
    vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    fragments = [*"aeZΣİß1'.😀́  \x1c\x85 \n\t\v\f\r", "'s", "<|endoftext|>", "the"]
    for batch in range(12):
        texts = ["".join(rng.choices(fragments, k=30)) for _ in range(40)]
        assert_matches_reference_encoder(
            encode, vocabulary, [*texts, None, generate_prose(batch % 3, 200)]
        )


def test_whitespace_preserving_vocabularies_encode_full_texts(spark, tokenizer_dir):
    texts = ["Two  spaces,\n\na break\tand café 😀", "", generate_prose(1, 50)]
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    piece_tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / PIECE_BPE)
    )
    byte_vocabulary = Vocabulary(spark, "byte_bpe_50k.json")
    assert_matches_reference_encoder(
        lambda text: byte_tokenizer.encode(text).ids, byte_vocabulary, texts
    )
    assert_matches_reference_encoder(
        piece_tokenizer.encode, Vocabulary(spark, PIECE_BPE), texts
    )


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, encode):
    actual = token_counts.token_counts(
        table(spark, edge_case_rows()), vocabulary
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (i, len(encode(text))) for i, text in edge_case_rows()
    )


def test_histogram_statistics_match_raw_lengths(spark):
    rng = random.Random(2)
    lengths = [
        0,
        0,
        *[7] * 100,
        16_383,
        16_384,
        10**9,
        *rng.choices(range(60_000), k=95),
    ]
    counts_df = table(spark, [(n,) for n in lengths], schema="n_tokens long")
    histogram = token_counts.length_histogram(counts_df)

    rows = histogram.collect()
    assert {row.length: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        tail_lengths = [n for n in lengths if n >= row.length]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (200, sum(lengths))
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
        assert row.share_at_most == sum(n <= row.length for n in lengths) / 200

    limits = [0, 6, 7, 2048, 2 * 10**9]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(
        map(tuple, token_counts.context_limit_totals(histogram, limits).collect())
    ) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    probabilities = [0, 0.01, 0.5, 0.51, 0.515, 0.999, 1]
    assert dict(token_counts.length_quantiles(histogram, probabilities).collect()) == {
        p: sorted(lengths)[max(math.ceil(round(p * 200, 6)) - 1, 0)]
        for p in probabilities
    }
