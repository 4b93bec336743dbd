import base64
import hashlib
import random
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from patronage.llm import byte_pairs, jobs, pretokens
from patronage.llm.vocabulary import (
    MULTILINGUAL_BYTE_BPE,
    RANK_FILE_PATTERN,
    Vocabulary,
    parse_tiktoken_ranks,
)
from tests.llm.corpora import tokenizer_edge_case_rows, sort_rows, edge_case_rows, table


@pytest.fixture(scope="module")
def multilingual(spark, tokenizer_dir):
    return Vocabulary(spark, MULTILINGUAL_BYTE_BPE)


def make_reference_encoder(vocabulary):
    ranks = parse_tiktoken_ranks(vocabulary.content)
    encoding = tiktoken.Encoding(
        "test", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip_matches_reference(spark, rows, vocabulary, **options):
    encoded = byte_pairs.encode(table(spark, rows), vocabulary, **options)
    actual = encoded.select("*", byte_pairs.decode_ids("ids", vocabulary)).collect()
    encode = make_reference_encoder(vocabulary)
    expected = [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_round_trip_handles_text_and_whitespace_edge_cases(spark, multilingual):
    assert_round_trip_matches_reference(
        spark, edge_case_rows() + tokenizer_edge_case_rows(3000), multilingual
    )


def test_word_cache_eviction_does_not_change_token_ids(
    spark, multilingual, small_chunks, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_BYTES", 3000)
    limits = {"fold_bytes": 6, "lexicon_bytes": 200}
    assert_round_trip_matches_reference(
        spark, tokenizer_edge_case_rows(2000), multilingual, **limits
    )


def test_pretokenization_matches_reference_regex():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("''  \n\xa0strevmldé1.", k=i % 12)) for i in range(30_000)
    ]
    words = pretokens.split(pa.array(texts))
    expected = [regex.findall(RANK_FILE_PATTERN, text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.as_arrow().to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]


@pytest.mark.parametrize("fold_bytes", [512, 1], ids=["fold", "heap"])
def test_handles_ties_and_shuffled_merge_ranks(spark, tmp_path, fold_bytes):
    """With shuffled ranks, a merge can create a lower-ranked pair, and no merge produces some tokens."""
    rng = random.Random(1)
    multibyte_tokens = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 70)
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    ]
    (tmp_path / "shuffled.tiktoken").write_bytes(b"".join(lines))
    rows = [(i, "".join(rng.choices("aab", k=i % 30))) for i in range(1500)]
    vocabulary = Vocabulary(spark, "shuffled.tiktoken", str(tmp_path))
    assert_round_trip_matches_reference(spark, rows, vocabulary, fold_bytes=fold_bytes)


def test_decodes_valid_ids_to_bytes_and_invalid_ids_to_replacement_char(
    spark, multilingual
):
    tokens = {
        rank: token
        for token, rank in parse_tiktoken_ranks(multilingual.content).items()
    }
    rows = [(0, list(tokens)), (1, [-1, None, 10**6]), (2, []), (3, None)]
    ids_df = table(spark, rows, 1, "doc_id long, ids array<int>")
    actual = dict(
        ids_df.select("doc_id", byte_pairs.decode_ids("ids", multilingual)).collect()
    )
    assert actual == {0: b"".join(tokens.values()), 1: "���".encode(), 2: b"", 3: None}


def test_encode_requires_complete_rank_file(spark, vocabulary):
    with pytest.raises(ValueError, match="no rank file"):
        byte_pairs.encode(table(spark, []), vocabulary)


def test_job_digests_match_tiktoken_without_shuffle(spark, sample, multilingual):
    encode = make_reference_encoder(multilingual)
    expected = []
    for doc_id, text in jobs.read(spark, sample).select("doc_id", "text").collect():
        ids = encode(text)
        payloads = ",".join(map(str, ids)).encode(), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    actual = jobs.encoding_round_trip(spark, sample)
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert "Shuffled" not in actual.rdd.toDebugString().decode()


def test_encode_uses_one_python_worker_per_task(spark, multilingual, capsys):
    byte_pairs.encode(table(spark, [(1, "some words")]), multilingual).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
