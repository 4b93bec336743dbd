import hashlib
import re
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patronage.llm import jobs, ragged, sparse
from patronage.llm.token_alignment import Alignment
from patronage.llm.token_bytes import split_at_spaces
from patronage.llm.vocabulary import (
    BYTE_BPE,
    PIECE_BPE,
    Vocabulary,
    parse_tiktoken_ranks,
)
from tests.llm.corpora import tokenizer_edge_case_rows, sort_rows, edge_case_rows, table

ROWS = (
    edge_case_rows()
    + tokenizer_edge_case_rows(2500)
    + [(9100, "a ▁ mark"), (9101, " " * 40 + "1234567 ")]
)


class BruteForceAligner:
    """Reference aligner that encodes full texts with both libraries and links tokens per byte."""

    def __init__(self, tokenizer_dir, rows):
        a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE))
        a_tokenizer.encode_special_tokens = True
        b_tokenizer = SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_BPE))
        ranks = parse_tiktoken_ranks(
            (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()
        )
        a_bytes = {rank: token for token, rank in ranks.items()}
        b_bytes = [
            (
                bytes.fromhex(p[3:5])
                if re.fullmatch("<0x..>", p)
                else p.replace("▁", " ").encode()
            )
            for p in map(b_tokenizer.id_to_piece, range(len(b_tokenizer)))
        ]
        self.documents, self.counts = [], Counter()
        for doc_id, text in rows:
            prefixed = f" {text or ''}"
            a, b = a_tokenizer.encode(
                prefixed, add_special_tokens=False
            ).ids, b_tokenizer.encode(text or "")
            tokens = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
            if not text or any(b"".join(seq) != prefixed.encode() for seq in tokens):
                a, b, tokens = [], [], ([], [])
            byte_to_token = [
                [index for index, token in enumerate(seq) for _ in token]
                for seq in tokens
            ]
            self.documents.append(
                (doc_id, a, b, Counter(zip(*byte_to_token)), self.groups(tokens))
            )
            self.counts.update({(a[i], b[j]) for i, j in zip(*byte_to_token)})
        self.best = {a: count for (a, _), count in reversed(self.counts.most_common())}

    @staticmethod
    def groups(tokens):
        offsets = (accumulate(map(len, seq), initial=0) for seq in tokens)
        a, b = ({offset: index for index, offset in enumerate(seq)} for seq in offsets)
        boundaries = sorted(a.keys() & b.keys())
        return [
            (range(a[x], a[y]), range(b[x], b[y]))
            for x, y in zip(boundaries, boundaries[1:])
        ]

    def summary(self):
        for doc_id, a, b, links, groups in self.documents:
            counts = [(self.counts[a[i], b[j]], self.best[a[i]]) for i, j in links]
            serialized = ";".join(
                f"{','.join(str(a[i]) for i in a_span)}|{','.join(str(b[j]) for j in b_span)}"
                for a_span, b_span in groups
            )
            yield (
                *(doc_id, len(a), len(b), len(groups), len(links)),
                sum(count == max_count for count, max_count in counts),
                sum(count for count, _ in counts),
                sum(len(a_span) * len(b_span) for a_span, b_span in groups),
                serialized,
            )


@pytest.fixture(scope="module")
def wanted(tokenizer_dir):
    return BruteForceAligner(tokenizer_dir, ROWS)


@pytest.fixture(scope="module")
def alignment(spark, tokenizer_dir):
    return Alignment(
        table(spark, ROWS), Vocabulary(spark, BYTE_BPE), Vocabulary(spark, PIECE_BPE)
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 10], ids=["broadcast", "fetched"])
def test_summary_matches_brute_force(alignment, wanted, broadcast_pairs):
    actual = alignment.summary(broadcast_pairs).collect()
    assert sort_rows(actual) == sort_rows(wanted.summary())


def test_pair_counts_match_brute_force_including_ties(alignment, wanted):
    expected = [
        (a, b, count, count == wanted.best[a])
        for (a, b), count in wanted.counts.items()
    ]
    assert sorted(alignment.pair_counts().collect()) == sorted(expected)
    assert sum(row[3] for row in expected) > len(wanted.best)


def test_overlap_and_group_links_match_brute_force(alignment, wanted):
    overlap_links, group_links = [], []
    for doc_id, a, b, links, groups in wanted.documents:
        overlap_links += [
            (doc_id, i, j, a[i], b[j], shared_bytes)
            for (i, j), shared_bytes in links.items()
        ]
        group_links += [
            (doc_id, i, j, a[i], b[j], 1)
            for group in groups
            for i, j in product(*group)
        ]
    assert sort_rows(alignment.overlap_links().collect()) == sort_rows(overlap_links)
    assert sort_rows(alignment.group_links().collect()) == sort_rows(group_links)


def test_job_matches_brute_force_on_generated_corpus(spark, sample, tokenizer_dir):
    rows = jobs.read(spark, sample).select("doc_id", "text").collect()
    expected = [
        (
            *totals,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            n_group_links,
        )
        for *totals, n_group_links, serialized in BruteForceAligner(
            tokenizer_dir, rows
        ).summary()
    ]
    assert sort_rows(jobs.tokenizer_alignment(spark, sample).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("cut", [True, False])
def test_split_at_spaces_round_trips(cut):
    texts = [text.encode() for _, text in tokenizer_edge_case_rows(500)]
    words = split_at_spaces(texts, cut)
    for text, start, stop in zip(texts, words.bounds, words.bounds[1:]):
        assert b" ".join(words.spell(np.arange(start, stop))) == text
        assert cut or stop - start == bool(text)


@pytest.mark.parametrize("density", [0, 0.05, 0.6])
def test_sparse_matmul_matches_dense(monkeypatch, density):
    monkeypatch.setattr(sparse, "_TERMS_AT_ONCE", 50)
    dense = [
        np.random.default_rng(n_rows).random((n_rows, 30)) < density
        for n_rows in (40, 25)
    ]
    left, right = (
        sparse.Incidence(ragged.lengths_to_bounds(m.sum(1)), m.nonzero()[1], 30)
        for m in dense
    )
    actual = [
        entry
        for block in sparse.sparse_matmul(left, right.transposed())
        for entry in zip(*block)
    ]
    expected = dense[0].astype(int) @ dense[1].T
    assert actual == list(zip(*expected.nonzero(), expected[expected > 0]))
