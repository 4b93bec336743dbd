import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from patronage.llm import packing
from patronage.llm.packing import PackingConfig
from tests.llm.corpora import sort_rows, edge_case_rows, generate_prose, table


def collect_in_stream_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def unpack_documents(pieces, capacity):
    """Check that each sequence is contiguous and within capacity, then reassemble the documents."""
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offset = 0
        for piece in sequence_pieces:
            assert piece.offset == offset and len(piece.ids) == 4 * piece.length > 0
            offset += piece.length
        assert offset <= capacity
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in documents)
    return [(doc_id, token_ids) for doc_id, _, token_ids in documents]


@pytest.mark.parametrize("seed", range(20))
def test_find_optimal_splits_minimizes_cost(seed):
    rng, capacity = random.Random(seed), 20
    positions = np.cumsum([0, *rng.choices(range(1, 12), k=60)]).tolist()
    penalty = {position: rng.choice([0, 3, 15]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        reachable = [start for start in min_cost if end - start <= capacity]
        min_cost[end] = min(
            min_cost[s] + capacity - (end - s) + penalty[end] for s in reachable
        )
    splits = packing.find_optimal_splits(positions, list(penalty.values()), capacity)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(
        np.diff(splits)
    ) <= capacity
    assert (
        sum(capacity - (b - a) + penalty[b] for a, b in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_packing_preserves_all_tokens_in_order(spark, vocabulary, encode):
    rows = (
        [(i, generate_prose(i, i * 7 % 150)) for i in range(90)]
        + edge_case_rows()
        + [(40, "hot id")] * 70
    )
    config = PackingConfig(capacity=128, lane_documents=16)
    pieces = collect_in_stream_order(
        packing.pack(table(spark, rows, 6), vocabulary, config)
    )
    documents = unpack_documents(pieces, 128)
    assert sort_rows(documents) == sort_rows(
        (i, encode(text) + [1]) for i, text in rows
    )
    doc_ids = [doc_id for doc_id, _ in documents]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 40}) > 1


def test_padding_is_low_and_splits_align_with_sentence_boundaries(
    spark, vocabulary, encode, many_tasks
):
    rows = [(i, generate_prose(i, 50 + i * 37 % 900)) for i in range(300)]
    pieces = collect_in_stream_order(packing.pack(table(spark, rows, 2), vocabulary))
    assert pieces == collect_in_stream_order(
        packing.pack(table(spark, rows[::-1], 7), vocabulary)
    )
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * total_capacity
    last_tokens = [np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces]
    assert np.isin(last_tokens, [1, *encode(".")]).mean() > 0.98


def test_assemble_sequences_pads_to_capacity(spark, vocabulary, encode):
    rows = [(1, "a b c"), (2, "d"), (3, "e f g h")]
    pieces_df = packing.pack(table(spark, rows), vocabulary, PackingConfig(capacity=8))
    first, second = (
        packing.assemble_sequences(pieces_df, 8).orderBy("sequence_id").collect()
    )
    assert first.input_ids == [*encode("a b c"), 1, *encode("d"), 1, 0, 0]
    assert (first.piece_starts, second.piece_starts, second.n_tokens) == (
        [0, 4],
        [0],
        5,
    )


def test_cost_ties_resolve_to_latest_split():
    assert packing.find_optimal_splits([0, 2, 3, 4, 6], [0] * 5, 4) == [0, 4, 6]


def test_small_buffer_and_partition_limit_preserve_all_tokens(
    spark, vocabulary, encode
):
    rows = [(i, generate_prose(i, 40)) for i in range(60)]
    config = PackingConfig(
        capacity=128, lane_documents=1, max_lanes=3, stretch_tokens=500
    )
    pieces = collect_in_stream_order(
        packing.pack(table(spark, rows), vocabulary, config)
    )
    assert unpack_documents(pieces, 128) == [
        (i, encode(text) + [1]) for i, text in rows
    ]
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 3
