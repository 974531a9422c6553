import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightbook.llm import jobs
from nightbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_split_points,
    pack_documents,
)
from nightbook.llm.tokenizing import TokenEncoder
from tests.llm import corpus
from tests.support import index_by_key, collect_records


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_dir):
    return TokenEncoder(spark, str(tokenizer_dir / "byte_bpe_50k.json"))


def reference_token_bytes(encoder, text):
    ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def sort_pieces(pieces_df):
    return sorted(
        collect_records(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = []
    for sequence_id, sequence_pieces in groupby(
        pieces, key=lambda piece: piece["sequence_id"]
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece["offset"] == lengths[-1] and piece["length"] > 0
            lengths[-1] += piece["length"]
    return lengths


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 30])), min_size=1))
def test_monotonic_queue_finds_optimal_split_points(steps):
    positions = list(accumulate(gap for gap, _ in steps))
    penalties = dict(zip(positions, (cost for _, cost in steps)))
    min_cost = {0: 0}
    for end in positions:
        costs = [
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        ]
        min_cost[end] = min(costs) + penalties[end]
    candidates = [
        (cost, [pos for pos in positions if penalties[pos] == cost])
        for cost in (0, 2, 30)
    ]
    splits = choose_split_points(candidates, positions[-1], 10)
    assert splits[0] == 0 and splits[-1] == positions[-1] and max(np.diff(splits)) <= 10
    assert (
        sum(10 - (b - a) + penalties[b] for a, b in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_pieces_reconstruct_documents_in_order_regardless_of_partitioning(
    spark, encoder
):
    rows = [(n * 7 % 61, ". ".join(corpus.generate_words(n, n * 3))) for n in range(61)]
    rows += [(70, " ".join(corpus.generate_words(0, 20_000))), *corpus.EDGE_CASE_ROWS]
    docs = corpus.make_documents_df(spark, rows, corpus.CONFLICTING_COLUMNS)
    config = PackingConfig(100, run_tokens=3000)
    pieces = sort_pieces(pack_documents(docs, encoder, 0, config))
    assert max(get_sequence_lengths(pieces)) <= 100

    rebuilt = []
    for piece in pieces:
        rebuilt += (
            [[piece["doc_id"], piece["doc_tokens"], b""]] if piece["start"] == 0 else []
        )
        assert len(rebuilt[-1][2]) == 4 * piece["start"]
        assert len(piece["ids"]) == 4 * piece["length"]
        rebuilt[-1][2] += piece["ids"]
    expected = [(doc_id, reference_token_bytes(encoder, text)) for doc_id, text in rows]
    assert Counter(map(tuple, rebuilt)) == Counter(
        (n, len(ids) // 4, ids) for n, ids in expected
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [doc_id for doc_id, _, _ in rebuilt] == [*doc_ids, None, None]

    reversed_docs = corpus.make_documents_df(spark, rows[::-1]).coalesce(1)
    assert sort_pieces(pack_documents(reversed_docs, encoder, 0, config)) == pieces


def test_splits_prefer_document_then_sentence_boundaries(spark, encoder):
    rows = [(1, "a b c d e f"), (2, "a b c d e. f g h i j k l m")]
    pieces_df = pack_documents(
        corpus.make_documents_df(spark, rows), encoder, 0, PackingConfig(length=10)
    )
    layout = [
        (p["doc_id"], p["start"], p["length"], p["sequence_id"])
        for p in sort_pieces(pieces_df)
    ]
    assert layout == [(1, 0, 7, 0), (2, 0, 6, 1), (2, 6, 9, 2)]


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    rows = [(1, "a b c"), (2, "d e f g"), (3, "a b c d e f g")]
    pieces_df = pack_documents(
        corpus.make_documents_df(spark, rows), encoder, 0, PackingConfig(length=10)
    )
    sequences = index_by_key(assemble_sequences(pieces_df, 10, pad_id=9), "sequence_id")
    first, second, third = (reference_token_bytes(encoder, text) for _, text in rows)
    assert list(sequences[0].values()) == [
        0,
        9,
        [0, 4],
        first + second + bytes([9, 0, 0, 0]),
    ]
    assert list(sequences[1].values()) == [1, 8, [0], third]


def test_job_achieves_high_packing_efficiency(spark, encoder, small_dir):
    docs_by_id = index_by_key(jobs.read_table(spark, small_dir, "documents"), "doc_id")
    pieces = sort_pieces(jobs.packed_pieces(spark, small_dir))
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) > 0.97 * 1024 * len(lengths)
    for piece in pieces:
        ids = reference_token_bytes(encoder, docs_by_id[piece["doc_id"]]["text"])[
            4 * piece["start"] :
        ]
        assert piece["ids_crc32"] == zlib.crc32(ids[: 4 * piece["length"]])


def test_empty_input_returns_no_pieces(spark, encoder):
    assert not collect_records(
        pack_documents(corpus.make_documents_df(spark, []), encoder, 0)
    )
