import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nightbook.llm.succinct import BitVector, BalancedParentheses, WaveletMatrix


def test_bit_vector_rank_across_word_boundaries():
    for size in (0, 1, 63, 64, 65, 128, 1000):
        bits = np.random.default_rng(size).random(size) < 0.5
        assert BitVector(bits).rank(np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(bits),
        ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 7), max_size=200), st.sets(st.integers(0, 7), min_size=1)
)
def test_wavelet_matrix_count_and_select_for_any_symbol_set(sequence, symbols):
    rng = np.random.default_rng(0)
    matrix = WaveletMatrix(np.array(sequence, np.uint8), 3)
    starts, ends = np.sort(rng.integers(len(sequence) + 1, size=(2, 40)), axis=0)
    counts = rng.integers(6, size=40)
    results = zip(
        matrix.count(symbols, starts, ends),
        matrix.select(symbols, starts, ends, counts),
    )
    for start, end, count, actual in zip(starts, ends, counts, results):
        match_ends = [n + 1 for n in range(start, end) if sequence[n] in symbols]
        assert actual == (len(match_ends), [start, *match_ends, *[end] * 6][count])


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 3000), st.floats(0.05, 1))
def test_find_close_returns_matching_parenthesis(n_nodes, open_probability):
    rng = random.Random(n_nodes)
    bits = [True]
    stack = [0]
    close_by_open = {}
    while stack:
        is_open = n_nodes > 0 and (len(stack) == 1 or rng.random() < open_probability)
        if is_open:
            stack.append(len(bits))
        else:
            close_by_open[stack.pop()] = len(bits)
        bits.append(is_open)
        n_nodes -= is_open
    tree = BalancedParentheses(np.array(bits))
    assert tree.find_close(np.array(list(close_by_open))).tolist() == list(
        close_by_open.values()
    )
    n_leaves = sum(
        close_pos == open_pos + 1 for open_pos, close_pos in close_by_open.items()
    )
    assert tree.leaves.rank(np.array([len(bits) - 1])) == n_leaves
