import math
import random
from collections import Counter

import pytest

from nightbook.llm import jobs
from nightbook.llm.top_k import TilingConfig, top_inner_products
from tests.llm import corpus
from tests.support import make_df, collect_records

SCHEMA = "vec_id long, vector array<long>, row string, low string, score string"


def brute_force_top_k(queries, vectors, k):
    def filter_valid(rows):
        return [
            (vec_id, v)
            for vec_id, v in rows
            if vec_id is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in filter_valid(vectors)
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def search(spark, queries, vectors, k, **options):
    dfs = (make_df(spark, rows, SCHEMA) for rows in (queries, vectors))
    return top_inner_products(*dfs, k, **options)


@pytest.mark.parametrize("reach, bits_per_pass", [(2, 2), (2**28, 16)])
def test_tiled_search_matches_brute_force_with_ties_and_edge_cases(
    spark, reach, bits_per_pass
):
    rng = random.Random(reach)
    rows = [(n, [rng.randint(-reach, reach) for _ in range(4)]) for n in range(200)]
    rows += [(n, [reach] * 4) for n in range(200, 300)] + [rows[0], (1, [1, 0, 0, 0])]
    rows += [
        (300, []),
        (301, [0] * 4),
        (302, [reach]),
        (303, None),
        (304, [1, None]),
        (None, [9]),
    ]
    queries = rows[::7] + rows[-8:]
    result_df = search(
        spark, queries, rows, 5, tiling=TilingConfig(20, 50, bits_per_pass)
    )
    assert corpus.count_rows_by_value(result_df) == Counter(
        brute_force_top_k(queries, rows, 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [300, 1]), (2, [-300, 2]), (3, [-300, 2]), (4, [5, 5])]
    assert corpus.count_rows_by_value(search(spark, rows, rows, 9)) == Counter(
        brute_force_top_k(rows, rows, 9)
    )
    assert not collect_records(search(spark, rows[:1], rows[:1], 9))
    self_match_df = search(spark, rows[:1], rows, 1, exclude_own_id=False)
    assert corpus.count_rows_by_value(self_match_df) == {(1, 1, 1, 90_001): 1}


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    assert not collect_records(search(spark, [], [(1, [1])], 5))
    assert not collect_records(search(spark, [(1, [1])], [], 5))
    with pytest.raises(OverflowError):
        search(spark, [(1, [2**32])], [(2, [2**31])], 5)


def test_overflow_outside_top_k_is_ignored(spark):
    large = 2**62
    rows = [
        (1, [large, large, 1]),
        (2, [-large, 0, 0]),
        (3, [large, -large, 7]),
        (4, [1, 0, 1]),
    ]
    assert corpus.count_rows_by_value(search(spark, rows[:1], rows, 2)) == {
        (1, 1, 4, large + 1): 1,
        (1, 2, 3, 7): 1,
    }


def test_nearest_embeddings_matches_brute_force_with_outliers(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (10 * n, [rng.randint(-999, 999) / 1024 for _ in range(8)] + [0])
        for n in range(20)
    ]
    rows[0][1][3], rows[5][1][8] = 1e7, 2.0**100
    data_dir = corpus.write_data_dir(
        tmp_path, embeddings=("vec_id long, embedding array<float>", rows)
    )
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = Counter(brute_force_top_k(quantised[::5], quantised, 5))
    assert (
        corpus.count_rows_by_value(jobs.nearest_embeddings(spark, data_dir)) == expected
    )


def test_nearest_embeddings_quantises_and_skips_non_finite_vectors(spark, tmp_path):
    rng = random.Random(0)
    valid_rows = [
        (n, [rng.randint(-999, 999) / 1024 for _ in range(8)]) for n in range(-60, 120)
    ]
    invalid_rows = [
        (150, None),
        (200, [math.nan] * 8),
        (250, [math.inf] * 8),
        (300, [None] * 8),
    ]
    table = (
        "vec_id long, embedding array<float>",
        valid_rows + invalid_rows + [(350, [-math.inf] * 8)],
    )
    result_df = jobs.nearest_embeddings(
        spark, corpus.write_data_dir(tmp_path, embeddings=table)
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert corpus.count_rows_by_value(result_df) == Counter(
        brute_force_top_k([r for r in quantised if r[0] % 50 == 0], quantised, 5)
    )
