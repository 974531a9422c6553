import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from nightbook.llm import jaccard_join, shingles
from nightbook.llm.components import connected_components
from tests.llm import corpus
from tests.support import make_df, collect_records


def brute_force_groups(rows, threshold, shingle_size):
    """Compare all pairs and yield each row's ID, shingle count and minimum ID in its component."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[n : n + shingle_size]) for n in starts})
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = groups[a] is not groups[b] and len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingle_set), min(
            {rows[n][0] for n in group} - {None}, default=None
        )


def apply_random_edits(words, rng, n_edits, vocab_size=10**9):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocab_size)}"
    return words


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    base = corpus.generate_words(1, 120)
    footer = corpus.generate_words(2, 40)
    chain = corpus.generate_words(3, 400)
    texts = [apply_random_edits(base, rng, rng.randrange(7), 3) for _ in range(200)]
    texts += [corpus.generate_words(100 + n, n % 20) + footer for n in range(60)]
    texts += [chain[n : n + 100] for n in range(0, 300, 12)]
    at_threshold = corpus.generate_words(4, 104)
    below_threshold = corpus.generate_words(5, 104)
    long_doc = corpus.generate_words(6, 40_000)
    texts += [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        long_doc,
        apply_random_edits(long_doc, rng, 500),
    ]
    texts += [
        ["Ab", "c"],
        ["ab", "C"],
        ["ab"],
        ["É"],
        ["é"],
        ["ha"] * 5,
        ["ha"] * 90,
        ["ha"] * 4,
    ]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [*corpus.EDGE_CASE_ROWS, (None, " ".join(base))]
    clusters_df = jaccard_join.cluster_similar_documents(
        corpus.make_documents_df(spark, rows, corpus.CONFLICTING_COLUMNS)
    )
    assert corpus.count_rows_by_value(clusters_df) == Counter(
        brute_force_groups(rows, 0.75, 5)
    )


@pytest.mark.parametrize("threshold, width, vocabulary", [(0.7, 1, 25), (0.5, 3, 3)])
def test_densely_overlapping_sets_match_brute_force(
    spark, threshold, width, vocabulary
):
    rows = [
        (n, " ".join(corpus.generate_words(n, n % 25, vocabulary))) for n in range(250)
    ]
    clusters_df = jaccard_join.cluster_similar_documents(
        corpus.make_documents_df(spark, rows), threshold, width
    )
    expected = Counter(brute_force_groups(rows, threshold, width))
    assert 20 < len({component for _, _, component in expected}) < 245
    assert corpus.count_rows_by_value(clusters_df) == expected


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs in each verification round."""
    counts = []
    original_connect = jaccard_join._PrefixJoin._connect

    def connect_spy(join, pairs_df):
        counts.append(pairs_df.count())
        original_connect(join, pairs_df)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_connect", connect_spy)
    return counts


@pytest.fixture
def listed(monkeypatch):
    """Record the number of candidate group pairs that the prefix-token join sends to a shuffle."""
    counts = []
    original_meeting_groups = jaccard_join._PrefixJoin._meeting_groups

    def meeting_groups_spy(join, postings_df):
        pairs_df = original_meeting_groups(join, postings_df)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_meeting_groups", meeting_groups_spy)
    return counts


def test_shared_paragraphs_generate_few_candidate_pairs(spark, listed, verified):
    rng = random.Random(0)
    paragraphs = [" ".join(corpus.generate_words(n, 30)) for n in range(60)]
    texts = [rng.sample(paragraphs, 8) for _ in range(1000)]
    texts += [[*text[:7], "end"] for text in texts[:20]] + [
        text[::-1] for text in texts[20:40]
    ]
    rows = list(enumerate(map(" ".join, texts)))
    clusters_df = jaccard_join.cluster_similar_documents(
        corpus.make_documents_df(spark, rows)
    )
    assert corpus.count_rows_by_value(clusters_df) == Counter(
        brute_force_groups(rows, 0.75, 5)
    )
    assert listed and sum(listed) < len(rows)
    assert sum(verified) < 3 * len(rows)


def test_deduplicates_shingle_sets_across_batches(spark):
    texts = [["Same Text", "same  text", f"text {n}"][n % 3] for n in range(900)]
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    assert (
        shingles._deduplicate_by_set(
            docs_df, shingles.build_shingle_sets(docs_df, 5).rows, 5
        ).count()
        == 301
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    rng = random.Random(0)
    base = corpus.generate_words(1, 200)
    rows = [(n, " ".join(apply_random_edits(base, rng, 2))) for n in range(1500)]
    clusters_df = jaccard_join.cluster_similar_documents(
        corpus.make_documents_df(spark, rows)
    )
    assert corpus.count_rows_by_value(clusters_df, "component_id") == {(0,): 1500}
    assert sum(verified) < 4 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(corpus.generate_words(1, 100))
    duplicates = [
        (None, text),
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (8, text.upper()),
    ]
    docs_df = corpus.make_documents_df(
        spark, duplicates + corpus.EDGE_CASE_ROWS, corpus.CONFLICTING_COLUMNS
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = collect_records(deduped_df)
    assert corpus.count_rows_by_value(rows, "doc_id", "text") == Counter(
        {duplicates[2], *corpus.EDGE_CASE_ROWS}
    )
    corpus.assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(
        jaccard_join.cluster_similar_documents(corpus.make_documents_df(spark, []))
    )


@pytest.mark.parametrize("links_per_task", [0, 20, 1000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 300)]
        + [(3, 2), (7, 7)]
    )
    assignments = collect_records(
        connected_components(make_df(spark, edges, "a long, b long"), links_per_task)
    )
    nodes_by_root = {}
    for row in assignments:
        nodes_by_root.setdefault(row["root"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_root.values())) == [
        list(range(61)),
        [*range(100, 300), 500],
    ]
    assert all(root in nodes for root, nodes in nodes_by_root.items())
