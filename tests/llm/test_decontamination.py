import hashlib
import re
from collections import Counter, defaultdict

import pytest

from nightbook.llm import jobs, phrase_index
from nightbook.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpus
from tests.support import index_by_key, make_df, collect_records, count_shuffled_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_phrase_index(items, window):
    """Index benchmark phrases as ``{first word: {phrase: item IDs}}``."""
    phrases = defaultdict(lambda: defaultdict(set))
    for item_id, item in items:
        words = split_words(item)
        for n in range(max(len(words) - window + 1, 1) if words else 0):
            phrases[words[n]][tuple(words[n : n + window])].add(item_id)
    return phrases


def brute_force_matches(words, phrases, slop):
    """Return the spans, matched word count and item IDs of all matches within ``slop``."""
    spans = set()
    matched_positions = set()
    matched_ids = set()
    for start, first_word in enumerate(words):
        for phrase, item_ids in phrases[first_word].items():
            reversed_terms = zip(
                reversed(range(start, start + len(phrase))), reversed(phrase)
            )
            if all(
                word in words[max(n - slop, 0) : n + slop + 1]
                for n, word in reversed_terms
            ):
                spans.add((start, len(phrase)))
                matched_positions.update(
                    range(start, min(start + len(phrase), len(words)))
                )
                matched_ids |= item_ids
    return spans, len(matched_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, rows, items, window):
    docs_df = corpus.make_documents_df(
        spark, rows, [*corpus.CONFLICTING_COLUMNS, "n_hit"]
    )
    actual = collect_records(
        find_contamination(
            docs_df,
            make_df(spark, items, BENCHMARK_SCHEMA),
            ContaminationConfig(window),
        )
    )
    assert corpus.count_rows_by_value(actual, "doc_id", "text") == Counter(rows)
    corpus.assert_extra_columns_preserved(actual)
    phrases = build_phrase_index(items, window)
    for row in actual:
        words = split_words(row["text"])
        expected_by_slop = [
            brute_force_matches(words, phrases, slop) for slop in range(3)
        ]
        for slop, (spans, *_) in enumerate(expected_by_slop):
            within_slop = [
                match for match in row["matches"] if match["distance"] <= slop
            ]
            assert [
                (match["start"], match["length"]) for match in within_slop
            ] == sorted(spans)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            *expected_by_slop[0][1:],
        )
        assert (row["n_near"], row["near_item_ids"]) == expected_by_slop[2][1:]
        assert row["contaminated"] == (0 < 20 * row["n_hit"] >= len(words))


def test_benchmark_excerpts_and_edge_cases_match_brute_force(spark):
    item = corpus.generate_words(1, 40)
    null_id_item = corpus.generate_words(2, 13)
    items = [
        (10, " ".join(item)),
        (9, ", ".join(item[5:20])),
        (3, "Éa, 日本語"),
        (3, "Éa, 日本語"),
    ]
    items += [(4, "ha " * 15), (None, " ".join(null_id_item)), (5, None), (6, "?!")]
    texts = [
        item,
        item[:12],
        item[3:16],
        item[:13] + ["x"] + item[14:],
        item[::-1],
        null_id_item,
    ]
    texts += [item[:13] + corpus.generate_words(3, n) for n in (247, 248)]
    texts += [
        corpus.generate_words(4, 50_000) + item[-13:],
        ["ha"] * 500,
        ["éa", "日本語"],
    ]
    texts += [item[:n] + ["x"] + item[n + 1 : 13] for n in range(13)]
    for n_inserted in range(1, 4):
        texts += [
            corpus.generate_words(5, n) + item[:6] + ["x"] * n_inserted + item[6:13]
            for n in (255, 256)
        ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [(n, "_".join(item).upper()) for n in (1, 1, None)] + corpus.EDGE_CASE_ROWS
    assert_matches_brute_force(spark, rows, items, 13)


def test_texts_without_rare_words_match_brute_force(spark):
    items = [(n, " ".join(corpus.generate_words(1000 + n, 3 + n, 3))) for n in range(8)]
    rows = [(n, " ".join(corpus.generate_words(n, n, 3))) for n in range(100)]
    assert_matches_brute_force(spark, rows, items, 6)


def test_leaked_templated_benchmark_matches_brute_force(spark):
    instruction = " ".join(corpus.generate_words(1, 20))
    items = [(n, f"{instruction} q{n} a{n}") for n in range(900)]
    assert_matches_brute_force(
        spark, [(1, "\n".join(text for _, text in items))], items, 13
    )


def test_count_near_drops_near_matches(spark):
    docs_df = corpus.make_documents_df(
        spark, enumerate(["a b c d e", "a b x c d e", "a b"])
    )
    benchmark_df = make_df(spark, [(1, "a b c d e")], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(
        docs_df, benchmark_df, ContaminationConfig(count_near=True)
    )
    assert corpus.count_rows_by_value(clean_df, "doc_id") == {(2,): 1}


def test_finds_proximity_matches_with_full_positional_index(spark):
    texts = [
        "a b c d e",
        "a b x c d e",
        "a c b d e",
        "a b x x x c d e",
        "a b c d",
        "b c d e a",
    ]
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    index_df = phrase_index.build_positional_index(docs_df)
    assert index_df.count() == sum(len(text.split()) for text in texts)
    benchmark_df = make_df(spark, [(1, "a b c d e")], BENCHMARK_SCHEMA)
    rows_by_id = index_by_key(
        find_contamination(
            docs_df, benchmark_df, ContaminationConfig(slop=1), index_df
        ),
        "doc_id",
    )
    distances = [
        [match["distance"] for match in rows_by_id[n]["matches"]] for n in range(6)
    ]
    assert distances == [[0], [1], [1], [], [], []]


def test_clean_rows_are_preserved_and_not_shuffled(spark, tmp_path):
    extra_cols = [*corpus.CONFLICTING_COLUMNS, "contaminated", "n_hit"]
    clean_rows = [(2, "what is not the answer")]
    rows = [(1, "What is the answer?"), *clean_rows, *corpus.EDGE_CASE_ROWS]
    corpus.make_documents_df(spark, rows, extra_cols).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, "what is the answer")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert corpus.count_rows_by_value(clean_df) == Counter(
        (*row, *extra_cols) for row in clean_rows + corpus.EDGE_CASE_ROWS
    )
    assert 0 < count_shuffled_rows(clean_df) < 5


def test_job_sorts_item_ids_lexicographically(spark, tmp_path):
    corpus.write_data_dir(
        tmp_path, benchmark=(BENCHMARK_SCHEMA, [(9, "a b"), (10, "b c")])
    )
    data_dir = corpus.write_corpus_dir(tmp_path, [(1, "a b c d"), (2, None)])
    assert set(corpus.count_rows_by_value(jobs.benchmark_overlap(spark, data_dir))) == {
        (1, 4, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True, 3, 2, 0),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), False, 0, 0, None),
    }


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_inputs(spark, rows, items):
    clean_df = drop_contaminated(
        corpus.make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert corpus.count_rows_by_value(clean_df) == Counter(rows)
