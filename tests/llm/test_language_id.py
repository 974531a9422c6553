import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, substring, xxhash64

from nightbook.llm import jobs, language_id
from tests.llm import corpus
from tests.support import index_by_key, make_df, collect_records

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (1, "The quick brown fox thinks that the other thing is there", "en"),
    (2, "Der schnelle braune Fuchs überlegt sich die Sache", "de"),
    (2, "Der schnelle braune Fuchs überlegt sich die Sache", "de"),
    (3, "a", "en"),
    (4, "zzzz zzzz", None),
    (5, None, "fr"),
    (None, "", "fr"),
]


def reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length in bits (escape method C with exclusions), byte by byte."""

    def iter_contexts(sample):
        data = b"\xff" * order + sample.lower().encode()
        for pos in range(order, len(data)):
            yield data[pos], [data[pos - depth : pos] for depth in range(order, -1, -1)]

    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for byte, contexts in iter_contexts(sample):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return language_id.train_language_models(make_df(spark, LABELLED_ROWS, SCHEMA))


def test_code_lengths_match_reference_ppm(spark, models):
    texts = ["the other fox", "die braune Sache", "Q", "日本 x", "that thing " * 3000]
    docs_df = corpus.make_documents_df(spark, enumerate(texts))
    for row in collect_records(language_id.identify_language(docs_df, models)):
        bits = {
            name: reference_ppm_bits(
                [t for _, t, lang in LABELLED_ROWS if lang == name], row["text"], 3
            )
            for name in ("de", "en")
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["bits"] == pytest.approx(min(bits.values()))
        assert row["score"] == pytest.approx(
            1 / (1 + 2 ** -abs(bits["de"] - bits["en"]))
        )


def test_probabilities_sum_to_one(models):
    for tree in models.trees.values():
        for context in (b" th", b"sch", b"xye", b"\xff\xff\xff", b"###"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(
                -language_id.code_lengths(tree, ngrams)
            ).sum() == pytest.approx(1)


def test_retains_all_ngrams_with_many_languages(spark):
    rng = random.Random(0)
    texts = {
        f"l{n}": "".join(rng.choices(string.ascii_lowercase, k=9000))
        for n in range(100)
    }
    docs_df = make_df(spark, [(0, text, name) for name, text in texts.items()], SCHEMA)
    large_models = language_id.train_language_models(docs_df)
    assert (
        sum(
            len(level["grams"])
            for tree in large_models.trees.values()
            for level in tree
        )
        > 1_500_000
    )
    excerpts_df = docs_df.withColumn(
        "text", concat(substring("text", 500, 200), lit("new"))
    )
    for row in collect_records(
        language_id.identify_language(excerpts_df, large_models)
    ):
        assert row["lang_pred"] == row["lang"]
        assert row["bits"] == pytest.approx(
            reference_ppm_bits([texts[row["lang"]]], row["text"], 3)
        )


@pytest.mark.parametrize("limit", [1, 7, None])
def test_samples_training_texts_per_language_in_hash_order(spark, limit):
    sizes = {"large": 600, "small": 3}
    rows = [
        (n, " ".join(corpus.generate_words(n % 400, 6)), name)
        for name in sizes
        for n in range(sizes[name])
    ]
    docs_df = make_df(spark, rows, SCHEMA).repartition(3)
    sampled_models = language_id.train_language_models(
        docs_df, texts_per_language=limit
    )
    hashes = {
        text: text_hash % 2**64
        for text, text_hash in docs_df.select("text", xxhash64("text")).collect()
    }
    for name, tree in sampled_models.trees.items():
        lang_texts = [text for _, text, lang in rows if lang == name]
        sampled_texts = sorted(set(lang_texts), key=hashes.get)[:limit]
        single_lang_model = language_id.LanguageModels(3, {name: tree})
        input_df = corpus.make_documents_df(spark, [(1, lang_texts[0])])
        [row] = collect_records(
            language_id.identify_language(input_df, single_lang_model)
        )
        expected = reference_ppm_bits(
            [text for text in lang_texts if text in sampled_texts], lang_texts[0], 3
        )
        assert row["bits"] == pytest.approx(expected)
    assert list(sampled_models.trees) == list(sizes)


def test_long_text_is_scored_without_truncation(spark, models):
    text = "the other thing " * 50_000 + "die braune Sache " * 150_000
    [row] = collect_records(
        language_id.identify_language(
            corpus.make_documents_df(spark, [(1, text)]), models
        )
    )
    assert row["lang_pred"] == "de"


def test_handles_edge_case_rows(spark, models):
    rows = [*corpus.EDGE_CASE_ROWS, (1, "12 + 3 = ½ 🙂")]
    docs_df = corpus.make_documents_df(
        spark, rows, [*corpus.CONFLICTING_COLUMNS, "score"]
    )
    actual = collect_records(language_id.identify_language(docs_df, models))
    assert corpus.count_rows_by_value(actual, "doc_id", "text") == Counter(rows)
    corpus.assert_extra_columns_preserved(actual)
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0.5 <= row["score"] <= 1)

    rows_with_letters = Counter(
        row for row in rows if any(map(str.isalpha, row[1] or ""))
    )
    empty_models = language_id.train_language_models(make_df(spark, [], SCHEMA))
    assert corpus.count_rows_by_value(
        language_id.identify_language(docs_df, empty_models), "lang_pred"
    ) == {("und",): len(rows)}
    for lang_models in (models, empty_models):
        filtered_df = language_id.filter_by_language_score(docs_df, lang_models)
        assert filtered_df.columns == docs_df.columns
        assert (
            corpus.count_rows_by_value(filtered_df, "doc_id", "text")
            == rows_with_letters
        )
    assert not collect_records(
        language_id.identify_language(corpus.make_documents_df(spark, []), models)
    )


def test_tie_breaks_alphabetically_and_fails_score_threshold(spark):
    docs_df = make_df(spark, [(1, "same", name) for name in "cab"], SCHEMA)
    tied_models = language_id.train_language_models(docs_df)
    assert corpus.count_rows_by_value(
        language_id.identify_language(docs_df, tied_models), "lang_pred", "score"
    ) == {("a", 1 / 3): 3}
    assert not collect_records(
        language_id.filter_by_language_score(docs_df, tied_models)
    )


def test_job_excludes_held_out_rows_from_training(spark, tmp_path):
    held_out_ids = {n for n in range(30) if zlib.crc32(str(n).encode()) % 3 == 1}
    rows = [
        (n, *(("xyz", "hidden") if n in held_out_ids else ("abc", "seen")))
        for n in range(30)
    ]
    data_dir = corpus.write_data_dir(
        tmp_path, documents=(SCHEMA, [*rows, (None, "xyz", "hidden")])
    )
    report_df = jobs.document_languages(spark, data_dir)
    assert corpus.count_rows_by_value(
        report_df, "doc_id", "held_out", "lang_pred"
    ) == Counter((n, n in held_out_ids, "seen") for n in [*range(30), None])


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = index_by_key(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = collect_records(jobs.document_languages(spark, medium_dir))
    eval_rows = [row for row in rows if row["held_out"] and row["lang_pred"] != "und"]
    n_correct = sum(
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"] for row in eval_rows
    )
    assert len(eval_rows) > 250 and n_correct / len(eval_rows) > 0.95
