import hashlib
import random
import re
from collections import Counter

import pytest

from nightbook.llm import jobs
from nightbook.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import corpus
from tests.support import index_by_key, collect_records


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_dedup(rows, window):
    """Yield each row's ID, word count and retained words, using a lookup table of all windows."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[n:] for n in range(window))))

    min_doc_id = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n
            for n, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed = {start + n for start in starts for n in range(window)}
        yield doc_id, len(words), tuple(
            word for n, word in enumerate(words) if n not in removed
        )


def outcome(rows):
    for row in rows:
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )
        assert row["n_removed"] == row["n_words"] - len(split_words(row["text"]))
    return Counter(
        (row["doc_id"], row["n_words"], tuple(split_words(row["text"]))) for row in rows
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_passages_at_every_alignment_match_brute_force(spark):
    texts = []
    for shift in range(62):
        for length in (49, 50, 51):
            passage = corpus.generate_words(1000 * length + shift, length)
            texts.append(corpus.generate_words(len(texts), shift % 7) + passage)
            texts.append(
                corpus.generate_words(len(texts), shift)
                + passage
                + corpus.generate_words(-1, shift % 3)
            )
    common_passage = corpus.generate_words(5001, 60)
    rare_passage = corpus.generate_words(5002, 30)
    long_passage = corpus.generate_words(5003, 60_000)
    texts += [
        corpus.generate_words(6000 + n, n) + common_passage + rare_passage * (n > 70)
        for n in range(80)
    ]
    texts += [
        long_passage,
        long_passage[100:40_000] + ["new"] + long_passage[40_001:],
        ["ha"] * 400,
        ["ho"] + ["ha"] * 70,
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    duplicate_text = " ".join(corpus.generate_words(5004, 70))
    rows += [(n, duplicate_text) for n in (None, 800, 800, 801, 801)] + [
        (800, f"also {duplicate_text}")
    ]
    rows += corpus.EDGE_CASE_ROWS

    records = collect_records(
        remove_repeated_passages(
            corpus.make_documents_df(spark, rows, corpus.CONFLICTING_COLUMNS)
        )
    )
    assert outcome(records) == Counter(brute_force_dedup(rows, 50))
    assert sum(row["text"] is None for row in records) == 3
    corpus.assert_extra_columns_preserved(records)


@pytest.mark.parametrize("window", [1, 10])
def test_repetitive_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(90), " ".join(corpus.generate_words(n, n % 40, 2)))
        for n in range(150)
    ]
    records = collect_records(
        remove_repeated_passages(corpus.make_documents_df(spark, rows), window)
    )
    assert outcome(records) == Counter(brute_force_dedup(rows, window))


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ta  b\nc  y\n"), (3, "A b c")]
    records_by_id = index_by_key(
        remove_repeated_passages(corpus.make_documents_df(spark, rows), 3), "doc_id"
    )
    assert [records_by_id[n]["text"] for n in (1, 2, 3)] == [
        "a b c",
        " x\n\ty\n",
        "A b c",
    ]
    assert records_by_id[2]["removed"] == [{"start": 1, "end": 4}]


def test_job_reports_digest_of_retained_words(spark, tmp_path):
    rows = [(1, "a b c"), (2, "\n x \n\ta b c  y\x0bz \n"), *corpus.EDGE_CASE_ROWS]
    report_df = jobs.repeated_passages(
        spark, corpus.write_corpus_dir(tmp_path, rows), window=3
    )
    assert corpus.count_rows_by_value(report_df) == Counter(
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in brute_force_dedup(rows, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(
        remove_repeated_passages(corpus.make_documents_df(spark, []))
    )
