# All addresses, keys and passwords in this file are synthetic test data.
import base64
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from nightbook.llm.jobs import read_table
from tests.llm import corpus
from tests.support import collect_records

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)
BENCHMARK_SCHEMA = "item_id long, text string"
SENSITIVE_TEXT = (
    f"me@example.org, password: 10.0.0.1-hunter2, AKIA{'X' * 16} and {'0a' * 20}."
)
REDACTED_TEXT = "[EMAIL], [ASSIGN], [ACCESS] and [HEX]."


def test_each_stage_consumes_previous_stage_output(spark, tokenizer_dir, tmp_path):
    clean, contaminated, private = (
        " ".join(corpus.generate_words(seed, 900)) for seed in range(3)
    )
    texts = [
        (1, clean),
        (1, clean),
        (2, f"{clean} again"),
        (3, contaminated),
        (4, "12 34"),
        (5, None),
    ]
    texts += [
        (6, f"{private} {SENSITIVE_TEXT}"),
        (7, ""),
        (None, "a text without an id"),
    ]
    rows = [
        (n, text, "en" if n else None, None, len(text or ""), "x") for n, text in texts
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, rows),
        "benchmark": (BENCHMARK_SCHEMA, [(1, contaminated[:400])]),
    }
    data_dir = corpus.write_data_dir(tmp_path, **tables)
    output_dir = tmp_path / "out"
    pieces = sorted(
        collect_records(corpus_pipeline.run(spark, data_dir, output_dir)),
        key=lambda p: p["start"],
    )

    stage_outputs = [
        pq.read_table(output_dir / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [table["doc_id"].to_pylist() for table in stage_outputs[:4]] == [
        [1, 1, 2, 3, 6, None],
        [1, 3, 6, None],
        [1, 6, None],
        [1, 6, None],
    ]
    input_schema = pq.read_schema(tmp_path / "documents.parquet")
    assert all(
        (t.schema.names, t.schema.types) == (input_schema.names, input_schema.types)
        for t in stage_outputs[:4]
    )
    expected_texts = {
        1: clean,
        6: f"{private} {REDACTED_TEXT}",
        None: "a text without an id",
    }
    assert stage_outputs[3]["n_chars"].to_pylist() == list(
        map(len, expected_texts.values())
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    for doc_id, text in expected_texts.items():
        ids = np.frombuffer(
            b"".join(p["ids"] for p in pieces if p["doc_id"] == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == text
    sequences = (
        pq.read_table(output_dir / "sequences").sort_by("sequence_id").to_pylist()
    )
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    unpadded = [sequence["ids"][: 4 * sequence["n_tokens"]] for sequence in sequences]
    assert b"".join(unpadded) == b"".join(piece["ids"] for piece in sorted_pieces)
    assert {len(sequence["ids"]) for sequence in sequences} == {4 * 1024}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tokenizer_dir, tmp_path, name
):
    long_text = " ".join(corpus.generate_words(0, 200_000))
    benchmark_text = " ".join(corpus.generate_words(1, 13))
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, f"{long_text} {benchmark_text} {SENSITIVE_TEXT}"),
        (2, long_text),
        *[(3, benchmark_text)] * 2,
    ]
    extra_columns = [
        *corpus.CONFLICTING_COLUMNS,
        "lang",
        "spans",
        "n_hit",
        "score",
        "set_id",
        "document",
        "draw",
    ]
    docs = corpus.make_documents_df(spark, rows, extra_columns)
    data_dir = corpus.write_data_dir(
        tmp_path, benchmark=(BENCHMARK_SCHEMA, [(1, benchmark_text), (None, None)])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "packing":
        tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
        token_counts = Counter()
        for doc_id, text in rows:
            token_counts[doc_id] += (
                len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
            )
        assert dict(result_df.groupBy("doc_id").sum("length").collect()) == token_counts
        return
    expected = {
        "language_id": [row for row in rows if any(map(str.isalpha, row[1] or ""))],
        "near_duplicates": set(rows) - {(2, long_text)},
        "decontamination": rows[:-2],
        "personal_data": [
            (n, text and text.replace(SENSITIVE_TEXT, REDACTED_TEXT))
            for n, text in rows
        ],
    }
    assert result_df.dtypes == docs.dtypes
    assert corpus.count_rows_by_value(result_df) == Counter(
        (*row, *extra_columns) for row in expected[name]
    )


def test_drops_unknown_languages_and_keeps_unlabelled_known_languages(
    spark, medium_dir
):
    known_df = read_table(spark, medium_dir, "documents").filter(
        col("text").rlike(r"\p{L}")
    )
    half_labelled_df = known_df.withColumn(
        "lang", when(col("doc_id") % 2 == 0, col("lang"))
    )
    noise = base64.b64encode(random.Random(0).randbytes(300)).decode()
    unknown_rows = [
        (-1, "Это совсем другой язык"),
        (-2, "これは全く別の言語です"),
        (-3, noise),
    ]
    docs = half_labelled_df.unionByName(
        corpus.make_documents_df(spark, unknown_rows), allowMissingColumns=True
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, medium_dir)
    assert corpus.count_rows_by_value(
        filtered_df, "doc_id"
    ) == corpus.count_rows_by_value(known_df, "doc_id")


def test_empty_corpus_passes_through_all_stages(spark, tokenizer_dir, tmp_path):
    data_dir = corpus.write_data_dir(
        tmp_path, documents=(DOCUMENTS_SCHEMA, []), benchmark=(BENCHMARK_SCHEMA, [])
    )
    assert not collect_records(corpus_pipeline.run(spark, data_dir))
