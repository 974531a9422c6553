import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from nightbook.llm import arrays, jobs, token_files
from nightbook.llm.tokenizing import TokenEncoder
from tests.llm import corpus
from tests.support import collect_records


def reference_token_ids(tokenizer, text, eos_id):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536]))
    )
)
def test_streams_round_trip_with_minimal_encoded_length(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    counts = np.array([len(row) for row in rows], np.int64)
    control, data = token_files.encode_streams(
        values, arrays.lengths_to_offsets(counts)
    )
    assert token_files.decode_streams(control, data, counts).tolist() == values.tolist()
    for row, stream in zip(rows, data.to_pylist()):
        assert (
            len(stream)
            == sum(max(-(-v.bit_length() // 8), 1) for v in row) + -len(row) % 4
        )


def test_encoded_stream_byte_layout():
    values = np.array([1, 0x0203, 0x040506, 0x0708090A, 0x0B0C], np.uint32)
    control, data = token_files.encode_streams(values, np.array([0, 5]))
    assert control[0].as_py() == bytes([0b11100100, 0b00000001])
    assert data[0].as_py() == bytes.fromhex("01 0302 060504 0a090807 0c0b 000000")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, tokenizer_dir, name):
    rng = random.Random(0)
    fragments = [
        *"aB1.'é Σ\n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301日🙂",
        " ",
        " ",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    rows = [
        *enumerate(texts),
        *corpus.EDGE_CASE_ROWS,
        (-1, " ".join(corpus.generate_words(0, 50_000))),
    ]
    encoder = TokenEncoder(spark, str(tokenizer_dir / name))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoded_rows = collect_records(
        encoder.encode(
            corpus.make_documents_df(spark, rows, corpus.CONFLICTING_COLUMNS), 7
        )
    )
    assert Counter(
        (row["doc_id"], tuple(np.frombuffer(row["ids"], encoder.dtype)))
        for row in encoded_rows
    ) == Counter(
        (doc_id, reference_token_ids(tokenizer, text, 7)) for doc_id, text in rows
    )


def test_text_is_not_chunked_when_tokenizer_merges_across_words(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "t": 2, "a ": 70_000}
    Tokenizer(models.BPE(vocabulary, [("a", " ")])).save(str(tmp_path / "wide.json"))
    encoder = TokenEncoder(spark, str(tmp_path / "wide.json"))
    uri = str(tmp_path / "tokens")
    token_files.write_token_files(
        corpus.make_documents_df(spark, [(1, "a ta t")]), encoder, uri, 0
    )
    [row] = collect_records(token_files.read_token_files(spark, uri))
    assert np.frombuffer(row["ids"], "<u4").tolist() == [70_000, 2, 70_000, 2, 0]


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tokenizer_dir, tmp_path):
    rows = [
        (n * 37 % 101, " ".join(corpus.generate_words(n, n * 9))) for n in range(101)
    ] + corpus.EDGE_CASE_ROWS
    data_dir = corpus.write_corpus_dir(tmp_path, rows)
    output_dir = tmp_path / "out"
    report = sorted(
        collect_records(jobs.stored_tokens(spark, data_dir, output_dir)),
        key=lambda r: r["start"],
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = [
        (doc_id, reference_token_ids(tokenizer, text, 2)) for doc_id, text in rows
    ]
    assert corpus.count_rows_by_value(
        report, "doc_id", "n_tokens", "ids_crc32"
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in expected
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [
        None,
        None,
    ]
    assert [row["doc_id"] for row in report] == sorted_doc_ids
    start_offsets = accumulate((row["n_tokens"] for row in report[:-1]), initial=0)
    assert [row["start"] for row in report] == list(start_offsets)

    shard_files = sorted((output_dir / "tokens" / "shards").glob("part-*"))
    assert (
        len(shard_files) > 1
        and pq.read_table(shard_files)["doc_id"].to_pylist() == sorted_doc_ids
    )
    token_counts = Counter(token for _, ids in expected for token in ids)
    vocabulary = pq.read_table(output_dir / "tokens" / "vocabulary").sort_by("rank")
    assert vocabulary["id"].to_pylist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    with pytest.raises(FileExistsError):
        jobs.stored_tokens(spark, data_dir, output_dir)


def test_empty_input_produces_empty_output(spark, tokenizer_dir, tmp_path):
    assert not collect_records(
        jobs.stored_tokens(spark, corpus.write_corpus_dir(tmp_path, []))
    )
