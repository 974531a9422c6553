import hashlib
import random
import re
import weakref
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightbook.llm import arrays, jobs, suffix_dedup
from nightbook.llm.minimizers import minimizer_runs
from nightbook.llm.suffix_array import EnhancedSuffixArray, RepeatTree
from nightbook.llm.suffix_dedup import (
    RepeatConfig,
    remove_repeated_bytes,
    find_repeat_groups,
)
from tests.llm import corpus
from tests.support import collect_records

BYTE_STRINGS_STRATEGY = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=5
)


def find_maximal_repeats(strings, min_length):
    """Map each maximal repeat (a substring with differing contexts on both sides) to its occurrences."""
    occurrences = defaultdict(set)
    for string_id, data in strings.items():
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]].add((string_id, start))

    def is_diverse(positions, shift):
        contexts = [
            strings[string_id][start + shift : start + shift + 1]
            for string_id, start in positions
        ]
        return len(contexts) > 1 and (b"" in contexts or len(set(contexts)) > 1)

    return {
        s: positions
        for s, positions in occurrences.items()
        if is_diverse(positions, -1) and is_diverse(positions, len(s))
    }


def compute_removal_masks(rows, window):
    """Yield each row's ID, bytes and per-byte removal mask, using a lookup table of all windows."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_id[data[start : start + window]] < doc_id:
                mask[start : start + window] = b"\x01" * window
        yield doc_id, data, mask


def mask_to_spans(mask):
    return tuple(match.span() for match in re.finditer(b"\x01+", mask))


def extract_kept_segments(data, mask):
    return [data[match.start() : match.end()] for match in re.finditer(b"\x00+", mask)]


def make_repetitive_corpus():
    rng = random.Random(0)
    base = corpus.generate_words(1, 60)
    footer = " ".join(corpus.generate_words(2, 14))
    texts = [" ".join(base)] * 30
    texts += [
        " ".join(w if rng.random() < 0.95 else "é🙂" for w in base) for _ in range(60)
    ]
    texts += [
        " ".join([*corpus.generate_words(n, n % 30), footer, str(n % 9)])
        for n in range(100, 190)
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 700,
        "ab" * 300,
        "ba" * 25,
        "x" + "é" * 30,
        "y" + "é" * 30,
    ]
    texts += [
        "É" + footer[::-1] + "é",
        "ĉ" + footer[::-1] + "è",
        footer[:30],
        footer[30:],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=150)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 9))
def test_lcp_interval_tree_finds_exactly_the_maximal_repeats(strings, min_length):
    strings = [*strings, strings[0], b"b" + strings[-1]]
    data, offsets = arrays.flatten(pa.array(strings))
    suffix_array = EnhancedSuffixArray(data, offsets)
    locations = [
        (n, start) for n, string in enumerate(strings) for start in range(len(string))
    ]
    suffixes = [
        strings[n][start:]
        for n, start in map(locations.__getitem__, suffix_array.suffixes)
    ]
    assert suffixes == sorted(strings[n][start:] for n, start in locations)
    assert suffix_array.common.tolist() == [
        len(commonprefix(p)) for p in zip([b"", *suffixes], suffixes)
    ]

    tree = RepeatTree(suffix_array, min_length)
    actual = {}
    for node in np.flatnonzero(tree.is_maximal):
        positions = tree.suffixes[tree.lows[node] : tree.highs[node]]
        actual[bytes(data[positions[0] :][: tree.lengths[node]])] = {
            locations[n] for n in positions
        }
    assert actual == find_maximal_repeats(dict(enumerate(strings)), min_length)


@pytest.mark.parametrize("window", [1, 5, 16, 50])
def test_equal_windows_share_minimizer_regardless_of_position(window):
    text = " ".join(corpus.generate_words(0, 8000))
    texts = ["", text[:3], text, None, text[1234:], text[7:57], text[::-1]]
    seen, n_windows = {}, 0
    for row, start, end, minimizer in zip(*minimizer_runs(pa.array(texts), window)):
        for pos in range(start, end - window + 1):
            assert (
                seen.setdefault(texts[row][pos : pos + window], minimizer) == minimizer
            )
            n_windows += 1
    assert n_windows == sum(max(len(text or "") - window + 1, 0) for text in texts)
    assert set(map(len, seen)) == {window}


@pytest.mark.parametrize(
    "repeats", [RepeatConfig(), RepeatConfig(50, 2000), RepeatConfig(3, 5000)], ids=str
)
def test_skewed_and_edge_case_rows_match_brute_force(spark, repeats):
    rows = make_repetitive_corpus()
    doubled_text = " ".join(corpus.generate_words(3, 20) * 2)
    long_text = " ".join(corpus.generate_words(4, repeats.shard_bytes // 5))
    rows += [
        *corpus.EDGE_CASE_ROWS,
        (None, rows[0][1]),
        (700, doubled_text),
        (700, doubled_text),
        (700, f"{doubled_text}!"),
    ]
    rows += [
        (800, long_text),
        (801, f"new {long_text[1000:]}"),
        (-(2**63), long_text[-50:]),
    ]
    docs = corpus.make_documents_df(
        spark, rows, [*corpus.CONFLICTING_COLUMNS, "document", "removed", "kept"]
    )
    records = collect_records(remove_repeated_bytes(docs, repeats))
    for row in records:
        row["removed"] = tuple((span["start"], span["end"]) for span in row["removed"])
    expected = Counter()
    for (_, text), (doc_id, data, mask) in zip(
        rows, compute_removal_masks(rows, repeats.min_length)
    ):
        segments = extract_kept_segments(data, mask)
        deduplicated_text = text and "".join(
            segment.decode(errors="ignore") for segment in segments
        )
        expected[
            doc_id,
            deduplicated_text,
            len(data),
            mask_to_spans(mask),
            sum(mask),
            b"".join(segments),
        ] += 1
    columns = ["doc_id", "text", "n_bytes", "removed", "n_removed", "kept"]
    assert corpus.count_rows_by_value(records, *columns) == expected
    corpus.assert_extra_columns_preserved(records)


def test_repeat_groups_include_all_occurrences_not_just_adjacent_suffixes(spark):
    first, second, single_doc_text = (
        " ".join(corpus.generate_words(seed, 20)) for seed in range(3)
    )
    texts = [f"{n}{first}{n}" for n in range(8)] + [
        f"<{first}>{second}[{first}]",
        second,
        single_doc_text * 2,
    ]
    overlap_source = "é ".join(corpus.generate_words(3, 70))
    rng = random.Random(0)
    texts += [
        overlap_source[n : n + rng.randrange(40, 200)]
        for n in rng.sample(range(300), 25)
    ]
    expected = find_maximal_repeats(
        {n: text.encode() for n, text in enumerate(texts)}, 50
    )
    long_text = " ".join(corpus.generate_words(4, 9000))
    expected[long_text.encode()] = {(100, 0), (101, 1)}
    rows = [*enumerate(texts), (100, long_text), *[(101, f"({long_text})")] * 2]
    assert corpus.count_rows_by_value(
        find_repeat_groups(corpus.make_documents_df(spark, rows))
    ) == Counter(
        (hashlib.sha256(repeat).hexdigest(), len(repeat), *occurrence)
        for repeat, occurrences in expected.items()
        for occurrence in occurrences
        if len(dict(occurrences)) > 1
    )


def test_repeat_groups_on_skewed_data_are_valid_and_cover_all_duplicate_bytes(spark):
    rows = make_repetitive_corpus()
    config = RepeatConfig(50, 2000)
    docs = corpus.make_documents_df(spark, rows)
    texts = {n: text.encode() for n, text in rows}
    records = sorted(
        collect_records(find_repeat_groups(docs, config)), key=lambda row: row["doc_id"]
    )
    masks = {n: bytearray(len(data)) for n, data in texts.items()}
    min_doc_id = {}
    for digest, length, doc_id, start in map(dict.values, records):
        assert (
            hashlib.sha256(texts[doc_id][start : start + length]).hexdigest() == digest
        )
        if min_doc_id.setdefault(digest, doc_id) < doc_id:
            masks[doc_id][start : start + length] = b"\x01" * length
    assert masks == {
        doc_id: expected_mask
        for doc_id, _, expected_mask in compute_removal_masks(rows, 50)
    }


def test_bucket_size_stays_bounded_with_many_duplicates(spark):
    rows = [(n % 700, " ".join(corpus.generate_words(0, 40))) for n in range(2000)]
    segments_df = suffix_dedup._build_segments(
        corpus.make_documents_df(spark, rows), RepeatConfig()
    )
    bucket_sizes = Counter()
    for row in collect_records(
        suffix_dedup._assign_buckets(segments_df, RepeatConfig(), lot_bytes=20_000)
    ):
        bucket_sizes[row["lot"]] += len(row["data"])
    assert (
        sum(bucket_sizes.values()) == 2000 * len(rows[0][1])
        and max(bucket_sizes.values()) < 30_000
    )


def test_job_matches_brute_force_on_full_documents(spark, small_dir):
    rows = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter()
    for doc_id, data, mask in compute_removal_masks(rows, 50):
        digest = hashlib.sha256(b"".join(extract_kept_segments(data, mask))).hexdigest()
        expected[doc_id, len(data), sum(mask), len(mask_to_spans(mask)), digest] += 1
    assert corpus.count_rows_by_value(jobs.repeated_bytes(spark, small_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(
        remove_repeated_bytes(corpus.make_documents_df(spark, []))
    )


def test_extracted_byte_ranges_do_not_retain_source_buffer():
    data = np.frombuffer(b"abcdefgh", np.uint8).copy()
    source_ref = weakref.ref(data)
    slices = arrays.extract_byte_ranges(data, np.array([0, 2, 8]), np.array([3, 6, 0]))
    del data
    assert source_ref() is None
    assert slices.to_pylist() == [b"abc", b"cdefgh", b""]
