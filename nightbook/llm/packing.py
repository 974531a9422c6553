"""Order-preserving packing of documents into training sequences, using dynamic programming.

The token stream can be split between documents at no cost, between sentences at a small penalty,
and inside an overlong sentence at a larger one. Split points minimise padding plus penalties.
Since a sequence's padding is linear in the positions of its two split points, the best previous
split is a sliding-window minimum, which a monotonic queue yields in constant time.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from nightbook.llm import arrays
from nightbook.llm.frames import stored, with_exclusive_cumsum
from nightbook.llm.tokenizing import TokenEncoder

_PLAN_SCHEMA = "run long, row long, start long, length long, sequence long, offset long"
_PIECES_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing lengths and penalties, all measured in tokens.

    A sentence longer than ``longest_sentence`` may be split at any token. Documents that start in
    the same range of ``run_tokens`` tokens form a run. Runs are packed independently, which
    parallelises the work at the cost of about half a sequence of padding per run.
    """

    length: int = 1024
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    longest_sentence: int = 128
    run_tokens: int = 1 << 20


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence.

    The output columns are ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset``. Reading the sequences in
    order yields the documents in ascending id order, regardless of input partitioning.

    Null or empty text encodes to just the EOS token. Every row is packed, including duplicates;
    ties on id are broken by a hash of the text, and null ids sort last. A very long text is
    encoded in full and spans as many sequences as needed. Other columns are ignored, and empty
    input produces empty output.
    """
    tokens = stored(
        encoder.encode(docs, eos_id).withColumn("row", monotonically_increasing_id())
    )
    sort_keys = [asc_nulls_last("doc_id"), col("digest"), col("row")]
    doc_offsets = with_exclusive_cumsum(
        tokens.drop("ids"), sort_keys, "n_tokens", "place"
    )
    boundaries = tokens.select(
        "row", _sentence_boundaries(encoder).alias("sentence_ends")
    )

    def plan_group(run: pa.Table) -> pa.Table:
        return _plan_run(run.sort_by("place"), config)

    pieces = stored(
        boundaries.join(doc_offsets.select("row", "n_tokens", "place"), "row")
        .withColumn("run", expr(f"place div {config.run_tokens:d}"))
        .groupBy("run")
        .applyInArrow(plan_group, _PLAN_SCHEMA)
    )
    run_sizes = pieces.groupBy("run").agg((F.max("sequence") + 1).alias("n_sequences"))
    run_offsets = with_exclusive_cumsum(run_sizes, [col("run")], "n_sequences", "first")
    offset_pieces = pieces.join(run_offsets, "run")
    piece = struct("start", "length", expr("first + sequence AS sequence_id"), "offset")
    pieces_by_doc = offset_pieces.groupBy("row").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _slice_pieces(batch, encoder.dtype)
            for batch in arrays.split_batches(batches, "ids")
        )

    return tokens.join(pieces_by_doc, "row").mapInArrow(slice_batches, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, seq_length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into sequences, padded to ``seq_length``.

    The output columns are ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``.
    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    n_tokens = F.sum("length")
    ids = aggregate(
        sorted_pieces.ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, 4 * seq_length, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        sorted_pieces.offset.alias("offsets"),
        when(bit_count(n_tokens) == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def choose_split_points(
    split_types: Sequence[tuple[int, list[int]]], end: int, seq_length: int
) -> list[int]:
    """Return the minimum-cost split points from position 0 to ``end``.

    Each split type is a penalty and its allowed positions in ascending order. A sequence holds at
    most ``seq_length`` tokens and costs its padding plus the penalty of the split that ends it.
    """
    # Each entry is a split: (cumulative cost + position, position, previous split).
    queue = deque([(0, 0, None)])
    while (frontier := queue[-1][1]) < end:
        best = queue.popleft()
        # New splits of one type reachable from the best entry cost the same, so keep only the last.
        candidates = [
            (positions[n - 1], best[0] + seq_length + penalty)
            for penalty, positions in split_types
            if (n := bisect_right(positions, best[1] + seq_length))
            and positions[n - 1] > frontier
        ]
        for position, cost in sorted(candidates):
            while queue and queue[-1][0] >= cost:
                queue.pop()
            queue.append((cost, position, best))
    split_points, entry = [], queue[-1]
    while entry:
        split_points.append(entry[1])
        entry = entry[2]
    return split_points[::-1]


def _sentence_boundaries(encoder: TokenEncoder) -> Column:
    """Return token positions after a line break or between terminal punctuation and a space."""
    tokenizer = encoder.tokenizer
    dtype = encoder.dtype
    token_texts = pa.array(
        [*(tokenizer.decode([token_id]) for token_id in range(encoder.n_ids)), ""]
    )
    patterns = [r"""[.!?…]["'”’)\]]*$""", r"^[ \t]", r"(\n|[。！？]|[.!?]</w>)$"]
    is_terminator, starts_with_space, is_break = (
        pc.match_substring_regex(token_texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in patterns
    )

    def find_boundaries(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten(packed_ids, dtype)
        ids = np.minimum(ids, len(is_terminator) - 1, dtype=np.intp)
        is_end = np.zeros(len(ids) + 1, bool)
        is_end[1:-1] = is_break[ids[:-1]] | (
            is_terminator[ids[:-1]] & starts_with_space[ids[1:]]
        )
        # Keep the EOS token with the last sentence.
        is_end[offsets] = is_end[offsets - 1] = False
        ends = np.flatnonzero(is_end)
        rows = np.searchsorted(offsets, ends) - 1
        return arrays.list_column(
            (ends - offsets[rows]).astype(np.int32), rows, len(packed_ids)
        )

    @arrow_udf("array<int>")
    def sentence_ends(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                find_boundaries(packed_ids[rows])
                for rows in arrays.iter_slices(packed_ids)
            ]
        )

    return sentence_ends("ids")


def _plan_run(run: pa.Table, config: PackingConfig) -> pa.Table:
    """Plan the pieces for one run of consecutive documents, numbering its sequences from 0."""
    doc_offsets = arrays.lengths_to_offsets(run["n_tokens"].to_numpy())
    ends, offsets = arrays.list_values(run["sentence_ends"].combine_chunks())
    sentence_offsets = doc_offsets[arrays.offsets_to_row_indices(offsets)] + ends
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_offsets]))
    sentence_lengths = np.diff(boundaries)
    is_overlong = sentence_lengths > min(config.longest_sentence, config.length)
    truncation_points = arrays.concat_ranges(
        boundaries[:-1][is_overlong] + 1, sentence_lengths[is_overlong] - 1
    )
    split_types = [
        (0, doc_offsets.tolist()),
        (config.sentence_penalty, sentence_offsets.tolist()),
        (config.truncation_penalty, truncation_points.tolist()),
    ]

    split_points = np.array(
        choose_split_points(split_types, int(doc_offsets[-1]), config.length)
    )
    piece_bounds = np.union1d(split_points, doc_offsets)
    starts = piece_bounds[:-1]
    rows = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(split_points, starts, side="right") - 1
    columns = {
        "run": run["run"].take(rows),
        "row": run["row"].take(rows),
        "start": starts - doc_offsets[rows],
        "length": np.diff(piece_bounds),
        "sequence": sequence_indices,
        "offset": starts - split_points[sequence_indices],
    }
    return pa.table(columns)


def _slice_pieces(batch: pa.RecordBatch, dtype: np.dtype) -> pa.RecordBatch:
    pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
    rows = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
    ids = arrays.flatten(batch["ids"], dtype)[0].astype("<u4")
    columns = {
        "doc_id": batch["doc_id"].take(rows),
        "start": pieces["start"],
        "length": pieces["length"],
        "ids": arrays.binary_column(
            ids, arrays.lengths_to_offsets(pieces["length"].to_numpy())
        ),
        "doc_tokens": batch["n_tokens"].take(rows),
        "sequence_id": pieces["sequence_id"],
        "offset": pieces["offset"],
    }
    return pa.record_batch(columns)
