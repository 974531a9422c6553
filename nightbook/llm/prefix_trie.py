"""A prefix trie over conversation turns, with the token savings from prefix caching.

Conversations are globally sorted by their turn digests and split into shards of bounded size, even
when many share a prefix or are identical. Each shard encodes its local trie as balanced parentheses
and computes all subtree metrics from that. Only nodes on a shard's spines (the paths to its first
and last conversation) can appear in other shards, so only those are merged.

The trie is also partitioned by depth into bands, so no row holds all of a long conversation. The
part of a conversation within one band is a segment, rooted at the node where its previous segments
end. Each such node is the root of a subtrie, whose totals are propagated upward through its member
with the smallest conversation id.
"""

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from nightbook.llm import arrays
from nightbook.llm.frames import broadcast_if_small, stored, with_row_number
from nightbook.llm.succinct import BalancedParentheses
from nightbook.llm.words import mix64

METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
BAND_DEPTH = 4096

# A segment is keyed by its conversation id and the depth of its root.
_SEGMENT_KEY = ["conv_id", "top"]
_ROOT_ID_COLUMNS = ("root_high", "root_low")
_DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")
_NODE_COLUMNS = (
    "top",
    "node",
    "parent",
    "depth",
    "conv_id",
    "parent_conv_id",
    *METRIC_COLUMNS,
)
_SHARD_NODES_SCHEMA = """shard long, top long, node binary, parent binary, depth long, conv_id long,
    parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    tokens long, is_leaf boolean, on_spine boolean, parent_on_spine boolean, conv_ids array<long>"""


class PrefixTrie(NamedTuple):
    """The nodes of a prefix trie and the conversations that end at them.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix. A node's members
    are the conversations that start with its prefix. ``node`` and ``parent`` are 128-bit ids,
    ``conv_id`` and ``parent_conv_id`` are their smallest member ids, and ``n_convs`` is the member
    count. ``n_leaves`` and ``saved_tokens`` are subtree totals, where each node saves the tokens of
    its last turn for all but one member. ``depth`` and ``n_children`` have their usual meanings.

    ``ends`` lists the ``conv_ids`` that end at each ``node``, in ascending order. A very long list
    is split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a digest of the ids that end at each node.

        The ids are sorted ascending and comma-separated. The digest must be computed sequentially,
        so they are streamed through it one row at a time.
        """
        joined_ids = array_join(col("conv_ids").cast("array<string>"), ",").cast(
            "binary"
        )
        digests = (
            self.ends.repartition("node")
            .sortWithinPartitions("node", col("conv_ids")[0])
            .select("node", joined_ids.alias("listed"))
            .mapInArrow(_compute_digests, "node binary, ends_sha256 string")
        )
        defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, "node", "left").fillna(defaults)


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    band: int = BAND_DEPTH,
) -> PrefixTrie:
    """Build the prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by a 128-bit digest of role and text, so no text is shuffled. ``tokens`` is
    the cost of a turn and defaults to its text length in code points. ``conv_ids`` can list
    conversations to count as members of the root even if they have no turns. No row holds more
    than ``band`` turns, so conversation lengths can be arbitrarily skewed. The result does not
    depend on ``band``.

    A null role or text is treated as empty, and null turn numbers sort first. Every row counts as a
    turn, including duplicates; ties on turn number are broken by digest. Rows with a null
    ``conv_id`` and any other columns are ignored. A very long text only costs computing its digest.
    With no conversations, the trie is empty and has no root.
    """
    if band < 1:
        raise ValueError("A band has at least one turn")
    segments = stored(
        _build_segments(
            turns, conv_ids, length("text") if tokens is None else tokens, band
        )
    )
    segments = segments.withColumns(
        dict.fromkeys((*_ROOT_ID_COLUMNS, *_DESCENDANT_COLUMNS), lit(0).cast("long"))
    )
    if not segments.filter("top > 0").isEmpty():
        segments = _join_metrics(segments, _root_ids(segments, band))
        segments = _join_metrics(
            segments, _descendant_totals(segments.filter("top > 0"), band)
        )
    shard_nodes = _encode_shards(segments)
    # A conversation that fills a band always has another segment, possibly an empty one.
    ends = shard_nodes.filter(
        (size("conv_ids") > 0) & (col("depth") < col("top") + band)
    )
    nodes = _merge_shards(shard_nodes).filter("top = 0 OR depth > top").drop("top")
    return PrefixTrie(nodes, ends.select("node", "conv_ids"))


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column, band: int
) -> DataFrame:
    """Build one row per segment, with its concatenated turn digests (``path``) and ``tokens``."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 32)
    token_count = coalesce(tokens.cast("long"), lit(0))
    hashed_turns = stored(
        turns.select(
            conv_id, "turn", digest.alias("digest"), token_count.alias("tokens")
        )
    )

    all_conv_ids = hashed_turns.select(conv_id)
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select(conv_id))
    end_markers = all_conv_ids.distinct().withColumn("is_closing", lit(True))
    rows = hashed_turns.unionByName(end_markers, allowMissingColumns=True).dropna(
        subset=["conv_id"]
    )
    numbered_rows = with_row_number(
        rows, "conv_id", ["is_closing", "turn", "digest", "tokens"], "place", band
    )

    turn_struct = when(isnull("is_closing"), struct("place", "digest", "tokens"))
    sorted_turns = sort_array(collect_list(turn_struct))
    path = unhex(array_join(sorted_turns.digest, ""))
    by_segment = numbered_rows.groupBy(
        "conv_id", (col("place") - col("place") % band).alias("top")
    )
    return by_segment.agg(path.alias("path"), sorted_turns.tokens.alias("tokens"))


def _join_metrics(segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join ``metrics`` onto ``segments``, filling missing values with 0."""
    metric_cols = metrics.drop(*_SEGMENT_KEY).columns
    return (
        segments.drop(*metric_cols)
        .join(broadcast_if_small(metrics), _SEGMENT_KEY, "left")
        .fillna(0, metric_cols)
    )


def _root_ids(segments: DataFrame, band: int) -> DataFrame:
    """Compute the root node id of every segment after a conversation's first.

    Node ids are sums over turns, so a root id is the cumulative sum over the preceding segments.
    """

    def compute_id_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "path"):
            ids, offsets = _prefix_ids(batch)
            id_halves = dict(
                zip(_ROOT_ID_COLUMNS, ids[offsets[1:] - 1].view(np.int64).T)
            )
            yield pa.record_batch(
                {name: batch[name] for name in _SEGMENT_KEY} | id_halves
            )

    def wrapping_cumsum(column: str) -> Column:
        top_down_window = Window.partitionBy("conv_id").orderBy("top")
        total = F.sum(col(column).cast("decimal(20)")).over(top_down_window)
        sign_bit = lit(Decimal(2**63))
        return (
            (pmod(total + sign_bit, 2 * sign_bit) - sign_bit).cast("long").alias(column)
        )

    return (
        segments.filter(size("tokens") == band)
        .select(*_SEGMENT_KEY, *_ROOT_ID_COLUMNS, "path")
        .mapInArrow(
            compute_id_deltas,
            segments.select(*_SEGMENT_KEY, *_ROOT_ID_COLUMNS).schema.toNullable(),
        )
        .select(*_SEGMENT_KEY, *map(wrapping_cumsum, _ROOT_ID_COLUMNS))
        .withColumn("top", col("top") + band)
    )


def _descendant_totals(deeper_segments: DataFrame, band: int) -> DataFrame:
    """Total, per segment, the deeper subtries in which its conversation has the smallest id.

    Summing over a node's members then counts every subtrie below it exactly once. A subtrie's
    leaves replace its root, which is counted as a leaf in the band above.
    """
    roots = _merge_shards(_encode_shards(deeper_segments)).filter("depth = top")
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("top"))
    leaves = F.sum(col("n_leaves") - 1).over(bottom_up_window)
    saved_tokens = F.sum("saved_tokens").over(bottom_up_window)
    return (
        deeper_segments.select(_SEGMENT_KEY)
        .join(roots, _SEGMENT_KEY, "left")
        .select("conv_id", col("top") - band, "n_children", leaves, saved_tokens)
        .toDF(*_SEGMENT_KEY, *_DESCENDANT_COLUMNS)
    )


def _encode_shards(segments: DataFrame) -> DataFrame:
    """Sort ``segments`` into shards and return each shard's nodes with shard-local metrics."""
    sort_keys = ["top", *_ROOT_ID_COLUMNS, "path", "conv_id"]
    sorted_segments = (
        segments.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", monotonically_increasing_id())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_shard_nodes, arrays.split_batches(batches, "path"))

    return stored(sorted_segments.mapInArrow(encode_partition, _SHARD_NODES_SCHEMA))


def _merge_shards(shard_nodes: DataFrame) -> DataFrame:
    """Return one row per node and band, with metrics aggregated across shards."""
    spines = stored(_merge_spines(shard_nodes.filter("on_spine").drop("conv_ids")))
    local_nodes = shard_nodes.filter("NOT on_spine")
    parents = spines.selectExpr(
        "shard", "top", "node AS parent", "conv_id AS parent_conv_id"
    )
    spines_and_children = (
        local_nodes.filter("parent_on_spine")
        .select("shard", *_NODE_COLUMNS)
        .union(spines.filter("NOT is_continued").select("shard", *_NODE_COLUMNS))
        .drop("parent_conv_id")
        .join(parents, ["shard", "top", "parent"], "left")
    )
    return (
        local_nodes.filter("NOT parent_on_spine")
        .select(*_NODE_COLUMNS)
        .union(spines_and_children.select(*_NODE_COLUMNS))
    )


def _prefix_ids(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit hashes per node along each segment, root first, and segment offsets."""
    digest_halves, offsets = arrays.flatten(segments["path"], np.uint64)
    digests = np.insert(digest_halves.reshape(-1, 2), offsets[:-1] // 2, 0, axis=0)
    offsets = offsets // 2 + np.arange(len(offsets))
    rows = arrays.offsets_to_row_indices(offsets)
    root_indices = offsets[rows]
    depths = (
        segments["top"].to_numpy()[rows] + np.arange(len(digests)) - root_indices
    ).astype(np.uint64)
    prefix_sums = np.cumsum(mix64(digests + depths[:, None]), axis=0)
    root_ids = np.column_stack(
        [segments[name].to_numpy() for name in _ROOT_ID_COLUMNS]
    ).view(np.uint64)
    return root_ids[rows] + prefix_sums - prefix_sums[root_indices], offsets


def _build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes, in preorder, for a shard of consecutive sorted segments."""
    ids, offsets = _prefix_ids(shard)
    lengths = np.diff(offsets)
    rows = arrays.offsets_to_row_indices(offsets)
    prev_segment_ids = ids[np.arange(len(ids)) - np.append(0, lengths)[rows]]
    is_new = (rows == 0) | (ids != prev_segment_ids).any(axis=1)
    # A segment opens a parenthesis per new prefix and closes those not shared with the next one.
    n_opened = np.bincount(rows[is_new], minlength=len(shard))
    n_closed = lengths - np.append((lengths - n_opened)[1:], 0)
    run_lengths = np.column_stack([n_opened, n_closed]).ravel()
    bits = np.repeat(np.tile([True, False], len(shard)), run_lengths)

    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    depths = tree.excess(opens)
    subtree_ends = tree.opens.rank(closes)
    parents = _parents(depths)

    conv_ids = shard["conv_id"].to_numpy()
    end_nodes = np.cumsum(n_opened) - 1
    segment_offsets = arrays.lengths_to_offsets(
        np.bincount(end_nodes, minlength=len(opens))
    )
    low = segment_offsets[:-1]
    high = segment_offsets[subtree_ends]
    member_bounds = np.column_stack([low, high]).ravel()
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), member_bounds)[::2]
    on_spine = (low == 0) | (high == len(shard))

    token_counts, token_offsets = arrays.list_values(shard["tokens"])
    tokens = np.insert(token_counts, token_offsets[:-1], 0)[is_new]
    savings_cumsum = arrays.lengths_to_offsets((high - low - 1) * tokens)
    nodes = arrays.binary_column(ids[is_new].ravel(), 2 * np.arange(len(opens) + 1))
    root_depths = shard["top"].to_numpy()[low]
    n_children = np.bincount(parents[depths > 0], minlength=len(opens))
    children_below, leaves_below, saved_below = (
        arrays.lengths_to_offsets(shard[name].to_numpy())
        for name in _DESCENDANT_COLUMNS
    )
    columns = {
        "shard": pa.repeat(shard["place"][0], len(opens)),
        "top": root_depths,
        "node": nodes,
        "parent": nodes.take(pa.array(parents, mask=depths == 0)),
        "depth": root_depths + depths,
        "conv_id": min_conv_ids,
        "parent_conv_id": min_conv_ids[parents],
        "n_convs": high - low,
        "n_children": n_children + np.diff(children_below[segment_offsets]),
        "n_leaves": tree.leaves.rank(closes)
        - tree.leaves.rank(opens)
        + leaves_below[high]
        - leaves_below[low],
        "saved_tokens": savings_cumsum[subtree_ends]
        - savings_cumsum[:-1]
        + saved_below[high]
        - saved_below[low],
        "tokens": tokens,
        "is_leaf": n_children == 0,
        "on_spine": on_spine,
        "parent_on_spine": on_spine[parents],
        "conv_ids": arrays.list_column(conv_ids, end_nodes, len(opens)),
    }
    return pa.record_batch(columns)


def _parents(depths: np.ndarray) -> np.ndarray:
    """Return the parent index of each node in preorder: the last preceding node one level up."""
    keys = depths * len(depths) + np.arange(len(depths))
    level_order = np.argsort(depths, stable=True)
    return level_order[np.searchsorted(keys[level_order], keys - len(depths)) - 1]


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Set each shard's copy of a spine node to that node's metrics across all shards.

    The nodes a shard shares with the previous shard form a path from the root. Before the copies
    are summed, each such path is corrected for what both shards counted: its edges, any leaf the
    previous shard saw at its end, and the one member per node that saves no tokens.
    """
    node_window = Window.partitionBy("top", "node")
    path_window = Window.partitionBy("shard", "is_continued").orderBy(desc("depth"))
    double_counted = {
        "n_convs": lit(0),
        "n_children": (row_number().over(path_window) > 1).cast("long"),
        "n_leaves": count_if("was_leaf").over(path_window),
        "saved_tokens": -F.sum("tokens").over(path_window),
    }
    is_continued = col("is_continued").cast("long")
    totals = {name: F.sum(name).over(node_window) for name in METRIC_COLUMNS}
    return (
        spines.withColumn("was_leaf", lag("is_leaf").over(node_window.orderBy("shard")))
        .withColumn("is_continued", col("was_leaf").isNotNull())
        .withColumns(
            {
                name: col(name) - is_continued * double_counted[name]
                for name in METRIC_COLUMNS
            }
        )
        .withColumns({"conv_id": F.min("conv_id").over(node_window), **totals})
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(node_rows: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(node_rows)[1])
        for _, joined_ids in node_rows:
            hasher.update(b"," + joined_ids)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node, hash_ids(node_rows)) for node, node_rows in groupby(rows, itemgetter(0))
    )
    for chunk in batched(digests, 10_000):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), ["node", "ends_sha256"])
