"""Exact near-duplicate clustering using a grouped prefix join (Bouros, Ge and Mamoulis).

With shingles sorted by ascending frequency, two sets can reach the similarity threshold only if
their prefixes intersect. Sets with the same size and prefix form a group. Group pairs are pruned
using upper bounds on their overlap: first by the position of the shared prefix token and by small
token histograms, then by shingle bitmaps. Only the remaining pairs are expanded to their member
sets and verified.

To avoid all-pairs comparison within large clusters of near-duplicates, each group is first compared
with a few hub sets, which connects such clusters in linear time. An exhaustive join then covers
every pair that is not yet connected, so no edge that could change a component is missed.
"""

from fractions import Fraction
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nightbook.llm import arrays
from nightbook.llm.bloom import BlockedBloomFilter
from nightbook.llm.components import connected_components, rename
from nightbook.llm.expressions import exclusive_prefix_sum
from nightbook.llm.frames import (
    repartition_for_skew_join,
    row_key,
    stored,
    stores_only_its_result,
    unique_column_name,
)
from nightbook.llm.shingles import ShingleSets, build_shingle_sets

# Repeat the hub pass while the exhaustive join would compare more than this many pairs per posting.
_PAIRS_PER_POSTING = 256
# The exhaustive join splits each token's posting list into blocks of roughly this size.
_BLOCK_SIZE = 512
# Enough histogram bins to distinguish sets of up to a few hundred tokens, regardless of weight.
_TALLY_BINS = 32


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two documents are connected if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``; ``component_id`` is the smallest id in the connected component. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width``
    words forms a single shingle. Shingles and sets are compared by their 64-bit hashes.

    Texts that are null or contain no words match nothing. Rows with the same id are treated as
    separate documents. Rows with a null id are clustered normally; a component with only null ids
    gets a null ``component_id``. Long texts are not truncated and need a few dozen times their size
    in memory. Empty input produces empty output, and other columns are ignored.
    """
    assignments = _assign_components(docs, threshold, width)
    component_ids = repartition_for_skew_join(
        assignments.groupBy("component").agg(F.min("key.doc_id").alias("component_id"))
    )
    n_shingles = col("size").alias("n_shingles")
    return assignments.join(component_ids, "component").select(
        "key.doc_id", n_shingles, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per ``cluster_similar_documents`` component.

    Ties on id are broken by a content hash, and identical rows are deduplicated. A Bloom filter
    lets most rows in singleton components skip the shuffle.
    """
    assignments = _assign_components(docs, threshold, width)
    canonical_key = F.min(struct(isnull("key.doc_id"), "key")).key.alias("first")
    clusters = (
        assignments.groupBy("component")
        .agg(canonical_key, F.count("*").alias("n"))
        .filter("n > 1")
    )
    cluster_members = stored(
        assignments.join(repartition_for_skew_join(clusters), "component").select(
            "key", "first"
        )
    )
    candidate_df, unique_df = BlockedBloomFilter(cluster_members, col("key")).split(
        docs, row_key()
    )

    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    content_hash = xxhash64(struct("*").cast("string"))
    deduplicated_df = (
        candidate_df.withColumns({key_col: row_key(), rank_col: content_hash})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .join(
            cluster_members.filter("key <> first").select(col("key").alias(key_col)),
            key_col,
            "left_anti",
        )
    )
    return unique_df.union(deduplicated_df.drop(key_col, rank_col))


@stores_only_its_result
def _assign_components(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return the ``key``, ``size`` and an arbitrary ``component`` label for every row."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold is above 0 and at most 1, and the width at least 1"
        )
    sets = build_shingle_sets(docs, width)
    labels = _PrefixJoin(
        sets, Fraction(threshold).limit_denominator(10_000)
    ).components()
    fallback_label = when(col("size") > 0, col("set_id")).otherwise(xxhash64("key"))
    labelled = sets.rows.join(labels, "set_id", "left")
    return labelled.select(
        "key", "size", coalesce("component", fallback_label).alias("component")
    )


class _PrefixJoin:
    """Similarity self-join over the sets with enough shared shingles to reach the threshold."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self.threshold = threshold
        self.bitmaps = sets.rows.select("set_id", "bitmap")
        self.sets = stored(self._with_prefixes(sets)).withColumn(
            "component", col("set_id")
        )

    def components(self) -> DataFrame:
        """Return the ``component`` label for each candidate ``set_id``."""
        # The set with the highest fraction of shared shingles is most likely its cluster's original.
        group_postings = _build_postings(self._leaders("group"))
        self._connect(
            self._hub_pairs(
                group_postings, _build_postings(self.sets), merit=col("coverage")
            )
        )
        prev_n_pairs = inf
        for attempt in count():
            postings = self._open_postings()
            pair_estimate = F.sum(
                when(col("is_minor"), col("n_postings").cast("double"))
            )
            n_postings, n_pairs = postings.agg(F.count("*"), pair_estimate).first()
            if not n_postings:
                break
            if n_pairs <= _PAIRS_PER_POSTING * n_postings or n_pairs > prev_n_pairs / 2:
                self._connect(self._remaining_pairs(postings))
                break
            random_score = xxhash64(lit(attempt), "set_id")
            self._connect(self._hub_pairs(postings, postings, merit=random_score))
            prev_n_pairs = n_pairs
        return self.sets.select("set_id", "component")

    def _with_prefixes(self, sets: ShingleSets) -> DataFrame:
        """Compute each set's prefix: the tokens whose ``rest`` can still reach the threshold.

        ``rest`` is the total weight of a token and all tokens after it.
        """

        def meets_min_overlap(weight: Column) -> Column:
            return (
                weight * self.threshold.denominator
                >= col("size") * self.threshold.numerator
            )

        def build_entry(token: Column, preceding_weight: Column) -> Column:
            return struct(
                token.alias("token"), (col("shared") - preceding_weight).alias("rest")
            )

        tokens = (
            sets.tokens.repartition("set_id")
            .groupBy("set_id", "rarity", "token")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("set_id")
            .agg(
                F.sum("weight").alias("shared"),
                collect_list(struct("rarity", "token", "weight")).alias("tokens"),
            )
        )
        sizes = sets.rows.groupBy("set_id").agg(F.max("size").alias("size"))
        entries = zip_with(
            "tokens.token", exclusive_prefix_sum(col("tokens.weight")), build_entry
        )
        return (
            tokens.join(sizes, "set_id")
            .filter(meets_min_overlap(col("shared")))
            .withColumn("tokens", sort_array("tokens"))
            .withColumn(
                "prefix", F.filter(entries, lambda entry: meets_min_overlap(entry.rest))
            )
            .withColumn("group", xxhash64("size", "prefix"))
            .select(
                "set_id", "group", "size", "prefix", "tokens.token", "tokens.weight"
            )
        )

    def _leaders(self, *group_cols: str) -> DataFrame:
        """Return one representative set for each distinct combination of ``group_cols``."""
        representative = F.min(struct("set_id", "component", "size", "prefix"))
        return (
            self.sets.groupBy(*group_cols)
            .agg(representative.alias("first"))
            .select("group", "first.*")
        )

    def _open_postings(self) -> DataFrame:
        """Return the postings, per group and component, that could still produce a new edge.

        A posting qualifies if its token spans multiple components and its remaining weight is
        enough to match the token's smallest set. ``is_minor`` flags postings outside the component
        that contains the most sets for that token.
        """
        largest_component = F.max(struct("count", "component")).alias("major")
        token_stats = (
            _build_postings(self.sets)
            .groupBy("token", "component")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("token")
            .agg(
                F.sum("count").alias("n_postings"),
                F.min("size").alias("smallest"),
                largest_component,
            )
            .filter("major.count < n_postings")
        )
        return stored(
            _build_postings(self._leaders("group", "component"))
            .join(repartition_for_skew_join(token_stats), "token")
            .filter(self._is_similar(col("rest"), col("size") + col("smallest")))
            .withColumn("is_minor", col("component") != col("major.component"))
            .drop("major", "smallest")
        )

    def _hub_pairs(
        self, group_postings: DataFrame, hub_candidates: DataFrame, merit: Column
    ) -> DataFrame:
        """Pair each set with its group's top-scoring hub and the hub of its rarest token."""
        hub = struct(merit.alias("merit"), "set_id", "size", "rest")
        hubs = repartition_for_skew_join(
            hub_candidates.groupBy("token").agg(F.max(hub).alias("other"))
        )
        hub_ids = array(
            F.max("other").set_id, F.max(struct("rest", "other")).other.set_id
        )
        group_hubs = (
            group_postings.join(hubs, "token")
            .filter(self._may_link())
            .groupBy(col("group").alias("group_a"))
            .agg(array_distinct(hub_ids).alias("hubs"))
            .select("group_a", explode("hubs").alias("set_b"))
        )
        pairs = group_hubs.join(self._side("a"), "group_a").join(
            self._side("b"), "set_b"
        )
        return pairs.filter("component_a <> component_b")

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Expand the cross-component group pairs that pass the bitmap filter into set pairs."""
        pairs = self._meeting_groups(postings).distinct()
        group_bitmaps = stored(self._outlines(postings))
        for side in "ab":
            pairs = pairs.join(
                group_bitmaps.toDF(f"group_{side}", side), f"group_{side}"
            )
        a, b = col("a"), col("b")
        max_overlap = when(a["size"] < b["size"], _overlap_upper_bound(b, a)).otherwise(
            _overlap_upper_bound(a, b)
        )
        pairs = pairs.filter(self._is_similar(max_overlap, a["size"] + b["size"])).drop(
            "a", "b"
        )
        for side in "ab":
            pairs = pairs.join(self._side(side), [f"group_{side}", f"component_{side}"])
        return pairs

    def _meeting_groups(self, postings: DataFrame) -> DataFrame:
        """Return cross-component candidate group pairs, once per qualifying shared prefix token.

        The overlap within a histogram bin is at most the smaller of the two weights. This bound is
        checked inside the join, so pairs that only share a few paragraphs are never shuffled.
        """
        with_histograms = postings.join(stored(self._tallies(postings)), "group")
        n_blocks = ceil(col("n_postings") / _BLOCK_SIZE)
        all_blocks = explode(sequence(lit(0), n_blocks - 1))
        minor_postings = with_histograms.filter("is_minor").withColumn(
            "block", all_blocks
        )
        other_postings = with_histograms.select(
            "token",
            pmod("set_id", n_blocks).alias("block"),
            struct("group", "component", "size", "rest", "is_minor", "tally").alias(
                "other"
            ),
        )
        is_cross_component = ~col("other.is_minor") | (
            col("component") < col("other.component")
        )
        left_histogram = col("tally")
        right_histogram = col("other.tally")
        max_overlap = sum(
            least(left_histogram[i], right_histogram[i]) for i in range(_TALLY_BINS)
        ).cast("long")
        passes_histogram_filter = self._is_similar(
            max_overlap, col("size") + col("other.size")
        )
        return (
            minor_postings.join(other_postings, ["token", "block"])
            .filter(is_cross_component & self._may_link() & passes_histogram_filter)
            .select("group", "component", "other.group", "other.component")
            .toDF("group_a", "component_a", "group_b", "component_b")
        )

    def _tallies(self, groups: DataFrame) -> DataFrame:
        """Build a token histogram per group, holding the maximum member weight in each bin."""
        bin_weights = [when(col("bin") == i, col("weight")) for i in range(_TALLY_BINS)]
        histogram = array(*[F.max(weight.otherwise(0)) for weight in bin_weights]).cast(
            "array<int>"
        )
        return (
            self.sets.join(groups, "group", "left_semi")
            .select("group", "set_id", inline(arrays_zip("token", "weight")))
            .groupBy(
                "group", "set_id", pmod(xxhash64("token"), _TALLY_BINS).alias("bin")
            )
            .agg(F.sum("weight").alias("weight"))
            .groupBy("group")
            .agg(histogram.alias("tally"))
        )

    def _outlines(self, groups: DataFrame) -> DataFrame:
        """Return each group's set size and the AND (``all``) and OR (``any``) of its bitmaps."""
        bitmap_words = sort_array(collect_list(struct("pos", "all", "any")))
        return (
            self.sets.join(groups, "group", "left_semi")
            .join(self.bitmaps, "set_id")
            .select("group", "size", posexplode("bitmap"))
            .groupBy("group", "size", "pos")
            .agg(bit_and("col").alias("all"), bit_or("col").alias("any"))
            .groupBy("group", "size")
            .agg(
                struct(
                    "size",
                    bitmap_words["all"].alias("all"),
                    bitmap_words["any"].alias("any"),
                )
            )
            .drop("size")
        )

    def _side(self, suffix: str) -> DataFrame:
        sets = self.sets.select(
            "set_id", "group", "component", struct("size", "token", "weight")
        )
        return sets.toDF(
            f"set_{suffix}", f"group_{suffix}", f"component_{suffix}", suffix
        )

    def _may_link(self) -> Column:
        """Apply the positional filter: bound overlap by the weight left at the first shared token."""
        return self._is_similar(
            least("rest", "other.rest"), col("size") + col("other.size")
        )

    def _is_similar(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _connect(self, pairs: DataFrame) -> None:
        """Verify candidate pairs and merge the components of those that meet the threshold."""
        overlap = arrow_udf(_weighted_overlap, "long")("a.token", "a.weight", "b.token")
        edges = pairs.filter(self._is_similar(overlap, col("a.size") + col("b.size")))
        roots = connected_components(
            edges.select("component_a", "component_b").toDF("a", "b")
        )
        self.sets = stored(rename(self.sets, "component", roots))


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix token. ``coverage`` is the set's fraction of shared shingles."""
    coverage = (col("prefix")[0].rest / col("size")).alias("coverage")
    return sets.select(
        "set_id", "group", "component", "size", coverage, inline("prefix")
    )


def _overlap_upper_bound(larger: Column, smaller: Column) -> Column:
    """Return an upper bound on the overlap between any two members of two groups.

    Each bit set in all of the larger sets and none of the smaller ones implies a distinct shingle
    that they do not share. The shorter bitmap is tiled, as both index hashes modulo a power of two.
    """

    def count_missing_bits(word: Column, i: Column) -> Column:
        other_word = smaller["any"][i % size(smaller["any"])]
        return bit_count(word.bitwiseAND(bitwise_not(other_word)))

    return aggregate(
        transform(larger["all"], count_missing_bits),
        larger["size"],
        lambda acc, x: acc - x,
    )


def _weighted_overlap(
    tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
) -> pa.Array:
    """For each row, sum the weights of the ``tokens`` that also appear in ``other_tokens``."""
    (values, offsets), (other_values, other_offsets) = map(
        arrays.list_values, (tokens, other_tokens)
    )
    row_indices = arrays.offsets_to_row_indices(offsets)
    is_shared = pc.is_in(
        values + row_indices,
        pa.array(other_values + arrays.offsets_to_row_indices(other_offsets)),
    )
    shared_weights = arrays.list_values(weights)[0] * is_shared.to_numpy(
        zero_copy_only=False
    )
    return pa.array(
        np.bincount(row_indices, shared_weights, len(tokens)).astype(np.int64)
    )
