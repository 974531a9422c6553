"""Language identification using prediction by partial matching (Cleary and Witten; Moffat's PPMC).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context in which it was observed, after an escape from each longer context. Bytes ruled out
by a longer context are excluded from the shorter ones. Counts are frozen after training, so a
text's code length is a simple sum, and the language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    octet_length,
    posexplode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from nightbook.llm import arrays
from nightbook.llm.frames import broadcast_if_small, stored, expand_struct

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 20_000
# Baseline cost of encoding a byte without a model.
RAW_BITS_PER_BYTE = 8
_LETTER_PATTERN = r"\p{L}"

# Pads the context before a text's first byte. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
# A child node extends its context by the preceding byte, so a tree is one table per context length.
ContextTree = list[dict[str, np.ndarray]]


@dataclass(frozen=True)
class LanguageModels:
    """Context trees with contexts of up to ``order`` bytes, keyed and sorted by language."""

    order: int
    trees: dict[str, ContextTree]


def train_language_models(
    docs: DataFrame, order: int = 3, texts_per_language: int | None = TEXTS_PER_LANGUAGE
) -> LanguageModels:
    """Train one model per ``lang`` by counting byte n-grams in the lowercased texts.

    Each language is trained on its ``texts_per_language`` distinct texts with the smallest hashes,
    which bounds model size regardless of corpus size; ``None`` or 0 uses all texts. Sampled texts
    are not truncated and no n-grams are pruned. Rows with a null ``lang`` or a null or empty text
    are ignored. Duplicate texts are counted once per occurrence.
    """
    if not 0 <= order <= 6:
        raise ValueError("Contexts have 0 to 6 bytes")
    labelled = (
        docs.select(col("lang").cast("string"), "text").dropna().filter("text <> ''")
    )
    if texts_per_language:
        labelled = _sample_per_language(labelled, texts_per_language)
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = [
        col("gram").bitwiseAND(_byte_mask(depth + 1)) for depth in range(order + 1)
    ]
    counts = (
        max_order_counts.select(
            "lang", "count", posexplode(array(*suffixes)).alias("depth", "gram")
        )
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("gram", "ascending")])
    )
    languages, sizes = pc.value_counts(counts["lang"]).flatten()
    row_ranges = zip(
        languages.to_pylist(), pairwise(arrays.lengths_to_offsets(sizes.to_numpy()))
    )
    return LanguageModels(
        order,
        {
            lang: _build_context_tree(counts[start:end], order)
            for lang, (start, end) in row_ranges
        },
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the full text's code length in ``bits``.

    Only ``text`` is read, and each row is classified independently. The prior over languages is
    uniform, and ties are broken by language name. A text that is null or has no letters gets
    ``und`` with score 0 and null bits, as does every text if no languages were trained. Long texts
    are encoded in full, in linear time and with about 40 bytes of memory per input byte. Empty
    input produces empty output.
    """
    return expand_struct(docs, _prediction_column(docs.sparkSession, models))


def filter_by_language_score(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = inf,
) -> DataFrame:
    """Return the rows that contain a letter and score at least ``min_score``, unchanged.

    The score is relative to the trained languages, so a text in any other language can still
    score 1. Use ``max_bits_per_byte`` to drop such texts, which even the best model compresses
    poorly. If no languages were trained, every row that contains a letter is kept.
    """
    if not models.trees:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = _prediction_column(docs.sparkSession, models)
    within_bit_limit = prediction.bits <= octet_length("text") * float(
        max_bits_per_byte
    )
    return docs.filter(within_bit_limit & (prediction.score >= min_score))


def code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_counts = np.zeros(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[pending] & _byte_mask(depth + 1)
        node = arrays.find(level["contexts"], suffixes >> 8)
        count = level["counts"][arrays.find(level["grams"], suffixes)]
        weight = np.where(count > 0, count, level["escapes"][node])
        bits[pending] += np.log2((level["totals"][node] - excluded_counts) / weight)
        pending = pending[count == 0]
        excluded_counts = level["excludes"][node[count == 0]]
    bits[pending] += np.log2(256 - len(tree[0]["grams"]))
    return bits


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Keep the rows whose text has one of the ``sample_size`` smallest hashes in its language.

    The texts are not shuffled. Hashes are uniformly distributed, so only the low end of their
    range needs to be ranked.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    hashes = stored(labelled.select("lang", text_hash.alias("draw")).distinct())
    thresholds = (
        hashes.join(broadcast_if_small(hashes.groupBy("lang").count()), "lang")
        .filter(col("draw") / 2.0**63 * col("count") <= 2 * sample_size + 64)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_size)
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    sampled = labelled.join(broadcast_if_small(thresholds), "lang").filter(
        text_hash <= col("last_draw")
    )
    return sampled.drop("last_draw")


def _prediction_column(spark: SparkSession, models: LanguageModels) -> Column:
    order = models.order
    broadcast_trees = spark.sparkContext.broadcast(models.trees)

    @arrow_udf("lang_pred string, score double, bits double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            _predict_languages(texts[rows], broadcast_trees.value, order)
            for rows in arrays.iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    return predict("text")


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes as an int64, and text offsets."""
    data, offsets = arrays.flatten(pc.utf8_lower(texts))
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = np.zeros((len(data), 8), np.uint8)
    for depth in range(order + 1):
        ngrams[:, depth] = data
        data = np.roll(data, 1)
        data[text_starts] = _START_BYTE
    return ngrams.view("<i8").ravel(), offsets


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in arrays.iter_slices(texts):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[rows], order)[0]
                ).flatten()
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _build_context_tree(ngram_counts: pa.Table, order: int) -> ContextTree:
    """Build one language's context tree from its n-gram counts.

    Each statistics array ends with a sentinel entry for unseen n-grams or contexts, chosen so that
    escaping from an unseen context costs zero bits.
    """
    tree = []
    for depth in range(order + 1):
        rows = ngram_counts.filter(pc.field("depth") == depth)
        ngrams = rows["gram"].to_numpy()
        counts = rows["count"].to_numpy()
        contexts, nodes, escapes = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        parent_counts = np.zeros(len(ngrams))
        if tree:
            parent_counts = tree[-1]["counts"][
                arrays.find(tree[-1]["grams"], ngrams & _byte_mask(depth))
            ]
        tree.append(
            {
                "grams": ngrams,
                "counts": np.append(counts, 0),
                "contexts": contexts,
                "escapes": np.append(escapes, 1),
                "totals": np.append(np.bincount(nodes, counts) + escapes, 1),
                "excludes": np.append(np.bincount(nodes, parent_counts), 0),
            }
        )
    return tree


def _predict_languages(
    texts: pa.Array, trees: dict[str, ContextTree], order: int
) -> pa.Array:
    ngrams, offsets = _extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    bits = np.zeros((max(len(trees), 1), len(texts)))
    for lang_bits, tree in zip(bits, trees.values()):
        lang_bits[nonempty_rows] = np.add.reduceat(
            code_lengths(tree, distinct_ngrams)[indices], offsets[nonempty_rows]
        )

    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(trees)
    lang_indices = np.where(has_prediction, bits.argmin(axis=0), len(trees))
    min_bits = bits.min(axis=0)
    columns = {
        "lang_pred": pa.array([*trees, UNDETERMINED]).take(lang_indices),
        "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
        "bits": pa.array(min_bits, mask=~has_prediction),
    }
    return pa.record_batch(columns).to_struct_array()
