"""A positional inverted index with phrase search, using only built-in Spark expressions.

The index keeps the partitioning of the corpus, so building it needs no shuffle and frequent terms
cause no skew. A search reads only the posting lists of each phrase's rarest terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nightbook.llm.bloom import BlockedBloomFilter
from nightbook.llm.expressions import ascii_lower
from nightbook.llm.frames import (
    broadcast_if_small,
    repartition_for_skew_join,
    row_key,
    stored,
)

# Matches anything except ASCII control characters, whitespace and punctuation.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Candidates are joined to the text for verification in blocks of this many start positions.
_BLOCK_SIZE = 256


def extract_words(text: Column) -> Column:
    """Split text into words after lowercasing ASCII letters. Null text yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0
    )


def word_count(text: Column) -> Column:
    """Count the words that ``extract_words`` would return."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD_PATTERN)).cast("long")


def document_hash() -> Column:
    """Return the hash that identifies a document in postings.

    A collision only adds false candidates, which verification against the text removes.
    """
    return xxhash64(row_key())


def build_positional_index(
    docs: DataFrame, phrases: DataFrame | None = None
) -> DataFrame:
    """Build one posting per word, with ``term`` (the word's hash), ``document`` and ``position``.

    ``phrases`` restricts the index to their terms. Without it, the index can be stored and reused
    for any search.
    """
    doc_words = docs.select(
        document_hash().alias("document"), extract_words(col("text")).alias("words")
    )
    postings = doc_words.select(
        "document", posexplode("words").alias("position", "word")
    )
    postings = postings.select(xxhash64("word").alias("term"), "document", "position")
    if phrases is None:
        return postings
    vocabulary = broadcast_if_small(_phrase_terms(phrases).select("term").distinct())
    return postings.join(vocabulary, "term", "left_semi")


def find_phrases(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    max_phrase_length: int,
    slop: int = 0,
) -> DataFrame:
    """Find phrase matches in ``docs``, returning one row per match.

    The output has the document's ``key`` and ``n_words``, and the match's ``start``, ``length``,
    ``distance`` and ``phrase``. ``phrases`` needs a unique ``phrase`` column and a ``words`` array
    of at most ``max_phrase_length`` elements.

    A phrase matches at its first word if every other word is within ``slop`` positions of its
    expected position. ``distance`` is the largest displacement, or 0 for an exact match. Each index
    candidate is verified once against a single block of words, so row size does not grow with
    document length.
    """
    starts = stored(_candidate_starts(index, phrases, slop).distinct())
    candidate_docs, _ = BlockedBloomFilter(starts, col("document")).split(
        docs, document_hash()
    )
    block_start = greatest(col("block") * _BLOCK_SIZE - slop, lit(0))
    block_words = F.slice(
        "text", block_start + 1, _BLOCK_SIZE + max_phrase_length + 2 * slop
    )
    blocks = (
        candidate_docs.select(row_key(), document_hash(), extract_words(col("text")))
        .toDF("key", "document", "text")
        .withColumn(
            "block", explode(sequence(lit(0), _position_bin(size("text"), _BLOCK_SIZE)))
        )
        .select(
            "key",
            "document",
            "block",
            block_words.alias("around"),
            size("text").alias("n_words"),
        )
    )
    distance = _slop_distance(
        col("around"), col("start") - block_start, col("words"), slop
    )
    return (
        starts.join(phrases, "phrase")
        .withColumn("block", _position_bin(col("start"), _BLOCK_SIZE))
        .join(blocks, ["document", "block"])
        .withColumn("distance", explode(array(distance)))
        .filter(col("distance") <= slop)
        .select(
            "key",
            "n_words",
            "start",
            size("words").alias("length"),
            "distance",
            "phrase",
        )
    )


def _candidate_starts(
    index: DataFrame, phrases: DataFrame, slop: int, n_probes: int = 3
) -> DataFrame:
    """Return ``document``, ``start`` and ``phrase`` wherever a phrase's rarest terms align.

    Subtracting a term's offset in the phrase from its positions gives candidate starts, which are
    intersected across the ``n_probes`` rarest terms. Two terms can differ by twice the slop, so the
    posting lists are joined on position bins, and a posting near a bin boundary is replicated to
    the adjacent bin.
    """
    terms = _phrase_terms(phrases)
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    frequencies = repartition_for_skew_join(
        index.join(vocabulary, "term").groupBy("term").count()
    )
    term_stats = struct(coalesce("count", lit(0)), "term", "offset")
    rarest_terms = F.slice(sort_array(collect_list(term_stats)), 1, n_probes).alias(
        "rarest"
    )
    probe_plans = broadcast_if_small(
        terms.join(frequencies, "term", "left").groupBy("phrase").agg(rarest_terms)
    )

    def get_probe(rank: int) -> Column:
        return col("rarest")[least(lit(rank), size("rarest") - 1)]

    position = col("position")
    tolerance = 2 * slop
    bin_width = 32 * slop + 1
    bins = sequence(
        _position_bin(position - tolerance, bin_width),
        _position_bin(position + tolerance, bin_width),
    )
    starts = index.join(probe_plans, col("term") == get_probe(0).term).select(
        "document", (position - get_probe(0).offset).alias("start"), "phrase", "rarest"
    )
    for rank in range(1, n_probes):
        probe_terms = broadcast_if_small(
            probe_plans.select(get_probe(rank).term.alias("term")).distinct()
        )
        postings = index.join(probe_terms, "term", "left_semi").select(
            col("document").alias("holder"),
            "term",
            "position",
            explode(bins).alias("bin"),
        )
        expected_position = col("start") + get_probe(rank).offset
        join_conditions = [
            col("holder") == col("document"),
            col("term") == get_probe(rank).term,
            col("bin") == _position_bin(expected_position, bin_width),
            F.abs(position - expected_position) <= tolerance,
        ]
        starts = starts.join(postings, join_conditions, "left_semi")
    nearby_starts = explode(sequence(col("start") - slop, col("start") + slop))
    return starts.select("document", nearby_starts.alias("start"), "phrase").filter(
        "start >= 0"
    )


def _position_bin(position: Column, bin_width: int) -> Column:
    return floor(position / bin_width).cast("int")


def _slop_distance(words: Column, start: Column, phrase: Column, slop: int) -> Column:
    """Return the largest word displacement, or null if the first word is not at ``start``."""
    shifts = sorted(range(-slop, slop + 1), key=abs)

    def displacement(word: Column, offset: Column) -> Column:
        distances = [
            when(get(words, start + offset + shift) == word, abs(shift))
            for shift in shifts
        ]
        return coalesce(*distances, lit(slop + 1))

    return when(
        get(words, start) == phrase[0], array_max(transform(phrase, displacement))
    )


def _phrase_terms(phrases: DataFrame) -> DataFrame:
    words = phrases.select("phrase", posexplode("words").alias("offset", "word"))
    return words.select("phrase", "offset", xxhash64("word").alias("term"))
