"""Benchmark contamination detection using a positional inverted index.

Phrases are deduplicated across benchmark items before the search, and joined back to their items
only after matching. Documents without a match are scanned but never shuffled.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nightbook.llm import phrase_index
from nightbook.llm.bloom import left_join_sparse
from nightbook.llm.frames import (
    broadcast_if_small,
    stored,
    stores_only_its_result,
    unique_column_name,
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Phrase matching settings and the threshold at which a document counts as contaminated.

    A phrase is any ``window`` consecutive words of an item, or the whole item if it is shorter. In
    a near match, each word after the first may be up to ``slop`` positions from its expected
    position, which tolerates insertions and transpositions. Near matches are reported, but count
    towards the threshold only if ``count_near`` is set.
    """

    window: int = 13
    slop: int = 2
    min_percent: int = 5
    count_near: bool = False

    def __post_init__(self) -> None:
        if self.window < 1 or self.slop < 0:
            raise ValueError(
                "A window has at least one word, and the slop is not negative"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    index: DataFrame | None = None,
) -> DataFrame:
    """Add benchmark ``matches``, coverage metrics and a ``contaminated`` flag to every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match has a ``start`` and
    ``length`` in words, and a ``distance`` that is 0 for an exact match. ``n_words`` is the word
    count, ``n_hit`` the number of words covered by exact matches, and ``item_ids`` the exactly
    matched items. ``n_near`` and ``near_item_ids`` are the equivalents over all matches. ``index``
    optionally supplies the materialized result of ``build_positional_index`` for ``docs``.

    Null and empty texts have no words and never match. Each row is evaluated on its own text,
    regardless of its id. Long texts are not truncated; memory use grows with the word count, not
    with the number of matching items. Duplicate items count once. Items with a null id count
    towards contamination but are omitted from the id arrays. An empty benchmark flags no rows, and
    empty input produces empty output.
    """
    item_phrases = _benchmark_phrases(benchmark, rule.window)
    matches_df = _find_matches(docs, item_phrases, rule, index)
    exact_item_id = when(col("distance") == 0, col("item_id"))
    matched_items = (
        stored(
            matches_df.groupBy("key", "phrase").agg(F.min("distance").alias("distance"))
        )
        .join(item_phrases.drop("words"), "phrase")
        .groupBy("key")
        .agg(
            sort_array(collect_set(exact_item_id)).alias("item_ids"),
            sort_array(collect_set("item_id")).alias("near_item_ids"),
        )
    )
    array_cols = {
        name: coalesce(name, array())
        for name in ("matches", "item_ids", "near_item_ids")
    }
    count_cols = {name: coalesce(name, lit(0)) for name in ("n_hit", "n_near")}
    n_covered = col("n_near" if rule.count_near else "n_hit")
    return (
        left_join_sparse(docs, _compute_coverage(matches_df).join(matched_items, "key"))
        .withColumns(
            {
                "n_words": phrase_index.word_count(col("text")),
                **array_cols,
                **count_cols,
            }
        )
        .withColumn("contaminated", _meets_threshold(n_covered, col("n_words"), rule))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    search_rule = rule if rule.count_near else replace(rule, slop=0)
    hit_col = unique_column_name(docs, "n_hit")
    matches_df = _find_matches(
        docs, _benchmark_phrases(benchmark, rule.window), search_rule, None
    )
    scored_df = left_join_sparse(
        docs, _compute_coverage(matches_df).select("key", col("n_near").alias(hit_col))
    )
    n_hit = coalesce(hit_col, lit(0))
    n_words = phrase_index.word_count(col("text"))
    return scored_df.filter(~_meets_threshold(n_hit, n_words, rule)).drop(hit_col)


def _benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id``, ``words`` and a ``phrase`` hash."""
    items = benchmark.select(
        "item_id", phrase_index.extract_words(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window))
    phrases = items.select("item_id", explode(ngrams).alias("words")).filter(
        size("words") > 0
    )
    return stored(phrases.distinct().withColumn("phrase", xxhash64("words")))


@stores_only_its_result
def _find_matches(
    docs: DataFrame,
    quotes: DataFrame,
    rule: ContaminationConfig,
    index: DataFrame | None,
) -> DataFrame:
    phrases = broadcast_if_small(quotes.select("phrase", "words").distinct())
    if index is None:
        index = stored(phrase_index.build_positional_index(docs, phrases))
    return phrase_index.find_phrases(docs, index, phrases, rule.window, rule.slop)


def _compute_coverage(matches_df: DataFrame) -> DataFrame:
    """For each ``key``, keep the closest match per start and length and count covered words."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, least(match.start + match.length, "n_words"))
        n_added = end - greatest(acc.end, match.start)
        return struct((acc.n + n_added).alias("n"), end.alias("end"))

    def count_covered(matches: Column) -> Column:
        return aggregate(matches, expr("named_struct('n', 0L, 'end', 0L)"), add_match).n

    closest = matches_df.groupBy("key", "n_words", "start", "length").agg(
        F.min("distance").alias("d")
    )
    match = struct("start", "length", col("d").alias("distance"))
    sorted_matches = sort_array(collect_list(match)).alias("matches")
    return (
        closest.groupBy("key", "n_words")
        .agg(sorted_matches)
        .withColumn(
            "n_hit",
            count_covered(F.filter("matches", lambda match: match.distance == 0)),
        )
        .withColumn("n_near", count_covered(col("matches")))
        .drop("n_words")
    )


def _meets_threshold(
    n_hit: Column, n_words: Column, rule: ContaminationConfig
) -> Column:
    return (n_hit > 0) & (100 * n_hit >= rule.min_percent * n_words)
