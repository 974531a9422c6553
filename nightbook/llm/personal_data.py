"""Detection of personal data (PII) by bootstrapping from rule-based matches.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Every other token that
could be an identifier is a candidate. Both are linked to lexical patterns: their context words and
their token shape. Confidence is propagated iteratively over this bipartite graph, as in Snowball
(Agichtein and Gravano): a pattern is scored from its instances, and an instance takes the score of
its best trusted pattern. Only built-in Spark expressions are used, and documents without a match
are scanned but rarely shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    array_position,
    array_prepend,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from nightbook.llm.bloom import left_join_sparse
from nightbook.llm.expressions import let, match_starts, redact, regex_search
from nightbook.llm.frames import broadcast_if_small, row_key, stored, unique_column_name

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class BootstrapConfig:
    """Weights and thresholds for scoring patterns.

    A pattern's support is the summed confidence of its distinct instances. Its penalty is the
    smoothing constant ``doubt``, plus ``harmless_weight`` per known non-PII instance, plus
    ``unknown_weight`` per unlabelled instance. The last is small because unlabelled instances are
    what the pattern is meant to discover. Confidence is ``support / (support + penalty)``, and a
    pattern is trusted at or above ``min_confidence``. With the defaults this requires twelve seeds,
    plus two for every five unlabelled instances.

    A context such as "the _", which matches more than ``max_words_per_instance`` distinct ordinary
    words per instance, is too generic to be informative and is discarded.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    doubt: float = 3.0
    unknown_weight: float = 0.1
    harmless_weight: float = 2.0
    max_words_per_instance: float = 5.0


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    output_col: str = "spans",
) -> DataFrame:
    """Add an array of PII spans, sorted by start and then kind.

    Each span has ``kind``, ``start``, ``end`` and ``confidence``. Offsets are in code points and
    the end is exclusive. Seeds have confidence 1, and seeds of different kinds may overlap.
    Discovered spans have the kind ``identifier`` and never overlap another span. ``known_values``
    can mark candidates as additional seeds in a ``value`` column; rows with ``is_harmless`` set are
    negative examples instead, as dates, amounts and versions are by default.

    Every input row is returned regardless of its id; null or empty text has no spans. Instances are
    deduplicated, so duplicate rows do not affect pattern scores. A very long text is searched in
    full, in linear time and memory. Empty input produces empty output.
    """
    candidate_docs = docs.filter(col("text").rlike("[0-9@]"))
    # Compute the key first: in the generator's select it would rehash the text for every mention.
    keyed_docs = candidate_docs.select(row_key().alias("key"), "text")
    mentions = stored(keyed_docs.select("key", inline(_extract_mentions(col("text")))))

    is_seed = col("kind") != DISCOVERED_KIND
    edges = _informative_edges(mentions, docs, bootstrap)
    trusted = _score_instances(
        edges, _labeled_examples(mentions, known_values), bootstrap
    )
    seed_mentions = mentions.filter(is_seed).withColumn("confidence", lit(1.0))
    detections = seed_mentions.unionByName(
        mentions.filter(~is_seed).join(trusted, "value")
    )

    kind_rank = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
    sortable_span = struct(
        "start", kind_rank, struct("kind", "start", "end", "confidence").alias("span")
    )
    spans = detections.groupBy("key").agg(
        sort_array(collect_set(sortable_span)).span.alias(output_col)
    )
    return left_join_sparse(docs, spans).withColumn(
        output_col, coalesce(output_col, array())
    )


def redact_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    also: Column | None = None,
) -> DataFrame:
    """Replace the spans found by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    ``also`` can supply additional spans of ``text``. Both sets are redacted in a single pass, so a
    placeholder from one cannot break up a match from the other and leave part of it unredacted.
    """
    spans_col = unique_column_name(docs, "spans")
    spans = [col(spans_col)] if also is None else [col(spans_col), also]
    annotated_docs = find_personal_data(docs, known_values, bootstrap, spans_col)
    return annotated_docs.withColumn("text", redact(col("text"), *spans)).drop(
        spans_col
    )


def _labeled_examples(mentions: DataFrame, known_values: DataFrame | None) -> DataFrame:
    """Return each pre-labelled ``value`` with its ``is_harmless`` flag. Seeds take precedence."""
    is_candidate = col("kind") == DISCOVERED_KIND
    labeled_mentions = mentions.filter(
        ~is_candidate | col("value").rlike(_NON_PII_PATTERN)
    )
    examples = labeled_mentions.select("value", is_candidate.alias("is_harmless"))
    if known_values is not None:
        examples = examples.unionByName(known_values, allowMissingColumns=True)
    is_harmless = bool_and(col("is_harmless").eqNullSafe(True)).alias("is_harmless")
    return stored(examples.groupBy("value").agg(is_harmless))


def _score_instances(
    edges: DataFrame, examples: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the ``confidence`` of each ``value`` that is a seed or matches a trusted pattern."""
    edges = stored(edges.join(examples, "value", "left"))
    trusted = seeds = examples.filter("NOT is_harmless").selectExpr(
        "value", "1D AS confidence"
    )
    support = F.sum("confidence")
    n_harmless = count_if("is_harmless")
    unknown_penalty = bootstrap.unknown_weight * (count("*") - n_harmless - support)
    penalty = bootstrap.doubt + bootstrap.harmless_weight * n_harmless + unknown_penalty
    for _ in range(bootstrap.iterations):
        patterns = stored(
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg((support / (support + penalty)).alias("confidence"))
            .filter(col("confidence") >= bootstrap.min_confidence)
        )
        if patterns.isEmpty():
            break
        matches_by_value = (
            edges.filter("is_harmless IS NULL")
            .join(patterns, "pattern")
            .groupBy("value")
        )
        trusted = stored(
            matches_by_value.agg(F.max("confidence").alias("confidence")).union(seeds)
        )
    return trusted


def _informative_edges(
    mentions: DataFrame, docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return distinct (``value``, ``pattern``) edges, excluding rare and generic patterns."""
    edges = stored(
        mentions.select(
            "value", explode(_mention_patterns()).alias("pattern")
        ).distinct()
    )
    max_confidence = col("count") / (col("count") + bootstrap.doubt)
    pattern_counts = stored(
        edges.groupBy("pattern")
        .count()
        .filter(max_confidence >= bootstrap.min_confidence)
    )
    contexts = pattern_counts.filter(col("pattern").contains(" _")).select("pattern")
    if not contexts.isEmpty():
        is_generic = col("n_words") > bootstrap.max_words_per_instance * col("count")
        pattern_stats = pattern_counts.join(
            _count_context_words(docs, contexts), "pattern", "left"
        )
        pattern_counts = stored(pattern_stats.filter(~is_generic.eqNullSafe(True)))
    return edges.join(pattern_counts, "pattern", "left_semi")


def _count_context_words(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Estimate how many distinct words fill the slot of each ``pattern`` across the corpus.

    Each task shuffles one small sketch per pattern, regardless of how frequent its words are.
    """
    preceding_word = regexp_extract("pattern", r"(\S+) _", 1).alias("last")
    tokens = regexp_extract_all(lower("text"), lit(_WORD_OR_TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    shifted_tokens = {
        "first": array_prepend("tokens", None),
        "last": col("tokens"),
        "word": F.slice("tokens", 2, size("tokens")),
        "following": F.slice("tokens", 3, size("tokens")),
    }
    return (
        docs.select(tokens)
        .select(inline(arrays_zip(*shifted_tokens.values())).alias(*shifted_tokens))
        .join(
            broadcast_if_small(contexts.select(preceding_word).distinct()),
            "last",
            "left_semi",
        )
        .select(
            "word",
            explode(_context_patterns("first", "last", "following")).alias("pattern"),
        )
        .join(broadcast_if_small(contexts), "pattern", "left_semi")
        .groupBy("pattern")
        .agg(
            approx_count_distinct(
                regexp_substr("word", lit(_PLAIN_WORD_PATTERN))
            ).alias("n_words")
        )
    )


def _context_patterns(
    second_prev_word: Column | str, prev_word: Column | str, next_word: Column | str
) -> Column:
    """Build a slot's patterns: the previous word, the previous two, and one word on each side."""
    return array(
        concat(prev_word, lit(" _")),
        concat(second_prev_word, lit(" "), prev_word, lit(" _")),
        concat(prev_word, lit(" _ "), next_word),
    )


def _mention_patterns() -> Column:
    """Build the context patterns and the token shape pattern of a mention."""

    def extract_word(column: str, regex: str) -> Column:
        return nullif(regexp_extract(lower(column), regex, 1), lit(""))

    word, separator = r"\p{L}++", r"[^\p{L}\p{N}\n]++"
    second_prev_word = extract_word(
        "before", rf"({word}){separator}{word}(?:{separator})?\z"
    )
    prev_word = extract_word("before", rf"({word})(?:{separator})?\z")
    next_word = extract_word("after", rf"\A(?:{separator})?({word})")
    shape = regexp_replace(regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]", "9")
    patterns = array_append(
        _context_patterns(second_prev_word, prev_word, next_word),
        concat(lit("="), shape),
    )
    return array_compact(patterns)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(split(value, r"\."), lambda part: part.rlike(rf"\A{octet}\z"))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_candidate(value: Column) -> Column:
    return (length(value) >= 6) & (
        (length(_extract_digits(value)) >= 4) | value.contains("@")
    )


# Alphanumeric runs, optionally joined by single separators, containing a digit or an at sign.
_TOKEN_PATTERN = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9])(?<![A-Za-z][._/-])"
    r"(?:[A-Za-z]++[._/-]?)*+[0-9@](?:[._/@-]?[A-Za-z0-9])*+"
)
# The regex and validator for each kind. Lookbehinds and possessive quantifiers do not change the
# matches; they keep the search linear and avoid stack overflows on long alphanumeric runs.
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_SEED_RULES = {
    "email": (
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    DISCOVERED_KIND: (_TOKEN_PATTERN, _is_candidate),
}
_CONTEXT_CHARACTERS = 48
# Candidates that are not PII: dates, year ranges, amounts, measurements and version numbers.
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_NON_PII_FORMATS = (
    rf"{_YEAR_PATTERN}[./-]?[01][0-9][./-]?[0-3][0-9]",
    rf"[0-3]?[0-9][./-][0-3]?[0-9][./-](?:{_YEAR_PATTERN}|[0-9]{{2}})",
    rf"{_YEAR_PATTERN}[/-](?:{_YEAR_PATTERN}|[0-9]{{2}})",
    r"[0-9]+\.[0-9]+|[0-9]{1,3}0{3,}",
    "[0-9]{1,5}[a-z]{1,3}",
    r"[vV]?[0-9]{1,2}\.[0-9]{1,3}\.[0-9]+",
)
_NON_PII_PATTERN = rf"\A(?:{'|'.join(_NON_PII_FORMATS)})\z"
_WORD_OR_TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:[._%+/@-][\p{L}\p{N}]++)*+"
_PLAIN_WORD_PATTERN = r"\A\p{L}++\z"


def _extract_mentions(text: Column) -> Column:
    """Extract the seed mentions in a text, and the candidates that do not overlap a seed."""
    searches = [
        regex_search(text, regex, kind=lit(kind))
        for kind, (regex, _) in _SEED_RULES.items()
    ]

    def is_valid(match: Column) -> Column:
        checks = {
            kind: validator(match.value) for kind, (_, validator) in _SEED_RULES.items()
        }
        return coalesce(
            *[when(match.kind == kind, check) for kind, check in checks.items()]
        )

    valid_matches = F.filter(
        flatten(transform(array(*searches), _locate_matches)), is_valid
    )
    return let(sort_array(valid_matches), _drop_overlapping_candidates)


def _locate_matches(search: Column) -> Column:
    """Return the offsets and surrounding context of each regex match."""
    matches = search.matches
    gaps = search.gaps
    context_length = lit(_CONTEXT_CHARACTERS)

    def build_mention(start: Column, index: Column) -> Column:
        return struct(
            start.alias("start"),
            (start + length(matches[index])).alias("end"),
            search.kind.alias("kind"),
            matches[index].alias("value"),
            right(gaps[index], context_length).alias("before"),
            left(gaps[index + 1], context_length).alias("after"),
        )

    return transform(match_starts(search), build_mention)


def _drop_overlapping_candidates(ordered: Column) -> Column:
    def filter_mentions(sorted_ends: Column) -> Column:
        def should_keep(mention: Column, index: Column) -> Column:
            overlaps_previous = get(sorted_ends, index - 1) > mention.start
            overlaps_next = mention.end > get(ordered, index + 1).start
            return (mention.kind != DISCOVERED_KIND) | ~(
                overlaps_previous | overlaps_next
            ).eqNullSafe(True)

        return F.filter(ordered, should_keep)

    return let(sort_array(ordered.end), filter_mentions)
