"""Scan text for credentials, using a trigram index to prefilter the rows each regex runs on."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from nightbook.llm.bloom import left_join_sparse
from nightbook.llm.expressions import match_starts, regex_search
from nightbook.llm.frames import unique_column_name, expand_struct
from nightbook.llm.trigrams import (
    search_index,
    build_trigram_index,
    build_trigram_query,
)


class SecretRule(NamedTuple):
    r"""A detection rule. Matches are reported if ``group`` has at least ``min_length`` characters.

    The pattern must never produce an empty match. It is parsed in Python with ``re.ASCII`` to
    derive trigrams and executed in Java, so it must use syntax that both support. Java's ``\b`` is
    Unicode-aware; use ``(?<!\w)`` for an ASCII word boundary.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Published formats of common keys and tokens.
_KEY_LABEL_PATTERN = "[A-Z ]{0,24}PRIVATE KEY-----"
FORMAT_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL_PATTERN}(?:[\w\s+/=]++-----END {_KEY_LABEL_PATTERN})?",
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``spans`` array of (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Each span covers a rule's full leftmost non-overlapping match. Offsets are in code points and
    ``end`` is exclusive. Rules with no required trigram scan every row. ``index`` can be a
    precomputed ``build_trigram_index`` result for ``docs``; if omitted, one is built for these
    rules. Only the candidate rows returned by the index are shuffled.

    Every input row is returned with the spans for its own text, regardless of its id or of
    duplicate rows. Null or empty text has no spans. Very long texts are scanned in full, with
    memory linear in their length. Empty input produces empty output.
    """
    queries = {
        rule_idx: build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    if index is None:
        index = build_trigram_index(
            docs, {t for query in queries.values() for clause in query for t in clause}
        )
    rules_col = unique_column_name(docs, "rules")
    candidates = (
        search_index(index, queries)
        .groupBy("key")
        .agg(collect_set("query").alias(rules_col))
    )
    may_match = [
        array_contains(rules_col, i) if query else lit(True)
        for i, query in queries.items()
    ]
    spans = _verify_matches(col("text"), rules, may_match).alias("spans")
    return expand_struct(left_join_sparse(docs, candidates), struct(spans)).drop(
        rules_col
    )


def secret_spans_column(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the ``scan_secrets`` spans as a native expression, for one-off scans without an index."""
    return _verify_matches(text, rules, [lit(True)] * len(rules))


def _verify_matches(
    text: Column, rules: Sequence[SecretRule], may_match: Sequence[Column]
) -> Column:
    if not rules or any(re.fullmatch(rule.pattern, "") for rule in rules):
        raise ValueError("There must be a rule, and none may match the empty text")

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        groups = regexp_extract_all(text, lit(rule.pattern), rule.group)
        meets_min_length = transform(
            groups, lambda group: length(group) >= rule.min_length
        )
        result = regex_search(
            text, rule.pattern, rule=lit(rule_idx), counts=meets_min_length
        )
        return when(
            may_match[rule_idx].eqNullSafe(True) & text.rlike(rule.pattern), result
        )

    def locate_matches(result: Column) -> Column:
        def build_entry(start: Column, match_idx: Column) -> Column:
            end = start + length(result.matches[match_idx])
            fields = start.alias("start"), result.rule.alias("rule"), end.alias("end")
            return when(result.counts[match_idx], struct(*fields))

        return transform(match_starts(result), build_entry)

    def to_span(entry: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[entry.rule]
        return struct(
            kind.alias("kind"), entry.start.alias("start"), entry.end.alias("end")
        )

    rule_results = array_compact(array(*map(apply_rule, range(len(rules)), rules)))
    entries = array_compact(flatten(transform(rule_results, locate_matches)))
    return transform(sort_array(entries), to_span)
