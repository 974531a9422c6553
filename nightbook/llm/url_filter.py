"""URL filtering by host and path rules and a block list of any size, using built-in expressions."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from nightbook.cluster import get_fixed_shuffle_partitions
from nightbook.llm.bloom import BlockedBloomFilter
from nightbook.llm.expressions import ascii_lower
from nightbook.llm.frames import stored, expand_struct

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Campaign and click tracking parameters, which do not identify a page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Host labels typical of public block lists.
BLOCKED_LABELS = ("ads", "adult", "bets", "casino", "pills", "spam")
# Meta tag names and value patterns that signal a text-mining opt-out or adult content.
_OPT_OUT_META_TAGS = {
    "robots": "noai|noindex|none",
    "tdm-reservation": "1",
    "rating": "adult|RTA-5042-1996-1400-1577-RTA",
}
# The shuffle hash join holds one block list partition in memory and cannot spill it.
_LIST_BYTES_PER_TASK = 32 << 20


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the path, or "" if absent."""
    return ascii_lower(_part(url, 1))


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, leading ``www.``, trailing dot or slash, repeated
    slashes, fragment and tracking parameters. The remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(_part(url, 2), "/(?=/|$)", "")
    query_params = F.filter(
        split(_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def compile_block_list(
    pages: DataFrame, labels: Sequence[str] = BLOCKED_LABELS
) -> DataFrame:
    """Return the ``url`` and ``reason`` for each crawled page to exclude from training.

    A page is excluded if its optional ``html`` column contains an opt-out meta tag or its host
    contains one of ``labels``. Used as a block list, the result also covers other fetches of the
    page: URL variants, other crawls and fetches that predate the tag. Nulls never match.
    """
    html = col("html") if "html" in pages.columns else lit("")
    tag_pattern = r"""(?i)<meta\s(?=[^<>]*\bname=["']?{}\b)[^<>]*\bcontent=["']?[^"'<>]*\b(?:{})\b"""
    opt_out_reasons = [
        when(html.rlike(tag_pattern.format(*tag)), tag[0])
        for tag in _OPT_OUT_META_TAGS.items()
    ]
    is_blocked_host = exists(
        split(extract_host(col("url")), "[.-]"), lambda label: label.isin(*labels)
    )
    reason = coalesce(*opt_out_reasons, when(is_blocked_host, "host"))
    return pages.select("url", reason.alias("reason")).dropna()


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: int = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to pages.

    Both inputs need a ``url`` column. The longest matching rule applies, with ties going to the
    first. If no rule matches, a page is blocked when its canonical URL is in ``block_list``. A Bloom
    filter rules out most pages without a shuffle; only candidate matches go to the exact join.

    All rows are preserved, including duplicates. A URL that is null or lacks ``://`` gets an empty
    host and path, is not listed and is allowed. Such URLs and duplicates in the block list have no
    effect. Long URLs are compared without truncation. Either input may be empty.
    """
    url = col("url")
    canonical = col("canonical_url")
    blocked_urls = block_list.select(canonical_url(url).alias("canonical_url"))
    blocked_urls = (
        stored(blocked_urls.distinct()).dropna().withColumn("listed", lit(True))
    )
    url_parts = struct(
        extract_host(url).alias("host"),
        _part(url, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    parsed = expand_struct(pages.drop("listed"), url_parts)
    bloom = BlockedBloomFilter(blocked_urls, canonical, bits_per_key)
    candidates, non_candidates = bloom.split(parsed, canonical)
    n_bytes = blocked_urls.agg(F.sum(octet_length(canonical) + 32)).first()[0] or 0
    n_partitions = max(
        n_bytes // _LIST_BYTES_PER_TASK,
        get_fixed_shuffle_partitions(pages.sparkSession),
    )
    build_side = blocked_urls.repartition(n_partitions, canonical).hint("shuffle_hash")
    # Look up each distinct URL once, then join back so that skewed partitions can be split.
    lookup_keys = stored(candidates.select(canonical).distinct()).repartition(
        n_partitions, canonical
    )
    checked = candidates.join(
        stored(lookup_keys.join(build_side, "canonical_url")), "canonical_url", "left"
    )
    all_pages = non_candidates.unionByName(checked, allowMissingColumns=True)

    is_listed = col("listed").isNotNull()
    matched_rule = _longest_matching_rule(rules)
    verdict = coalesce(
        matched_rule.verdict, when(is_listed, "block").otherwise("allow")
    )
    return all_pages.withColumns(
        {"listed": is_listed, "rule": matched_rule.rule, "verdict": verdict}
    )


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = col("host")
    path = col("path")
    schema = "struct<rule: string, verdict: string>"
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(schema),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*rule_matches, lit(None).cast(schema))
