# The hostnames in this file are fictional test data.
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightbook.llm import jobs
from nightbook.llm.bloom import BlockedBloomFilter
from nightbook.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.llm import corpus
from tests.support import make_df, collect_records


def make_pages_df(spark, urls, extra_columns=()):
    docs_df = corpus.make_documents_df(spark, enumerate(urls), extra_columns)
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "url"})


def test_url_canonicalisation(spark):
    cases = {
        "HTTPS://me@WWW.A.Example.:443//x//Y/?utm_source=f&b=2&a=1#top": "a.example/x/Y?a=1&b=2",
        "http://a.example": "a.example",
        "http://a.example/?gclid=1": "a.example",
        "http://a.example:8080/#x?y": "a.example:8080",
        "http://É.example/?utm=1": "É.example?utm=1",
        "a.example/x": None,
        "file:///x": None,
        "": None,
        None: None,
    }
    result_df = make_pages_df(spark, cases).select(
        "url", canonical_url(col("url")).alias("canonical")
    )
    assert corpus.count_rows_by_value(result_df) == Counter(cases.items())


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "http://A.Example.ORG/es/1": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10?x#y": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", "block"),
        "http://example.com/fr/": ("example.com", "/fr/", "com/fr/", "allow"),
        "http://example.com/DE/\n": ("example.com", "/DE/\n", None, "allow"),
        "https://www.example.net/listed/#top": (
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        "http://example.net/"
        + "a/" * 50_000: ("example.net", "/" + "a/" * 50_000, None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = ["http://example.org/listed", "http://example.net/listed"] * 2 + [
        None,
        "",
        "x",
    ]
    result_df = jobs.classify_pages(
        make_pages_df(spark, cases), make_pages_df(spark, blocklist)
    ).drop("listed")
    assert corpus.count_rows_by_value(result_df) == Counter(
        (n, *row) for n, row in enumerate(cases.values())
    )


def reference_verdict(url):
    """Return the expected host, path, matching rule and verdict for a URL not on the blocklist."""
    after_scheme = (url or "").partition("://")[2]
    authority = re.split("[/?#]", after_scheme)[0]
    host, path = (
        authority.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(authority) :])[0],
    )
    labels = host.split(".")
    domains = {".".join(labels[n:]) for n in range(len(labels))}
    matching_rules = [
        r for r in jobs.URL_RULES if r.host in domains and path.startswith(r.path)
    ]
    longest = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest and longest.host + longest.path,
        longest.verdict if longest else "allow",
    )


def test_random_url_verdicts_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    url_parts = [
        ["http://", "://", "x:/", "", "a://b://", "\n://"],
        ["", "a.", ".", "not", "É.İ.", "me@"],
        ["example.org", "Example.ORG", "org", "com", "b.COM", "org.", "org:80", "net"],
        [
            "",
            "/",
            "/es/",
            "/es",
            "/en/1",
            "/en/2",
            "/fr/",
            "/de/",
            "/DE/",
            "?/de/",
            "#/",
            "\n",
        ],
        ["", "x", "?a=1", "#://c.org/", "🙂\n"],
    ]
    urls = ["".join(map(rng.choice, url_parts)) for _ in range(4000)]
    data_dir = corpus.write_data_dir(
        tmp_path, pages=("page_id long, url string", list(enumerate(urls)))
    )
    expected = Counter((n, *reference_verdict(url)) for n, url in enumerate(urls))
    assert len({rule for *_, rule, _ in expected}) == len(jobs.URL_RULES) + 1
    assert (
        corpus.count_rows_by_value(jobs.page_verdicts(spark, data_dir).drop("listed"))
        == expected
    )


def test_opt_out_in_one_fetch_blocks_all_pages_with_same_canonical_url(spark, tmp_path):
    fetches = [
        ("http://a.test/x", '<META content="follow, NoAI" name="robots">', "block"),
        ("https://www.a.test/x/?utm_source=feed", "<p>an older copy</p>", "block"),
        ("http://a.test/y", '<meta name="robots" content="index"><p>noai</p>', "allow"),
        ("http://b.test/", "<meta name=tdm-reservation content=1>", "block"),
        (
            "http://c.test/",
            "<meta name=tdm-reservation content=0>" + "<meta " * 50_000,
            "allow",
        ),
        ("http://best-casino.test/", None, "block"),
        ("http://roads.test/", "", "allow"),
        (None, '<meta name="rating" content="adult">', "allow"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(fetches)]
    data_dir = corpus.write_data_dir(
        tmp_path, pages=("page_id long, url string, html string", rows)
    )
    assert corpus.count_rows_by_value(
        jobs.page_verdicts(spark, data_dir), "page_id", "verdict"
    ) == Counter(enumerate(verdict for *_, verdict in fetches))


@pytest.mark.parametrize("bits_per_key", [1, 16])
def test_bloom_filter_false_positives_do_not_affect_verdicts(spark, bits_per_key):
    urls = [f"http://a.example/{n}" for n in range(3000)] + [
        "http://a.example/3"
    ] * 1500
    pages_df = make_pages_df(
        spark,
        urls,
        [*corpus.CONFLICTING_COLUMNS, "host", "Listed", "canonical_url", "verdict"],
    )
    actual = collect_records(
        classify_urls(
            pages_df, make_pages_df(spark, urls[:3000:3]), bits_per_key=bits_per_key
        )
    )
    blocklist = set(urls[:3000:3])
    assert corpus.count_rows_by_value(actual, "url", "verdict") == Counter(
        (url, "block" if url in blocklist else "allow") for url in urls
    )
    corpus.assert_extra_columns_preserved(actual)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(20_000), col("id"))
    candidates_df, unmatched_df = bloom.split(spark.range(120_000), col("id"))
    assert unmatched_df.agg(F.min("id")).first()[0] >= 20_000
    assert 20_000 < candidates_df.count() < 20_300
    assert (
        BlockedBloomFilter(spark.range(20_000), col("id"), max_bytes=640).n_blocks == 10
    )


def test_classify_urls_handles_empty_input_and_tied_rules(spark):
    empty_df = make_df(spark, [], "url string")
    assert not collect_records(classify_urls(empty_df, empty_df))
    rules = [UrlRule("block", "example", "/"), UrlRule("allow", "example", "/")]
    [row] = collect_records(
        classify_urls(make_pages_df(spark, ["http://a.example/"]), empty_df, rules)
    )
    assert (row["verdict"], row["listed"]) == ("block", False)
