# All keys, tokens and passwords in this file are synthetic test data.
import hashlib
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from nightbook.llm import jobs
from nightbook.llm.secret_scan import (
    RULES,
    SecretRule,
    scan_secrets,
    secret_spans_column,
)
from nightbook.llm.trigrams import (
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm import corpus
from tests.support import index_by_key, collect_records

SECRETS = {
    "assign": "Api_Key' : \"abc+/_.=-123",
    "access": "AKIA" + "X" * 12,
    "hex": "0a" * 16,
    "private_key": "-----BEGIN EC PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_password": "://user:word@",
}

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "é", "[ab]", "[a-c]", "[^a]", ".", r"\w", r"\b", ""]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "{}{}abc",
                "({}|{})",
                "(?:{})?{}",
                "(?:{})*{}",
                "(?:{})+{}",
                "(?i:{}){}",
            ]
            + ["(?:{}){{2}}{}", "(?:{}){{2,}}{}", "(?={}){}", "(?!{}){}", "(?>{}){}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def extract_trigrams(text):
    data = text.encode().lower()
    return {int.from_bytes(data[n : n + 3]) for n in range(len(data) - 2)}


def brute_force_scan(text):
    spans = [
        {"kind": rule.kind, "start": match.start(), "end": match.end()}
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@settings(deadline=None, max_examples=400)
@given(REGEX_STRATEGY, st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    regex = re.compile(pattern, re.ASCII)
    for _ in range(60):
        text = "".join(rng.choices(["a", "b", "B", "abc", "cab", "ABC", "é", " "], k=5))
        assert not regex.search(text) or all(
            clause & extract_trigrams(text) for clause in query
        )


def test_only_rule_without_literals_requires_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]
    assert build_trigram_query("AKIA[A-Z0-9]+") == {
        frozenset(extract_trigrams(t)) for t in ("aki", "kia")
    }
    assert build_trigram_query(r"(abc|xyz)\d+") == {
        frozenset(extract_trigrams("abc") | extract_trigrams("xyz"))
    }
    assert not build_trigram_query("abc|x")


def test_indexed_scan_matches_full_scan(spark):
    rng = random.Random(0)
    parts = [
        *SECRETS.values(),
        *" =:'\"\né🙂",
        "token",
        "PASSWD",
        "ſecret",
        "short",
        "AKIA",
        "0a",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(500)]
    texts += ["é " * 1_500_000 + "secret=12345678", "tok", "en=12345678"]
    texts += [f"{SECRETS['private_key']}\nxx+/\nxx==\n-----END EC PRIVATE KEY-----."]
    texts += ["é token=12345678 " * 40_000]
    rows = [
        *enumerate(texts),
        *corpus.EDGE_CASE_ROWS,
        *[(n, "token=12345678") for n in (1, 1, None)],
    ]
    scanned_df = scan_secrets(
        corpus.make_documents_df(spark, rows, [*corpus.CONFLICTING_COLUMNS, "spans"])
    )
    records = collect_records(
        scanned_df.withColumn("direct", secret_spans_column(col("text")))
    )
    assert corpus.count_rows_by_value(records, "doc_id", "text") == Counter(rows)
    assert all(
        row["spans"] == row["direct"] == brute_force_scan(row["text"])
        for row in records
    )
    assert {span["kind"] for row in records for span in row["spans"]} == set(SECRETS)
    corpus.assert_extra_columns_preserved(records)


def test_full_index_supports_custom_rules_and_prunes_candidates(spark):
    rows = [(1, "PIN 12"), (2, "pin code"), (3, "pi n 12"), (4, "é"), (5, None)]
    docs = corpus.make_documents_df(spark, rows)
    index_df = build_trigram_index(docs)
    assert corpus.count_rows_by_value(
        index_df.select("key.doc_id", "trigram")
    ) == Counter(
        (doc_id, trigram)
        for doc_id, text in rows
        for trigram in extract_trigrams(text or "")
    )
    rule = SecretRule("pin", r"PIN \d+")
    candidates_df = search_index(index_df, {0: build_trigram_query(rule.pattern)})
    assert corpus.count_rows_by_value(candidates_df.select("key.doc_id")) == {
        (1,): 1,
        (2,): 1,
    }
    records = collect_records(scan_secrets(docs, [rule], index_df))
    assert [row["doc_id"] for row in records if row["spans"]] == [1]


def test_job_reports_base_rule_spans_separately(spark, tmp_path):
    near_misses = f"token=1234567 AKIA{'X' * 11} {'a' * 31} to\u212aen=12345678"
    rows = [(1, f"token={'a' * 32} {SECRETS['slack']}"), (2, None), (3, near_misses)]
    report = index_by_key(
        jobs.secret_spans(spark, corpus.write_corpus_dir(tmp_path, rows)), "doc_id"
    )
    base_spans = "assign:0:38,hex:6:38"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert list(report[1].values()) == [1, 1, 0, 1, digest, f"{base_spans},slack:39:54"]
    for n in (2, 3):
        assert list(report[n].values()) == [
            n,
            0,
            0,
            0,
            hashlib.sha256().hexdigest(),
            "",
        ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(scan_secrets(corpus.make_documents_df(spark, [])))
