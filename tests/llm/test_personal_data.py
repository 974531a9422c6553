# All addresses, numbers and names in this file are synthetic test data.
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from nightbook.llm import jobs
from nightbook.llm.expressions import exclusive_prefix_sum
from nightbook.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import corpus
from tests.support import index_by_key, make_df, collect_records, count_shuffled_rows


def reference_seed_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    def is_valid_ipv4(value):
        return all(
            len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in value.split(".")
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", is_valid_ipv4),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in detectors.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row, discovered=False):
    selected = [
        span for span in row["spans"] if (span["kind"] == "identifier") == discovered
    ]
    return [(span["kind"], span["start"], span["end"]) for span in selected]


def get_discovered_values(df):
    return {
        row["text"][a:b]
        for row in collect_records(df)
        for _, a, b in get_spans(row, discovered=True)
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"a1.@+- (_é🙂\n", "a@b.c", "10.0.0.255", "256", "007", "4111111111111111"]
    parts += ["+1 (555) 555-0100", "4111-1111 1111-1111", "+37828224631000", "5"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+378282246310005",
        "1.2.3.0000255",
    ]
    texts += [
        "7" * 9000,
        "1 " * 9000,
        "a" * 9000 + " 1",
        "a@b" + ".c" * 9000,
        "a-" * 5000 + " 1",
    ]
    texts += ["é a@b.cd " * 3000]
    rows = [
        *enumerate(texts),
        *corpus.EDGE_CASE_ROWS,
        (1, "x@y.z"),
        (1, "x@y.z"),
        (None, "x 1.1.1.1"),
    ]

    records = collect_records(
        find_personal_data(
            corpus.make_documents_df(
                spark, rows, [*corpus.CONFLICTING_COLUMNS, "spans"]
            )
        )
    )
    assert corpus.count_rows_by_value(records, "doc_id", "text") == Counter(rows)
    corpus.assert_extra_columns_preserved(records)
    for row in records:
        assert get_spans(row) == reference_seed_spans(row["text"])
        for _, start, end in get_spans(row, discovered=True):
            assert all(
                end <= seed_start or seed_end <= start
                for _, seed_start, seed_end in get_spans(row)
            )


def test_bootstrap_discovers_new_identifiers_and_contexts_across_iterations(spark):
    names = corpus.generate_words(1, 220, 10**6)
    texts = [f"Please contact: {name}@example.org" for name in names[:200]]
    texts += [f"Please contact: KX-{7000 + n}" for n in range(60)]
    texts += [
        "badge ZQ-1234 expired",
        "contact us",
        "Released in 1999 as build 20240101",
    ]
    texts += ["Please contact: v2"] + [f"{name} costs 1234.50" for name in names[200:]]
    texts += ["invoice x@example.org"] * 50 + ["invoice 555123"]
    docs = corpus.make_documents_df(spark, enumerate(texts))
    first_iteration_values = {f"KX-{7000 + n}" for n in range(60)}
    assert (
        get_discovered_values(
            find_personal_data(docs, None, BootstrapConfig(iterations=1))
        )
        == first_iteration_values
    )
    assert get_discovered_values(find_personal_data(docs)) == first_iteration_values | {
        "ZQ-1234"
    }


def reference_bootstrap(mentions, seeds, negatives, config):
    """Compute each value's confidence from (word before last, last word, value, next word) tuples."""
    values_by_pattern = defaultdict(set)
    for second_prev_word, prev_word, value, next_word in mentions:
        shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", value))
        for pattern in (
            f"{prev_word} _",
            f"{second_prev_word} {prev_word} _",
            f"{prev_word} _ {next_word}",
            f"={shape}",
        ):
            values_by_pattern[pattern].add(value)
    scores = dict.fromkeys(seeds, 1)
    for _ in range(config.iterations):
        next_scores = dict.fromkeys(seeds, 1)
        for values in values_by_pattern.values():
            support = sum(scores.get(value, 0) for value in values)
            penalty = config.doubt + config.harmless_weight * len(values & negatives)
            penalty += sum(
                config.unknown_weight * (1 - scores.get(v, 0))
                for v in values - negatives
            )
            if (confidence := support / (support + penalty)) >= config.min_confidence:
                next_scores |= {
                    v: max(next_scores.get(v, 0), confidence)
                    for v in values - negatives
                }
        scores = next_scores
    return scores


def test_confidences_match_reference_bootstrap(spark):
    rng = random.Random(0)
    seeds = [f"u{n}@example.org" for n in range(400)]
    dates = [f"{year}-03-01" for year in range(1950, 2000)]
    member_ids, badge_ids, unrelated_ids = (
        [template.format(n) for n in range(1111, 1191)]
        for template in ("KX-{}", "{}/B7", "ZZ_{}")
    )
    values_by_context = {
        "contact": seeds + member_ids[:50] + dates[:3],
        "member": member_ids + badge_ids[:45],
        "since": seeds[:40] + dates + unrelated_ids,
        "part": seeds[:20] + unrelated_ids,
    }
    mentions = [
        (
            rng.choice(["our", "the"]),
            context,
            value,
            rng.choice(corpus.generate_words(0, 30)),
        )
        for context, values in values_by_context.items()
        for value in values
    ]
    mentions += [("a", "box", value, "b") for value in badge_ids]
    records = collect_records(
        find_personal_data(
            corpus.make_documents_df(spark, enumerate(map(" ".join, mentions)))
        )
    )
    confidences = {
        row["text"][span["start"] : span["end"]]: span["confidence"]
        for row in records
        for span in row["spans"]
    }
    assert confidences == pytest.approx(
        reference_bootstrap(mentions, seeds, set(dates), BootstrapConfig())
    )
    assert confidences.keys() == {*seeds, *member_ids, *badge_ids}


def test_context_dominated_by_ordinary_words_is_not_used_as_pattern(spark):
    words = corpus.generate_words(1, 2000, 10**6)
    texts = [
        f"{context} u{n}@example.org" for context in ("the", "login") for n in range(60)
    ]
    texts += [f"The {word}." for word in words] + [
        f"login {word}" for word in words[:50]
    ]
    docs = corpus.make_documents_df(
        spark, enumerate([*texts, "the ISO-9001", "login AB1234"])
    )
    assert get_discovered_values(find_personal_data(docs)) == {"AB1234"}


def test_known_identifiers_act_as_seeds_or_negative_examples(spark):
    docs = corpus.make_documents_df(
        spark, [(n, f"patient MR/{n:06} was seen") for n in range(40)]
    )
    examples = [(f"MR/{n:06}", n == 0 or None) for n in range(30)]
    known_df = make_df(spark, examples, "value string, is_harmless boolean")
    assert get_discovered_values(find_personal_data(docs, known_df)) == {
        f"MR/{n:06}" for n in range(1, 40)
    }


def test_redaction_handles_very_long_list_of_numbers(spark):
    text = "\n".join(map(str, range(3_000_001, 3_130_001)))
    [row] = collect_records(
        redact_personal_data(corpus.make_documents_df(spark, [(1, f"{text} é a@b.cd")]))
    )
    assert row["text"] == f"{text} é [EMAIL]"


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🙂 a@b.cd, 10.0.0.1!": "🙂 [EMAIL], [IP]!",
        "call +378282246310005 now": "call [PHONE] now",
        "x@1.2.3.4.org": "[EMAIL]",
        "\ufeff\ufffe a@b.cd\ufeff\x00": "\ufeff\ufffe [EMAIL]\ufeff\x00",
        "1.2.3.4+1 555 555 0100": "[IP][PHONE]",
        "Version 2.0 of 1999": "Version 2.0 of 1999",
        "": "",
        None: None,
    }
    docs = corpus.make_documents_df(
        spark, enumerate(cases), [*corpus.CONFLICTING_COLUMNS, "spans"]
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert corpus.count_rows_by_value(
        redacted_df, "doc_id", "text", "spans"
    ) == Counter((n, text, "spans") for n, text in enumerate(cases.values()))


def test_texts_with_numbers_but_no_personal_data_are_not_shuffled(spark, tmp_path):
    clean_rows = [(n, f"chapter {n} came out on 2020-03-01") for n in range(500)]
    data_dir = corpus.write_corpus_dir(
        tmp_path, [*clean_rows, (500, "write to a@example.org")]
    )
    redacted_df = redact_personal_data(jobs.read_table(spark, data_dir, "documents"))
    assert corpus.count_rows_by_value(redacted_df) == Counter(
        [*clean_rows, (500, "write to [EMAIL]")]
    )
    assert 0 < count_shuffled_rows(redacted_df) < 5


def test_job_reports_seed_span_counts_and_digest(spark, tmp_path):
    data_dir = corpus.write_corpus_dir(
        tmp_path, [(1, "1.2.3.4@a.b 4111111111111111"), (2, None)]
    )
    report = index_by_key(jobs.personal_data_spans(spark, data_dir), "doc_id")
    serialized_spans = "email:0:11,ip:0:7,card:12:28"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert list(report[1].values()) == [1, 1, 1, 1, 0, digest, serialized_spans]
    assert list(report[2].values()) == [2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""]


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(find_personal_data(corpus.make_documents_df(spark, [])))


def test_exclusive_prefix_sum_across_block_boundaries(spark):
    arrays_df = make_df(
        spark, [(list(range(n)),) for n in (0, 1, 128, 129, 700)], "numbers array<int>"
    )
    for row in collect_records(
        arrays_df.withColumn("totals", exclusive_prefix_sum(col("numbers")))
    ):
        assert row["totals"] == [n * (n - 1) // 2 for n in row["numbers"]]
