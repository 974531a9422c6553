import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from nightbook.llm import jobs
from nightbook.llm.fill_in_middle import FimConfig, fill_in_middle, restore_text
from tests.llm import corpus
from tests.support import collect_records

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+",
    "character": r"(?s).",
}


def reference_fill_in_middle(doc_id, text, config):
    units = re.findall(UNIT_PATTERNS[config.unit], text or "")
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[n : n + 8], 16) for n in range(0, 32, 8)
    )
    if (
        not text
        or any(m in text for m in config.marks.values())
        or sample_hash % 100 >= config.percent
    ):
        return text, len(units), "plain", None, None
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_hash % 100 < config.spm_percent else "psm"
    parts = {"p": config.prefix_mark + prefix, "s": config.suffix_mark + suffix}
    output = parts[form[0]] + parts[form[1]] + config.middle_mark + middle
    return output, len(units), form, len(prefix), len(middle)


@pytest.mark.parametrize(
    "rule",
    [
        FimConfig(),
        FimConfig("word", percent=60, spm_percent=20, seed=1),
        FimConfig(
            "character", prefix_mark="<|pre|>", middle_mark="[mid é]", suffix_mark="(*)"
        ),
    ],
    ids=lambda config: config.unit,
)
def test_fim_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(0)
    fragments = [*"ab  \n\n\n\r\t\x00é日🙂 <>PSM", "<P", "M>", "(*"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += ["\n", "\n\n\n", "a\n", "x<S>y\n", "é🙂 line\n" * 200_000, "x" * 3_000_000]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    docs_df = corpus.make_documents_df(
        spark, rows, [*corpus.CONFLICTING_COLUMNS, "cuts", "form", "n_units"]
    )
    restored_text = restore_text(col("text"), col("form"), rule)
    actual = collect_records(
        fill_in_middle(docs_df, rule).withColumn("original", restored_text)
    )
    output_cols = ["text", "n_units", "form", "prefix_chars", "middle_chars"]
    assert corpus.count_rows_by_value(
        actual, "doc_id", "original", *output_cols
    ) == Counter((*row, *reference_fill_in_middle(*row, rule)) for row in rows)
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}
    assert {row["cuts"] for row in actual} == {"cuts"}
    corpus.assert_extra_columns_preserved(actual)


@pytest.mark.parametrize("mark", ["", "<M>", "<M>x", "||", "x<", ">x"])
def test_rejects_sentinels_that_could_overlap(mark):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(prefix_mark=mark)


def test_job_treats_null_text_as_empty_and_avoids_shuffle(spark, tmp_path):
    report_df = jobs.infilled_documents(
        spark, corpus.write_corpus_dir(tmp_path, [(1, None)])
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert corpus.count_rows_by_value(report_df) == {
        (1, 0, "plain", None, None, empty_digest, empty_digest): 1
    }
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert not collect_records(fill_in_middle(corpus.make_documents_df(spark, [])))
