"""Check the corpus jobs that have SQL equivalents against DuckDB on the same input tables."""

import pytest

from nightbook.llm import jobs, jobs_sql
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.infilled_documents: jobs_sql.INFILLED_DOCUMENTS,
    jobs.conversation_prefixes: jobs_sql.CONVERSATION_PREFIXES,
    jobs.repeated_bytes: jobs_sql.REPEATED_BYTES,
    jobs.page_verdicts: jobs_sql.PAGE_VERDICTS,
}
BASE_SPANS_SQL = {
    jobs.personal_data_spans: jobs_sql.PERSONAL_DATA_SEEDS,
    jobs.secret_spans: jobs_sql.BASE_SECRETS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_tables_equal(job(spark, small_dir), run_sql(small_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", BASE_SPANS_SQL, ids=lambda job: job.__name__)
def test_base_spans_match_reference_sql(spark, medium_dir, job):
    assert_tables_equal(
        job(spark, medium_dir).drop("spans"), run_sql(medium_dir, BASE_SPANS_SQL[job])
    )
