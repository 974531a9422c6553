"""Entry point for ``python -m nightbook.llm``, with one subcommand per corpus job."""

from collections.abc import Sequence

from nightbook import cli
from nightbook.llm import jobs

JOBS = (
    jobs.repeated_passages,
    jobs.document_languages,
    jobs.personal_data_spans,
    jobs.stored_tokens,
    jobs.secret_spans,
    jobs.unwanted_urls,
    jobs.page_verdicts,
    jobs.near_duplicate_groups,
    jobs.benchmark_overlap,
    jobs.packed_pieces,
    jobs.packed_sequences,
    jobs.nearest_embeddings,
    jobs.infilled_documents,
    jobs.conversation_prefixes,
    jobs.repeated_bytes,
    jobs.maximal_repeats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    cli.run("nightbook.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
