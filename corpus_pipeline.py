"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, whatever they are named. Every stage processes very long texts without
truncation, using memory linear in the text length, and returns an empty table for empty input.
If the session has no Arrow batch byte limit, a small one is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from nightbook.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    personal_data,
)
from nightbook.llm.frames import limit_arrow_batches
from nightbook.llm.jobs import load_encoder, read_table
from nightbook.llm.secret_scan import secret_spans_column
from nightbook.sources.scratch import scratch_scope
from nightbook.sources.workspace import Workspace

EOS_TOKEN_ID = 0
# The JVM stages leave the heap fully expanded, so the Python stages must keep memory usage low.
_ARROW_BATCH_BYTES = 2 << 20
_TOKEN_CACHE_BYTES = 25_000_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents and drop documents that match none of them.

    Drops null and empty texts, texts with no letters, and texts that every model encodes in more
    bits than their raw bytes. A two-way tie between languages is kept; larger ties are dropped.
    A missing ``lang`` or id does not cause a row to be dropped, and duplicate rows are kept or
    dropped together. Very long texts are scored on all of their bytes.
    """
    limit_arrow_batches(spark, _ARROW_BATCH_BYTES)
    models = language_id.train_language_models(docs)
    threshold = language_id.RAW_BITS_PER_BYTE
    return language_id.filter_by_language_score(
        docs, models, max_bits_per_byte=threshold
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last).

    Ties on id are broken by a row hash, and identical rows are kept once. Null and empty texts never
    count as duplicates and are kept. Very long texts are compared on all of their shingles.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Null and empty texts are kept. Ids are ignored, so duplicate rows are kept or dropped together.
    Very long texts are scanned in full and need proportionally more overlap to be dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets with placeholders, and update ``n_chars`` if present.

    All rows are kept, including duplicates, and null and empty texts are unchanged. Overlapping
    matches share one placeholder. Very long texts are redacted in full.
    """
    redacted_df = personal_data.redact_personal_data(
        docs, also=secret_spans_column(col("text"))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents by id into 1024-token sequences and return the pieces with their token ids.

    All rows are packed, including duplicates. Ties on id are broken by a text hash, and null ids sort
    last. A null or empty text yields only the EOS token, and a very long text spans sequences.
    """
    limit_arrow_batches(spark, _ARROW_BATCH_BYTES)
    encoder = load_encoder(spark, "byte_bpe_50k.json", cache_bytes=_TOKEN_CACHE_BYTES)
    return packing.pack_documents(docs, encoder, EOS_TOKEN_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a table named after its stage.

    Returns the packed pieces. If ``output_dir`` is set, also writes the padded ``sequences`` table.
    Each stage's intermediate tables are removed before the next stage starts.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = workspace.write(name, stage(spark, docs, sf_dir))
    if output_dir:
        seq_length = packing.PackingConfig().length
        workspace.write(
            "sequences",
            packing.assemble_sequences(docs, seq_length, pad_id=EOS_TOKEN_ID),
        )
    return docs
