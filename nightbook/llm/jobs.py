"""One job per corpus operator, reading its input tables from a data directory.

Each job returns a compact summary of the operator's full result, with checksums in place of text
and token ids, so that two runs or two corpora are cheap to compare.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from nightbook.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    language_id,
    packing,
    personal_data,
    prefix_trie,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_files,
    top_k,
    url_filter,
)
from nightbook.llm.tokenizing import CACHE_BYTES, TokenEncoder
from nightbook.sources.files import StoragePath
from nightbook.sources.parquet import scan_parquet
from nightbook.sources.workspace import Workspace

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return scan_parquet(
        spark, (StoragePath(spark, str(data_dir)) / f"{name}.parquet").uri
    )


def load_encoder(
    spark: SparkSession,
    name: str,
    tokenizer_dir: str | None = None,
    cache_bytes: int = CACHE_BYTES,
) -> TokenEncoder:
    """Load a tokenizer from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).resolve()
    return TokenEncoder(spark, f"file://{path}", cache_bytes)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents; checksum the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    single_spaced = regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    normalized_text = coalesce(trim(single_spaced), lit(""))
    return substring_dedup.remove_repeated_passages(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    texts_per_language: int = language_id.TEXTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from training.

    Each language is trained on ``texts_per_language`` of the remaining texts, or on all if that
    is 0. A row with a null id is in neither split: it is not trained on and not marked held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    models = language_id.train_language_models(
        docs.filter(~held_out), texts_per_language=texts_per_language
    )
    return language_id.identify_language(docs.select("doc_id", "text"), models).select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(
    spark: SparkSession,
    data_dir: str,
    bootstrap: personal_data.BootstrapConfig = personal_data.BootstrapConfig(),
) -> DataFrame:
    """Report the personal data in each document: seed match counts by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = personal_data.find_personal_data(docs, bootstrap=bootstrap)
    return _summarize_spans(detections, personal_data.SEED_KINDS)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the tokenized corpus to the ``tokens`` directory and list the documents read back."""
    uri = (Workspace(spark, output_dir).root / "tokens").uri
    encoder = load_encoder(spark, tokenizer, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), encoder, uri, end_id
    )
    return token_files.read_token_files(spark, uri).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: match counts for the base rules, spans for all rules."""
    detections = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(detections, [rule.kind for rule in secret_scan.BASE_RULES])


def classify_pages(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, falling back to the block list."""
    classified = url_filter.classify_urls(
        pages.select("page_id", "url"), block_list, URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def unwanted_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a block list from ``pages`` and union it with the ``block_list`` table, if present.

    Save the result as ``block_list`` to carry one crawl's opt-outs over to the next.
    """
    new_entries = url_filter.compile_block_list(read_table(spark, data_dir, "pages"))
    if not (StoragePath(spark, str(data_dir)) / "block_list.parquet").exists():
        return new_entries
    existing_entries = read_table(spark, data_dir, "block_list")
    return new_entries.unionByName(existing_entries, allowMissingColumns=True).select(
        new_entries.columns
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each row of ``pages``, using the block list from ``unwanted_urls``."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), unwanted_urls(spark, data_dir)
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_join.cluster_similar_documents(
        read_table(spark, data_dir, "documents"), threshold
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    rule: decontamination.ContaminationConfig = decontamination.ContaminationConfig(),
) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches.

    The last three columns also include near matches: the word count, the item count, and the
    maximum over matched positions of the distance to the closest phrase (null if nothing matches).
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark, rule).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
        size("near_item_ids").cast("long").alias("n_near_items"),
        array_max("matches.distance").alias("max_distance"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return the position of each document piece in the packed 1024-token training sequences."""
    encoder = load_encoder(spark, tokenizer, tokenizer_dir)
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder, end_id
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Return the packed training sequences, padded to 1024 tokens with ``end_id``."""
    encoder = load_encoder(spark, tokenizer, tokenizer_dir)
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder, end_id
    )
    return packing.assemble_sequences(
        pieces, packing.PackingConfig().length, pad_id=end_id
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` other rows by quantized inner product, for ids divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )


def infilled_documents(
    spark: SparkSession,
    data_dir: str,
    infilling: fill_in_middle.FimConfig = fill_in_middle.FimConfig(),
) -> DataFrame:
    """Report each document's fill-in-the-middle split, with output and round-trip checksums."""
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna({"text": ""})
    )
    restored_text = fill_in_middle.restore_text(col("text"), col("form"), infilling)
    return fill_in_middle.fill_in_middle(docs, infilling).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restored_text, 256).alias("restored_sha256"),
    )


def trie_report(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    band_depth: int = prefix_trie.BAND_DEPTH,
) -> DataFrame:
    """List the nodes of the conversation prefix trie, keyed by smallest ``conv_id`` and depth."""
    nodes = prefix_trie.build_prefix_trie(
        turns, conv_ids, band=band_depth
    ).with_end_digests()
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *prefix_trie.METRIC_COLUMNS, "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shared turn prefixes in ``conversations`` and the savings from caching them."""
    return trie_report(read_table(spark, data_dir, "conversations"))


def repeated_bytes(
    spark: SparkSession,
    data_dir: str,
    repeats: suffix_dedup.RepeatConfig = suffix_dedup.RepeatConfig(),
) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier documents; checksum the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs, repeats).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(
    spark: SparkSession,
    data_dir: str,
    repeats: suffix_dedup.RepeatConfig = suffix_dedup.RepeatConfig(),
) -> DataFrame:
    """Return the byte strings shared between documents, each with all of its start positions."""
    return suffix_dedup.find_repeat_groups(
        read_table(spark, data_dir, "documents"), repeats
    )


def _summarize_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return detections.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
