"""Reports that run each corpus operator with its production settings, one row per input row.

A corpus directory contains `documents`, `pages`, `labels` and `benchmark` as `<name>.parquet`. For
operators with large outputs, the report returns sizes and checksums so that runs can be compared.
"""

import os
from pathlib import Path
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from pegledger.llm.compression_score import fit_classifier, score_quality
from pegledger.llm.decontamination import flag_contaminated
from pegledger.llm.extraction import extract_main_text, fit_labeller
from pegledger.llm.host_rules import TEXT_METRICS, evaluate_documents
from pegledger.llm.jaccard import find_near_duplicate_groups
from pegledger.llm.licenses import scan_licenses
from pegledger.llm.mixing import MixConfig, compute_copy_counts, cyclic_weights
from pegledger.llm.repeats import remove_duplicate_substrings
from pegledger.llm.runtime import Columns, map_partitions, read_table
from pegledger.llm.sharding import assign_shards
from pegledger.llm.token_files import TokenFiles
from pegledger.storage.scratch import new_scratch_location

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
QUALITY_SCORE_THRESHOLD = 0.3
TRAINING_MIX = MixConfig(cyclic_weights((1, 2, 3)), budget=1.0, max_epochs=3)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = extract_main_text(pages, fit_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, and shard and slot in a deterministic shuffle.

    Shards are balanced by row count. Adding a shard reshuffles all rows, so `grown_shard` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records, NUM_SHARDS, order=records.columns).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write new token files and read back each document's offset, token count and checksum."""
    return write_and_summarize_tokens(read_table(spark, corpus_dir, "documents"))


def write_and_summarize_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's `start`, `n_tokens` and `ids_crc32`.

    Files are written to `location`, which defaults to a new directory under `spark.checkpoint.dir`.
    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    spark = docs.sparkSession
    token_files = TokenFiles(spark, location or new_scratch_location(spark, "tokens"))
    token_files.write(
        docs,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        EOS_TOKEN_ID,
    )
    return map_partitions(
        token_files.documents(),
        lambda batches: map(_compute_token_checksums, batches),
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 200 bytes."""
    return remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "host_rate", "host_rejected"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled good, holding out 20% of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    fold = F.crc32(col("doc_id").cast("string").cast("binary")) % 5
    classifier = fit_classifier(
        docs, read_table(spark, corpus_dir, "labels").filter(fold != 0)
    )
    return score_quality(docs, classifier).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the license name mentions (the base columns) and license notices in each document.

    The score is 1 if a notice is found, 0.5 if only a name is found, and 0 otherwise.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    score = when(size("notices") > 0, 1.0).when(size("names") > 0, 0.5).otherwise(0.0)
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.first_word").alias("first_word"),
        array_max("names.first_word").alias("last_word"),
        format_labels(col("names.label")).alias("base_labels"),
        format_labels(concat("names.label", "notices.label")).alias("labels"),
        score.alias("score"),
    )


def mixture_shares(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document adds to the training mix, and its source's target."""
    return compute_copy_counts(
        read_table(spark, corpus_dir, "documents"), TRAINING_MIX
    ).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and similarity."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def _compute_token_checksums(rows: pa.RecordBatch) -> Columns:
    token_id_arrays = rows["ids"].to_numpy(zero_copy_only=False)
    return {
        "doc_id": rows["doc_id"],
        "start": rows["start"],
        "n_tokens": [len(ids) for ids in token_id_arrays],
        "ids_crc32": [crc32(ids.astype("<u4")) for ids in token_id_arrays],
    }
