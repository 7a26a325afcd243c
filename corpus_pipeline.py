"""Convert raw documents to training token files in five stages of `pegledger.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last return document rows unmodified, preserving any extra columns. Empty input
produces empty output at every stage.

    spark-submit --py-files pegledger.zip corpus_pipeline.py CORPUS_FOLDER TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pegledger.llm.decontamination import drop_contaminated
from pegledger.llm.host_rules import drop_low_quality
from pegledger.llm.jaccard import drop_near_duplicates
from pegledger.llm.mixing import mix_sources
from pegledger.llm.queries import TRAINING_MIX, write_and_summarize_tokens
from pegledger.llm.runtime import read_table, stage
from pegledger.session import build_session
from pegledger.storage.scratch import discard


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and noisy texts, and all documents from low-quality sources."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that each source, including null, meets its target weight."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files, including duplicates and null texts; return row locations."""
    return write_and_summarize_tokens(docs, token_dir)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Token files are written to `token_dir` (default: a new directory under `spark.checkpoint.dir`).
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        options = {"token_dir": token_dir} if stage_fn is tokenize else {}
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir, **options))
        discard(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files for training"
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new location for the token files")
    args = parser.parse_args()
    written = run(build_session(), args.corpus, args.tokens)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
