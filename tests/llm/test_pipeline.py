"""End-to-end tests for the corpus pipeline and the CLI."""

from collections import Counter
from random import Random

import corpus_pipeline
from pegledger.llm.__main__ import main
from pegledger.llm.runtime import stage
from pegledger.llm.token_files import TokenFiles
from tests.compare import create_df, rows
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, prose


def write_corpus(spark, corpus_dir, data, benchmark_rows):
    documents(spark, data).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    benchmark_text = prose(rng, 30)
    clean = [(100 + n, prose(rng, 200), "abc"[n % 3]) for n in range(30)]
    near_duplicate = (200, apply_random_edits(rng, clean[0][1], 2), "b")
    contaminated = (201, f"{prose(rng, 60)} {benchmark_text}", "a")
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*edge_case_rows(), *clean, near_duplicate, contaminated],
        [(1, benchmark_text)],
    )

    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], corpus_dir)))
    assert all(result.columns == results[0].columns for result in results[:-1])
    raw, filtered, deduplicated, decontaminated, mixed, written = (
        Counter(doc_id for (doc_id,) in rows(result, "doc_id")) for result in results
    )
    assert raw - filtered == Counter([1, 2, 3, 4, 5, 6, 8, 9, None])
    assert filtered - deduplicated == Counter([10, 200, None])
    assert deduplicated - decontaminated == Counter([201])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) >= 3
    assert written == mixed


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], []), files.location
    )
    assert files.documents().isEmpty()
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )


def test_cli_writes_report(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "Released under the MIT License.")], []
    )
    main(["license_findings", "--corpus", corpus_dir, "--into", f"{corpus_dir}/report"])
    assert rows(spark.read.parquet(f"{corpus_dir}/report"), "labels", "score") == [
        ("mit", 1)
    ]
