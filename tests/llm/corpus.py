"""Helpers for small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import create_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    text_hash row size count part host words kept spans start owner node label first origin draw
    copies target shard slot number range score quality item_id a.b""".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random words, which are unlikely to repeat."""
    words = (
        rng.choices("abcdefghijklmnoé", k=rng.randint(3, 11)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            ([prose(rng, 1)], [words[index], "the"], [])
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return (id, text, source) rows with nulls, blanks, a huge text and duplicate ids and rows."""
    rng = Random(7)
    duplicate_row_text = prose(rng, 70)
    shared_text = prose(rng, 60)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "a"),
        (4, "One", "b"),
        (5, "oNE", "b"),
        (6, "Émile ÉMILE\u00a0no\u2003break \U0001f600\x00 x\n\nx\n \nx", "é"),
        (7, prose(rng, 30_000), "b"),
        (8, "x" * 5000, "c"),
        (9, "again " * 900, "c"),
        (10, duplicate_row_text, "a"),
        (10, duplicate_row_text, "a"),
        (10, prose(rng, 80), "a"),
        (None, prose(rng, 90), None),
        (None, shared_text, "c"),
        (-(2**62), shared_text, None),
        (None, None, None),
    ]


def documents(spark: SparkSession, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, "web")[:3] for row in data]
    docs = create_df(spark, padded_rows, "doc_id long, text string, source string")
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def table_rows(corpus_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{corpus_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_documents(query: str, corpus_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the documents table and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(query)
        return result.columns, result.fetchall()
