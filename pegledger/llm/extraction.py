"""Extract the main text of web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. A bidirectional LSTM runs over their tag-path
and hashed-word features, so each block is classified in the context of the whole page: a short line
between paragraphs is main content, while a long one among user comments is not.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pegledger.llm.html_blocks import extract_blocks
from pegledger.llm.html_features import extract_block_features
from pegledger.llm.html_lessons import (
    Lesson,
    generate_training_examples,
    lesson_from_markup,
)
from pegledger.llm.lstm import BiLstm, train
from pegledger.llm.runtime import Columns, map_texts, stage
from pegledger.llm.sampling import collect_texts, sample_rows


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_bytes: int = 4 << 20,
    generated_pages: int = 2000,
    labelled_examples: Sequence[Lesson] = (),
    seed: int = 0,
) -> BiLstm:
    """Train on a seeded sample of at most `max_pages` pages and `max_bytes` of `html`.

    No labels are required (see `html_lessons`), but hand-labelled pages can be passed as
    `labelled_examples`. Synthetic pages ensure a usable labeller even if the input is empty.
    """
    sample_df = stage(sample_rows(pages.select("html"), max_pages, seed))
    parsed_pages = [
        extract_blocks(row["html"])
        for row in collect_texts(sample_df, "html", max_bytes)
    ]
    paragraphs = [
        block.text
        for block in chain.from_iterable(parsed_pages)
        if not block.link_chars
    ]
    blocks, labels = zip(
        *labelled_examples,
        *filter(None, map(lesson_from_markup, parsed_pages)),
        *generate_training_examples(paragraphs, generated_pages, seed),
    )
    targets = np.fromiter(chain.from_iterable(labels), np.float32)
    return train(*extract_block_features(blocks), targets, seed=seed)


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return `keep_cols` and the main `text` extracted from each page's `html`, without a shuffle.

    Blocks labelled as main content are joined with newlines in page order. A null or empty page, or
    one without an article, yields an empty string. Pages are never truncated, other columns are
    ignored, and duplicate rows are preserved. Empty input returns no rows.
    """
    schema = pages.select(
        *keep_cols, lit(None).cast("string").alias("text")
    ).schema.toDDL()
    return map_texts(
        pages.select(*keep_cols, "html"),
        partial(_extract_batch, labeller),
        schema,
        "html",
    )


def extract_batch_texts(labeller: BiLstm, htmls: Sequence[str | None]) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [extract_blocks(html) for html in htmls]
    is_main = iter(labeller.logits(*extract_block_features(pages)) > 0)
    return [
        "\n".join(block.text for block in compress(page, is_main)) for page in pages
    ]


def _extract_batch(labeller: BiLstm, rows: pa.RecordBatch) -> Columns:
    passthrough_cols = {name: rows[name] for name in rows.column_names[:-1]}
    return passthrough_cols | {
        "text": extract_batch_texts(labeller, rows["html"].to_pylist())
    }
