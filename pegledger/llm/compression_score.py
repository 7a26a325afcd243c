"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. Logistic regression converts the
difference between the two compression ratios into a probability. The mean ratio is a second
feature: highly repetitive text compresses to almost nothing with either dictionary, so the
difference alone carries no signal.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pegledger.llm.runtime import Columns, select_with_row_key, map_texts, stage
from pegledger.llm.sampling import collect_texts, sample_rows
from pegledger.llm.texts import utf8_values

# The full text is compressed in independent chunks. Otherwise a long text would soon match mostly
# its own earlier content, and only its beginning would distinguish the two dictionaries.
CHUNK_BYTES = 1024
FOLDS = 4

_COMPRESSION_LEVEL = 3
_CALIBRATION_STEPS = 2000


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, texts: Sequence[bytes], is_good: np.ndarray, max_bytes: int
    ) -> "Dictionaries":
        """Train both dictionaries with the same target size, limited by the smaller class."""
        good, bad = (
            [
                chunk
                for text, label in zip(texts, is_good)
                if label == target
                for chunk in _pieces(text)
            ]
            for target in (True, False)
        )
        size = min(
            max_bytes,
            *(max(sum(map(len, chunks)) // 4, CHUNK_BYTES) for chunks in (good, bad))
        )
        return cls(_train_dictionary(good, size), _train_dictionary(bad, size))

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the difference (bad - good) and mean of each text's two compression ratios."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )
        good_ratio, bad_ratio = (
            np.array([_compression_ratio(compress, text) for text in texts])
            for compress in (compress_good, compress_bad)
        )
        return np.column_stack(
            [bad_ratio - good_ratio, np.minimum((bad_ratio + good_ratio) / 2, 1)]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and a logistic model that predicts the probability of a good label."""

    dictionaries: Dictionaries
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a quality score from 0 to 1 for each text."""
        return _logistic(
            self.dictionaries.evidence(texts) @ self.slopes + self.intercept
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 110 << 10,
    seed: int = 0,
) -> CompressionClassifier:
    """Train a classifier on the texts whose `doc_id` has a `quality` of 1 or 0 in `labels`.

    Training uses a seeded sample of at most `max_rows` rows and `max_bytes` of text. The logistic
    model is fitted on out-of-fold features, since texts are also unseen by the dictionaries at
    inference time. Null labels, null ids and empty texts are ignored. With no examples every score
    is 0.5, and with a single class every score is biased towards that class.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    typed_labels = valid_labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    )
    sampled_labels = broadcast(sample_rows(typed_labels, max_rows, seed))
    train_df = stage(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "quality")
    )
    rows = collect_texts(sample_rows(train_df, max_rows, seed), "text", max_bytes)
    texts = np.array([row["text"].encode() for row in rows], object)
    is_good = np.array([row["quality"] == 1 for row in rows], bool)

    features = np.zeros((len(rows), 2))
    folds = np.argsort(np.argsort(is_good, kind="stable")) % FOLDS
    for fold in range(FOLDS):
        is_holdout = folds == fold
        fold_dicts = Dictionaries.train(
            texts[~is_holdout], is_good[~is_holdout], dictionary_bytes
        )
        features[is_holdout] = fold_dicts.evidence(texts[is_holdout])
    dictionaries = Dictionaries.train(texts, is_good, dictionary_bytes)
    return CompressionClassifier(dictionaries, *calibrate(features, is_good))


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return each row's `doc_id` and quality `score`, computed from its full text.

    Null or empty texts are scored with both features set to 0. Identical texts get identical
    scores, and other columns are ignored. Empty input returns no rows.
    """
    texts = select_with_row_key(docs, "text").drop("text_hash")
    return map_texts(
        texts, partial(_score_batch, classifier), "doc_id long, score double"
    )


def calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the slopes and intercept of a logistic fit with smoothed targets (Platt, 1999)."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    design_matrix = np.column_stack([features, np.ones(len(features))])
    # A fixed bound on the Hessian guarantees monotonic convergence (Boehning and Lindsay, 1988).
    step = 4 * np.linalg.pinv(design_matrix)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_CALIBRATION_STEPS):
        weights += step @ (targets - _logistic(design_matrix @ weights))
    return weights[:-1], float(weights[-1])


def _score_batch(classifier: CompressionClassifier, rows: pa.RecordBatch) -> Columns:
    return {
        "doc_id": rows["doc_id"],
        "score": classifier.scores(utf8_values(rows["text"])),
    }


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size].rjust(8)


def _compression_ratio(compress: Callable[[bytes], bytes], text: bytes) -> float:
    return sum(len(compress(chunk)) for chunk in _pieces(text)) / max(len(text), 1)


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
