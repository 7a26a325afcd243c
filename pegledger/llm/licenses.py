"""Detection of license names and verbatim license notices in documents."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pegledger.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from pegledger.llm.runtime import Columns, select_with_row_key, map_texts
from pegledger.llm.templates import UNKNOWN_WORD_ID, TemplateAutomaton
from pegledger.llm.texts import WORD_PATTERN, WordBatch, utf8_values

_MATCHES_SCHEMA = "array<struct<label: string, first_word: long, n_words: long>>"


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and its matches for `names` and `notices`.

    Both arguments map labels to templates (see `templates`). A match has a `label`, a zero-based
    `first_word` and `n_words`. Matches contained in a longer one with the same label are omitted.
    Texts are scanned in full, without a shuffle.

    A null or empty text has no words and no matches. Duplicate rows are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    automata = {
        "names": TemplateAutomaton(names),
        "notices": TemplateAutomaton(notices),
    }
    return map_texts(
        select_with_row_key(docs, "text").drop("text_hash"),
        partial(_scan_batch, automata),
        f"doc_id long, n_words long, names {_MATCHES_SCHEMA}, notices {_MATCHES_SCHEMA}",
    )


def _scan_batch(
    automata: Mapping[str, TemplateAutomaton], rows: pa.RecordBatch
) -> Columns:
    words = WordBatch(utf8_values(rows["text"]), WORD_PATTERN)
    vocab = sorted(
        {word for automaton in automata.values() for word in automaton.symbols}
    )
    word_ids = pc.index_in(words.column(), pa.array(vocab, pa.large_binary()))
    word_ids = word_ids.fill_null(len(vocab)).to_numpy()
    columns = {"doc_id": rows["doc_id"], "n_words": words.counts}
    for name, automaton in automata.items():
        symbols = [automaton.symbols.get(word, UNKNOWN_WORD_ID) for word in vocab]
        columns[name] = _find_matches(
            automaton, np.array([*symbols, UNKNOWN_WORD_ID])[word_ids], words
        )
    return columns


def _find_matches(
    automaton: TemplateAutomaton, symbols: np.ndarray, words: WordBatch
) -> list[list[tuple]]:
    """Return each text's matches, running the automaton only from candidate start positions."""
    matches = [[] for _ in words.counts]
    last_match_end: dict[str, int] = {}
    for start in np.flatnonzero(automaton.openings[symbols, np.roll(symbols, -1)]):
        text_index = words.owners[start]
        text_start, text_end = words.bounds[text_index : text_index + 2]
        for label, length in sorted(automaton.matches(symbols[start:text_end]).items()):
            if start + length > last_match_end.get(label, 0):
                last_match_end[label] = start + length
                matches[text_index].append((label, start - text_start, length))
    return matches
