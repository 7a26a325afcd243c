"""Tests for template automata and the license scanner that uses them."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pegledger.llm.licenses import scan_licenses
from pegledger.llm.queries import license_findings
from pegledger.llm.queries_sql import LICENSE_MENTIONS
from pegledger.llm.templates import UNKNOWN_WORD_ID, TemplateAutomaton
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, edge_case_rows, prose, query_documents

# The copyright holder is fictional.
BSD_NOTICE = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met: 1. Redistributions of source code must retain the
 * above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
 * in binary form must reproduce the above copyright notice, this list of conditions and the
 * following disclaimer in the documentation and/or other materials provided with the distribution.
 * 3. Neither the name of Example Widgets Ltd. nor the names of its contributors may be used to
 * endorse or promote products derived from this software without specific prior written permission.
"""

# Generates (template, equivalent regex) pairs, treating each letter as one word.
TEMPLATES = st.recursive(
    st.sampled_from([("a", "a"), ("b", "b"), ("c", "c"), ("{any:2}", ".{0,2}")]),
    lambda inner: st.one_of(
        inner.map(lambda x: (f"[{x[0]}]", f"(?:{x[1]})?")),
        st.builds(lambda x, y: (f"{x[0]} {y[0]}", x[1] + y[1]), inner, inner),
        st.builds(
            lambda x, y: (f"({x[0]}|{y[0]})", f"(?:{x[1]}|{y[1]})"), inner, inner
        ),
    ),
    max_leaves=10,
)


@settings(deadline=None, max_examples=500, database=None)
@given(TEMPLATES, st.text("abcd", min_size=2, max_size=9))
def test_automaton_matches_equivalent_regex(template, text):
    markup, pattern = template
    automaton = TemplateAutomaton({"label": [markup]})
    symbols = [automaton.symbols.get(word, UNKNOWN_WORD_ID) for word in text]
    match_lengths = [
        n for n in range(1, len(text) + 1) if re.fullmatch(pattern, text[:n])
    ]
    assert automaton.matches(symbols).get("label") == max(match_lengths, default=None)
    assert automaton.openings[symbols[0], symbols[1]] or not match_lengths


@pytest.mark.parametrize("markup", ["a [b", "a) b", "(a]"])
def test_rejects_unbalanced_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton({"label": [markup]})


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        BSD_NOTICE: ["bsd-3-clause"],
        re.sub(r"\d\.", "-", BSD_NOTICE).upper(): ["bsd-3-clause"],
        BSD_NOTICE.replace("are permitted", "are not permitted"): [],
        BSD_NOTICE.replace("Example", "very " * 20): [],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "cc-by-nc",
            "all-rights-reserved",
        ],
        "Released under the GNU Lesser General Public License": ["lgpl"],
        "We compared the MIT license with others. Licensed under the": [],
        "MIT License": [],
    }
    single_batch_docs = documents(spark, enumerate(cases)).coalesce(1)
    actual = rows(scan_licenses(single_batch_docs), "doc_id", "notices.label")
    assert [labels for _, labels in actual] == list(cases.values())


def test_sample_matches_reference_sql(spark, sample_dir):
    result = license_findings(spark, sample_dir)
    columns, expected = query_documents(LICENSE_MENTIONS, sample_dir)
    assert_same_rows(rows(result, *columns), expected)
    pairs = rows(result, "base_labels", "labels")
    assert all(
        set(base.split(",")) <= {"", *labels.split(",")} for base, labels in pairs
    )
    assert ("", "cc-by-nc") in pairs


def test_handles_edge_case_rows_and_license_name_at_end_of_long_text(spread_spark):
    data = [*edge_case_rows(), (99, f"{prose(Random(0), 200_000)} MIT_License")]
    actual = rows(
        scan_licenses(documents(spread_spark, data)), "doc_id", "names.first_word"
    )
    assert_same_rows(actual, [(row[0], [200_000] * (row[0] == 99)) for row in data])


def test_empty_input_returns_no_findings(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
