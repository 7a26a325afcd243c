"""Tests for HTML block parsing, the LSTM and main text extraction. The pages are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pegledger.llm.extraction import (
    extract_main_text,
    fit_labeller,
    extract_batch_texts,
)
from pegledger.llm.html_blocks import extract_blocks
from pegledger.llm.lstm import BiLstm, train
from pegledger.llm.queries import page_texts
from pegledger.llm.runtime import read_table
from tests.compare import assert_same_rows, create_df, rows
from tests.llm.corpus import table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    "The harbour wall is finished",
    "After four winters of work, the last stone of the new harbour wall was set on Monday, and the "
    "boats that had sheltered up the coast began to come home.",
    "Not all of them.",
    "The council says that dredging will follow in spring, once the weather allows a barge to lie "
    "at the entrance for a week, and that mooring fees will stay as they are until then.",
    "Fishermen welcomed the news but asked for better lighting on the steps.",
]
READER_COMMENT = "I have lived here for thirty years and never thought I would see this day come at last."
LINKS = (
    "<ul><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
)
TITLE = f"<h1>{ARTICLE[0]}</h1>"
FIRST = f"<p>{ARTICLE[1]}</p>"
REMAINING_PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE[2:])
HTML_FRAGMENTS = [
    *"<>/='\" a&",
    "<p>",
    "</p>",
    "<li>",
    "</div>",
    "<td>",
    "<a>",
    "<!--",
    "&#" + "9" * 5000,
]
LAYOUTS = {
    "semantic tags": f"""
        <header><h1>Coast Courier</h1><nav>{LINKS}</nav></header>
        <main><article>{TITLE}{FIRST}<aside><p>{READER_COMMENT}</p></aside>{REMAINING_PARAGRAPHS}</article>
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <form><label>Email</label><input><button>Join</button></form><footer>{READER_COMMENT}</footer>""",
    "class names": f"""
        <body class="has-sidebar"><div id="cookieBanner"><p>{READER_COMMENT}</p></div>
        <div class="top-menu">{LINKS}</div><div class="post tag-social">{TITLE}{FIRST}
        <div class="ad-slot">{READER_COMMENT}</div>{REMAINING_PARAGRAPHS}</div><div class="comment-list">
        <div class="comment-content"><p>{READER_COMMENT}</p></div></div>
        <div id=sidebar><p>{READER_COMMENT}</div>""",
    "no names": f"""
        <div class="k1">{LINKS}</div><div class="k2">{TITLE}{FIRST}{REMAINING_PARAGRAPHS}</div>
        <div class="k3"><h3>Two replies</h3><div><div><a href=/u>Ash</a></div><p>{READER_COMMENT}</p></div>
        <div><div><a href=/v>Kim</a></div><p>{READER_COMMENT}</p></div></div>
        <div>&copy; Coast Courier</div>""",
    "a table": f"""
        <table><tr><td>{LINKS}<td>{TITLE}{FIRST}{REMAINING_PARAGRAPHS}<tr><td>&copy; Coast Courier</table>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;x 1 < 2</p>",
            ["<p> &amp; éA x 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script>a<!-- <p>c -->b<STYLE>p{}</style >',
            ["ab"],
        ),
        ("<div title='a>b' data-x=\"it's\">c</span></div></div>d", ["c", "d"]),
        ("a<svg width=1 />b<svg><text>c</text></svg>", ["ab"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='cut off", ["a"]),
    ],
)
def test_extracts_text_blocks(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(labeller, fragments):
    assert len(extract_batch_texts(labeller, ["".join(fragments)])) == 1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    lengths = np.array([2, 0, 6, 1])
    weights = BiLstm.untrained(3, 2, seed=0).weights
    network = BiLstm({name: values.astype(float) for name, values in weights.items()})

    def compute_loss():
        logits = network.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    baseline_loss = compute_loss()
    for name, gradient in network.gradients(inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            network.weights[name][index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )
            network.weights[name][index] -= 1e-6


def test_lstm_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)
    markers = rng.random((1200, 8)) < 0.08
    lengths = np.full(600, 8)
    inputs = markers.reshape(2, -1, 1).astype(np.float32)
    labels = markers.any(axis=1).repeat(8).reshape(2, -1)
    network = train(inputs[0], lengths, labels[0], epochs=20)
    assert ((network.logits(inputs[1], lengths) > 0) == labels[1]).mean() > 0.99


def test_extracts_exact_article_text_from_large_sample(spark, large_dir):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", re.sub("</?b>", "", inner_html))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = table_rows(large_dir, "pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(html), len(extract_article(html)))
        for i, url, html in pages
    ]
    assert_same_rows(rows(page_texts(spark, large_dir)), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(labeller, layout):
    assert extract_batch_texts(labeller, [LAYOUTS[layout]]) == ["\n".join(ARTICLE)]


def test_handles_edge_case_pages(spread_spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{FIRST * 8000}</article><footer>{READER_COMMENT}</footer>"
    null_id_case = (None, None, LAYOUTS["semantic tags"], "\n".join(ARTICLE))
    cases = [
        (1, "u", None, ""),
        (2, "u", "", ""),
        (3, None, "<div>" * 50_000, ""),
        null_id_case,
        null_id_case,
    ]
    cases += [
        (4, "u", long_page, "\n".join([ARTICLE[1]] * 8000)),
        (5, "u", f"<nav>{LINKS}", ""),
    ]
    pages = create_df(
        spread_spark, [case[:3] for case in cases], PAGE_SCHEMA
    ).withColumn("text", lit(1))
    assert_same_rows(
        rows(extract_main_text(pages, labeller)), [(*c[:2], c[3]) for c in cases]
    )


def test_empty_input_returns_no_rows_and_fits_usable_labeller(spark):
    pages = create_df(spark, [], PAGE_SCHEMA)
    labeller = fit_labeller(pages, generated_pages=400)
    assert rows(extract_main_text(pages, labeller)) == []
    assert extract_batch_texts(
        labeller, [f"<nav>{LINKS}</nav><article>{FIRST}</article>"]
    ) == [ARTICLE[1]]
