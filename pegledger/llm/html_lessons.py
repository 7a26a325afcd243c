"""Build training examples for the block labeller without manual annotation.

Pages that mark their article with semantic tags are labelled from that markup. Their paragraphs
also fill synthetic layouts, whose markup may have few or no role hints. These examples train the
labeller to rely on structure and position when tag and class names are uninformative.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from pegledger.llm.html_blocks import (
    ROLE_BITS,
    ROLE_WORDS,
    BOILERPLATE_ROLES,
    Block,
    Element,
    extract_blocks,
)

type Lesson = tuple[list[Block], list[bool]]

# Private-use character that marks main-content blocks. It is stripped after parsing.
_MAIN_CONTENT_MARKER = "\ue000"

# Placeholder markup and text for synthetic pages.
_NEUTRAL_CLASS_NAMES = (
    "box row col wrap inner outer block panel item area grid cell left x1".split()
)
_ROLE_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside"}
_BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "Subscribe to keep reading.",
    ),
    "advert": ("Advertisement", "Sponsored content", "Buy now and save."),
    "footer": ("All rights reserved.", "Privacy policy and terms of use"),
    "comment": ("Comments", "3 replies", "Leave a reply"),
}
_FALLBACK_PARAGRAPH = (
    "Rain fell on the town for most of the week, and the river rose a little each day."
)


def lesson_from_markup(blocks: list[Block]) -> Lesson | None:
    """Label a page from its markup, or return None unless main text exceeds text with no role."""
    labels = [_is_main_content(block.element) for block in blocks]
    non_link_chars = [len(block.text) - block.link_chars for block in blocks]
    no_role_chars = sum(
        n for n, block in zip(non_link_chars, blocks) if not block.element.roles
    )
    main_chars = sum(n for n, is_main in zip(non_link_chars, labels) if is_main)
    return (blocks, labels) if main_chars > no_role_chars else None


def generate_training_examples(
    paragraphs: Sequence[str], count: int, seed: int
) -> list[Lesson]:
    """Generate `count` labelled pages with random layouts and text sampled from `paragraphs`."""
    generator = _SyntheticPageGenerator(
        " ".join([*paragraphs, *[_FALLBACK_PARAGRAPH] * 10]).split(), Random(seed)
    )
    examples = []
    for _ in range(count):
        blocks = extract_blocks(generator.page())
        labels = [block.text.startswith(_MAIN_CONTENT_MARKER) for block in blocks]
        examples.append(
            (
                [
                    b._replace(text=b.text.lstrip(_MAIN_CONTENT_MARKER) or ".")
                    for b in blocks
                ],
                labels,
            )
        )
    return examples


def _is_main_content(element: Element) -> bool:
    """Return whether an element is inside `article` or `main` and outside any boilerplate element.

    A heading in the article's own header is its title, so it counts as main content.
    """
    allowed_roles = ROLE_BITS["header"] if element.tag in ("h1", "h2") else 0
    is_in_article = False
    while element.depth:
        if element.names & BOILERPLATE_ROLES & ~allowed_roles:
            return False
        if element.tag in ("article", "main"):
            is_in_article, allowed_roles = True, 0
        element = element.parent
    return is_in_article


class _SyntheticPageGenerator:
    """Generates pages whose section roles are indicated by tags, by classes or not at all."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._clarity = 1.0

    def page(self) -> str:
        self._clarity = self._random.choice((0, 0.5, 0.9, 1, 1))
        top = self._some(
            (self._header, 0.6), (self._menu, 0.8), (self._notice, 0.3), (self._ad, 0.3)
        )
        trailing_html = self._some(
            (self._related, 0.3), (self._comments, 0.5), (self._form, 0.2)
        )
        main_column = self._some((self._menu, 0.15)) + self._article(trailing_html)
        if self._maybe(0.4):
            main_column = self._named("content", main_column, tag="main")
        sidebars = self._some((self._sidebar, 0.2)), self._some(
            (self._sidebar, 0.4), (self._ad, 0.2)
        )
        bottom = self._some((self._footer, 0.9)) + self._some((self._notice, 0.2))
        if self._maybe(0.12):
            bottom = self._small_print() if self._maybe(0.5) else bottom
            rows = ([top], [sidebars[0], main_column, sidebars[1]], [bottom])
            page_html = _render_tag(
                "table",
                "".join(f"<tr><td>{'</td><td>'.join(row)}</tr>" for row in rows),
            )
        else:
            page_html = self._wrapped(
                top + self._wrapped(sidebars[0] + main_column + sidebars[1]) + bottom
            )
        if self._maybe(0.04):
            page_html = self._named(
                self._random.choice(("sidebar", "form", "header")), page_html, "div"
            )
        return "<body>" * self._maybe(0.8) + (
            page_html if self._maybe(0.96) else self._body()
        )

    def _article(self, trailing_html: str) -> str:
        if self._clarity == 1 and self._maybe(0.03):
            return trailing_html
        heading_tag = self._random.choice(("h1", "h1", "h2"))
        title = _render_tag(heading_tag, self._main(2, 14)) if self._maybe(0.9) else ""
        if self._clarity == 1 and self._maybe(0.3):
            title += self._named("byline", self._text(2, 8))
        if self._maybe(0.15):
            title = _render_tag("header" if self._clarity == 1 else "div", title)
        body = self._body()
        if self._maybe(0.3):
            body = self._named("content", body)
        inside, outside = (
            (trailing_html, "")
            if self._clarity == 1 and self._maybe(0.3)
            else ("", trailing_html)
        )
        if self._maybe(0.12):
            return title + body + trailing_html
        return self._named("content", title + body + inside, tag="article") + outside

    def _body(self) -> str:
        template = self._random.choice(
            ("<p>{}</p>",) * 5 + ("<p>{}", "<div>{}</div>", "{}<br><br>")
        )
        max_words = self._random.choice((25, 60, 120))

        def render_paragraph() -> str:
            text = self._main(1, 6) if self._maybe(0.15) else self._main(6, max_words)
            link = (
                f" {self._link(1, 3)} {self._text(4, 20)}" if self._maybe(0.15) else ""
            )
            return template.format(text + link)

        def render_section() -> str:
            extras = self._some(
                (
                    lambda: _render_tag(
                        self._random.choice(("h2", "h3", "h4")), self._main(1, 8)
                    ),
                    0.15,
                ),
                (lambda: self._list(lambda: self._main(1, 20), 2, 5), 0.08),
                (
                    lambda: _render_tag(
                        self._random.choice(("blockquote", "pre")), self._main(4, 40)
                    ),
                    0.07,
                ),
                (lambda: _render_tag("blockquote", render_paragraph()), 0.03),
                (
                    lambda: _render_tag(
                        "figure", _render_tag("figcaption", self._main(3, 15))
                    ),
                    0.03,
                ),
                (
                    lambda: _render_tag("table", self._repeat(self._table_row, 1, 3)),
                    0.03,
                ),
                (self._interruption, 0.15),
            )
            return extras + render_paragraph()

        if self._maybe(0.1):
            return self._repeat(
                lambda: _render_tag("section", self._repeat(render_section, 1, 3)), 1, 4
            )
        return render_paragraph() + self._repeat(
            render_section, 0, self._random.choice((2, 6, 12))
        )

    def _interruption(self) -> str:
        """Render boilerplate within an article. Without role hints, only its links identify it."""
        if self._clarity < 1:
            return self._named("advert", self._link(3, 12))
        hidden = f"<div hidden>{self._text(3, 30)}</div>"
        renderers = (
            self._ad,
            self._ad,
            self._related,
            self._form,
            self._notice,
            self._sidebar,
        )
        return self._random.choice(renderers)() if self._maybe(0.9) else hidden

    def _table_row(self) -> str:
        return _render_tag(
            "tr", self._repeat(lambda: _render_tag("td", self._main(1, 6)), 2, 3)
        )

    def _header(self) -> str:
        site_name = _render_tag(
            self._random.choice(("div", "h1", "p")), self._link_or_text(1, 4)
        )
        tagline = _render_tag("p", self._text(3, 12)) if self._maybe(0.4) else ""
        controls = self._some((self._menu, 0.5), (self._form, 0.2))
        return self._named("header", site_name + tagline + controls)

    def _menu(self) -> str:
        if self._maybe(0.6):
            return self._named("menu", self._list(lambda: self._link(1, 2), 1, 6))
        separator = self._random.choice((" ", " | ", " &gt; "))
        return self._named("menu", separator.join(self._link(1, 2) for _ in range(4)))

    def _notice(self) -> str:
        text = self._phrase("notice", 5, 40)
        action = self._random.choice(
            ("", self._link(1, 2), _render_tag("button", self._text(1, 2)))
        )
        return self._named(
            "notice", (_render_tag("p", text) if self._maybe(0.5) else text) + action
        )

    def _ad(self) -> str:
        text = self._link(3, 15) if self._maybe(0.4) else self._phrase("advert", 2, 30)
        return self._named(
            "advert", _render_tag("p", text) if self._maybe(0.4) else text
        )

    def _related(self) -> str:
        def render_teaser() -> str:
            return _render_tag("h3", self._link(3, 10)) + _render_tag(
                "p", self._text(8, 30)
            )

        if self._maybe(0.3):
            tag = self._random.choice(("div", "article"))
            entries = self._repeat(lambda: _render_tag(tag, render_teaser()), 1, 3)
        else:
            entries = self._list(lambda: self._link(1, 10), 2, 4)
        return self._named("related", self._some((self._heading, 0.6)) + entries)

    def _sidebar(self) -> str:
        blurb = self._repeat(lambda: _render_tag("p", self._text(5, 50)), 0, 2)
        widgets = self._some((self._related, 0.7), (self._ad, 0.3), (self._form, 0.2))
        return self._named(
            "sidebar", self._some((self._heading, 0.6)) + blurb + widgets
        )

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        has_author = self._maybe(0.7) or self._clarity < 1
        has_reply = self._maybe(0.4)

        def render_comment() -> str:
            author = _render_tag("div", self._link_or_text(1, 5)) if has_author else ""
            reply = _render_tag("div", self._link(1, 1)) if has_reply else ""
            inner_html = author + _render_tag("p", self._text(3, 60)) + reply
            return (
                self._named("comment", inner_html)
                if tag == "div"
                else _render_tag(tag, inner_html)
            )

        heading = (
            _render_tag("h3", self._phrase("comment", 1, 3)) if self._maybe(0.7) else ""
        )
        return self._named("comment", heading + self._repeat(render_comment, 1, 5))

    def _form(self) -> str:
        fields = self._some(
            (lambda: _render_tag("p", self._text(4, 25)), 0.5),
            (lambda: _render_tag("label", self._text(1, 4)), 0.7),
            (lambda: _render_tag("button", self._text(1, 2)), 0.8),
            (lambda: self._text(1, 8), 0.2),
        )
        return _render_tag("form", fields)

    def _footer(self) -> str:
        line = (
            _render_tag("p", self._small_print())
            if self._maybe(0.5)
            else self._small_print()
        )
        return self._named("footer", self._some((self._menu, 0.4)) + line)

    def _small_print(self) -> str:
        return "&copy; " * self._maybe(0.7) + self._phrase("footer", 2, 30)

    def _heading(self) -> str:
        return _render_tag(self._random.choice(("h2", "h3", "h4")), self._text(1, 4))

    def _list(
        self, render_item: Callable[[], str], min_items: int, max_items: int
    ) -> str:
        items = self._repeat(
            lambda: _render_tag("li", render_item()), min_items, max_items
        )
        return _render_tag(self._random.choice(("ul", "ul", "ol")), items)

    def _named(self, role: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap `inner_html` in an element that indicates `role` with probability `_clarity`."""
        tag = tag or _ROLE_TAGS.get(role)
        class_names = self._neutral_names()
        if not self._maybe(self._clarity):
            return _render_tag("div", inner_html, class_names)
        if tag and self._maybe(0.5):
            return _render_tag(tag, inner_html, class_names)
        class_names.append(self._random.choice(ROLE_WORDS[role].split()))
        generic_tags = (
            ("div", "div", "section") if "</" in inner_html else ("div", "div", "p")
        )
        return _render_tag(self._random.choice(generic_tags), inner_html, class_names)

    def _wrapped(self, inner_html: str) -> str:
        while self._maybe(0.35):
            inner_html = _render_tag("div", inner_html, self._neutral_names())
        return inner_html

    def _neutral_names(self) -> list[str]:
        count = self._random.choice((0, 0, 1, 1, 2))
        suffixes = self._random.choices(("", "a", "e", "o", "s", "x"), k=count)
        return [
            self._random.choice(_NEUTRAL_CLASS_NAMES) + suffix for suffix in suffixes
        ]

    def _some(self, *renderers: tuple[Callable[[], str], float]) -> str:
        """Render each fragment with its given probability and concatenate them in random order."""
        fragments = [
            render() for render, probability in renderers if self._maybe(probability)
        ]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _repeat(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, role: str, min_words: int, max_words: int) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES[role])
            if self._maybe(0.3)
            else self._text(min_words, max_words)
        )

    def _link_or_text(self, min_words: int, max_words: int) -> str:
        return (self._link if self._maybe(0.5) else self._text)(min_words, max_words)

    def _link(self, min_words: int, max_words: int) -> str:
        return _render_tag("a", self._text(min_words, max_words))

    def _main(self, min_words: int, max_words: int) -> str:
        return _MAIN_CONTENT_MARKER + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - count)
        punctuation = "." if self._maybe(0.8 if count > 8 else 0.3) else ""
        return escape(" ".join(self._words[start : start + count])) + punctuation

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_tag(tag: str, inner_html: str, class_names: Sequence[str] = ()) -> str:
    class_attr = f' class="{" ".join(class_names)}"' if class_names else ""
    return f"<{tag}{class_attr}>{inner_html}</{tag}>"
