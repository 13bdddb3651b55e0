"""Generate synthetic training pages for the block labeller by placing corpus text in random layouts.

Crawled pages are unlabelled, and those with informative markup cover only a few layouts. Each synthetic page
surrounds an article with random boilerplate, marked by semantic tags, by class names, or not at all. The labeller
thus learns to use markup cues when present, and to fall back on links, text length and block order otherwise.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from cartflow.llm.html_blocks import CUES, Page, parse_page

# Semantic HTML tags for each kind of page section.
_TAGS = {
    "content": ["article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form"],
}
# Sentinel prefixed to all article text and stripped after the page is parsed.
_ARTICLE_MARK = chr(0xE000)


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[Page, list[bool]]:
    """Return a page built from random spans of ``words`` and a label per block (True for article content)."""
    page = parse_page(_LayoutGenerator(words, seed).page())
    labels = [_ARTICLE_MARK in block.text for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.removeprefix(_ARTICLE_MARK)
    return page, labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.words = words
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.unmarked = self.pick([0, 0, 0, 0.3, 1, 1, 1])
        self.framed = self.random.random() < 0.3 * self.unmarked
        self.paragraph_tag = self.pick(["p"] * 7 + ["div", "div", ""])

    def maybe(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < probability
        )

    def several(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self.random.randint(1, max_count)))

    def text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        start = self.random.randrange(len(self.words))
        return html.escape(
            " ".join(self.words[(start + i) % len(self.words)] for i in range(count))
        )

    def element(self, tags: str, inner: str) -> str:
        tag = self.pick(tags.split("|"))
        return f"<{tag}>{inner}</{tag}>" if tag else inner

    def part(self, kind: str, inner: str) -> str:
        if self.random.random() < self.unmarked:
            return self.element("div|div|div|div|div|section|center", inner)
        if kind in _TAGS and self.random.random() < 0.5:
            return self.element("|".join(_TAGS[kind]), inner)
        tag = self.pick(["div", "div", "div", "section"])
        class_prefix = self.pick(["", "", "", "post-", "main-"])
        return f'<{tag} class="{class_prefix}{self.pick(CUES[kind])}">{inner}</{tag}>'

    def wrapped(self, inner: str) -> str:
        """Wrap ``inner`` in random layout-only containers, some of which carry misleading boilerplate cues."""
        for _ in range(self.pick([0, 0, 0, 1, 1, 2])):
            kind = self.pick(
                ["plain"] * 8 + ["content"] * 5 + ["table", "sidebar", "form"]
            )
            if kind == "table":
                inner = f"<table><tr><td>{self.maybe(0.5, self.links)}</td><td>{inner}</td></tr></table>"
            else:
                inner = (
                    self.element("div", inner)
                    if kind == "plain"
                    else self.part(kind, inner)
                )
        return inner

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a> '

    def links(self) -> str:
        max_words = self.pick([2, 3, 12])
        item_tag = self.pick(["li", "li", "li", "", "div", "p"])
        separator = "" if item_tag else self.pick(["", "| ", "<br>"])
        items = self.several(
            self.pick([4, 8]),
            lambda: self.element(item_tag, self.link(max_words)) + separator,
        )
        return self.element("ul|ul|ol" if item_tag == "li" else "div|", items)

    def heading(self) -> str:
        return self.element("h2|h3|h3|h4|div", self.text(1, 4))

    def blurb(self, max_words: int = 40) -> str:
        return self.element(
            "p|p|div|",
            f"{self.text(3, max_words)} {self.maybe(0.3, self.link) * self.pick([1, 6])}",
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = self.element(
            "h1|h2|div|p|", self.pick([self.link(), self.text(1, 4)])
        )
        return self.part("header", site_name + self.maybe(0.4, self.blurb, self.menu))

    def footer(self) -> str:
        inner = self.maybe(0.3, self.links) + self.several(2, self.blurb)
        return self.pick(
            [self.part("footer", inner)] * 5
            + [f"<hr><small>{inner}</small><hr>"] * (self.unmarked == 1)
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(60)
            + self.maybe(0.5, lambda: self.element("button", self.text(1, 2))),
        )

    def advert(self) -> str:
        return self.part(
            "advert",
            self.pick(
                [self.text(1, 25), self.link(12), self.element("p", self.link(12))]
            ),
        )

    def form(self) -> str:
        fields = (
            self.element("label", self.text(1, 6))
            + "<input>"
            + self.element("button", self.text(1, 2))
        )
        return self.part(
            "form",
            self.maybe(0.4, self.heading, self.blurb) + self.element("form", fields),
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.element(
                "div|article|li", self.element("h3|h4|div", self.link(8)) + self.blurb()
            )

        content = self.pick(
            [
                self.links(),
                self.several(3, lambda: self.blurb(90)),
                self.several(3, build_teaser),
            ]
        )
        return self.part(
            "sidebar", self.maybe(0.6 + 0.3 * self.unmarked, self.heading) + content
        )

    def comments(self) -> str:
        tag = self.pick(["div", "div", "li", "article", "", None])
        author_prob = self.unmarked or self.pick([0, 1])

        def build_comment() -> str:
            author = self.maybe(
                author_prob,
                lambda: self.element(
                    "div|b|p|h4", self.pick([self.link(), self.text(1, 4)])
                ),
            )
            body = self.several(2, lambda: self.element("p", self.text(4, 150)))
            inner = (
                author
                + self.pick([body, body, self.part("content", body)])
                + self.maybe(0.3, self.link)
            )
            return (
                self.part("comments", inner)
                if tag is None
                else self.element(tag, inner)
            )

        thread = self.element(
            "ol|ul" if tag == "li" else "", self.several(5, build_comment)
        )
        return self.part(
            "comments",
            self.maybe(0.7, self.heading) + thread + self.maybe(0.2, self.form),
        )

    def own(self, tags: str, min_words: int, max_words: int) -> str:
        text = _ARTICLE_MARK + self.text(min_words, max_words)
        return self.element(tags, text + " " + self.maybe(0.1, lambda: self.link(12)))

    def paragraph(self) -> str:
        return self.own(self.paragraph_tag, self.pick([1, 12, 25]), 160) + (
            "" if self.paragraph_tag else "<br><br>"
        )

    def inset(self) -> str:
        """Generate article content other than a plain paragraph, such as a heading, quote, list or table."""
        return self.pick(
            [
                lambda: self.own("h2|h2|h3|h4|h5|h6", 1, 9),
                lambda: self.own("blockquote|pre|address", 2, 60),
                lambda: self.element("p", self.element("a", self.own("", 1, 12))),
                lambda: self.element("blockquote|div|center", self.own("p", 5, 80)),
                lambda: self.element(
                    "ul|ol", self.several(5, lambda: self.own("li", 1, 25))
                ),
                lambda: self.element(
                    "dl", self.own("dt", 1, 3) + self.own("dd", 2, 30)
                ),
                lambda: self.element(
                    "details", self.own("summary", 1, 6) + self.own("p", 5, 60)
                ),
                lambda: self.element("figure", "<img>" + self.own("figcaption", 2, 20)),
                self.table,
                lambda: self.element(
                    "section|div",
                    self.own("h2|h3", 1, 8) + self.several(3, self.paragraph),
                ),
            ]
        )()

    def table(self) -> str:
        rows = self.several(
            3,
            lambda: self.element(
                "tr", self.several(3, lambda: self.own("td|td|th", 1, 10))
            ),
        )
        return self.element(
            "table", self.maybe(0.3, lambda: self.own("caption", 1, 8)) + rows
        )

    def article(self, headline: str) -> str:
        inset_prob = self.pick([0, 0.2, 0.6])
        boilerplate_prob = self.pick([0, 0, 0.25])
        heading_prob = self.pick([0, 0.9])
        boilerplate, max_paragraphs = [
            self.advert,
            self.advert,
            self.menu,
            self.form,
        ], self.pick([1, 3, 8, 14])
        # Without markup cues, boilerplate prose inside an article is indistinguishable from the article text.
        boilerplate += [] if self.unmarked else [self.sidebar, self.notice]

        def build_passage() -> str:
            return (
                self.paragraph()
                + self.maybe(inset_prob, self.inset)
                + self.maybe(boilerplate_prob, self.pick(boilerplate))
            )

        def build_section() -> str:
            inner = self.maybe(
                heading_prob, lambda: self.own("h2", 1, 8)
            ) + self.several(max_paragraphs, build_passage)
            return self.element("section|div", inner) + self.maybe(
                0.4, self.pick(boilerplate)
            )

        body = (
            self.several(3, build_section)
            if self.random.random() < 0.25
            else self.several(max_paragraphs, build_passage)
        )
        body = self.pick(
            [body, body, body, self.element("div", body), self.part("content", body)]
        )
        header = self.maybe(
            0.85, lambda: self.element("h1|h1|h1|h1|h2|div", _ARTICLE_MARK + headline)
        )
        header = self.part("header", header) if self.random.random() < 0.15 else header
        content = body + self.maybe(
            0.12, self.menu, self.footer, self.sidebar, self.comments
        )
        if self.framed:
            return header + content
        return self.pick(
            [self.part("content", header + content)] * 8
            + [header + self.part("content", content), header + content] * 2
        )

    def frame(self, main_column: str) -> str:
        """Build a table-based page layout with boilerplate in the cells around the main column."""

        def build_cell() -> str:
            return self.element(
                "td",
                self.pick(
                    [self.links(), self.text(2, 40), self.blurb(), self.sidebar()]
                ),
            )

        middle_row = (
            self.maybe(0.7, build_cell)
            + self.element("td", main_column)
            + self.maybe(0.5, build_cell)
        )
        rows = self.maybe(0.7, build_cell), middle_row, self.maybe(0.7, build_cell)
        return self.element("table", "".join(self.element("tr", row) for row in rows))

    def page(self) -> str:
        headline = self.text(2, 14)
        density = self.pick([0, 0.4, 0.7, 1, 1, 1, 1, 1])
        article = self.maybe(
            1 if self.unmarked else 0.96, lambda: self.article(headline)
        )
        main_column = self.maybe(0.2 * density, self.menu, self.advert) + article
        main_column += self.maybe(
            0.2 * density, self.menu, self.advert, self.sidebar
        ) + self.maybe(0.5 * density, self.comments)
        wrap = self.wrapped if article else str
        columns = (
            self.maybe(0.25 * density, self.sidebar)
            + wrap(main_column)
            + self.maybe(0.45 * density, self.sidebar)
        )
        above = self.maybe(0.25 * density, self.notice) + self.maybe(
            0.7 * density, self.header, self.menu
        )
        above += self.maybe(0.25 * density, self.advert, self.notice)
        below = self.maybe(
            0.15 * density, self.comments, self.advert, self.form
        ) + self.maybe(0.9 * density, self.footer)
        body = wrap(
            above + wrap(columns) + below + self.maybe(0.2 * density, self.notice)
        )
        if self.framed:
            body = self.frame(main_column)
        title = self.pick(
            [headline, headline, f"{headline} | {self.text(1, 2)}", self.text(1, 8), ""]
        )
        return f"<title>{title}</title><body>{body}"
