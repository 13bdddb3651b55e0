"""Split a web page into leaf text blocks, and extract tag path, word and position features for each block.

The parser tolerates malformed markup: unclosed elements end with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartflow.llm.arrays import WordSpans, lengths_to_offsets, parent_indices

# Tags, roles and class name keywords that indicate the purpose of a page section.
CUES = {
    "content": "article main content post entry story prose".split(),
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar share social".split(),
    "header": "header masthead banner topbar logo".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
    "sidebar": "aside sidebar side rail complementary widget related recommended popular trending teaser".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup disclaimer".split(),
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo".split(),
    "form": "form button newsletter subscribe signup login search".split(),
    "comments": "comments comment reply replies responses discussion".split(),
}

# Containers that group blocks, elements that only start a new block, and void elements (no content or end tag).
_CONTAINER_TAGS = "article aside center details dialog div fieldset footer form header main nav section td".split()
_BREAK_TAGS = "address blockquote body caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li".split()
_BREAK_TAGS += "menu ol p pre summary table th tr ul".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements used as block features.
_INLINE_FEATURE_TAGS = ["a", "label", "small"]
# Elements whose content is not parsed as markup, and elements whose content is not rendered as text.
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    tag: peers for peers in (["li"], ["dt", "dd"], ["td", "th"]) for tag in peers
} | {"tr": ["td", "th", "tr"]}

_BLOCK_TAGS = frozenset(_CONTAINER_TAGS + _BREAK_TAGS)
_FEATURE_BITS = {
    name: 1 << i
    for i, name in enumerate(
        [
            *_CONTAINER_TAGS,
            *_BREAK_TAGS,
            *_INLINE_FEATURE_TAGS,
            *(f"is {section}" for section in CUES),
        ]
    )
}
_CUE_BITS = {
    word: _FEATURE_BITS[f"is {section}"]
    for section, words in CUES.items()
    for word in words
}
_BOILERPLATE_BITS = sum(set(_CUE_BITS.values())) - _FEATURE_BITS["is content"]

# Matches a tag (capturing its slash, name and attributes), a comment, or a declaration.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{20,};?")

_WORD_BUCKETS = 32
NUM_FEATURES = 2 * len(_FEATURE_BITS) + _WORD_BUCKETS + 28


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with the state inherited from its ancestors. It contains the blocks ``first:end``."""

    tag: str = "body"
    parent: Element | None = None
    box: Element | None = None
    block_tag: str = "body"
    path: int = 0
    nearest_cue: int = 0
    furniture: int = 0
    depth: int = 0
    unseen: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """A leaf text block. ``common_depth`` is the number of containers it shares with the previous block."""

    text: str
    element: Element
    link_share: float
    common_depth: int


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str | None) -> Page:
    """Parse a page into its title and visible blocks, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    for tag, is_end_tag, data in _tokenize(markup or ""):
        if tag is None:
            parser.add_text(data)
        elif tag in _RAW_TEXT_TAGS:
            parser.page.title = parser.page.title or (
                " ".join(_decode_entities(data).split()) if tag == "title" else ""
            )
        elif is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, data)
    return parser.finish()


def _tokenize(markup: str) -> Iterator[tuple[str | None, bool, str]]:
    """Yield ``(tag, is_end_tag, attributes)``. Text (no tag) and raw text elements yield content as the last item."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield None, False, markup[pos : match.start()]
        (slash, tag, data), pos = match.groups(), match.end()
        if tag:
            tag = tag.lower()
            if tag in _RAW_TEXT_TAGS and not slash and not data.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos)
                data = markup[pos : end_match.start()]
                pos = end_match.end()
            yield tag, bool(slash), data
    yield None, False, markup[pos:]


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the cue bitmask for an element's attributes, and whether they hide the element."""
    cues, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            cues |= sum(
                {_CUE_BITS.get(word.lower(), 0) for word in _NAME_WORD.findall(value)}
            )
        hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "").lower()
        )
    return cues, hidden


class _PageParser:
    def __init__(self) -> None:
        root = Element()
        root.box = root
        self.page = Page()
        self.stack = [root]
        self.open_tags = Counter()
        self.texts: list[str] = []
        self.holder: tuple[int, Element] | None = None
        self.linked = self.lowest = 0
        self.after_break = False

    def add_text(self, text: str) -> None:
        element = self.stack[-1]
        if element.unseen:
            return
        text = _decode_entities(text)
        self.texts.append(text)
        if text and not text.isspace():
            self.after_break = False
            self.linked += len(text) if element.path & _FEATURE_BITS["a"] else 0
            if self.holder is None or len(self.stack) < self.holder[0]:
                self.holder = len(self.stack), element

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> is treated as whitespace; two in a row end the block.
            self.texts.append(" ")
            if self.after_break:
                self._end_block()
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current := self.stack[-1].block_tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current)
        if (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and (tag not in _HIDDEN_TAGS or attributes[-1:] != "/")
        ):
            self._push(tag, *_parse_attributes(attributes))

    def _push(self, tag: str, cues: int, hidden: bool) -> None:
        parent = self.stack[-1]
        cues = cues | _CUE_BITS.get(tag, 0)
        is_container = tag in _CONTAINER_TAGS
        element = Element(
            tag,
            parent,
            block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
            path=parent.path | _FEATURE_BITS.get(tag, 0) | cues,
            nearest_cue=cues or parent.nearest_cue,
            furniture=parent.furniture + bool(cues & _BOILERPLATE_BITS),
            depth=parent.depth + is_container,
            unseen=parent.unseen or hidden or tag in _HIDDEN_TAGS,
            first=len(self.page.blocks),
        )
        element.box = element if is_container else parent.box
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed = not self.open_tags[tag]
        if closed and tag == "p":
            self._end_block()
        while not closed:
            closed = self._pop() == tag

    def _pop(self) -> str:
        element = self.stack.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self.lowest = min(self.lowest, element.depth - (element.box is element))
        self.open_tags[element.tag] -= 1
        element.end = len(self.page.blocks)
        return element.tag

    def _end_block(self) -> None:
        if self.holder:
            text = "".join(self.texts)
            element = self.holder[1]
            self.page.blocks.append(
                Block(
                    " ".join(text.split()),
                    element,
                    self.linked / len(text),
                    self.lowest,
                )
            )
            self.holder, self.linked, self.lowest = None, 0, element.depth
        self.texts = []

    def finish(self) -> Page:
        while self.stack:
            self._pop()
        return self.page


def extract_block_features(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row of ``NUM_FEATURES`` values per block, and each page's row offsets."""
    blocks = [block for page in pages for block in page.blocks]
    offsets = lengths_to_offsets([len(page.blocks) for page in pages])
    n_bits = len(_FEATURE_BITS)
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32), offsets
    elements = [block.element for block in blocks]
    paths = b"".join(
        (e.path | (_FEATURE_BITS[e.block_tag] | e.nearest_cue) << n_bits).to_bytes(
            16, "little"
        )
        for e in elements
    )
    paths = np.unpackbits(
        np.frombuffer(paths, np.uint8).reshape(-1, 16),
        axis=1,
        count=2 * n_bits,
        bitorder="little",
    )

    words = WordSpans.of(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    counts = np.diff(words.offsets)
    bins = parent_indices(counts) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    freqs = np.bincount(bins, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    ) / (counts[:, None] + 4)

    positions = np.array([row for page in pages for row in _position_features(page)])
    one_hot = np.eye(3)[np.clip(positions[:, :7], 0, 2).astype(np.int64)].reshape(
        len(blocks), -1
    )
    return (
        np.column_stack(
            [paths, freqs, one_hot, positions[:, 7:], np.log1p(counts) / 3]
        ).astype(np.float32),
        offsets,
    )


def _position_features(page: Page) -> Iterator[tuple]:
    """Yield each block's position relative to the previous block, the headline and the main container (most prose)."""
    if not page.blocks:
        return
    scores: Counter[Element] = Counter()
    for block in page.blocks:
        boilerplate_discount = 0.02 ** min(block.element.furniture, 9)
        scores[block.element.box] += (
            boilerplate_discount * (1.01 - block.link_share) * len(block.text)
        )
    main = max(scores, key=scores.get)
    total = scores.total()
    title = page.title
    texts = (block.text for block in page.blocks)
    title_match = [
        len(text) / len(title) if title.startswith(text) or title.endswith(text) else 0
        for text in texts
    ]

    def score_headline(i: int) -> tuple:
        element = page.blocks[i].element
        return (
            title_match[i] > 0.5,
            element.block_tag == "h1",
            -max(main.first - i, i - main.end + 1, 0),
        )

    headline = max(range(len(page.blocks)), key=score_headline)
    headline_box = page.blocks[headline].element.box
    common_with_main, common_with_headline = (
        _common_depths(box, len(page.blocks)) for box in (main, headline_box)
    )
    prev_depth = 0
    for i, block in enumerate(page.blocks):
        depth, box = block.element.depth, block.element.box
        deltas = (
            prev_depth - block.common_depth,
            depth - block.common_depth,
            block.element.furniture - main.furniture,
        )
        deltas += main.depth - common_with_main[i], depth - common_with_main[i]
        deltas += (
            headline_box.depth - common_with_headline[i],
            depth - common_with_headline[i],
        )
        yield *deltas, i < headline, i == headline, title_match[i], scores[
            box
        ] / total, block.link_share, i >= main.end
        prev_depth = depth


def _common_depths(box: Element, n_blocks: int) -> list[int]:
    """Return, for each block, the number of containers that enclose both the block and ``box``."""
    deltas = np.zeros(n_blocks + 1, np.int64)
    while box.parent:
        deltas[box.first] += 1
        deltas[box.end] -= 1
        box = box.parent.box
    return deltas.cumsum().tolist()
