"""Extract the article from web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A bidirectional LSTM runs over all the leaf blocks of a page, so each is classified in the context of the whole page:
a short line between paragraphs is kept, while a long one among reader comments is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.arrays import iter_text_chunks, lengths_to_offsets
from cartflow.llm.bilstm import BiLSTMPass, init_weights
from cartflow.llm.columns import text_or_empty
from cartflow.llm.html_blocks import (
    NUM_FEATURES,
    Element,
    Page,
    extract_block_features,
    parse_page,
)
from cartflow.llm.learning import (
    Adam,
    Weights,
    deterministic_sample,
    collect_within_budget,
)
from cartflow.llm.page_layouts import generate_synthetic_page

_BATCH_SIZE = 32
_SYNTHETIC_WORDS = 200_000


@dataclass(frozen=True)
class BlockLabeller:
    weights: Weights

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the article from the full ``html`` into ``text``, replacing any existing column of that name.

        Blocks appear in page order, separated by blank lines. The text is empty if the page is null or has no
        article. Rows are processed independently, without a shuffle.
        """

        @F.arrow_udf("string")
        def extract_articles(html_docs: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._extract(chunk) for chunk in iter_text_chunks(html_docs)]
            )

        return pages.withColumn("text", extract_articles(text_or_empty("html")))

    def _extract(self, html_docs: pa.Array) -> pa.Array:
        pages = [parse_page(html) for html in html_docs.to_pylist()]
        features, offsets = extract_block_features(pages)
        content_masks = np.split(
            BiLSTMPass(self.weights, features, offsets).chances >= 0.5, offsets[1:-1]
        )
        articles = (
            compress(page.blocks, mask) for page, mask in zip(pages, content_masks)
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in articles],
            pa.string(),
        )


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_bytes: int = 8 << 20,
    practice_pages: int = 6000,
    epochs: int = 5,
    seed: int = 0,
) -> BlockLabeller:
    """Train on an unlabelled sample of at most ``max_pages`` whole pages totalling at most ``max_bytes``.

    Sampled pages with a single ``<article>`` are labelled from their markup. Words from the sample are also used to
    generate ``practice_pages`` synthetic pages, so that the labeller generalises to pages without that markup.
    """
    sampled_ids = F.broadcast(
        deterministic_sample(pages.select("page_id"), "page_id", max_pages)
    )
    sample = (
        pages.select("page_id", text_or_empty("html").alias("html"))
        .join(sampled_ids, "page_id", "semi")
        .distinct()
    )
    sample_table = collect_within_budget(
        sample, "page_id", F.octet_length("html"), max_bytes
    )
    parsed_pages = [parse_page(html) for html in sample_table["html"].to_pylist()]
    words = chain.from_iterable(
        block.text.split() for page in parsed_pages for block in page.blocks
    )
    words = list(islice(words, _SYNTHETIC_WORDS)) or ["word"]

    labelled_pages = ((page, labels_from_markup(page)) for page in parsed_pages)
    synthetic_pages = (
        generate_synthetic_page(words, seed * practice_pages + i)
        for i in range(practice_pages)
    )
    examples = _featurize_examples(
        (page, labels)
        for page, labels in chain(labelled_pages, synthetic_pages)
        if labels
    )
    return BlockLabeller(_train(examples, epochs, seed))


def labels_from_markup(page: Page) -> list[bool] | None:
    """Flag the non-boilerplate blocks inside ``<article>``. Return None unless the page has exactly one article."""
    article_cache: dict[Element | None, Element | None] = {None: None}

    def find_enclosing_article(element: Element) -> Element | None:
        path = []
        while element not in article_cache:
            path.append(element)
            element = element.parent
        for node in reversed(path):
            article_cache[node] = (
                node if node.tag == "article" else article_cache[node.parent]
            )
        return article_cache[path[0] if path else element]

    enclosing_articles = [
        find_enclosing_article(block.element) for block in page.blocks
    ]
    if len(set(enclosing_articles) - {None}) != 1 or any(
        article and article.furniture for article in enclosing_articles
    ):
        return None
    elements = (block.element for block in page.blocks)
    return [
        bool(article) and (not e.furniture or e.block_tag == "h1")
        for article, e in zip(enclosing_articles, elements)
    ]


def _featurize_examples(
    examples: Iterator[tuple[Page, list[bool]]],
) -> list[np.ndarray]:
    """Return one matrix per page, each row holding a block's features then its label, as float16 to save memory."""
    matrices = []
    while batch := list(islice(examples, 256)):
        pages, labels = zip(*batch)
        features, offsets = extract_block_features(pages)
        matrices += np.split(
            np.column_stack([features, np.concatenate(labels)]).astype(np.float16),
            offsets[1:-1],
        )
    return matrices


def _train(examples: list[np.ndarray], epochs: int, seed: int) -> Weights:
    # Batch pages of similar length together, since a batch takes one time step per block of its longest page.
    examples = sorted(examples, key=len)
    rng = np.random.default_rng(seed)
    batch_starts = range(0, len(examples), _BATCH_SIZE)
    weights = init_weights(rng, NUM_FEATURES)
    optimiser = Adam(weights, rate=0.015, decay=0.05, steps=epochs * len(batch_starts))
    for start in chain.from_iterable(
        rng.permutation(batch_starts) for _ in range(epochs)
    ):
        batch = examples[start : start + _BATCH_SIZE]
        rows = np.concatenate(batch, dtype=np.float32)
        offsets = lengths_to_offsets([len(page) for page in batch])
        optimiser.update(
            BiLSTMPass(weights, rows[:, :-1], offsets, training=True).gradients(
                rows[:, -1]
            )
        )
    return weights
