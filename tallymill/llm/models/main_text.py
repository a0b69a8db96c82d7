"""Main text extraction from web pages, using a conditional random field over the DOM tree.

Each element and text block is classified as content or boilerplate. Blocks have features, and edge
potentials link each node to its parent, so a short line in an article and a long one in a sidebar
both take their neighbours' label. Sum-product message passing gives the content probabilities.

The model trains on pages with `block_labels`: one label per block in document order, either 1, 0
or null if unknown. Labels are derived from a reference main text or from semantic markup.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import bounded_sample
from tallymill.llm.models import crf
from tallymill.llm.models.dom import Page, parse_page
from tallymill.llm.models.page_features import BlockFeatures, Layout
from tallymill.llm.tasks import map_text_batches, to_utf8_bytes

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 256 << 10

# Initial weights and regularisation target, which decide cases the training data does not cover.
# The potentials reward matching labels across text, paragraph and container edges respectively.
PRIOR = crf.Weights(
    features=np.array(
        BlockFeatures(
            constant=-4.0,
            in_furniture=-16.0,
            in_article=6.0,
            beside_article=-2.0,
            in_core=7.0,
            in_named_core=1.0,
            is_headline=8.0,
            linked=-4.0,
            linked_around=-8.0,
            bare=-1.5,
            length=1.5,
            ends_sentence=0.5,
            like_notice=-1.5,
        )
    ),
    potentials=np.multiply.outer([3.0, 1.0, 0.3], np.eye(2)),
)
_PRIOR_STRENGTH = 10.0
_LABEL_LOG_ODDS = 30.0
_SLICE_BYTES = 1 << 20


def labels_from_text(html: Column | str, main_text: Column | str) -> Column:
    """Derive `block_labels` from a page's reference main text: 1 for the blocks that form it."""
    return F.arrow_udf(_labels_from_text, "array<int>")(
        to_utf8_bytes(html), to_utf8_bytes(main_text)
    )


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample pages that have an `article` or `main` element and derive `block_labels` from it.

    Blocks outside it or marked as boilerplate get 0, its headline and body text 1, the rest null.
    """
    candidates = pages.select("html").filter(
        _within_training_size_limit() & F.col("html").rlike(r"(?i)<(article|main)\b")
    )
    labels = map_text_batches(_labels_from_markup, "html", "array<int>")
    return bounded_sample(candidates, max_pages).withColumn("block_labels", labels)


def fit_main_text(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> crf.Weights:
    """Fit on up to `max_pages` rows (`html`, `block_labels`) within `MAX_TRAINING_PAGE_BYTES` each.

    The data is augmented with a copy of each page without its markup hints, so that the model does
    not depend on them. Returns `PRIOR` if there are no labelled pages.
    """
    valid_pages = (
        labelled.select("html", "block_labels")
        .filter(_within_training_size_limit())
        .dropna()
    )
    sample = (
        bounded_sample(valid_pages, max_pages)
        .select(to_utf8_bytes("html"), "block_labels")
        .toArrow()
    )
    pages, evidence = _parse_pages(sample[0]), []
    for page, labels in zip(pages, sample[1].to_pylist()):
        if len(labels) != sum(bool(node.text) for node in page.nodes):
            raise ValueError(
                "block_labels must have one entry for each block of its page"
            )
        signs = (0 if label is None else 2 * label - 1 for label in labels)
        evidence += [
            next(signs) * _LABEL_LOG_ODDS if node.text else 0.0 for node in page.nodes
        ]
    forest, features = _build_forest(
        (page, use_hints) for use_hints in (True, False) for page in pages
    )
    return crf.fit(forest, features, np.array(evidence * 2), PRIOR, _PRIOR_STRENGTH)


def content_blocks(html: Column | str, model: crf.Weights) -> Column:
    """Return all blocks of a page in order, with their `text` and content probability (`chance`).

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    form controls and hidden elements yield no text. A null page has no blocks.
    """
    schema = "array<struct<text: string, chance: double>>"
    return map_text_batches(
        lambda pages: _score_blocks(pages, model), html, schema, _SLICE_BYTES
    )


def extract_main_text(html: Column | str, model: crf.Weights) -> Column:
    """Join the `content_blocks` of probability at least 0.5 with spaces; empty if none qualify."""
    content = F.filter(
        content_blocks(html, model), lambda block: block["chance"] >= 0.5
    )
    return F.array_join(content["text"], " ")


def _within_training_size_limit() -> Column:
    return F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES


def _parse_pages(htmls: pa.Array) -> list[Page]:
    return [parse_page(html.decode(errors="replace")) for html in htmls.to_pylist()]


def _build_forest(
    page_variants: Iterable[tuple[Page, bool]],
) -> tuple[crf.Forest, np.ndarray]:
    """Build the CRF forest and node feature matrix from `(page, use_hints)` pairs."""
    parents = []
    depths = []
    edge_kinds = []
    features = []
    for page, use_hints in page_variants:
        layout, offset = Layout(page, use_hints), len(parents)
        parents += [-1, *(offset + node.parent for node in page.nodes[1:])]
        depths += [node.depth for node in page.nodes]
        edge_kinds += layout.edge_kinds()
        features += layout.features()
    forest = crf.Forest(*np.array([parents, depths, edge_kinds], np.int64))
    return forest, np.array(features, float).reshape(-1, len(BlockFeatures._fields))


def _score_blocks(htmls: pa.Array, model: crf.Weights) -> pa.Array:
    pages = _parse_pages(htmls)
    probs = iter(
        crf.marginals(*_build_forest((page, True) for page in pages), model).tolist()
    )
    blocks = [
        [(node.text, prob) for node, prob in zip(page.nodes, probs) if node.text]
        for page in pages
    ]
    return pa.array(
        blocks, pa.list_(pa.struct({"text": pa.string(), "chance": pa.float64()}))
    )


def _labels_from_markup(htmls: pa.Array) -> pa.Array:
    def label_block(block: BlockFeatures) -> int | None:
        if block.in_furniture or (block.beside_article and not block.is_headline):
            return 0
        return (
            1 if (block.in_core or block.is_headline) and block.linked < 0.5 else None
        )

    labels = [
        [
            label_block(features) if layout.article else None
            for features in layout.features()
            if features.constant
        ]
        for layout in map(Layout, _parse_pages(htmls))
    ]
    return pa.array(labels, pa.list_(pa.int32()))


def _labels_from_text(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    labels = []
    for page, main_text in zip(_parse_pages(htmls), main_texts.to_pylist()):
        reference = " ".join(main_text.decode(errors="replace").split()) + " "
        offset = 0
        labels.append([])
        for block in (node for node in page.nodes if node.text):
            # A menu entry may match the article by accident, so a link cannot be the first match.
            is_match = reference.startswith(block.text + " ", offset) and (
                offset or block.linked < 1
            )
            labels[-1].append(int(bool(is_match)))
            offset += len(block.text) + 1 if is_match else 0
    return pa.array(labels, pa.list_(pa.int32()))
