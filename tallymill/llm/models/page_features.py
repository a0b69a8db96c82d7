"""Feature extraction for the main-text model: text block features and DOM edge kinds."""

import math
from collections import Counter
from typing import NamedTuple

from tallymill.llm.models.dom import MarkupHint, Page

TEXT_EDGE, PARAGRAPH_EDGE, CONTAINER_EDGE = range(3)

# Elements that structure body text; the others divide the page into regions. Tables can do either.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS.union(
    "blockquote dd dl dt figcaption figure header hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
# Phrases that are common in notices and adverts.
_NOTICE_PHRASES = (
    "cookie",
    "©",
    "rights reserved",
    "subscribe",
    "sponsored",
    "advertisement",
)
# In characters: typical maximum headline and notice lengths, and typical minimum article length.
_HEADLINE_LENGTH = 80
_NOTICE_LENGTH = 250
_ARTICLE_LENGTH = 500
# Score bonus (in characters) and multiplier for the container of the text after the headline.
_HEADLINE_BONUS, _HEADLINE_FACTOR = 200, 4
# Score multipliers for text in an article or main element, and in an element with a content hint.
_MARKED_FACTOR, _CONTENT_FACTOR = 8, 3


class BlockFeatures(NamedTuple):
    """Features of a text block, each from 0 to 1. All are 0 for element nodes."""

    constant: float = 0
    in_furniture: float = 0
    in_article: float = 0
    beside_article: float = 0
    in_core: float = 0
    in_named_core: float = 0
    is_headline: float = 0
    linked: float = 0
    linked_around: float = 0
    bare: float = 0
    length: float = 0
    ends_sentence: float = 0
    like_notice: float = 0


class Layout:
    """Segmentation of a page into regions. Markup hints are ignored if `use_hints` is false.

    A block's *container* is its nearest ancestor that is a region. The *core* is the container
    with the most body text, together with its siblings of the same kind. `article` is the element
    enclosing the core that is marked up as an article, or else as the main content, if any.
    """

    def __init__(self, page: Page, use_hints: bool = True):
        self._nodes, self._title = page.nodes, page.title
        self._cues = [node.cue if use_hints else MarkupHint.NONE for node in page.nodes]
        self._sum_subtrees()
        self._inherit_cues()
        self._find_containers()
        blocks = [
            idx
            for idx, node in enumerate(page.nodes)
            if node.text and not self._furniture[idx]
        ]
        self._headline = self._find_headline(blocks)
        container = self._best_container(blocks)
        self.article, self._core_is_named = (
            self._marked[container],
            self._in_content[container],
        )
        self._core = self._find_core(blocks, container)

    def features(self) -> list[BlockFeatures]:
        """Return the features of every node."""
        element_features = BlockFeatures()
        nodes = enumerate(self._nodes)
        return [
            self._of_block(idx) if node.text else element_features
            for idx, node in nodes
        ]

    def edge_kinds(self) -> list[int]:
        """Return the kind of edge from each node to its parent, or -1 for the root."""
        kinds = [
            (
                TEXT_EDGE
                if node.text
                else PARAGRAPH_EDGE if is_paragraph else CONTAINER_EDGE
            )
            for node, is_paragraph in zip(self._nodes, self._is_paragraph)
        ]
        return [-1, *kinds[1:]]

    def _of_block(self, idx: int) -> BlockFeatures:
        block = self._nodes[idx]
        grandparent = max(self._nodes[self._nodes[idx].parent].parent, 0)
        in_landmark = self.article is not None and self._holds(self.article, idx)
        lowercase_text = block.text.lower() if len(block.text) <= _NOTICE_LENGTH else ""
        return BlockFeatures(
            constant=1,
            in_furniture=self._furniture[idx],
            in_article=in_landmark and self._cues[self.article] is MarkupHint.ARTICLE,
            beside_article=self.article is not None and not in_landmark,
            in_core=idx in self._core,
            in_named_core=idx in self._core and self._core_is_named,
            is_headline=idx == self._headline,
            linked=block.linked,
            linked_around=self._linked[grandparent] / self._size[grandparent],
            bare=self._is_bare(idx),
            length=min(math.log1p(len(block.text)) / 6, 1),
            ends_sentence=block.text[-1] in ".!?。",
            like_notice=any(phrase in lowercase_text for phrase in _NOTICE_PHRASES),
        )

    def _sum_subtrees(self) -> None:
        nodes = self._nodes
        self._size = [len(node.text) for node in nodes]
        self._linked = [len(node.text) * node.linked for node in nodes]
        self._last = list(range(len(nodes)))
        self._has_headline = [self._may_be_headline(idx) for idx in range(len(nodes))]
        self._has_story = [hint is MarkupHint.MAIN for hint in self._cues]
        self._is_data = [
            len(node.text) <= _NOTICE_LENGTH if node.text else node.tag in _TABLE_TAGS
            for node in nodes
        ]
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            self._size[parent] += self._size[idx]
            self._linked[parent] += self._linked[idx]
            self._last[parent] = max(self._last[parent], self._last[idx])
            self._is_data[parent] &= self._is_data[idx]
            self._has_headline[parent] |= self._has_headline[idx]
            is_article = self._has_headline[idx] and self._cues[idx] in (
                MarkupHint.CONTENT,
                MarkupHint.ARTICLE,
            )
            is_article = is_article and self._prose(idx) > _HEADLINE_LENGTH
            self._has_story[parent] |= self._has_story[idx] or is_article

    def _inherit_cues(self) -> None:
        self._furniture, self._in_content, self._marked = [False], [False], [None]
        for idx in range(1, len(self._nodes)):
            parent = self._nodes[idx].parent
            hint = self._cues[idx]
            in_content = self._in_content[parent]
            landmark = self._marked[parent]
            has_boilerplate_hint = hint is MarkupHint.FURNITURE or (
                hint is MarkupHint.HEADER and not in_content
            )
            self._furniture.append(
                self._furniture[parent]
                or (has_boilerplate_hint and not self._frames_page(idx))
            )
            self._in_content.append(
                in_content
                or hint in (MarkupHint.CONTENT, MarkupHint.MAIN, MarkupHint.ARTICLE)
            )
            in_article = (
                landmark is not None and self._cues[landmark] is MarkupHint.ARTICLE
            )
            self._marked.append(
                idx
                if hint in (MarkupHint.MAIN, MarkupHint.ARTICLE) and not in_article
                else landmark
            )

    def _find_containers(self) -> None:
        """Assign containers. Sibling sections opening with the same heading tag share the first."""
        self._is_paragraph, self._container, first_sections = [False], [0], {}
        for idx in range(1, len(self._nodes)):
            node = self._nodes[idx]
            in_flow = node.tag == "table" or self._is_paragraph[node.parent]
            self._is_paragraph.append(
                node.tag in _PARAGRAPH_TAGS or self._is_data[idx] and in_flow
            )
            is_plain_div = node.tag == "div" and self._cues[idx] is MarkupHint.NONE
            if (
                node.text
                or self._is_paragraph[idx]
                or (is_plain_div and self._last[idx] == idx + 1)
            ):
                self._container.append(self._container[node.parent])
            elif (
                self._last[idx] > idx
                and (heading := self._nodes[idx + 1].tag) in _HEADING_TAGS
            ):
                self._container.append(
                    first_sections.setdefault((self._kind(idx), heading), idx)
                )
            else:
                self._container.append(idx)

    def _find_headline(self, blocks: list[int]) -> int | None:
        def score_headline(idx: int) -> tuple:
            text = self._nodes[idx].text
            return (
                self._in_content[idx],
                not self._is_link(idx),
                len(text) * (text in self._title),
            )

        return max(
            filter(self._may_be_headline, blocks), key=score_headline, default=None
        )

    def _best_container(self, blocks: list[int]) -> int:
        scores = Counter({0: 0.0})
        for idx in blocks:
            scores[self._container[idx]] += self._prose(idx)
        if self._headline is not None:
            lead_container = self._led_into(blocks)
            scores[lead_container] = (
                scores[lead_container] + _HEADLINE_BONUS
            ) * _HEADLINE_FACTOR

        def score_container(idx: int) -> float:
            content_factor = _CONTENT_FACTOR if self._in_content[idx] else 1
            return scores[idx] * (
                _MARKED_FACTOR if self._marked[idx] else content_factor
            )

        return max(scores, key=score_container)

    def _led_into(self, blocks: list[int]) -> int:
        """Return the lead paragraph's container, preferring text in the headline's container."""
        headline_container = self._container[self._headline]
        candidates = [
            idx for idx in blocks if idx > self._headline and not self._is_link(idx)
        ]
        candidates = [
            idx for idx in candidates if self._holds(headline_container, idx)
        ] or candidates
        paragraphs = (idx for idx in candidates if self._size[idx] > _HEADLINE_LENGTH)
        return self._container[
            next(paragraphs, candidates[0] if candidates else self._headline)
        ]

    def _find_core(self, blocks: list[int], container: int) -> set[int]:
        """Return the core's blocks, from its first to its last block of body text."""
        container_node = self._nodes[container]
        kind = self._kind(container)
        include_siblings = container_node.tag == "section" or (
            container_node.classes and self.article != container
        )
        sections = {
            idx
            for idx, node in enumerate(self._nodes)
            if node.parent == container_node.parent
            and (
                self._container[idx] == container
                or (include_siblings and self._kind(idx) == kind)
            )
        }
        subtree_nodes = {
            idx
            for section in sections
            for idx in range(section, self._last[section] + 1)
        }
        candidates = [idx for idx in blocks if idx in subtree_nodes]
        body_blocks = [
            idx
            for idx in candidates
            if self._container[idx] in sections and not self._is_link(idx)
        ]
        if any(self._tag_of(idx) == "p" for idx in body_blocks):
            # When the body uses <p> elements, text in its own div may be an advert or the footer.
            direct_children = {
                idx for idx in body_blocks if self._nodes[idx].parent in sections
            }
            body_blocks = [
                idx
                for idx in body_blocks
                if idx in direct_children or not self._is_bare(idx)
            ]
        return {
            idx
            for idx in candidates
            if body_blocks and body_blocks[0] <= idx <= body_blocks[-1]
        }

    def _frames_page(self, idx: int) -> bool:
        """Return whether an element wraps the article, even if it is marked as boilerplate."""
        has_enough_text = self._prose(idx) > min(0.6 * self._prose(0), _ARTICLE_LENGTH)
        return self._has_story[idx] or (self._has_headline[idx] and has_enough_text)

    def _may_be_headline(self, idx: int) -> bool:
        text = self._nodes[idx].text
        tag = self._tag_of(idx)
        return bool(text) and (tag == "h1" or (tag == "h2" and text in self._title))

    def _kind(self, idx: int) -> tuple:
        node = self._nodes[idx]
        return node.parent, node.tag, node.classes, self._cues[idx]

    def _holds(self, ancestor: int, descendant: int) -> bool:
        return ancestor <= descendant <= self._last[ancestor]

    def _prose(self, idx: int) -> float:
        return self._size[idx] - self._linked[idx]

    def _tag_of(self, block: int) -> str:
        return self._nodes[self._nodes[block].parent].tag

    def _is_bare(self, block: int) -> bool:
        return not self._is_paragraph[self._nodes[block].parent]

    def _is_link(self, block: int) -> bool:
        return self._nodes[block].linked >= 0.5
