"""Induce wrappers from pages of the same host and use them to extract page content.

A wrapper is a tree of slots, built incrementally by aligning each page using simple tree matching
(Yang, 1991; Zhai and Liu, "Web data extraction based on partial tree alignment", 2005). Text that
repeats in a slot across pages is template text. The article consists of the slots around the one
with the most varying text. Adverts and comments also vary, but are excluded by position or markup.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from garoa.llm.extraction.dom import (
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
)

# Longer child lists are aligned in chunks to keep the cost linear in their length.
_CHILDREN_PER_CHUNK = 32

# Elements that can be part of an article but are never its container.
_CONTENT_TAGS = TEXT_TAGS | {"ul", "ol", "dl", "figure"}

_MIN_ALIGNED_RATIO = 0.5
_TEMPLATE_SLOT_RATIO = 0.6
_TEMPLATE_TEXT_RATIO = 0.8
_MIN_TEMPLATE_TEXT_PAGES = 3
_LINK_LIST_RATIO = 0.8
_SUSPECTED_BOILERPLATE_WEIGHT = 0.05
_HEADLINE_WEIGHT = 5


class Slot:
    """A wrapper node that stores the text blocks of each page aligned to it."""

    def __init__(self, element: Element, parent: "Slot | None") -> None:
        self.tag = element.tag
        self.role = element.role
        self.label = element.label
        self.parent = parent
        self.children: list[Slot] = []
        self.blocks: dict[int, list[Block]] = {}
        self.pages_with: Counter[str] = Counter()
        self.chars = 0

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def lineage(self) -> Iterator["Slot"]:
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    @cached_property
    def trust(self) -> float:
        """The weight of this slot's text when scoring content.

        Zero inside boilerplate, unless it wraps an article, as a page-wide form might.
        """
        parent_weight = self.parent.trust if self.parent else 1.0
        if not self.role or not parent_weight:
            return parent_weight
        is_ambiguous = self.tag not in ("aside", "footer", "header", "nav")
        contains_article = any(
            slot.tag in ("h1", "article", "main") for slot in self.walk()
        )
        return (
            parent_weight * _SUSPECTED_BOILERPLATE_WEIGHT
            if is_ambiguous and contains_article
            else 0.0
        )


class Alignment(NamedTuple):
    """The score, matched node count and matched child pairs of a slot-element alignment."""

    score: float
    nodes: int
    pairs: tuple[tuple[int, int, "Alignment"], ...]


_UNMATCHED = Alignment(0.0, 0, ())


def align(slot: Slot, element: Element) -> Alignment:
    """Find the best order-preserving alignment, level by level, using simple tree matching.

    Each matched node scores one. Bonuses for identical text and similar size disambiguate siblings
    that have the same markup.
    """
    if slot.label != element.label:
        return _UNMATCHED
    sizes = element.chars + 1, slot.chars / len(slot.blocks) + 1
    text_matches = bool(element.blocks) and element.blocks[0].text in slot.pages_with
    result = Alignment(1 + text_matches + min(sizes) / max(sizes) / 2, 1, ())
    for start in range(
        0, min(len(slot.children), len(element.children)), _CHILDREN_PER_CHUNK
    ):
        elements = element.children[start : start + _CHILDREN_PER_CHUNK]
        previous_row = [result] * (len(elements) + 1)
        for row, child in enumerate(
            slot.children[start : start + _CHILDREN_PER_CHUNK], start
        ):
            current_row = [result]
            for column, candidate in enumerate(elements):
                best = max(
                    current_row[-1],
                    previous_row[column + 1],
                    key=lambda alignment: alignment.score,
                )
                diagonal = previous_row[column]
                child_alignment = align(child, candidate)
                if (
                    child_alignment.nodes
                    and diagonal.score + child_alignment.score > best.score
                ):
                    pairs = (*diagonal.pairs, (row, start + column, child_alignment))
                    best = Alignment(
                        diagonal.score + child_alignment.score,
                        diagonal.nodes + child_alignment.nodes,
                        pairs,
                    )
                current_row.append(best)
            previous_row = current_row
        result = previous_row[-1]
    return result


def _merge_into_slot(
    slot: Slot, element: Element, alignment: Alignment, page: int
) -> Slot:
    """Merge a page's element into ``slot`` in place, inserting new slots for unmatched children."""
    slot.blocks[page] = element.blocks
    slot.pages_with.update({block.text for block in element.blocks})
    slot.chars += element.chars

    def create_slots(elements: list[Element]) -> list[Slot]:
        return [
            _merge_into_slot(Slot(child, slot), child, _UNMATCHED, page)
            for child in elements
        ]

    merged, next_row, next_column = [], 0, 0
    for row, column, child_alignment in alignment.pairs:
        merged += slot.children[next_row:row] + create_slots(
            element.children[next_column:column]
        )
        merged.append(
            _merge_into_slot(
                slot.children[row], element.children[column], child_alignment, page
            )
        )
        next_row, next_column = row + 1, column + 1
    slot.children = (
        merged + slot.children[next_row:] + create_slots(element.children[next_column:])
    )
    return slot


def induce_wrappers(trees: Sequence[Element]) -> list[Slot]:
    """Build one wrapper per page layout.

    Each page is merged into its best-matching wrapper, or starts a new one if too few nodes align.
    """
    wrappers: list[Slot] = []
    for page, tree in enumerate(trees):
        candidates = [(align(wrapper, tree), wrapper) for wrapper in wrappers]
        alignment, wrapper = max(
            candidates, key=lambda pair: pair[0].score, default=(_UNMATCHED, None)
        )
        if alignment.nodes < _MIN_ALIGNED_RATIO * tree.nodes:
            alignment, wrapper = _UNMATCHED, Slot(tree, None)
            wrappers.append(wrapper)
        _merge_into_slot(wrapper, tree, alignment, page)
    return wrappers


def _score_text_variation(slot: Slot, pages: set[int]) -> float:
    """Score a slot by its non-link text length in ``pages``, down-weighting repeated text."""
    blocks = (
        block for page in pages & slot.blocks.keys() for block in slot.blocks[page]
    )
    block_scores = (
        max(len(b.text) - b.link_chars, 0) / slot.pages_with[b.text] ** 2
        for b in blocks
    )
    return slot.trust * sum(block_scores)


def _find_container(slot: Slot) -> Slot:
    return next(
        ancestor for ancestor in slot.lineage() if ancestor.tag not in _CONTENT_TAGS
    )


def _has_headline(slot: Slot) -> bool:
    """Return whether a container is in an article, contains a headline or directly follows one."""
    siblings = slot.parent.children if slot.parent else [slot]
    neighbours = [
        *slot.lineage(),
        *slot.children,
        *siblings[: siblings.index(slot)][-1:],
    ]
    return any(neighbour.tag in ("article", "h1") for neighbour in neighbours)


def _has_similar_siblings(slot: Slot) -> bool:
    """Return whether a container's content may continue in siblings with the same label.

    This applies to sections, named containers and containers that hold a single paragraph.
    """
    num_blocks = sum(
        len(page_blocks)
        for descendant in slot.walk()
        for page_blocks in descendant.blocks.values()
    )
    return (
        slot.tag == "section"
        or slot.label != slot.tag
        or num_blocks <= len(slot.blocks)
    )


def _find_article_slots(wrapper: Slot, pages: set[int]) -> list[Slot]:
    """Return the subtrees around the container whose text varies most across ``pages``.

    The result is empty if the pages have no text.
    """
    scores: Counter[Slot] = Counter()
    for slot in wrapper.walk():
        scores[_find_container(slot)] += _score_text_variation(slot, pages)
    candidates = [
        slot for slot, score in scores.most_common(_CHILDREN_PER_CHUNK) if score
    ]
    if not candidates:
        return []
    container = max(
        candidates,
        key=lambda slot: scores[slot] * _HEADLINE_WEIGHT ** _has_headline(slot),
    )
    if article_slot := next(
        (slot for slot in container.lineage() if slot.tag == "article"), None
    ):
        return [article_slot]
    if container.parent and _has_similar_siblings(container):
        sibling_labels = (container.label, *HEADING_TAGS - {"h1"})
        return [
            sibling
            for sibling in container.parent.children
            if sibling.label in sibling_labels
        ]
    return [container]


def _iter_content_slots(slot: Slot) -> Iterator[Slot]:
    """Yield the slots of a subtree, skipping boilerplate and keeping only headings from headers."""
    yield slot
    for child in slot.children:
        if child.role == HEADER:
            yield from (
                descendant
                for descendant in child.walk()
                if descendant.tag in HEADING_TAGS
            )
        elif child.role != FURNITURE:
            yield from _iter_content_slots(child)


def _minhash_signature(blocks: list[Block]) -> int:
    """Return the MinHash of the longest block's four-word shingles.

    Near-duplicates are very likely to have the same value.
    """
    words = max((block.text for block in blocks), key=len, default="").encode().split()
    starts = range(max(len(words) - 3, 1))
    return min(zlib.crc32(b" ".join(words[start : start + 4])) for start in starts)


def _iter_content_blocks(
    wrapper: Slot, article_slots: list[Slot], pages: set[int]
) -> Iterator[tuple[int, Block]]:
    """Yield ``(page, block)`` for each non-template block of ``pages`` under ``article_slots``."""
    slots = [slot for root in article_slots for slot in _iter_content_slots(root)]
    body = max(slots, key=lambda slot: _score_text_variation(slot, pages))
    headings = {slot for slot in slots if slot.tag in HEADING_TAGS}
    if not any(slot.tag == "h1" for slot in headings):
        slots += [
            slot
            for slot in wrapper.walk()
            if slot.tag == "h1" and slot.trust >= body.trust
        ]

    # Deduplicate pages by article so that a repeated article is not mistaken for template text.
    distinct_pages = {
        _minhash_signature(blocks): page for page, blocks in body.blocks.items()
    }.values()

    def measure_repetition(slot: Slot) -> tuple[Counter[str], float]:
        page_counts = Counter(
            text
            for page in distinct_pages
            for text in {b.text for b in slot.blocks.get(page, ())}
        )
        repeated_chars = sum(
            len(text) * count for text, count in page_counts.items() if count > 1
        )
        return page_counts, repeated_chars / (
            1 + sum(len(text) * count for text, count in page_counts.items())
        )

    articles_differ = measure_repetition(body)[1] < _TEMPLATE_SLOT_RATIO
    template_threshold = max(
        _MIN_TEMPLATE_TEXT_PAGES, _TEMPLATE_TEXT_RATIO * len(distinct_pages)
    )
    for slot in slots:
        page_counts, repeated_ratio = (
            measure_repetition(slot) if articles_differ else (Counter(), 0.0)
        )
        page_blocks = [
            (page, b) for page in pages & slot.blocks.keys() for b in slot.blocks[page]
        ]
        link_density = sum(b.link_chars for _, b in page_blocks) / (
            sum(len(b.text) for _, b in page_blocks) or 1
        )
        is_template = (
            repeated_ratio >= _TEMPLATE_SLOT_RATIO or link_density >= _LINK_LIST_RATIO
        )
        if slot is body or slot in headings or not is_template:
            yield from (
                (page, b)
                for page, b in page_blocks
                if page_counts[b.text] < template_threshold
            )


def extract_main_texts(trees: Sequence[Element]) -> list[str]:
    """Return each page's content blocks in document order, joined by blank lines."""
    content_blocks: list[list[Block]] = [[] for _ in trees]
    for wrapper in induce_wrappers(trees):
        # Pages with the same layout may still have their articles in different slots.
        pending_pages = set(wrapper.blocks)
        while pending_pages and (
            article_slots := _find_article_slots(wrapper, pending_pages)
        ):
            matched_pages = pending_pages & {
                page for root in article_slots for page in root.blocks
            }
            for page, block in _iter_content_blocks(
                wrapper, article_slots, matched_pages
            ):
                content_blocks[page].append(block)
            pending_pages -= matched_pages
    return [
        "\n\n".join(block.text for block in sorted(blocks)) for blocks in content_blocks
    ]
