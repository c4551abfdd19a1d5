"""Main content extraction: select a page's article blocks using the slot statistics of its wrapper."""

import hashlib
import itertools
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from basketcast.llm.html_tokens import HEADINGS, LANDMARKS, TEXT_TAG, Node
from basketcast.llm.wrappers import WrapperMatch, Term

PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
# The cells of these elements are kept or dropped as a unit.
TABLE_TAGS = ("table", "dl")

# Minimum number of pages with identical text for it to count as template. Prose can match by chance, so it needs more.
MIN_CONSTANT_PAGES = 2
MIN_CONSTANT_PROSE_PAGES = 5
# Inside the article, template text must also appear on more than this fraction of the host's deduplicated pages.
TEMPLATE_SHARE = 0.5
# Weight multipliers for constant text and for repeated records such as comments.
CONSTANT_WEIGHT = 0.02
RECORD_WEIGHT = 0.1
# Only this many entries of a static menu or table add to its weight, so length alone does not make it the article.
FIXED_ENTRIES = 20
# An element with more than this fraction of its parent's weight is assumed to contain the whole article.
DOMINANT_SHARE = 0.6
# Text outside any landmark is rejected if it is shorter than this fraction of an article found inside boilerplate.
OUTLIER_SHARE = 0.25


class BlockFrequencies(NamedTuple):
    """Page counts by checksum for the blocks that appear on more than ``TEMPLATE_SHARE`` of a host's ``n_pages``."""

    n_pages: int = 1
    holders: Mapping[int, int] = {}

    def pages_with(self, block: Node) -> int:
        """Return the number of pages known to contain the block's text, including its own page."""
        return (
            self.holders.get(zlib.crc32(block.text.encode()), 1) if self.holders else 1
        )


def select_main_text(
    page: Node, wrapper: Term | None, frequencies: BlockFrequencies = BlockFrequencies()
) -> str:
    """Return the article's text blocks in page order, separated by blank lines."""
    match = WrapperMatch(page, wrapper or Term.of(page))
    strict_selector = _ContentSelector(match, frequencies, strict=True)
    strict_text = "\n\n".join(strict_selector.blocks(page))
    if strict_text and strict_selector.found_landmark():
        return strict_text
    # A name such as "has-sidebar", or a form around the whole page, can make the article look like boilerplate.
    lenient_text = "\n\n".join(
        _ContentSelector(match, frequencies, strict=False).blocks(page)
    )
    return (
        lenient_text
        if len(strict_text) < OUTLIER_SHARE * len(lenient_text)
        else strict_text
    )


def content_digest(page: Node) -> bytes:
    """Hash all candidate content blocks. Duplicate pages get the same digest even if their menus and ads differ."""
    return hashlib.blake2b(
        "\n".join(_iter_content_blocks(page)).encode(), digest_size=16
    ).digest()


def block_checksums(page: Node) -> list[int]:
    """Return the distinct checksums of the candidate content blocks, for computing per-host block frequencies."""
    checksums, elements = set(), [page]
    for element in elements:
        for child in element.children:
            if child.tag == TEXT_TAG:
                checksums.add(zlib.crc32(child.text.encode()))
            elif not child.furniture or child.doubtful or _contains_landmark(child):
                elements.append(child)
    return sorted(checksums)


class _ContentSelector:
    """Weights each block by the mean text length of its slot on the host, then descends to the dominant element."""

    def __init__(
        self, match: WrapperMatch, frequencies: BlockFrequencies, strict: bool
    ):
        self._match = match
        self._wordings = frequencies
        self._strict = strict
        self._weights: dict[Node, float] = {}
        self._landmarks: dict[str, list[Node]] = {"article": [], "main": []}
        self._parents: dict[Node, Node] = {}

    def blocks(self, page: Node) -> list[str]:
        self._weigh(page)
        containers = self._containers(page)
        n_duplicates = self._near_copies(
            [
                block
                for container in containers
                for _, block in self._blocks_in(container)
            ]
        )
        return [
            block.text
            for node in containers
            for block in self._kept(node, node.tag == "article", n_duplicates)
        ]

    def found_landmark(self) -> bool:
        """Return whether ``blocks`` encountered a landmark element, which marks an article."""
        return any(element.tag in LANDMARKS for element in self._weights)

    def _slot(self, block: Node) -> Term:
        return self._match.terms.get(block) or Term.of(block)

    def _weigh(self, element: Node) -> float:
        """Record the weights of all descendants except boilerplate and menu entries, and return the element's total."""
        total = 0.0
        for child in element.children:
            if self._is_furniture(child):
                continue
            if child.tag == TEXT_TAG:
                slot = self._slot(child)
                if 2 * slot.link_chars > slot.chars and element.tag not in PROSE_TAGS:
                    continue
                weight = (slot.chars - slot.link_chars + 1) / slot.count
                weight *= CONSTANT_WEIGHT if self._is_constant(child) else 1
            else:
                is_record = (
                    child in self._match.repeated
                    and len(child.children) > 1
                    and child.tag != "section"
                )
                weight = self._weigh(child) * (RECORD_WEIGHT if is_record else 1)
                if child.tag in self._landmarks:
                    self._landmarks[child.tag].append(child)
                    self._parents[child] = element
            self._weights[child] = weight
            total += weight
        if len(element.children) > FIXED_ENTRIES:
            entries = (
                child
                for child in element.children
                if child in self._weights and child.tag not in PROSE_TAGS
            )
            fixed_weights = sorted(
                self._weights[entry] for entry in entries if self._is_fixed(entry)
            )
            total -= sum(fixed_weights[:-FIXED_ENTRIES])
        return total

    def _containers(self, page: Node) -> list[Node]:
        if articles := self._landmarks["article"]:
            best = max(articles, key=self._weights.get)
            return [
                node
                for node in articles
                if self._parents[node] is self._parents[best]
                and node.label == best.label
            ]
        element = max(self._landmarks["main"], key=self._weights.get, default=page)
        while children := [
            child for child in element.children if child in self._weights
        ]:
            best = max(children, key=self._weights.get)
            if (
                best.tag == TEXT_TAG
                or best.tag in PROSE_TAGS
                or best in self._match.repeated
                or self._weights[best]
                <= DOMINANT_SHARE * sum(map(self._weights.get, children))
                or any(
                    child.tag in PROSE_TAGS and self._varies(child)
                    for child in children
                )
            ):
                break
            element = best
        return [element]

    def _is_furniture(self, node: Node) -> bool:
        return node.furniture and (self._strict or not _contains_landmark(node))

    def _is_constant(self, block: Node) -> bool:
        slot = self._slot(block)
        return slot.constant is not None and slot.count >= MIN_CONSTANT_PAGES

    def _is_fixed(self, element: Node) -> bool:
        return element.tag != TEXT_TAG and all(
            self._is_constant(block) for _, block in self._blocks_in(element)
        )

    def _varies(self, element: Node) -> bool:
        return any(
            child.tag == TEXT_TAG and not self._is_constant(child)
            for child in element.children
        )

    def _near_copies(self, blocks: list[Node]) -> int:
        """Count the other pages that contain most of this article. Text shared with them is not evidence of a template."""
        block_stats = sorted(
            (self._wordings.pages_with(block), len(block.text)) for block in blocks
        )
        cum_lengths = list(itertools.accumulate(length for _, length in block_stats))
        return next(
            (
                n_pages - 1
                for (n_pages, _), length in zip(block_stats, cum_lengths)
                if 2 * length >= cum_lengths[-1]
            ),
            0,
        )

    def _is_template(self, parent: Node, block: Node, n_duplicates: int) -> bool:
        """Return whether a block inside the article is template text. Headings always count as content."""
        page_count = self._wordings.pages_with(block) - n_duplicates
        if parent.tag in HEADINGS or page_count < (
            MIN_CONSTANT_PROSE_PAGES if parent.tag in PROSE_TAGS else MIN_CONSTANT_PAGES
        ):
            return False
        return page_count > TEMPLATE_SHARE * (self._wordings.n_pages - n_duplicates)

    def _kept(
        self, element: Node, is_marked_article: bool, n_duplicates: int
    ) -> Iterator[Node]:
        """Yield an article's blocks. If it is marked up as an article, these can include links and ambiguous boilerplate."""
        for child in element.children:
            if child.tag == TEXT_TAG:
                is_candidate = child in self._weights or (
                    is_marked_article and not child.furniture
                )
                if is_candidate and not self._is_template(element, child, n_duplicates):
                    yield child
            elif self._is_furniture(child):
                if (
                    child.doubtful
                    and (is_marked_article or child.tag == "section")
                    and self._has_own_prose(child, n_duplicates)
                ):
                    yield from self._kept(child, True, n_duplicates)
            elif child.tag in TABLE_TAGS and (
                is_marked_article or self._weights[child]
            ):
                cells = list(self._all_blocks_in(child))
                if not all(self._is_template(*cell, n_duplicates) for cell in cells):
                    yield from (block for _, block in cells)
            else:
                yield from self._kept(child, is_marked_article, n_duplicates)

    def _has_own_prose(self, element: Node, n_duplicates: int) -> bool:
        return any(
            2 * block.link_chars <= len(block.text)
            and not self._is_template(parent, block, n_duplicates)
            for parent, block in self._all_blocks_in(element)
            if parent.tag in PROSE_TAGS - HEADINGS
        )

    def _all_blocks_in(self, element: Node) -> Iterator[tuple[Node, Node]]:
        """Yield ``(parent, block)`` for each block in the element, including links but skipping nested boilerplate."""
        for child in element.children:
            if not self._is_furniture(child):
                yield from (
                    [(element, child)]
                    if child.tag == TEXT_TAG
                    else self._all_blocks_in(child)
                )

    def _blocks_in(self, element: Node) -> Iterator[tuple[Node, Node]]:
        """Yield ``(parent, block)`` for each block in the element that has a recorded weight."""
        for child in element.children:
            if child in self._weights:
                yield from (
                    [(element, child)]
                    if child.tag == TEXT_TAG
                    else self._blocks_in(child)
                )


def _iter_content_blocks(element: Node) -> Iterator[str]:
    for child in element.children:
        if child.tag == TEXT_TAG:
            if 2 * child.link_chars <= len(child.text) or element.tag in PROSE_TAGS:
                yield child.text
        elif not child.furniture or _contains_landmark(child):
            yield from _iter_content_blocks(child)


def _contains_landmark(element: Node) -> bool:
    if element.tag in ("aside", "footer", "header", "nav"):
        return False
    return element.tag in LANDMARKS or any(map(_contains_landmark, element.children))
