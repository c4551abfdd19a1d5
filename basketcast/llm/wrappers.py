"""Wrapper induction: infer a union-free regular expression for all pages of a template (Crescenzi et al., 2001).

Each page starts as a wrapper that matches only itself. Aligning two wrappers produces one that matches the pages of
both: mismatched text becomes a slot, and mismatched tags become a repeated group if they continue a repetition, or
optional otherwise.
"""

import bisect
import functools
import json
import math
import zlib
from collections.abc import Callable, Sequence

from basketcast.llm.html_tokens import TEXT_TAG, Node

RepeatUnit = tuple[str, ...]
AlignedPairs = list[tuple[int | None, int | None]]


class Term:
    """A node in a wrapper tree: an element, repeated group or text, observed ``count`` times.

    ``units`` lists the label sequences that repeat among the children, innermost first. For a text term, ``constant``
    is the checksum of its fixed text, or None if it is a slot, and ``chars`` and ``link_chars`` are running totals.
    """

    def __init__(
        self,
        label: str,
        children: list["Term"],
        constant: int = 0,
        chars: int = 0,
        link_chars: int = 0,
    ):
        self.label = label
        self.children = children
        self.count = 1
        self.optional = False
        self.constant: int | None = constant
        self.chars, self.link_chars = chars, link_chars
        self.units: list[RepeatUnit] = []

    @classmethod
    def of(cls, node: Node) -> "Term":
        """Build a wrapper that matches only the given page or subtree."""
        if node.tag == TEXT_TAG:
            return cls(
                TEXT_TAG,
                [],
                zlib.crc32(node.text.encode()),
                len(node.text),
                node.link_chars,
            )
        return cls(node.label, [cls.of(child) for child in node.children])

    def absorb(self, other: "Term") -> None:
        """Merge ``other`` into this term in place so that it matches the pages of both. The labels must be equal."""
        self.count += other.count
        self.optional |= other.optional
        if self.label == TEXT_TAG:
            self.chars += other.chars
            self.link_chars += other.link_chars
            self.constant = self.constant if self.constant == other.constant else None
            return
        if self.label.endswith(")+"):
            for child, other_child in zip(self.children, other.children, strict=True):
                child.absorb(other_child)
            return

        other_children = other.children
        for unit in other.units:
            if unit not in self.units:
                self._repeat(unit)
        for unit in self.units:
            other_children = collapse_repeats(other_children, unit, _build_group_term)
        pairs, unit = align_siblings(self.children, other_children)
        while unit:
            self._repeat(unit)
            other_children = collapse_repeats(other_children, unit, _build_group_term)
            pairs, unit = align_siblings(self.children, other_children)
        self.children = [
            _merge_terms(self.children, index, other_children, other_index)
            for index, other_index in pairs
        ]

    def size(self) -> int:
        """Return the number of terms in this subtree, including the root."""
        return 1 + sum(child.size() for child in self.children)

    def expression(self) -> str:
        """Format the wrapper as a readable expression, such as ``<ul> (<li> #slot </li>)+ </ul>``."""
        inner = " ".join(child.expression() for child in self.children)
        if self.label == TEXT_TAG:
            inner = "#slot" if self.constant is None else "#constant"
        elif self.label.endswith(")+"):
            return f"({inner}){'*' if self.optional else '+'}"
        elif self.label:
            tag = self.label.partition(">")[0]
            inner = f"<{tag}> {inner} </{tag}>"
        return f"({inner})?" if self.optional else inner

    def pack(self) -> bytes:
        """Serialize the wrapper as compressed JSON."""
        return zlib.compress(json.dumps(self, default=vars).encode())

    @classmethod
    def unpack(cls, serialized: bytes) -> "Term":
        """Deserialize a wrapper produced by ``pack``."""

        def decode_term(fields: dict) -> Term:
            term = cls("", [])
            vars(term).update(fields, units=[tuple(unit) for unit in fields["units"]])
            return term

        return json.loads(zlib.decompress(serialized), object_hook=decode_term)

    def _repeat(self, unit: RepeatUnit) -> None:
        self.children = collapse_repeats(self.children, unit, _build_group_term)
        if unit not in self.units:
            self.units.append(unit)


class WrapperMatch:
    """The result of matching a page against a wrapper.

    ``terms`` maps each matched node to its term, and ``repeated`` holds the nodes that belong to a repeated group.
    """

    def __init__(self, page: Node, wrapper: Term):
        self.terms: dict[Node, Term] = {}
        self.repeated: set[Node] = set()
        self._bind(page, wrapper)

    def _bind(self, node: Node, term: Term) -> None:
        self.terms[node] = term
        if term.label.endswith(")+"):
            self.repeated.update(node.children)
            for index, child in enumerate(node.children):
                self._bind(child, term.children[index % len(term.children)])
        elif node.children:
            children = node.children
            for unit in term.units:
                children = collapse_repeats(children, unit, _build_run_node)
            for term_index, node_index in align_siblings(
                term.children, children, find_repeats=False
            )[0]:
                if term_index is not None and node_index is not None:
                    self._bind(children[node_index], term.children[term_index])


def layout_key(page: Node) -> bytes:
    """Return a sort key that clusters structurally similar pages: checksums of the distinct labels, breadth first."""
    nodes = [page]
    for node in nodes:
        nodes += node.children
    return b"".join(
        zlib.crc32(label.encode()).to_bytes(4)
        for label in dict.fromkeys(node.label for node in nodes)
    )


def group_label(unit: RepeatUnit) -> str:
    """Return the label of the repeated group for ``unit``."""
    return f"({' '.join(unit)})+"


def collapse_repeats[Item: (Term, Node)](
    items: list[Item],
    unit: RepeatUnit,
    build_group: Callable[[RepeatUnit, list[Item]], Item],
) -> list[Item]:
    """Replace each run of one or more consecutive occurrences of ``unit`` with a group."""
    labels = tuple(item.label for item in items)
    collapsed = []
    start = 0
    while start < len(items):
        end = start
        while labels[end : end + len(unit)] == unit:
            end += len(unit)
        collapsed.append(
            build_group(unit, items[start:end]) if end > start else items[start]
        )
        start = max(end, start + 1)
    return collapsed


def align_siblings(
    left_items: Sequence, right_items: Sequence, find_repeats: bool = True
) -> tuple[AlignedPairs, RepeatUnit | None]:
    """Align two sibling lists by label and return index pairs, with None marking a gap on either side.

    If ``find_repeats`` is set and a repetition explains a mismatch, stop early and also return the repeating unit.
    Otherwise, advance in whichever list reaches the other's current label sooner.
    """
    left = _LabelIndex(item.label for item in left_items)
    right = _LabelIndex(item.label for item in right_items)
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if left[i : i + 1] == right[j : j + 1]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif find_repeats and (unit := left.repetition(i) or right.repetition(j)):
            return pairs, unit
        elif j == len(right) or (
            i < len(left) and left.distance(i, right[j]) <= right.distance(j, left[i])
        ):
            pairs.append((i, None))
            i += 1
        else:
            pairs.append((None, j))
            j += 1
    return pairs, None


class _LabelIndex(tuple):
    """A tuple of sibling labels with a lazily built index from label to positions."""

    def distance(self, position: int, label: str) -> float:
        """Return the distance from ``position`` to the next occurrence of ``label``, or infinity if there is none."""
        occurrences = self._places.get(label, ())
        next_index = bisect.bisect_left(occurrences, position)
        return (
            occurrences[next_index] - position
            if next_index < len(occurrences)
            else math.inf
        )

    def repetition(self, position: int) -> RepeatUnit | None:
        """Return the shortest unit, of any length, that starts at ``position`` and repeats just before or after it."""
        occurrences = self._places[self[position]] if position < len(self) else ()
        for period, candidate in sorted(
            (abs(candidate - position), candidate)
            for candidate in occurrences
            if candidate != position
        ):
            in_bounds = max(position, candidate) + period <= len(self)
            if in_bounds and all(
                self[position + offset] == self[candidate + offset]
                for offset in range(period)
            ):
                return self[position : position + period]
        return None

    @functools.cached_property
    def _places(self) -> dict[str, list[int]]:
        positions_by_label = {}
        for position, label in enumerate(self):
            positions_by_label.setdefault(label, []).append(position)
        return positions_by_label


def _merge_terms(
    left_terms: list[Term],
    left_index: int | None,
    right_terms: list[Term],
    right_index: int | None,
) -> Term:
    term = right_terms[right_index] if left_index is None else left_terms[left_index]
    if left_index is None or right_index is None:
        term.optional = True
    else:
        term.absorb(right_terms[right_index])
    return term


def _build_group_term(unit: RepeatUnit, run: list[Term]) -> Term:
    group = Term(group_label(unit), run[: len(unit)])
    group.count, group.optional = min(term.count for term in group.children), all(
        term.optional for term in run
    )
    for index, term in enumerate(run[len(unit) :]):
        group.children[index % len(unit)].absorb(term)
    group.children[0].optional &= len(unit) > 1
    return group


def _build_run_node(unit: RepeatUnit, nodes: list[Node]) -> Node:
    run = Node("", group_label(unit))
    run.children = nodes
    return run
