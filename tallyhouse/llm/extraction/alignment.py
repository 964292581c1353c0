"""Merge the DOM trees of several pages into one layout tree of slots using simple tree matching (Yang, 1991)."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, islice
from math import isqrt

import numpy as np

from tallyhouse.llm.extraction.dom import Node


@dataclass(eq=False)
class Slot:
    """A position in a site's layout, with a count of distinct articles for each text seen there."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    articles: int = 0
    texts: Counter[str] = field(default_factory=Counter)

    def walk(self) -> Iterator["Slot"]:
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += slot.children[::-1]


@dataclass(eq=False)
class _Shape:
    """Canonical form shared by subtrees with identical labels and structure, so they are compared only once."""

    label: str
    children: tuple["_Shape", ...]
    size: int


# Cache of maximum matching sizes for pairs of shapes with the same label.
_MatchSizes = dict[tuple[_Shape, _Shape], int]


def simple_tree_matching(node: Node, slot: Slot) -> list[tuple[Node, Slot]]:
    """Return a maximum matching of nodes to slots with equal labels, preserving ancestry and sibling order."""
    if node.label != slot.label:
        return []
    shapes = _compute_shapes(node, slot)
    match_sizes = {(shape, shape): shape.size for shape in shapes.values()}
    pairs, stack = [], [(node, slot)]
    while stack:
        node, slot = stack.pop()
        if shapes[node] is shapes[slot]:
            pairs += zip(node.walk(), slot.walk())
            continue
        pairs.append((node, slot))
        matcher = _SiblingMatcher(shapes[node], shapes[slot], match_sizes)
        _compute_subtree_match_sizes(matcher, match_sizes)
        stack += (
            (node.children[node_index], slot.children[slot_index])
            for node_index, slot_index in matcher.matched_places()
        )
    return pairs


def _compute_shapes(*trees: Node | Slot) -> dict[Node | Slot, _Shape]:
    shapes, interned = {}, {}
    for node in reversed([node for tree in trees for node in tree.walk()]):
        label, children = key = node.label, tuple(map(shapes.get, node.children))
        if key not in interned:
            interned[key] = _Shape(
                label, children, 1 + sum(child.size for child in children)
            )
        shapes[node] = interned[key]
    return shapes


class _SiblingMatcher:
    """Match the children of two shapes by dynamic programming (DP).

    Each DP row holds the maximum matching size between the nodes processed so far and each prefix of the slots.
    """

    def __init__(self, node: _Shape, slot: _Shape, match_sizes: _MatchSizes):
        self.parents = node, slot
        self._nodes = node.children
        self._sizes = match_sizes
        self._kinds: dict[_Shape, int] = {}
        self._slots = np.array(
            [
                self._kinds.setdefault(child, len(self._kinds))
                for child in slot.children
            ],
            np.intp,
        )
        self._by_label = defaultdict(list)
        for slot_shape in self._kinds:
            self._by_label[slot_shape.label].append(slot_shape)
        self._first_row = np.zeros(len(self._slots) + 1, np.int32)
        candidates = (
            (child, slot_shape)
            for child in dict.fromkeys(self._nodes)
            for slot_shape in self._by_label[child.label]
        )
        self.unmeasured = (pair for pair in candidates if pair not in match_sizes)

    def size(self) -> int:
        return int(reduce(self._next_row, self._nodes, self._first_row)[-1])

    def matched_places(self) -> Iterator[tuple[int, int]]:
        """Yield the matched (node index, slot index) pairs in reverse order.

        Only sqrt(n) of the n DP rows are checkpointed; the rest are recomputed during backtracking.
        """
        step = isqrt(len(self._nodes)) + 1
        slot_index = len(self._slots)
        checkpoints = islice(
            accumulate(self._nodes, self._next_row, initial=self._first_row),
            0,
            None,
            step,
        )
        for start, row in reversed(
            list(zip(range(0, len(self._nodes), step), checkpoints))
        ):
            rows = list(
                accumulate(
                    self._nodes[start : start + step], self._next_row, initial=row
                )
            )
            for offset in reversed(range(len(rows) - 1)):
                prev_row, row = rows[offset : offset + 2]
                slot_index = int(row.searchsorted(row[slot_index]))
                if row[slot_index] > prev_row[slot_index]:
                    slot_index -= 1
                    yield start + offset, slot_index

    def _next_row(self, prev_row: np.ndarray, node: _Shape) -> np.ndarray:
        if not self._by_label[node.label]:
            return prev_row
        gains = np.zeros(len(self._kinds), np.int32)
        for slot_shape in self._by_label[node.label]:
            gains[self._kinds[slot_shape]] = self._sizes[node, slot_shape]
        row = prev_row.copy()
        np.maximum(prev_row[1:], prev_row[:-1] + gains[self._slots], out=row[1:])
        return np.maximum.accumulate(row, out=row)


def _compute_subtree_match_sizes(
    matcher: _SiblingMatcher, match_sizes: _MatchSizes
) -> None:
    """Populate `match_sizes` bottom-up for all subtree pairs that `matcher` depends on."""
    stack = [matcher]
    while stack:
        if pair := next(stack[-1].unmeasured, None):
            stack.append(_SiblingMatcher(*pair, match_sizes))
        elif (finished := stack.pop()) is not matcher:
            match_sizes[finished.parents] = 1 + finished.size()


def align(page: Node, layout: Slot) -> dict[Node, Slot]:
    """Map each page node to a slot. Unmatched nodes get a new slot in `layout`, after their previous sibling's slot."""
    slots = dict(simple_tree_matching(page, layout))
    for node in page.walk():
        child_slots = slots[node].children
        insert_index = 0
        for child in node.children:
            if child not in slots:
                slots[child] = Slot(child.label)
                child_slots.insert(insert_index, slots[child])
            insert_index = child_slots.index(slots[child], insert_index) + 1
    return slots
