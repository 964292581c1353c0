"""Induce a wrapper from one host's pages and use it to extract their main text.

The pages are aligned into one layout. Text shared by different articles in the same slot is treated as template text.
Among the slots whose text varies, the main slot is the one with the most non-link text across pages. This also
excludes rotating menus, ads and teasers, even on pages where they are longer than the article. Repeated records, such
as reader comments, are down-weighted. Semantic markup resolves the cases that alignment cannot, such as hosts with a
single page.
"""

import heapq
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from statistics import fmean

from tallyhouse.llm.extraction.alignment import Slot, align
from tallyhouse.llm.extraction.dom import TEXT_TAG, TextBlock, Node, Page, parse_page
from tallyhouse.llm.extraction.markup import PARAGRAPH_TAGS, PROSE_TAGS

# A text is constant if it appears in this fraction of a slot's articles. A slot is constant if this fraction of its
# texts recur.
_CONSTANT_TEXT_RATIO = 0.8
# Articles may share a line by chance, so require this many before treating plain prose as template text.
_MIN_ARTICLES_FOR_PROSE = 4
_MAIN_CONTENT_RATIO = 0.6
# A node is treated as a menu if less than this fraction of its text is outside links.
_MENU_RATIO = 0.2
_RECORD_WEIGHT = 0.1
_SKETCH_SIZE = 4


def extract_host_texts(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page from a single host, with one line per block in document order."""
    trees = [parse_page(html) for html in pages]
    layout = Slot("body")
    slots = {node: slot for tree in trees for node, slot in align(tree, layout).items()}
    _count_texts(trees, slots)
    template = _find_template(layout)

    for tree in trees:
        for node in tree.walk():
            node.blocks = [
                block
                for block in node.blocks
                if block.text not in template[slots[node]]
            ]
        _prune_boilerplate(tree)
    weights = _mean_slot_weights(trees, slots)
    return [
        "\n".join(block.text for block in _find_main_blocks(tree, weights))
        for tree in trees
    ]


def _count_texts(trees: list[Page], slots: dict[Node, Slot]) -> None:
    """Update each slot's article and text counts, skipping near-duplicate pages."""
    seen_fingerprints = set()
    for tree in trees:
        sketch = _sketch(tree)
        if seen_fingerprints.isdisjoint(sketch):
            for node in tree.walk():
                slots[node].articles += 1
                slots[node].texts.update({block.text for block in node.blocks})
        seen_fingerprints |= sketch


def _mean_slot_weights(trees: list[Page], slots: dict[Node, Slot]) -> dict[Node, float]:
    """Map each node to its slot's mean weighted non-link text length, over the pages with text in that slot."""
    record_slots = {
        slots[node]
        for node in slots
        if node.is_repeated and len(node.children) > 1 and node.tag != "section"
    }
    weights_by_slot = defaultdict(list)
    for tree in trees:
        weights = {}
        for node in _bottom_up(tree):
            size = sum(block.unlinked for block in node.blocks) + sum(
                map(weights.get, node.children)
            )
            weights[node] = (
                size * _RECORD_WEIGHT if slots[node] in record_slots else size
            )
            weights_by_slot[slots[node]].append(weights[node])
    means = {slot: fmean(weights) for slot, weights in weights_by_slot.items()}
    return {node: means[slot] for node, slot in slots.items() if slot in means}


def _blocks(node: Node) -> list[TextBlock]:
    return [block for descendant in node.walk() for block in descendant.blocks]


def _bottom_up(tree: Node | Slot) -> list:
    return list(tree.walk())[::-1]


def _subtree_totals(
    tree: Node | Slot, value_fn: Callable[..., int]
) -> dict[Node | Slot, int]:
    """Map each node to the sum of `value_fn` over the node and its descendants."""
    totals = {}
    for node in _bottom_up(tree):
        totals[node] = value_fn(node) + sum(map(totals.get, node.children))
    return totals


def _sketch(page: Page) -> set[tuple]:
    """Fingerprint a page by pairing its titles with a bottom-k MinHash sketch of its longest block.

    Revisions of an article have overlapping sketches, so they count as one article.
    """
    titles = page.title, *(block.text for block in _find_headlines(page))
    words = (
        max((block.text for block in _blocks(page)), key=len, default="")
        .encode()
        .split()
    )
    shingles = (
        map(b" ".join, zip(words, words[1:], words[2:], words[3:]))
        if len(words) > 3
        else [b" ".join(words)]
    )
    return {
        (titles, shingle_hash)
        for shingle_hash in heapq.nsmallest(_SKETCH_SIZE, map(zlib.crc32, shingles))
    }


def _find_headlines(node: Node) -> list[TextBlock]:
    blocks, stack = [], [node]
    while stack:
        if (current := stack.pop()).tag == "h1":
            blocks += _blocks(current)
        else:
            stack += current.children[::-1]
    return blocks


def _find_duplicate_articles(layout: Slot) -> set[Slot]:
    """Find <article> slots with mostly recurring text, which indicates one article under several titles, not a template."""
    sizes = _subtree_totals(
        layout,
        lambda slot: sum(len(text) * count for text, count in slot.texts.items()),
    )
    recurring = _subtree_totals(
        layout,
        lambda slot: sum(
            len(text) * count for text, count in slot.texts.items() if count > 1
        ),
    )
    article_slots = (
        slot for slot in sizes if slot.label.partition(".")[0] == "article"
    )
    return {
        slot
        for slot in article_slots
        if recurring[slot] >= _MAIN_CONTENT_RATIO * sizes[slot]
    }


def _find_template(layout: Slot) -> dict[Slot, set[str]]:
    """Return the template (constant) texts for each slot."""
    template = defaultdict(set)
    excluded_slots = _find_duplicate_articles(layout)
    stack = [layout]
    while stack:
        slot = stack.pop()
        for child in (child for child in slot.children if child not in excluded_slots):
            has_enough_articles = child.articles >= _MIN_ARTICLES_FOR_PROSE
            recurring = {
                text: count for text, count in child.texts.items() if count > 1
            }
            is_constant = (
                sum(recurring.values()) >= _CONSTANT_TEXT_RATIO * child.texts.total()
            )
            if is_constant and (has_enough_articles or slot.label not in PROSE_TAGS):
                template[child] = set(recurring)
            else:
                min_count = max(
                    _CONSTANT_TEXT_RATIO * child.articles, _MIN_ARTICLES_FOR_PROSE
                )
                template[child] = {
                    text for text, count in recurring.items() if count >= min_count
                }
            stack.append(child)
    return template


def _prune_boilerplate(tree: Node) -> None:
    """Remove boilerplate nodes in place, then any nodes left without text."""
    stats, content_nodes = _ContentStats(tree), set()
    for node in tree.walk():
        if node in content_nodes or node.role in ("article", "main"):
            content_nodes.update(node.children)
        node.children = [
            child
            for child in node.children
            if not stats.is_furniture(child, child in content_nodes)
        ]
    for node in _bottom_up(tree):
        node.children = [
            child for child in node.children if child.children or child.blocks
        ]


class _ContentStats:
    """Per-subtree text and tag statistics for boilerplate detection, computed before pruning."""

    def __init__(self, tree: Node):
        self._weights = _subtree_totals(
            tree, lambda node: sum(block.unlinked for block in node.blocks)
        )
        self._lengths = _subtree_totals(
            tree, lambda node: sum(len(block.text) for block in node.blocks)
        )
        self._page_weight = self._weights[tree]
        self._tags: dict[Node, set[str]] = {}
        for node in _bottom_up(tree):
            self._tags[node] = ({node.tag} & {"main", "article", "h1"}).union(
                *map(self._tags.get, node.children)
            )
        self._headline_lengths = _subtree_totals(
            tree, lambda node: self._lengths[node] if node.tag == "h1" else 0
        )

    def is_furniture(self, node: Node, in_content: bool) -> bool:
        if node.role in ("article", "main"):
            return False
        if node.role is None:
            return not in_content and self._is_menu(node)
        tags = self._tags[node]
        if "main" in tags or {"article", "h1"} <= tags:
            return False
        if node.role == "header":
            return not (in_content and "h1" in tags)
        return (
            node.role == "furniture"
            or self._weights[node] < (0.5 if "h1" in tags else 0.95) * self._page_weight
        )

    def _is_menu(self, node: Node) -> bool:
        if (
            node.tag == TEXT_TAG
            or node.tag in PARAGRAPH_TAGS
            or self._headline_lengths[node]
        ):
            return False
        return self._weights[node] < _MENU_RATIO * self._lengths[node]


def _find_main_blocks(tree: Node, weights: dict[Node, float]) -> list[TextBlock]:
    """Return the main node's text blocks, prepending the nearest preceding headline if the node has none."""
    main_node = _find_main_node(tree, weights)
    blocks = sorted(_blocks(main_node))
    if blocks and not _find_headlines(main_node):
        return [
            *sorted(block for block in _find_headlines(tree) if block < blocks[0])[-1:],
            *blocks,
        ]
    return blocks


def _find_semantic_container(tree: Node, weights: dict[Node, float]) -> Node | None:
    """Return the article with the headline or the most text, falling back to the main element.

    Repeated articles that hold too little of the page's text are skipped as teasers.
    """
    for role in ("article", "main"):
        nodes = (node for node in tree.walk() if node.role == role)
        if candidates := [
            node
            for node in nodes
            if not node.is_repeated
            or weights[node] >= _MAIN_CONTENT_RATIO * weights[tree]
        ]:
            headline_counts = _subtree_totals(tree, lambda node: node.tag == "h1")
            return max(
                candidates, key=lambda node: (headline_counts[node] > 0, weights[node])
            )
    return None


def _find_main_node(tree: Node, weights: dict[Node, float]) -> Node:
    """Descend from the semantic container, or the root if there is none, while one container holds most of the weight."""
    node = _find_semantic_container(tree, weights) or tree
    while node.children and node.role != "article":
        best_child = max(node.children, key=weights.get)
        has_own_prose = node is not tree and any(
            child.label in ("p", "h1") for child in node.children
        )
        is_container = best_child.tag != TEXT_TAG and best_child.tag not in PROSE_TAGS
        if (
            has_own_prose
            or not is_container
            or weights[best_child]
            < _MAIN_CONTENT_RATIO * sum(map(weights.get, node.children))
        ):
            break
        node = best_child
    return node
