"""Parse HTML into a tree of block elements that contain text. Trees can be arbitrarily deep, so avoid recursion."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from tallyhouse.llm.extraction import markup

TEXT_TAG = "#text"


class TextBlock(NamedTuple):
    """Text between block boundaries, with its position in the page and its count of non-link characters."""

    order: int
    text: str
    unlinked: int


@dataclass(eq=False)
class Node:
    """An element, or merged consecutive siblings with the same structure, such as paragraphs or list items.

    Only `TEXT_TAG` nodes have blocks.
    """

    tag: str
    label: str
    role: markup.Role | None = None
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    is_repeated: bool = False

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def adopt(self, child: "Node") -> None:
        """Append a child, or merge it into the previous sibling if they have the same structure.

        Anonymous containers are identified by position, so they are never merged.
        """
        is_anonymous = child.label == "div" and any(
            grandchild.tag != TEXT_TAG for grandchild in child.children
        )
        if self.children and self.children[-1]._is_shaped_like(child):
            self.children[-1].is_repeated = child.is_repeated = True
        if child.is_repeated and not is_anonymous:
            for target, source in zip(self.children[-1].walk(), child.walk()):
                target.blocks += source.blocks
        else:
            self.children.append(child)

    def _is_shaped_like(self, other: "Node") -> bool:
        return self.label == other.label and all(
            (left.label, left.role, len(left.children))
            == (right.label, right.role, len(right.children))
            for left, right in zip(self.walk(), other.walk())
        )


@dataclass(eq=False)
class Page(Node):
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse HTML into a page tree. Unclosed elements end with their parent, and unmatched end tags are ignored."""
    builder = _TreeBuilder()
    # Browsers read a marked section as a comment, whereas some versions of the standard parser raise on it.
    builder.feed(html.replace("<![", "<!-["))
    return builder.finish()


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    `block_tag` is the innermost block enclosing the element's content, `node` receives that content, and `is_own` is
    true if the element created `node` rather than inheriting it from its parent.
    """

    tag: str
    block_tag: str
    node: Node
    is_own: bool
    is_hidden: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._page = Page("body", "body")
        self._open = [_OpenElement("", "", self._page, True, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._unlinked = self._blocks = 0
        self._is_after_break = False

    def finish(self) -> Page:
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in markup.VOID_TAGS:
            self._handle_void(tag)
            return
        if tag in markup.DOCUMENT_TAGS:
            return
        is_inline = tag in markup.INLINE_TAGS
        if not is_inline and tag not in markup.NON_CONTENT_TAGS:
            self._close_implied_by(tag)

        attributes, parent = dict(attrs), self._open[-1]
        # Inside <pre>, classes such as `comment` are syntax highlighting rather than boilerplate markers.
        role = None if self._open_tags["pre"] else markup.infer_role(tag, attributes)
        is_hidden = (
            parent.is_hidden
            or markup.is_non_content(tag, attributes)
            or (is_inline and role == "furniture")
        )
        if not is_inline and not is_hidden:
            self._end_block()
        owns_node = not is_inline and not is_hidden
        node = (
            Node(tag, _alignment_label(tag, attributes), role)
            if owns_node
            else parent.node
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(
                tag,
                parent.block_tag if is_inline else tag,
                node,
                owns_node,
                is_hidden,
                is_link,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self._page.title = self._page.title or data
        elif not self._open[-1].is_hidden:
            self._pieces.append(data)
            if visible_length := len(data.strip()):
                self._unlinked += 0 if self._open[-1].is_link else visible_length
                self._is_after_break = False

    def _handle_void(self, tag: str) -> None:
        """Treat a single <br> as whitespace. End the block on a second consecutive <br> or an <hr>."""
        if self._open[-1].is_hidden:
            return
        if tag == "hr" or (tag == "br" and self._is_after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._is_after_break = True

    def _close_implied_by(self, tag: str) -> None:
        tags_to_close = markup.IMPLIED_END_TAGS.get(tag, ("p",))
        while (innermost := self._open[-1].block_tag) in tags_to_close:
            self.handle_endtag(innermost)

    def _pop(self) -> str:
        if (
            self._open[-1].tag not in markup.INLINE_TAGS
            and not self._open[-1].is_hidden
        ):
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.is_own and element.node.children:
            self._open[-1].node.adopt(element.node)
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].node.adopt(
                Node(
                    TEXT_TAG,
                    TEXT_TAG,
                    blocks=[TextBlock(self._blocks, text, self._unlinked)],
                )
            )
            self._blocks += 1
        self._pieces, self._unlinked, self._is_after_break = [], 0, False


def _alignment_label(tag: str, attributes: dict[str, str | None]) -> str:
    """Build the key that aligned elements must share: the normalised tag plus the first class or id, without digits."""
    base_tag = "p" if tag in markup.PARAGRAPH_TAGS else tag
    names = (attributes.get("class") or attributes.get("id") or "").split()
    return f"{base_tag}.{re.sub('[0-9]+', '', names[0])}" if names else base_tag
