"""A small, tolerant HTML tree for pulling records out of stored pages.

Built on the standard library's ``html.parser``: unclosed tags stay open until
an end tag of an enclosing element closes them, stray end tags are ignored,
void elements (``br``, ``img``...) never hold children, and script or style
contents are raw text, not markup. Entities are decoded. Element text is all
descendant text except script, style and comments, untrimmed.

The helpers here are per-page Python, called by
``harrow.operators.extract``; they depend on the standard library only.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})


class Element:
    """An element: tag name, attributes, parent and children (elements or text)."""

    __slots__ = ("tag", "attrs", "parent", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list[Element | str] = []

    def text(self) -> str:
        """All descendant text, in document order, without script or style text."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self):
        """Descendant elements in document (pre-)order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def has_ancestor_with(self, attribute: str) -> bool:
        node = self.parent
        while node is not None:
            if attribute in node.attrs:
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        node = Element(tag, {k: v for k, v in reversed(attrs)}, parent)
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.open[-1]
        parent.children.append(Element(tag, {k: v for k, v in reversed(attrs)}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    """The document tree of ``html``; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first(element: Element, tag: str | None = None, attribute: str | None = None,
          inside_attribute: str | None = None) -> Element | None:
    """First descendant with the given tag and/or attribute, in document order.

    ``inside_attribute`` also requires an ancestor carrying that attribute
    (a descendant selector such as ``[data-x] img``).
    """
    for node in element.descendants():
        if tag is not None and node.tag != tag:
            continue
        if attribute is not None and attribute not in node.attrs:
            continue
        if inside_attribute is not None and not node.has_ancestor_with(inside_attribute):
            continue
        return node
    return None


def records(root: Element, tag: str) -> list[Element]:
    """Every element named ``tag``, nested ones included, in document order."""
    return [node for node in root.descendants() if node.tag == tag]
