"""A simple, unoptimized DOM built on ``html.parser``, used as a reference for testing the page jobs."""

from __future__ import annotations

from html.parser import HTMLParser


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def get(self, name):
        return self.attributes.get(name) or ""

    def ancestors(self):
        return (
            [self.parent, *self.parent.ancestors()]
            if self.parent and self.parent.tag
            else []
        )

    def fits(self, tag=None, css_class=None):
        return tag in (None, self.tag) and (
            css_class is None or css_class in self.get("class").split()
        )

    def find(self, tag=None, css_class=None, inside=None):
        """Return matching descendants in document order; ``inside`` is the ``(tag, class)`` of a required ancestor."""
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if child.fits(tag, css_class) and (
                    not inside or any(node.fits(*inside) for node in child.ancestors())
                ):
                    matches.append(child)
                matches += child.find(tag, css_class, inside)
        return matches

    def raw_text(self):
        parts = (
            child.raw_text() if isinstance(child, Node) else child
            for child in self.children
        )
        return "" if self.tag in ("script", "style") else "".join(parts)

    @property
    def text(self):
        return " ".join(self.raw_text().split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None, {}, None)

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "div", "ul", "li", "h1", "h2", "h3", "footer", "aside", "nav"):
            self.handle_endtag("p")
        if tag == "li" and self.current.tag == "li":
            self.handle_endtag("li")
        node = Node(tag, dict(reversed(attrs)), self.current)
        self.current.children.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        for node in [self.current, *self.current.ancestors()]:
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
