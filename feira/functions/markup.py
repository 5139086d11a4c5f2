"""Single-pass HTML scanner that matches selectors without building a DOM tree.

As in a browser, comments and scripts contain no elements, names are case-insensitive, omitted end tags
are implied, unmatched end tags are ignored and truncated pages are closed at end of input. Links and other
formatting elements are reopened after a block that ends inside them, and their end tags never close a block.
Unlike in a browser, hidden text is included, and table content outside cells is not moved before the table
(no foster parenting).
"""

from __future__ import annotations

import html
import html.entities
import re
from bisect import insort
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from feira.functions.selectors import Selector

_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)                                                       # text, and then
        (?: <!--(?:-?>|.*?(?:--!?>|\Z))                                                    # a comment,
          | <((script|style|title|textarea|iframe|template)(?=[\s/>])|/?[a-z][^\s/>]*+)    # or a tag
            ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)(>?)                      # with attributes
            (?(3)(.*?)(?=</\3[\s/>]|\Z))                                                   # and raw content,
          | <[^>]*+>? | \Z )                                                               # or nothing of use
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")

# Element categories from the HTML standard's tree construction rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_METADATA_TAGS = frozenset(
    "html head body base link meta noscript script style template title".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELL_TAGS = frozenset("caption td th".split())
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_TAGS = _CELL_TAGS | _ROW_GROUP_TAGS | {"table", "tr"}
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
_INLINE_SCOPE_TAGS = _BLOCK_TAGS | _TABLE_TAGS
_LIST_SCOPE_TAGS = _INLINE_SCOPE_TAGS - {"address", "div", "p"}
# The standard's adoption agency algorithm moves at most this many blocks out of a formatting element.
_MAX_REPARENTED_BLOCKS = 8

# Maps each tag to (open elements it closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE_TAGS),
    "tr": ({"caption", "tr"}, {"table"}),
    "body": ({"head"}, ()),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_SCOPE_TAGS)),
    **dict.fromkeys(("td", "th"), (_CELL_TAGS, {"table"})),
    **dict.fromkeys(_ROW_GROUP_TAGS, (_ROW_GROUP_TAGS | {"caption"}, {"table"})),
    **{f"/{tag}": ({tag}, _TABLE_TAGS) for tag in _BLOCK_TAGS | {"button"}},
    **{f"/{tag}": (_HEADING_TAGS, _TABLE_TAGS) for tag in _HEADING_TAGS},
    **{f"/{tag}": ({tag}, {"table"}) for tag in _TABLE_TAGS},
    **dict.fromkeys(("/body", "/html"), (set(), ())),
    "/li": ({"li"}, _TABLE_TAGS | {"ol", "ul"}),
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. It and its descendants occupy the document-order indices ``[start, end)``."""

    tag: str
    attribute_text: str
    attributes: dict[str, str]
    parent: Element | None
    # Bitmask of the selector steps that a descendant can match.
    awaited: int
    start: int
    text_start: int
    end: int = 0
    text_end: int = 0
    own_text: str = ""

    def ancestor(self, levels: int) -> Element | None:
        """Return the ancestor ``levels`` above this element, or None if there is none."""
        return self if levels == 0 else self.parent and self.parent.ancestor(levels - 1)


class PageScanner:
    """Matches pages against selectors. Each step in a selector's ancestor chain is one bit of a bitmask."""

    def __init__(self, selectors: Sequence[Selector]):
        self._steps = []
        self._first_steps = 0
        self._last_steps = []
        for selector in selectors:
            self._first_steps |= 1 << len(self._steps)
            self._steps += selector.lineage()
            self._last_steps.append(1 << len(self._steps) - 1)
        self._seen_tags: dict[tuple[str, str], tuple[int, dict[str, str]]] = {}

    def scan(self, page: str) -> list[list[Element]]:
        """Return, for each selector, the elements matching its tag, attributes and ancestors, in document order."""
        self._matches = [[] for _ in self._last_steps]
        self._open, self._texts, self._count = [], [], 0
        # Stack depths of open elements, indexed by tag. Searching the stack is quadratic if no tags are closed.
        self._depths = defaultdict(list)
        # Formatting elements closed implicitly by another element, to be reopened at the next inline content.
        self._interrupted: dict[str, str] = {}
        for text, tag, _, attribute_text, tag_end, raw_text in _TOKEN.findall(
            page.replace("\r\n", "\n").replace("\r", "\n")
        ):
            if text:
                if self._interrupted:
                    self._resume_formatting()
                self._add_text(text)
            if not tag_end:
                continue
            tag = tag.lower()
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag])
            elif tag == "a" or tag[0] == "/" and tag[1:] in _FORMATTING_TAGS:
                self._end_formatting(tag.lstrip("/"))
            elif tag[0] == "/":
                self._end({tag[1:]}, _INLINE_SCOPE_TAGS)
            if tag[0] != "/":
                self._start(tag, attribute_text)
                if tag in ("title", "textarea"):
                    self._add_text(raw_text)
        self._close_from(0)
        return self._matches

    def text_of(self, element: Element) -> str:
        """Return the text of an element from the last scanned page, with whitespace collapsed and trimmed."""
        return " ".join(
            "".join(self._texts[element.text_start : element.text_end]).split()
        )

    def _add_text(self, text: str) -> None:
        self._texts.append(_unescape_text(text) if "&" in text else text)
        if self._open and not self._open[-1].own_text:
            self._open[-1].own_text = self._texts[-1]

    def _start(self, tag: str, attribute_text: str) -> None:
        stack, depths = self._open, self._depths
        if not stack and tag != "html":
            self._start("html", "")
        if not depths["body"] and tag not in _METADATA_TAGS:
            self._close_from(1)
            self._start("body", "")
        if tag in _BLOCK_TAGS and depths["p"]:
            self._end({"p"}, _TABLE_TAGS)
        if tag in _HEADING_TAGS and stack[-1].tag in _HEADING_TAGS:
            self._close_from(len(stack) - 1)
        if tag in ("td", "th") and (
            stack[-1].tag == "table" or stack[-1].tag in _ROW_GROUP_TAGS
        ):
            self._start("tr", "")
        elif tag == "tr" and stack[-1].tag == "table":
            self._start("tbody", "")
        elif tag == "table":
            self._interrupted.clear()
        elif (
            self._interrupted
            and tag not in _INLINE_SCOPE_TAGS
            and tag not in _METADATA_TAGS
        ):
            self._resume_formatting()

        tag_mask, attributes = self._seen_tags.get(
            (tag, attribute_text)
        ) or self._examine(tag, attribute_text)
        parent = stack[-1] if stack else None
        active_mask = parent.awaited if parent else self._first_steps
        matched_mask = tag_mask & active_mask
        element = Element(
            tag,
            attribute_text,
            attributes,
            parent,
            active_mask | matched_mask << 1,
            self._count,
            len(self._texts),
        )
        if matched_mask:
            for last_step, matches in zip(self._last_steps, self._matches):
                if matched_mask & last_step:
                    matches.append(element)
        self._count += 1
        depths[tag].append(len(stack))
        stack.append(element)
        if tag in _VOID_TAGS or (depths["svg"] and attribute_text.endswith("/")):
            self._close_from(len(stack) - 1)

    def _examine(self, tag: str, attribute_text: str) -> tuple[int, dict[str, str]]:
        """Compute and cache a start tag's bitmask of matching selector steps and its parsed attributes."""
        raw_attributes = reversed(_ATTRIBUTE.findall(attribute_text))
        attributes = {
            name.lower(): _ENTITY.sub(_unescape_attribute_entity, "".join(value))
            for name, *value in raw_attributes
        }
        tag_mask = sum(
            1 << bit
            for bit, step in enumerate(self._steps)
            if step.accepts(tag, attributes)
        )
        return self._seen_tags.setdefault((tag, attribute_text), (tag_mask, attributes))

    def _end(self, tags: Collection[str], scope_tags: Collection[str]) -> None:
        """Close the innermost of ``tags`` and its descendants, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or self._innermost(scope_tags) <= depth
        ):
            self._close_from(depth)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, reparenting its open blocks and wrapping each one's content in a clone of it."""
        stack, depth = self._open, self._innermost((tag,))
        if self._interrupted.pop(tag, None) is not None or not depth:
            return
        block_depth = (
            self._innermost(_INLINE_SCOPE_TAGS) if depth < len(stack) - 1 else 0
        )
        if block_depth < depth:
            self._close_from(depth)
            self._interrupted.pop(tag)
        elif self._innermost(_TABLE_TAGS) < depth:
            self._close_from(block_depth + 1)
            fragment = stack[depth]
            parent = stack[depth].parent
            matched_mask = (
                self._seen_tags[tag, fragment.attribute_text][0] & parent.awaited
            )
            match_lists = [
                matches
                for last_step, matches in zip(self._last_steps, self._matches)
                if matched_mask & last_step
            ]
            # Leave a placeholder on the stack to preserve the depths of the other open elements.
            stack[self._depths[tag].pop()] = replace(
                fragment, tag="", awaited=parent.awaited
            )
            self._depths[""].append(depth)
            for block in (
                inner
                for inner in stack[depth + 1 : depth + 1 + _MAX_REPARENTED_BLOCKS]
                if inner.tag in _BLOCK_TAGS
            ):
                fragment.end, fragment.text_end, block.parent = (
                    block.start,
                    block.text_start,
                    parent,
                )
                fragment = replace(
                    fragment,
                    parent=block,
                    start=block.start,
                    text_start=block.text_start,
                )
                parent = block
                for matches in match_lists:
                    insort(matches, fragment, key=lambda element: element.start)
            fragment.end, fragment.text_end = self._count, len(self._texts)

    def _resume_formatting(self) -> None:
        tags_to_reopen, self._interrupted = self._interrupted, {}
        for tag, attribute_text in reversed(tags_to_reopen.items()):
            self._start(tag, attribute_text)

    def _innermost(self, tags: Collection[str]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._depths[tag]) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open and not self._open[-1].tag:
            element = self._open.pop()
            element.end, element.text_end = self._count, len(self._texts)
            self._depths[element.tag].pop()
            if element.tag in _FORMATTING_TAGS:
                self._interrupted[element.tag] = element.attribute_text
            elif element.tag in _CELL_TAGS:
                self._interrupted.clear()


def _unescape_text(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric character reference with thousands of digits.
        return text


def _unescape_attribute_entity(entity: re.Match) -> str:
    """Unescape an entity in an attribute value. Unlike in text, ``&copy`` in ``?a=1&copy=2`` is not an entity."""
    return (
        _unescape_text(entity[0])
        if entity[1][0] == "#" or entity[1] in html.entities.html5
        else entity[0]
    )
