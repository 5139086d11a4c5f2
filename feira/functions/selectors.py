"""Selectors that specify which HTML elements a job extracts."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract from them.

    ``Selector("a", within=Selector(css_class="card"), read="href")`` is equivalent to the CSS ``.card a``.
    ``tags`` is a space-separated list of allowed tags, or empty to match any tag. ``attributes`` maps each
    required attribute to a regular expression that must match somewhere in its value.
    ``own_text_over`` keeps only elements whose first text node exceeds that length. Set
    ``first_only=True`` or ``text=False`` to avoid copying data that the job does not use.
    """

    tags: str = ""
    css_class: str | None = None
    attributes: Mapping[str, str] = field(default_factory=dict)
    within: Selector | None = None
    own_text_over: int | None = None
    first_only: bool = False
    read: str | None = None
    text: bool = True

    def accepts(self, tag: str, attributes: Mapping[str, str]) -> bool:
        """Return whether a start tag matches, ignoring the ancestor and text conditions."""
        return (
            (not self.tags or tag in self.tags.split())
            and (
                self.css_class is None
                or self.css_class in re.split("[ \t\n\f]", attributes.get("class", ""))
            )
            and all(
                name in attributes and re.search(pattern, attributes[name])
                for name, pattern in self.attributes.items()
            )
        )

    def lineage(self) -> list[Selector]:
        """Return the ancestor selectors, outermost first, followed by this selector."""
        return [*(self.within.lineage() if self.within else ()), self]
