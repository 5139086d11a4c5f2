"""Regex detection of PII in standard formats, and data augmentation for training the tagger."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_AT_SIGN = r"@|[\[(][aA][tT][\])]"
# Prefilter: every supported kind of PII contains a digit or an at sign, possibly written as [at] or (at).
CUE_PATTERN = rf"[0-9]|{_AT_SIGN}"

# Maps each kind to its regex and the repeated character class that the regex starts with, if any.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]",
    ),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])+", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", None),
}
# A match that fails at the start of a character run fails throughout it. The lookbehind restricts the search
# to run starts, which keeps it linear-time on long runs.
_MATCHERS = {
    kind: (
        re.compile(pattern),
        re.compile(f"(?<!{leading_class}){pattern}" if leading_class else pattern),
    )
    for kind, (pattern, leading_class) in _PATTERNS.items()
}

# Numeric formats that are not PII: dates, times, prices, versions, ISBNs and years. Each # is a digit placeholder.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "19##-1#-2# 1#:3#:4#",
    "#,###,###.##",
    "# ### ### ###",
    "#.##.#",
    "978-#-###-#####-#",
    "19##-20##",
    "(19##)",
)


class Span(NamedTuple):
    """A PII span covering ``text[start:end]``, with offsets in code points."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass ``is_plausible``, sorted by kind, then start."""
    matches = (
        (kind, match)
        for kind in PII_KINDS
        if kind != "email" or "@" in text
        for match in _matches(kind, text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if is_plausible(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check whether ``value`` could be PII of this kind in any format. Accepted values always match ``CUE_PATTERN``."""
    if kind == "email":
        return (
            re.search(
                rf"\w ?(?:{_AT_SIGN}) ?[\w-]+ ?(?:\.|[\[(](?:dot|\.)[\])]) ?\w", value
            )
            is not None
        )
    numbers = re.findall("[0-9]+", value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(number.lstrip("0")[:4] or 0) <= 255 for number in numbers
        )
    digits = "".join(numbers)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def augment_example(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return a training text and its spans, with matches randomly reformatted or replaced by hard negatives.

    Some are also placed directly after the previous match, where the regexes would merge the two and miss both.
    """
    augmented, spans, cursor = "", [], 0
    # The tagger cannot distinguish digits, so only the format matters. Zeros pass all range and checksum checks.
    for kind, start, end in sorted(
        pattern_spans(re.sub("[0-9]", "0", text)), key=lambda span: span.start
    ):
        if start < cursor:
            continue
        augmented += " " if cursor and rng.random() < 0.3 else text[cursor:start]
        value, cursor = text[start:end], end
        if (draw := rng.random()) < 0.2:
            value = re.sub(
                "#",
                lambda _: rng.choice("0123456789"),
                rng.choice(_HARD_NEGATIVE_TEMPLATES),
            )
        else:
            value = (
                rng.choice(_get_alternate_formats(kind, value)) if draw < 0.7 else value
            )
            spans.append(Span(kind, len(augmented), len(augmented) + len(value)))
        augmented += value
    return augmented + text[cursor:], spans


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    pattern, run_start_pattern = _MATCHERS[kind]
    position = 0
    while match := pattern.match(text, position) or run_start_pattern.search(
        text, position
    ):
        yield match
        position = match.end()


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _get_alternate_formats(kind: str, value: str) -> list[str]:
    if kind == "email":
        separators = (
            (" [at] ", " [dot] "),
            ("[at]", "."),
            ("(at)", "."),
            (" (at) ", "."),
            (" @ ", "."),
        )
        local_part, domain = value.split("@")
        return [local_part + at + domain.replace(".", dot) for at, dot in separators]
    if kind == "ip":
        return [value.replace(".", "[.]"), value.replace(".", "(.)")]
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return [
            separator.join(re.findall("[0-9]{1,4}", digits))
            for separator in (" ", "-", ".", " - ")
        ]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    return [
        f"({area}) {exchange}-{line}",
        f"{area}-{exchange}-{line}",
        f"00{value[1:]}",
    ]
