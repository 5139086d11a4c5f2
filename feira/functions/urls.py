"""SQL expression builders for parsing and resolving URLs."""

from __future__ import annotations

from feira.functions.formulas import literal

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = f"{_SCHEME}(?://[^/?#]*)?"
_URL_PARTS_PATTERN = literal(f"(?s)^({_ORIGIN})([^?#]*)(.*)")
_HAS_DOT_SEGMENT = literal(r"(?i)^https?://[^?#]*/\.\.?(?:[/?#]|\z)")


def trim_whitespace(attribute: str) -> str:
    """Trim leading and trailing whitespace from an attribute value."""
    return f"btrim({attribute}, {literal(' \t\n\f\r\xa0')})"


def extract_origin(url: str) -> str:
    """Extract the scheme and host of an absolute URL, without a trailing slash."""
    return f"regexp_extract({url}, {_URL_PARTS_PATTERN}, 1)"


def resolve_url(base: str, href: str) -> str:
    """Resolve ``href`` against ``base`` to an absolute URL, following RFC 3986.

    Only dot segments are normalized, and only in HTTP(S) URLs. Other schemes, such as ``mailto:``, are unchanged.
    """
    directory = f"regexp_replace(regexp_extract({base}, {_URL_PARTS_PATTERN}, 2), '^/|[^/]*$', '')"
    merged = f"""CASE WHEN {href} RLIKE '^{_SCHEME}' THEN ''
                      WHEN startswith({href}, '//') THEN substring_index({base}, ':', 1) || ':'
                      WHEN startswith({href}, '/') THEN {extract_origin(base)}
                      WHEN startswith({href}, '?') THEN substring_index(substring_index({base}, '#', 1), '?', 1)
                      WHEN startswith({href}, '#') OR {href} = '' THEN substring_index({base}, '#', 1)
                      ELSE {extract_origin(base)} || '/' || {directory} END || {href}"""
    # Bind the merged URL to a lambda variable with a single-element transform so that it is evaluated only once.
    normalized = (
        f"IF(merged RLIKE {_HAS_DOT_SEGMENT}, {_remove_dot_segments('merged')}, merged)"
    )
    return f"transform(array({merged}), merged -> {normalized})[0]"


def _remove_dot_segments(url: str) -> str:
    path = f"regexp_replace(regexp_extract({url}, {_URL_PARTS_PATTERN}, 2), {literal(r'/\.\.?\z')}, '$0/')"
    reducer = """CASE segment WHEN '.' THEN kept
                           WHEN '..' THEN slice(kept, 1, greatest(array_size(kept) - 1, 0))
                           ELSE array_append(kept, segment) END"""
    segments = f"aggregate(split(substr({path}, 2), '/'), CAST(array() AS ARRAY<STRING>), (kept, segment) -> {reducer})"
    return f"{extract_origin(url)} || '/' || array_join({segments}, '/') || regexp_extract({url}, {_URL_PARTS_PATTERN}, 3)"
