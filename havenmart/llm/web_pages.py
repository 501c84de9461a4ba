"""Parse an HTTP response into its header and the text, title and links of the page."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

# Elements whose content is not parsed as markup, and block elements that start a new line of text.
_RAW_ELEMENTS = "script|style|template|noscript|title"
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr "
    "ul".split()
)
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

# Unclosed markup matches to the end of the page, which keeps the scan linear in time.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_ELEMENTS})(?![\w-]){_INSIDE_TAG}>?(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_INSIDE_TAG})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARACTER_REFERENCE = re.compile(r"&#?\w++;")
# Entities emitted by typical HTML escapers. "&amp;" must come last to avoid double unescaping.
_COMMON_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}
# Eight digits already exceed the Unicode range, and int() rejects input with thousands of digits.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_CHARSET = re.compile(rb"""charset\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_HEADER = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
# Guards against decompression bombs: larger bodies are reported instead of exhausting memory.
_MAX_DECOMPRESSED_BYTES = 256 << 20


class Page(NamedTuple):
    """A parsed response. ``text`` is None for non-text content; ``problem`` holds any read error."""

    http_head: str | None = None
    payload_offset: int = 0
    problem: str | None = None
    text: str | None = None
    title: str | None = None
    metas: list[tuple[str, str]] | None = None
    links: list[tuple[str, str, str]] | None = None


def parse_response(block: bytes) -> Page:
    """Parse a response, decode its transfer and content encodings, and read HTML or plain text."""
    if not block.startswith(b"HTTP/"):
        return Page(problem="not an HTTP response")
    separator = _HEADER_END.search(block)
    raw_header = block[: separator.start()].decode("iso-8859-1")
    lines = (line.partition(":") for line in raw_header.lower().split("\n"))
    headers = {name: value.strip() for name, _, value in lines}
    media_type = headers.get("content-type", "text/html")
    if not media_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return Page(raw_header, separator.end())
    try:
        body = _decompress_body(block[separator.end() :], headers)
    except (ValueError, zlib.error) as error:
        return Page(raw_header, separator.end(), f"unreadable body: {error}")
    content = _decode_text(body, media_type)
    page_fields = (
        [content] if media_type.startswith("text/plain") else parse_html(content)
    )
    return Page(raw_header, separator.end(), None, *page_fields)


def parse_html(page: str) -> tuple[str, str | None, list[tuple], list[tuple]]:
    """Extract the visible text, title, meta tags and links of an HTML page.

    The text has one line per block element. Meta tags are (name, content) tuples and links are
    (element, url, text) tuples.
    """
    parts = _MARKUP.split(page)
    lines = [[parts[0]]]
    title = None
    metas = []
    links = []
    anchor_text = []
    for raw_element, raw_content, closing_slash, element, attribute_text, text in zip(
        *[iter(parts[1:])] * 6
    ):
        element = element and element.lower()
        if element in _BLOCK_ELEMENTS:
            lines.append([])
        elif closing_slash:
            anchor_text = [] if element == "a" else anchor_text
        elif element in _LINK_ATTRIBUTES:
            attrs = _parse_attributes(attribute_text)
            link_text = [attrs.get("alt", "")]
            anchor_text = link_text if element == "a" else anchor_text
            if url := attrs.get(_LINK_ATTRIBUTES[element]):
                links.append((element, url, link_text))
        elif element == "meta":
            attrs = _parse_attributes(attribute_text)
            if (
                name := attrs.get("name")
                or attrs.get("property")
                or attrs.get("http-equiv")
            ):
                metas.append((name, attrs.get("content", "")))
        elif raw_element and title is None and raw_element.lower() == "title":
            title = _normalize_whitespace([raw_content])
        if text:
            lines[-1].append(text)
            anchor_text.append(text)
    visible_text = "\n".join(
        filter(None, map(_normalize_whitespace, filter(None, lines)))
    )
    return (
        visible_text,
        title,
        metas,
        [
            (element, url, _normalize_whitespace(link_text))
            for element, url, link_text in links
        ],
    )


def _normalize_whitespace(fragments: list[str]) -> str:
    text = "".join(fragments)
    text = (_unescape(text) if "&" in text else text).strip()
    # Fast path: space is the only printable whitespace character, and most text needs no splitting.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _unescape(text: str) -> str:
    """Unescape character references, avoiding a call per reference if all are common entities."""
    remaining, unescaped = text.count("&"), text
    for entity, character in _COMMON_ENTITIES.items():
        replaced = unescaped.replace(entity, character)
        remaining -= (len(unescaped) - len(replaced)) // (len(entity) - 1)
        unescaped = replaced
    return (
        html.unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text))
        if remaining
        else unescaped
    )


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    attrs = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }
    if "&" not in source:
        return attrs
    # Only unescape references ending in ";": "?a=1&copy=2" is a query string, not a copyright sign.
    return {
        n: _CHARACTER_REFERENCE.sub(lambda match: _unescape(match[0]), v)
        for n, v in attrs.items()
    }


def _decompress_body(body: bytes, headers: dict[str, str]) -> bytes:
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_HEADER.match(body):
        chunks, offset = [], 0
        while (
            offset < len(body)
            and (match := _CHUNK_HEADER.match(body, offset))
            and int(match[1], 16)
        ):
            offset = match.end() + int(match[1], 16)
            chunks.append(body[match.end() : offset])
        body = b"".join(chunks)
    encoding = headers.get("content-encoding") or "identity"
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    has_header = body.startswith((b"\x1f\x8b", b"\x78"))
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("cut off or too large")
    return body


def _decode_text(body: bytes, media_type: str) -> str:
    """Decode using the charset in the HTTP header or the first kilobyte, falling back to UTF-8."""
    charset_match = _CHARSET.search(media_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        content = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        # Some codecs produce lone surrogates, which cannot be stored in a string column.
        content.encode()
    except (LookupError, UnicodeError):
        content = body.decode("utf-8", "replace")
    return content.removeprefix("\N{BYTE ORDER MARK}")
