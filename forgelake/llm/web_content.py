"""Decode HTTP response payloads and extract text and links from HTML. All regexes run in linear time."""

import re
import zlib
from html import unescape
from typing import NamedTuple, Self

HeaderFields = list[tuple[str, str]]

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024

_NON_VISIBLE_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_TAG = re.compile(rf"<[/!?]?([a-zA-Z][\w:-]*+)({_ATTRIBUTES})>")
_HREF = re.compile(
    r"""\shref\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))""", re.IGNORECASE
)

# The HTML elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th tr ul".split()
)


class UnreadablePayloadError(ValueError):
    """Raised when a response cannot be decoded to text. The message gives the reason."""


class Response(NamedTuple):
    status: int
    headers: HeaderFields
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Self:
        status_match = _STATUS_LINE.match(block)
        if not status_match:
            raise UnreadablePayloadError("not an HTTP response")
        head, *body = _HEADER_END.split(block, maxsplit=1)
        return cls(
            int(status_match[1]),
            parse_header_fields(head.decode("latin-1")),
            b"".join(body),
        )

    def payload(self) -> bytes:
        """Return the body with chunked transfer encoding removed. Some crawlers dechunk it but keep the header."""
        if "chunked" not in get_header_value(self.headers, "transfer-encoding").lower():
            return self.body
        chunks, position = [], 0
        while size_match := _CHUNK_SIZE.match(self.body, position):
            position = size_match.end() + int(size_match[1], 16)
            chunks.append(self.body[size_match.end() : position])
        return b"".join(chunks) if chunks else self.body

    def text(self, max_decompressed_bytes: int) -> str:
        """Decompress the payload and decode it with the header charset, falling back to the page's, then to UTF-8."""
        content = _decompress(
            self.payload(),
            get_header_value(self.headers, "content-encoding").lower(),
            max_decompressed_bytes,
        )
        charset_match = _CHARSET.search(get_header_value(self.headers, "content-type"))
        charset_match = charset_match or _CHARSET.search(
            content[:_CHARSET_SNIFF_BYTES].decode("latin-1")
        )
        try:
            return content.decode(
                charset_match[1] if charset_match else "utf-8", "replace"
            ).removeprefix("\ufeff")
        except (LookupError, ValueError):
            return content.decode("utf-8-sig", "replace")


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]

    @classmethod
    def parse(cls, html: str) -> Self:
        """Extract the title, links and visible text (one line per block), collapsing whitespace and decoding entities."""
        parts = _NON_VISIBLE_CONTENT.split(html)
        titles = [
            text
            for tag, text in zip(parts[1::3], parts[2::3], strict=True)
            if tag and tag.lower() == "title"
        ]
        parts = _TAG.split("".join(parts[::3]))
        lines, links = [[parts[0]]], []
        for tag, attributes, trailing_text in zip(
            map(str.lower, parts[1::3]), parts[2::3], parts[3::3], strict=True
        ):
            if tag in _BLOCK_TAGS:
                lines.append([])
            elif tag == "a" and (href_match := _HREF.search(attributes)):
                links.append(_normalize_text(href_match[href_match.lastindex]))
            if trailing_text:
                lines[-1].append(trailing_text)
        text = "\n".join(
            filter(None, (_normalize_text("".join(line)) for line in lines if line))
        )
        return cls(_normalize_text(titles[0]) if titles else None, text, links)


def parse_header_fields(head: str) -> HeaderFields:
    """Parse the headers after the start line into ``(name, value)`` pairs, preserving order and duplicates."""
    lines = _HEADER_CONTINUATION.sub(" ", head.replace("\r", "")).split("\n")[1:]
    return [
        (name, value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]


def get_header_value(fields: HeaderFields, lower_case_name: str) -> str:
    """Return the value of the first header with this name, or an empty string if it is missing."""
    return next(
        (value for name, value in fields if name.lower() == lower_case_name), ""
    )


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayloadError(f"unknown content encoding {encoding}")
    auto_detect_wbits = zlib.MAX_WBITS | 32
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_detect_wbits, raw_deflate_wbits):
        try:
            content = zlib.decompressobj(wbits).decompress(payload, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise UnreadablePayloadError(f"inflates to over {max_bytes} bytes")
        return content
    raise UnreadablePayloadError("damaged compressed content")


def _normalize_text(text: str) -> str:
    try:
        return " ".join(unescape(text).split())
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer string conversion limit.
        return " ".join(text.split())
