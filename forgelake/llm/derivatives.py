"""Generate WAT-style metadata and WET-style plain-text records from the responses in a web archive."""

import hashlib
import json
from base64 import b32encode
from collections.abc import Iterator
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from forgelake.llm import warc
from forgelake.llm.tasks import ship_package
from forgelake.llm.web_content import (
    Page,
    Response,
    UnreadablePayloadError,
    parse_header_fields,
    get_header_value,
)

_SCHEMA = pa.schema({"head": pa.string(), "block": pa.binary()})
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_archive(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the derivatives of the WARC files at ``source`` to the new directory ``target``.

    Returns the corrupt records that were skipped, which are computed lazily, only if the result is used.
    """
    records = warc.read_records(spark, source)
    warc.write_records(derive(records.filter(isnull("error"))), target)
    return records.filter(isnotnull("error"))


def derive(records: DataFrame, max_inflated_bytes: int = 1 << 27) -> DataFrame:
    """Build a ``metadata`` record for each response, followed by a ``conversion`` record if it is HTML or plain text.

    Both reference the response in ``WARC-Refers-To``, copy its date and URI, and have a digest of their own block.
    The metadata record references the conversion in ``WARC-Concurrent-To``. Its JSON holds all WARC and HTTP header
    fields of the response in order, the computed digests, whether the declared ones match, and the page's title and
    links. If no text can be extracted, ``problem`` gives the reason, such as content that decompresses to more
    than ``max_inflated_bytes``. Nothing is shuffled.

    Ids are derived from the response, so reruns and duplicate rows produce identical bytes. Rows with a null head
    and records of other types are skipped. A null block is treated as empty, and an empty page has an empty
    conversion. A missing id or URI is omitted, and a missing date defaults to the Unix epoch. Other columns are ignored.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        derivatives = (
            _build_derivatives(head, block or b"", max_inflated_bytes)
            for head, block in responses
        )
        return warc.to_record_batches(chain.from_iterable(derivatives), _SCHEMA)

    ship_package(records.sparkSession)
    responses = records.select("head", "block").filter(
        col("head").rlike(r"\n(?i)WARC-Type:\s*response\b")
    )
    return responses.mapInArrow(convert_batches, "head string, block binary")


def digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _build_derivatives(
    head: str, block: bytes, max_inflated_bytes: int
) -> Iterator[tuple[str, bytes]]:
    warc_headers = parse_header_fields(head)
    metadata = {
        "warc_headers": warc_headers,
        **_verify_digest(
            "block", get_header_value(warc_headers, "warc-block-digest"), block
        ),
    }
    text = None
    try:
        response = Response.parse(block)
        metadata |= {"http_status": response.status, "http_headers": response.headers}
        metadata |= _verify_digest(
            "payload",
            get_header_value(warc_headers, "warc-payload-digest"),
            response.payload(),
            response.body,
        )
        media_type = (
            get_header_value(response.headers, "content-type")
            .partition(";")[0]
            .strip()
            .lower()
        )
        if media_type not in (*_HTML_TYPES, "text/plain"):
            raise UnreadablePayloadError(f"no text in {media_type}")
        text = response.text(max_inflated_bytes)
        if media_type in _HTML_TYPES:
            metadata["title"], text, metadata["links"] = Page.parse(text)
    except UnreadablePayloadError as error:
        metadata["problem"] = str(error)

    id_seed = head + metadata["block_digest"]
    record_ids = {
        record_type: f"<{uuid5(NAMESPACE_URL, record_type + id_seed).urn}>"
        for record_type in ("metadata", "conversion")
    }
    inherited_headers = {
        "WARC-Date": get_header_value(warc_headers, "warc-date") or _UNKNOWN_DATE,
        "WARC-Target-URI": get_header_value(warc_headers, "warc-target-uri"),
        "WARC-Refers-To": get_header_value(warc_headers, "warc-record-id"),
    }

    def build_record(
        record_type: str, content_type: str, content: str, concurrent_to: str = ""
    ) -> tuple[str, bytes]:
        encoded = content.encode(errors="replace")
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            **inherited_headers,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest(encoded),
            "Content-Type": content_type,
            "Content-Length": str(len(encoded)),
        }
        return (
            "\r\n".join(
                [
                    "WARC/1.1",
                    *(f"{name}: {value}" for name, value in fields.items() if value),
                ]
            ),
            encoded,
        )

    yield build_record(
        "metadata",
        "application/json",
        json.dumps(metadata),
        "" if text is None else record_ids["conversion"],
    )
    if text is not None:
        yield build_record("conversion", "text/plain; charset=utf-8", text)


def _verify_digest(
    prefix: str, declared: str, *candidates: bytes
) -> dict[str, str | bool | None]:
    """Return the first candidate's digest, and whether ``declared`` matches any candidate (None if unverifiable)."""
    computed = digest(candidates[0])
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    is_match = None
    if declared == computed:
        is_match = True
    elif algorithm in _DIGEST_ALGORITHMS:
        digests = (hashlib.new(algorithm, content).digest() for content in candidates)
        is_match = any(
            value.rstrip("=")
            in (raw.hex(), b32encode(raw).decode().lower().rstrip("="))
            for raw in digests
        )
    return {f"{prefix}_digest": computed, f"{prefix}_digest_agrees": is_match}
