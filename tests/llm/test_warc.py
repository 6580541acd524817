"""Test WARC round trips and expected derived records. All records are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
import json
import random
import time
import zlib
from base64 import b32decode
from pathlib import Path

import pytest

from forgelake.llm import warc
from forgelake.llm.derivatives import convert_archive, derive, digest
from forgelake.llm.web_content import Page, parse_header_fields
from forgelake.sources.literals import create_literal_df
from tests.llm.samples import with_clashing_columns
from tests.samples import rows

HTML = """<!DOCTYPE html><title>Caf&eacute;  news</title><style>p{}</style><script>var t="</p>";</script>
<!-- <p>hidden --><p title="a>b">One <b>bold</b>
word &amp; 1 < 2<br>Two<a href='/x?a=1&amp;b=2'>é</a></p><A HREF=http://b.test/>"""
TEXT = "One bold word & 1 < 2\nTwoé"


def record(
    record_id: str, block: bytes, record_type: str = "response", **fields: str
) -> tuple[str, bytes]:
    fields = {
        "Type": record_type,
        "Record_ID": f"<urn:{record_id}>",
        "Date": "2024-01-01T00:00:00Z",
        **fields,
    }
    lines = (f"WARC-{key.replace('_', '-')}: {value}" for key, value in fields.items())
    return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"]), block


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def serialise_records(*records: tuple[str, bytes]) -> bytes:
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def make_records_df(spark, records):
    return with_clashing_columns(
        create_literal_df(spark, records, "head string, block binary")
    )


def index_by_source_and_type(records) -> dict:
    parsed = [(dict(parse_header_fields(header)), block) for header, block in records]
    return {
        (fields.get("WARC-Refers-To"), fields["WARC-Type"]): (fields, block)
        for fields, block in parsed
    }


def test_round_trip_preserves_arbitrary_record_content(spark, tmp_path):
    nested_warc = serialise_records(record("inner", b"x"), record("second", b""))
    blocks = [
        b"",
        b"\r\n\r\n",
        random.Random(1).randbytes(70_000),
        nested_warc,
        b"\r\n\r\nWARC/",
        bytes(17 << 20),
    ]
    records = [record(f"é{n}", block) for n, block in enumerate(blocks)] + [
        record("twice", b"x")
    ] * 2
    output_dir = tmp_path / "the archive"
    warc.write_records(
        make_records_df(spark, [*records, (None, b"x")]).coalesce(1), str(output_dir)
    )
    assert rows(
        warc.read_records(spark, str(output_dir)), "head", "block", "error"
    ) == sorted((*r, None) for r in records)

    (content,) = map(Path.read_bytes, output_dir.glob("*.warc.gz"))
    assert gzip.decompress(content) == serialise_records(*records)
    assert zlib.decompressobj(31).decompress(content) == serialise_records(records[0])


def test_reader_reports_corrupt_records_and_resumes(spark, tmp_path):
    too_long, too_short = (
        (record("wrong", b"x" * size)[0], b"abcde") for size in (900, 2)
    )
    missing_length = "WARC/1.0\r\nNo: length", b""
    records = [
        record("a", b"1"),
        too_long,
        record("b", b"2"),
        too_short,
        missing_length,
        record("c", b""),
    ]
    (tmp_path / "damaged.warc").write_bytes(
        b"junk\r\n\r\n" + serialise_records(*records)
    )
    (tmp_path / "empty.warc").touch()
    result_df = warc.read_records(spark, str(tmp_path)).select(
        warc.header_field("warc-record-id"), "error"
    )
    valid_rows = [(f"<urn:{record_id}>", None) for record_id in "abc"]
    assert (
        rows(result_df)
        == valid_rows
        + [("<urn:wrong>", "wrong length")] * 2
        + [(None, "no valid header")] * 2
    )


def test_conversion_reports_truncated_file_and_oversized_length_and_keeps_valid_records(
    spark, tmp_path
):
    source_dir = tmp_path / "the crawl"
    noise_record = record("noise", random.Random(1).randbytes(400_000))
    source_dir.mkdir()
    to_truncate, intact = (
        gzip.compress(
            serialise_records(
                record(record_id, make_http_response(b"text")), noise_record
            )
        )
        for record_id in ("before", "whole")
    )
    (source_dir / "cut.warc.gz").write_bytes(to_truncate[:300_000])
    (source_dir / "uncut.warc.gz").write_bytes(intact)
    oversized_record = ("WARC/1.0\r\nContent-Length: 999999999999", b"x")
    (source_dir / "plain.warc").write_bytes(
        serialise_records(
            oversized_record, record("after", make_http_response(b"text"))
        )
    )
    error_rows = rows(
        convert_archive(spark, str(source_dir), str(tmp_path / "out")), "file", "error"
    )
    errors = [(Path(file).name, error.partition(":")[0]) for file, error in error_rows]
    assert errors == [("cut.warc.gz", "cut off"), ("plain.warc", "too long")]
    converted_df = warc.read_records(spark, str(tmp_path / "out")).select(
        warc.header_field("WARC-Refers-To")
    )
    assert set(rows(converted_df)) == {
        (f"<urn:{record_id}>",) for record_id in ("before", "whole", "noise", "after")
    }


def test_response_yields_linked_records_preserving_headers_and_digests(spark, tmp_path):
    body = HTML.encode()
    block = make_http_response(
        body, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b,\r\n\tc"
    )
    source = record(
        "page",
        block,
        Target_URI="http://a.test/",
        Payload_Digest=digest(body),
        Block_Digest="sha1:00",
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(serialise_records(record("info", b"", "warcinfo"), source))
    )
    assert convert_archive(
        spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "derived")
    ).isEmpty()

    derived = index_by_source_and_type(
        rows(warc.read_records(spark, str(tmp_path / "derived")), "head", "block")
    )
    (metadata_fields, metadata), (conversion_fields, text) = (
        derived.pop(("<urn:page>", record_type))
        for record_type in ("metadata", "conversion")
    )
    assert not derived and text.decode() == TEXT
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields, content in ((metadata_fields, metadata), (conversion_fields, text)):
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "http://a.test/",
            "2024-01-01T00:00:00Z",
        )
        assert (
            b32decode(fields["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(content).digest()
        )
    assert json.loads(metadata) == {
        "warc_headers": [line.split(": ") for line in source[0].split("\r\n")[1:]],
        "block_digest": digest(block),
        "block_digest_agrees": False,
        "http_status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b, c"],
        ],
        "payload_digest": digest(body),
        "payload_digest_agrees": True,
        "title": "Café news",
        "links": ["/x?a=1&b=2", "http://b.test/"],
    }


def test_derive_decodes_payloads_and_reports_unreadable_ones(spark):
    compressed = gzip.compress(b"packed")
    chunked_body = (
        b"3;x\r\n"
        + compressed[:3]
        + b"\r\n%x\r\n" % (len(compressed) - 3)
        + compressed[3:]
        + b"\r\n0\r\n\r\n"
    )
    readable = {
        "packed": make_http_response(
            chunked_body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        "é": make_http_response(b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        "д": make_http_response(b'<meta charset="windows-1251">\xe4'),
        "\ufffd": make_http_response(
            b"\xff", "Content-Type: text/html; charset=unheard-of"
        ),
        "<b>  plain": make_http_response(b"<b>  plain", "Content-Type: text/plain"),
        "": make_http_response(b""),
        "\n".join(["long"] * 200_000): make_http_response(b"<p>long" * 200_000),
    }
    unreadable = {
        "no text in image/png": make_http_response(
            b"\x89PNG", "Content-Type: image/png"
        ),
        "damaged compressed content": make_http_response(
            b"\xff\xff", "Content-Encoding: gzip"
        ),
        "inflates to over 100 bytes": make_http_response(
            gzip.compress(bytes(101)), "Content-Encoding: gzip"
        ),
        "unknown content encoding br": make_http_response(b"", "Content-Encoding: br"),
        "not an HTTP response": b"a.test. 60 IN A 192.0.2.1",
    }
    sha256 = f"sha256:{hashlib.sha256(compressed).hexdigest()}"
    sources = [
        record(str(n), block, Payload_Digest=sha256)
        for n, block in enumerate((readable | unreadable).values())
    ]
    derived = index_by_source_and_type(
        rows(derive(make_records_df(spark, sources), max_inflated_bytes=100))
    )
    for n, expected in enumerate(readable | unreadable):
        metadata = json.loads(derived.pop((f"<urn:{n}>", "metadata"))[1])
        assert (
            metadata.get("problem")
            or derived.pop((f"<urn:{n}>", "conversion"))[1].decode()
        ) == expected
        assert bool(metadata.get("payload_digest_agrees")) == (expected == "packed")
    assert not derived


def test_derive_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    minimal_record = ("WARC/1.1\r\nwarc-type: response", None)
    first, second = rows(
        derive(
            make_records_df(
                spark,
                [
                    minimal_record,
                    minimal_record,
                    (None, None),
                    record("r", make_http_response(b""), "request"),
                ],
            )
        )
    )
    assert (
        first == second
        and "WARC-Date: 1970" in first[0]
        and "Refers-To" not in first[0]
    )
    warc.write_records(derive(make_records_df(spark, [])), str(tmp_path / "none"))
    assert rows(warc.read_records(spark, str(tmp_path / "none"))) == []


@pytest.mark.parametrize(
    "fragment",
    ["<", "<a ", '<a href="', "<script ", "<!--", "<a '\" ", "&#1", "<a   href  "],
)
def test_parsing_unclosed_markup_is_not_quadratic(fragment):
    start_time = time.process_time()
    Page.parse(fragment * 100_000 + "1" * 5000)
    assert time.process_time() - start_time < 5
