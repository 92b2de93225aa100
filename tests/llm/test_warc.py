import gzip
from hashlib import sha1

import pytest

from cartwise.llm import queries, warc
from cartwise.llm.warc_format import format_digest_field, read_archive, write_archive
from tests.comparison import assert_rows
from tests.llm.corpus import read_records, table

PAGES_SCHEMA = "page_id long, url string, html string, payload int"
MULTIBYTE_TEXT = "é" * 500
HTML_WITH_WARC_HEADERS = (
    "<pre>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</pre>" * 40_000
)


@pytest.mark.parametrize("route", ["spark", "no_broadcast"])
def test_payloads_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, request, route
):
    request.getfixturevalue(route)
    rows = [(n, f"http://a.example/{n}", MULTIBYTE_TEXT, 0) for n in range(10, 40)]
    rows += [
        (None, "http://a.example/ä b\r\nWARC-Type: x", MULTIBYTE_TEXT, 0),
        (39, None, MULTIBYTE_TEXT, 0),
    ]
    rows += [
        (1, "", None, 0),
        (2, None, "", 0),
        (3, "u", MULTIBYTE_TEXT[1:], 0),
        (4, "u", MULTIBYTE_TEXT[1:], 0),
    ]
    rows += [(5, "u", HTML_WITH_WARC_HEADERS, 0)]
    crawl_dir = str(tmp_path / "a crawl")
    output_dir = str(tmp_path / "the output")
    warc.write_pages(table(spark, rows, PAGES_SCHEMA), crawl_dir)
    manifest = warc.deduplicate(spark, crawl_dir, output_dir).collect()
    records = warc.resolve_revisits(
        warc.read_records(spark, output_dir, payloads=True)
    ).collect()

    payloads = [(page_id, (html or "").encode()) for page_id, _, html, _ in rows]
    expected = [
        (page_id, raw, len(raw), sha1(raw).hexdigest()) for page_id, raw in payloads
    ]
    actual = [
        (r.page_id, bytes(r.payload), r.payload_bytes, r.payload_digest)
        for r in records
    ]
    assert_rows(actual, expected)
    assert_rows(
        [(r.page_id,) for r in records if r.record_type == "response"],
        zip([1, 2, 3, 4, 5, 39]),
    )
    assert {(r.record_type, r.refers_to) for r in records} == {
        ("response", None),
        ("revisit", 39),
    }
    assert (
        len({r.record_id for r in records}) == len(rows) == sum(n for _, n in manifest)
    )

    for archive, _ in manifest:
        for record in read_archive(archive):
            assert record.by_name()["warc-block-digest"] == format_digest_field(
                record.block
            )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "the output").iterdir()
    )
    assert decompressed.count(MULTIBYTE_TEXT.encode()) == 1


def test_deduplicates_third_party_archives(spark, tmp_path):
    def make_record(
        record_type: str, record_id: int, block: str, extra_headers: str = ""
    ) -> str:
        headers = f"warc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n{extra_headers}"
        return (
            f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    def make_revisit(record_id: int, payload: bytes) -> str:
        extra_headers = f"WARC-Payload-Digest: {format_digest_field(payload)}\r\nWARC-Refers-To: <urn:x:1>\r\n"
        return make_record("revisit", record_id, "", extra_headers)

    (tmp_path / "in").mkdir()
    responses = make_record("warcinfo", 0, "x") + "".join(
        make_record("response", n, "same") for n in (1, 2)
    )
    (tmp_path / "in/old.warc").write_bytes(
        (responses + make_revisit(3, b"same") + make_revisit(4, b"lost")).encode()
    )
    warc.deduplicate(spark, f"{tmp_path}/in", f"{tmp_path}/out", min_payload_bytes=1)
    records = warc.resolve_revisits(warc.read_records(spark, f"{tmp_path}/out"))
    assert_rows(
        records.select(
            "position", "record_type", "refers_to_id", "payload_bytes", "resolved"
        ),
        [
            (0, "warcinfo", None, 1, True),
            (1, "revisit", "<urn:x:2>", 4, True),
            (2, "response", None, 4, True),
            (3, "revisit", "<urn:x:2>", 4, True),
            (4, "revisit", "<urn:x:1>", None, False),
        ],
    )
    with pytest.raises(FileExistsError):
        warc.deduplicate(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_truncated_archive_raises_and_leaves_no_output(tmp_path):
    # Write a deliberately truncated archive.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nx"
    )
    with pytest.raises(ValueError, match="cut short"):
        write_archive(f"{tmp_path}/copy.warc.gz", read_archive(f"{tmp_path}/cut.warc"))
    assert not (tmp_path / "copy.warc.gz").exists()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.write_pages(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/in").isEmpty()
    assert warc.deduplicate(spark, f"{tmp_path}/in", f"{tmp_path}/out").isEmpty()
    assert warc.resolve_revisits(warc.read_records(spark, f"{tmp_path}/out")).isEmpty()


def test_archived_records_match_source_pages(spark, tiny_data):
    payloads = [
        (page["page_id"], page["html"].encode())
        for page in read_records(tiny_data, "pages")
    ]
    expected = [(page_id, len(raw), sha1(raw).hexdigest()) for page_id, raw in payloads]
    assert_rows(
        queries.archived_pages(spark, tiny_data).drop("record_type", "refers_to"),
        expected,
    )
