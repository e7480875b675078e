"""Tests for WARC archives: lossless round trips and handling of corrupt files. All pages are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from roadtally.llm import queries, warc
from roadtally.llm.tables import SCHEMAS
from tests.llm.support import generate_words, table
from tests.support import collect_rows, collect_sorted_tuples

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = warc.format_record(FIELDS, b"hello")


def compress_frame(content: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def get_record_errors(content: bytes) -> list[str | None]:
    return [record.get("error") for record in warc.read_records(io.BytesIO(content))]


def test_edge_case_pages_round_trip_with_dictionary_compression(spark, tmp_path):
    long_page = " ".join(generate_words(0, 200_000))
    pages = [
        (
            page_id,
            f"http://a.example/{page_id}",
            f"<p>{generate_words(page_id, 60)}</p>",
        )
        for page_id in range(20, 220)
    ] + [
        (3, "http://a.example/ä b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n字"),
        (2, None, None),
        (5, "", ""),
        (7, "u", long_page),
        (8, "u", long_page),
        (8, "u", long_page),
        (None, "u", long_page),
    ]
    output_dir = tmp_path / "with space"
    warc.write_archives(table(spark, SCHEMAS["pages"], pages), str(output_dir))
    records = collect_rows(warc.read_archives(spark, str(output_dir)))

    def summarize_record(record: dict) -> tuple:
        headers = dict(record["headers"])
        ids = (
            headers.get(name, "None")
            for name in ("warc-page-id", "warc-refers-to-page-id")
        )
        return (
            *ids,
            record["record_type"],
            record["payload_bytes"],
            record["payload_digest"],
            record["payload"],
        )

    def build_expected_summary(page_id: int | None, payload: bytes) -> tuple:
        original_id = {5: 2, 8: 7}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        return (
            str(page_id),
            str(original_id),
            record_type,
            len(payload),
            digest,
            stored_payload,
        )

    assert sorted(map(summarize_record, records)) == sorted(
        build_expected_summary(page[0], (page[2] or "").encode()) for page in pages
    )
    assert len({record["record_id"] for record in records}) == len(pages)
    files = list(output_dir.glob("*.warc.zst"))
    assert len(files) > 1 and all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in files
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, SCHEMAS["pages"], pages), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        SCHEMAS["pages"],
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    actual = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "payload_bytes", "record_type"
    )
    assert actual == [(2, "response"), (2, "response"), (3, "response"), (3, "revisit")]


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, SCHEMAS["pages"], []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "error, damaged",
    [
        ("bad_frame", compress_frame(RECORD)[:-1] + b"\0"),
        ("bad_frame", b"junk" * 3000),
        ("bad_version", compress_frame(RECORD.replace(b"1.1", b"9.9"))),
        ("bad_header", compress_frame(RECORD.replace(b"WARC-Type:", b"WARC Type"))),
        ("missing_field", compress_frame(RECORD.replace(b"WARC-Date", b"Date"))),
        ("bad_length", compress_frame(RECORD.replace(b"Length: 5", b"Length: 4"))),
        ("bad_length", compress_frame(RECORD + RECORD)),
        (
            "bad_digest",
            compress_frame(
                warc.format_record(
                    FIELDS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"hello"
                )
            ),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_adjacent_records(error, damaged):
    assert get_record_errors(
        compress_frame(RECORD) + damaged + compress_frame(RECORD)
    ) == [None, error, None]


def test_skips_extension_frames_and_reports_truncated_files():
    extension_frame = struct.pack("<II", 0x184D2A50, 2) + b"ab"
    assert get_record_errors(
        compress_frame(RECORD) + extension_frame + compress_frame(RECORD)[:-6]
    ) == [None, "truncated"]
    assert get_record_errors(struct.pack("<II", warc.DICTIONARY_MAGIC, 99) + b"ab") == [
        "bad_dictionary"
    ]
    assert get_record_errors(b"") == []


def test_accepts_uncompressed_dictionary_and_reports_error_without_it():
    samples = [
        warc.format_record(FIELDS, " ".join(generate_words(seed, 30)).encode())
        for seed in range(300)
    ]
    dictionary = zstandard.train_dictionary(2048, samples)
    record_frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary))
        + dictionary.as_bytes()
    )
    assert get_record_errors(dictionary_frame + record_frame) == [None]
    assert get_record_errors(record_frame) == ["bad_frame"]
