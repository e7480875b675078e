"""Read and write web archives in the Zstandard WARC format (`.warc.zst`).

A file starts with a skippable frame containing a compression dictionary, followed by one Zstandard frame per
record. Tasks stream whole files through PyArrow's file systems, so memory use depends only on the largest record.
"""

import base64
import hashlib
import io
import itertools
import re
import struct
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.files import Folder
from roadtally.llm.arrays import BATCH_BYTES
from roadtally.llm.blocks import choose_block_count
from roadtally.llm.tables import sample_rows, store
from roadtally.operators.lookup import salted_join

RECORD_SCHEMA = """
    path string, offset bigint, error string, record_type string, record_id string, target_uri string,
    headers map<string, string>, payload_bytes bigint, payload_digest string, payload binary
"""
ARCHIVE_BYTES = 32 * 2**20
MAX_RECORD_BYTES = 2**30

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the dictionary frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER_BYTES = 8
_MAX_DICTIONARY_BYTES = 16 * 2**20
_DICTIONARY_BYTES = 110 * 2**10
_SAMPLE_BYTES_PER_PAGE = 16 * 2**10
_READ_BYTES = 4096
_DOUBLE_CRLF = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")


class CorruptRecordError(ValueError):
    """Raised for a corrupt record. The message becomes the value of the reader's `error` column."""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.zst` files at or below `path`, returning one `RECORD_SCHEMA` row per record.

    `offset` is the byte offset of the record's frame, and `headers` has lower-case keys. `payload` is the block without
    its HTTP header, and `payload_digest` is its Base32 SHA-1. A revisit record has no payload, and reports the length
    and digest of the original payload. The dictionary is optional, and an empty folder returns no rows.

    Corruption affects only the damaged record, which becomes a row with an `error`: `bad_frame`, `truncated`,
    `oversized`, `bad_version`, `bad_header`, `missing_field`, `bad_length` or `bad_digest`. A file with a corrupt
    dictionary produces a single `bad_dictionary` row.
    """
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in itertools.chain.from_iterable(
            batch[0].to_pylist() for batch in batches
        ):
            file_system, file_path = _resolve_filesystem(uri)
            with io.BufferedReader(
                file_system.open_input_file(file_path), 2**20
            ) as stream:
                for records in _batch_records(read_records(stream)):
                    yield pa.RecordBatch.from_pylist(
                        [{"path": uri} | record for record in records], schema
                    )

    num_partitions = max(
        1, min(num_files, choose_block_count(files_df, total_bytes or 0, ARCHIVE_BYTES))
    )
    return (
        files_df.select("_metadata.file_path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_pages: int = 500,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a folder with no existing archives.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response
    and the rest as revisit records. Ids are stored in `WARC-Page-ID` and `WARC-Refers-To-Page-ID`. Each file holds
    about `archive_bytes` of payload, and all files share a dictionary trained on at most `dictionary_pages` pages.
    Returns each file's `name`, `records` and `bytes`.

    Null html becomes an empty payload and a null url becomes `about:blank`. A row with a null id is always a response.
    Duplicate rows each get a record of the same type. No files are written for empty input.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names("*.warc.zst"):
        raise FileExistsError(f"{folder} already holds archives")
    target.make("")
    uri = target.uri()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    digests = store(
        payloads.select("page_id", content_hash, F.length("payload").alias("size"))
    )
    num_pages, total_bytes = digests.agg(
        F.count("*"), F.sum(F.col("size") + 512)
    ).first()
    archive_id = F.pmod(
        F.xxhash64("page_id"),
        choose_block_count(payloads, total_bytes or 0, archive_bytes),
    ).alias("archive")
    dictionary = _train_dictionary(payloads, num_pages, dictionary_pages)

    def write_group(key: tuple, group_pages: pa.Table, revisits: pa.Table) -> pa.Table:
        first_ids = {
            (row["page_id"], row["content"]): row["first_id"]
            for row in revisits.to_pylist()
        }
        file_name = f"part-{key[0].as_py():06}.warc.zst"
        bytes_written = _write_archive(
            uri,
            file_name,
            dictionary,
            _generate_page_records(group_pages.sort_by("page_id"), first_ids, date),
        )
        return pa.table(
            {
                "name": [file_name],
                "records": [len(group_pages)],
                "bytes": [bytes_written],
            }
        )

    revisits = _find_revisits(digests.where(F.col("size") >= min_revisit_bytes))
    by_archive = (
        payloads.select("*", archive_id)
        .groupBy("archive")
        .cogroup(revisits.select("*", archive_id).groupBy("archive"))
    )
    return store(
        by_archive.applyInArrow(
            write_group, "name string, records bigint, bytes bigint"
        )
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the `read_archives` rows for one seekable file."""
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(stream))
        decompressor.decompressobj()
    except (CorruptRecordError, zstandard.ZstdError):
        yield {"offset": 0, "error": "bad_dictionary"}
        return
    while header := stream.read(_SKIPPABLE_HEADER_BYTES):
        offset = stream.seek(-len(header), io.SEEK_CUR)
        try:
            if int.from_bytes(header[:4], "little") in SKIPPABLE_MAGICS:
                _read_skippable_frame(stream, MAX_RECORD_BYTES)
            else:
                yield {"offset": offset} | parse_record(
                    _read_frame(stream, decompressor, MAX_RECORD_BYTES)
                )
        except CorruptRecordError as error:
            yield {"offset": offset, "error": str(error)}
            if str(error) in ("bad_frame", "truncated", "oversized"):
                _seek_next_frame(stream, offset + 1)


def parse_record(record: bytes) -> dict:
    """Validate that the bytes are exactly one well-formed WARC record, and parse it."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, _, fields = header.partition(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        raise CorruptRecordError("bad_version")
    headers = _parse_fields(fields, strict=True)
    if not all(headers.get(name) for name in MANDATORY_FIELDS):
        raise CorruptRecordError("missing_field")
    if _parse_content_length(headers) != len(body) - len(
        _DOUBLE_CRLF
    ) or not body.endswith(_DOUBLE_CRLF):
        raise CorruptRecordError("bad_length")
    http_header = b""
    payload = body[: -len(_DOUBLE_CRLF)]
    _check_digest(headers.get("warc-block-digest", ""), payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_DOUBLE_CRLF)

    row = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
    }
    declared_digest = headers.get("warc-payload-digest", "")
    if row["record_type"] == "revisit":
        length = _parse_content_length(_parse_fields(http_header, strict=False))
        return row | {
            "payload_bytes": length,
            "payload_digest": declared_digest.removeprefix("sha1:") or None,
        }
    _check_digest(declared_digest, payload)
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": _sha1(payload),
        "payload": payload,
    }


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI. Hadoop's `s3a:` scheme is `s3:` in PyArrow."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the dictionary from the file's first frame, if present. The dictionary may itself be compressed."""
    magic = int.from_bytes(stream.read(4), "little")
    stream.seek(0)
    if magic != DICTIONARY_MAGIC:
        return None
    content = _read_skippable_frame(stream, _MAX_DICTIONARY_BYTES)
    if content.startswith(FRAME_MAGIC):
        content = _read_frame(
            io.BytesIO(content), zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_FULLDICT
    )


def _read_skippable_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    header = stream.read(_SKIPPABLE_HEADER_BYTES)
    size = int.from_bytes(header[4:], "little")
    if size > max_bytes:
        raise CorruptRecordError("oversized")
    content = stream.read(size)
    if len(header) + len(content) < _SKIPPABLE_HEADER_BYTES + size:
        raise CorruptRecordError("truncated")
    return content


def _read_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position, leaving the stream at the end of the frame."""
    frame = decompressor.decompressobj()
    content = io.BytesIO()
    while not frame.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content.write(frame.decompress(chunk))
        except zstandard.ZstdError as error:
            raise CorruptRecordError("bad_frame") from error
        if content.tell() > max_bytes:
            raise CorruptRecordError("oversized")
    stream.seek(-len(frame.unused_data), io.SEEK_CUR)
    return content.getvalue()


def _seek_next_frame(stream: BinaryIO, position: int) -> None:
    stream.seek(position)
    while len(chunk := stream.read(_READ_BYTES)) >= len(FRAME_MAGIC):
        if (magic_offset := chunk.find(FRAME_MAGIC)) >= 0:
            stream.seek(magic_offset - len(chunk), io.SEEK_CUR)
            return
        stream.seek(1 - len(FRAME_MAGIC), io.SEEK_CUR)


def _parse_fields(header: bytes, strict: bool) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        if field := _FIELD_PATTERN.fullmatch(line):
            name = field[1].lower()
            value = field[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise CorruptRecordError("bad_header")
    return fields


def _parse_content_length(fields: dict[str, str]) -> int | None:
    declared_length = fields.get("content-length", "")
    return int(declared_length) if _LENGTH_PATTERN.fullmatch(declared_length) else None


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _check_digest(declared_digest: str, content: bytes) -> None:
    """Verify a Base32 or hexadecimal digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("bad_digest")


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += 1024 + len(record.get("payload", b""))
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return `page_id`, `content` and `first_id` for pages that duplicate the content of a page with a lower id."""
    id_ranges = digests.groupBy("content").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    duplicates = salted_join(
        digests, id_ranges.where("first_id < last_id"), ["content"]
    )
    return duplicates.where("page_id > first_id").select(
        "page_id", "content", "first_id"
    )


def _train_dictionary(pages: DataFrame, num_pages: int, sample_size: int) -> bytes:
    """Train a compression dictionary on the WARC records of sampled pages. Return empty bytes if there are too few."""
    presampled = pages.where(
        F.pmod(F.xxhash64("page_id", "url"), max(num_pages, 1)) < 2 * sample_size
    )
    truncated = presampled.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES_PER_PAGE)
    )
    sample = sample_rows(truncated, sample_size, "url", "page_id").toArrow()
    records = list(_generate_page_records(sample, {}, ""))
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _generate_page_records(
    pages: pa.Table, first_ids: dict[tuple[int, bytes], int], date: str
) -> Iterator[bytes]:
    def make_record_id(page_id: int | None, digest: str, occurrence: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{digest}.{occurrence}').urn}>"

    occurrences = Counter()
    for page in itertools.chain.from_iterable(
        batch.to_pylist() for batch in pages.to_batches(256)
    ):
        page_id, payload, digest = (
            page["page_id"],
            page["payload"],
            _sha1(page["payload"]),
        )
        occurrences[page_id, digest] += 1
        first_id = (
            first_ids.get((page_id, hashlib.sha256(payload).digest()))
            if first_ids
            else None
        )
        fields = {
            "WARC-Type": "response" if first_id is None else "revisit",
            "WARC-Record-ID": make_record_id(
                page_id, digest, occurrences[page_id, digest]
            ),
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;="
            ),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
            % len(payload)
            + _DOUBLE_CRLF
        )
        if first_id is None:
            yield format_record(fields, http_header + payload)
        else:
            refers_to = {
                "WARC-Refers-To": make_record_id(first_id, digest, 1),
                "WARC-Refers-To-Page-ID": first_id,
            }
            yield format_record(
                fields | refers_to | {"WARC-Profile": REVISIT_PROFILE}, http_header
            )


def _write_archive(
    folder_uri: str, file_name: str, dictionary: bytes, records: Iterable[bytes]
) -> int:
    """Write to a hidden temporary file and then rename it, so that a retried task leaves one complete archive."""
    file_system, folder = _resolve_filesystem(folder_uri)
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        if dictionary:
            compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary
            )
            stream.write(
                struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed
            )
        for record in records:
            stream.write(compressor.compress(record))
        bytes_written = stream.tell()
    file_system.move(temp_path, f"{folder}/{file_name}")
    return bytes_written
