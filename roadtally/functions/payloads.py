"""Strict JSON parsing, and Base64/zlib encoding and decoding of bundles."""

import base64
import secrets
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column

CHUNK_BYTES = 2**20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = secrets.token_hex(8)

# Regexes for a JSON string (after its opening quote) and a JSON number.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Pickle the zlib helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse exactly one JSON value matching `schema`, returning null for any other input.

    `from_json` alone returns partial results and ignores trailing content, so the text is parsed as the first of
    two members of an envelope object. Both use a random sentinel key that a payload cannot predict. A payload that
    injects a member or closes the envelope early changes the keys and is rejected.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"members":{{"{_SENTINEL}":'),
            text,
            F.lit(f',"{_SENTINEL}":null}}}}'),
        ),
        f"struct<members: map<string, {schema}>, corrupt: string>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        is_valid = F.isnull(parsed["corrupt"]) & (
            F.map_keys(parsed["members"]) == F.lit([_SENTINEL, _SENTINEL])
        )
        return F.when(is_valid, F.get(F.map_values(parsed["members"]), 0))

    return F.get(F.transform(F.array(envelope), extract_value), 0)


def mask_quoted_brackets(text: ColumnOrName) -> Column:
    """Replace a leading `[` or `{` in each JSON string with an underscore.

    Otherwise, these strings are indistinguishable from arrays and objects that were parsed as strings.
    """
    return F.regexp_replace(text, r'"[\[{]', '"_')


def tag_json_scalars(text: ColumnOrName) -> Column:
    """Rewrite JSON so that its members can be parsed as strings without losing type or precision.

    String member values are prefixed with a colon, and numbers are quoted verbatim.
    """
    tagged = F.regexp_replace(
        text, rf'(?:(:)[ \t\r\n]*+)?"({_STRING_TAIL_PATTERN})', '$1"$1$2'
    )
    return F.regexp_replace(
        tagged,
        rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])',
        '$1"$2"',
    )


def inflate_lines(bundles: DataFrame) -> DataFrame:
    """Decompress each `value` (Base64-encoded, zlib-compressed UTF-8) into one or more rows with a `lines` array.

    `first_line_no` is the line number of the array's first element. A truncated, corrupt or missing stream yields one
    row with null `lines`; only these rows retain `value`. Standard and URL-safe Base64, whitespace and missing padding
    are all accepted. Only CR and LF terminate a line. A task buffers about `CHUNK_BYTES` of text at a time, regardless
    of bundle size.
    """

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _batch_chunks(
                batch["value"].cast(pa.large_binary()).to_pylist()
            ):
                rows, first_line_nos, line_lists = map(list, zip(*chunks))
                bad_rows = pa.array(
                    [row if lines is None else None for row, _, lines in chunks],
                    pa.int64(),
                )
                result = (
                    batch.drop_columns("value")
                    .take(rows)
                    .append_column("value", batch["value"].take(bad_rows))
                )
                result = result.append_column(
                    "first_line_no", pa.array(first_line_nos, pa.int32())
                )
                yield result.append_column(
                    "lines", pa.array(line_lists, pa.list_(pa.string()))
                )

    passthrough_ddl = bundles.drop("value").schema.toDDL()
    return bundles.mapInArrow(
        inflate,
        f"{passthrough_ddl}, value string, first_line_no int, lines array<string>",
    )


def deflate_text(text: ColumnOrName) -> Column:
    """Compress text with zlib at the default level and encode it as padded, single-line Base64."""

    @F.arrow_udf("binary")
    def deflate(contents: pa.Array) -> pa.Array:
        streams = (
            None if content is None else zlib.compress(content)
            for content in contents.to_pylist()
        )
        return pa.array(streams, pa.binary())

    return F.replace(F.base64(deflate(F.encode(text, "UTF-8"))), F.lit("\r\n"))


def remove_bundle_lines(encoded: ColumnOrName, line_nos: ColumnOrName) -> Column:
    """Re-encode a valid bundle without `line_nos`, preserving all other bytes; null if only blank lines remain."""

    def repack(text: bytes, excluded: list[int]) -> str | None:
        deflater = zlib.compressobj()
        stream = bytearray()
        has_content = False
        excluded = set(excluded)
        lines = (
            line
            for chunk in _inflate_chunks(_decode_base64(text))
            for line in chunk.splitlines(keepends=True)
        )
        for line_no, line in enumerate(lines):
            if line_no not in excluded:
                stream += deflater.compress(line)
                has_content = has_content or bool(line.strip(b" \t\r\n"))
        return (
            base64.b64encode(stream + deflater.flush()).decode()
            if has_content
            else None
        )

    @F.arrow_udf("string")
    def repack_all(bundles: pa.Array, excluded_line_nos: pa.Array) -> pa.Array:
        return pa.array(
            map(repack, bundles.to_pylist(), excluded_line_nos.to_pylist()), pa.string()
        )

    return repack_all(as_column(encoded).cast("binary"), line_nos)


def _decode_base64(text: bytes | None) -> bytes:
    unpadded = b"".join((text or b"").split()).rstrip(b"=")
    return base64.b64decode(
        unpadded + b"=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
    )


def _inflate_chunks(stream: bytes) -> Iterator[bytearray]:
    """Decompress a zlib stream into one or more chunks of about `CHUNK_BYTES`, split only at line boundaries."""
    inflater = zlib.decompressobj()
    buffer = bytearray()
    while True:
        search_start = len(buffer)
        buffer += inflater.decompress(stream, CHUNK_BYTES)
        if inflater.eof:
            yield buffer
            return
        if len(buffer) == search_start:
            raise zlib.error("the stream is cut")
        # Keep the last byte buffered: it may be the CR of a CRLF that spans two reads.
        if (
            end := max(
                buffer.rfind(b"\n", search_start, -1),
                buffer.rfind(b"\r", search_start, -2),
            )
            + 1
        ):
            yield buffer[:end]
            del buffer[:end]
        stream = inflater.unconsumed_tail


def _try_inflate_bundle(text: bytes | None) -> Iterator[bytearray] | None:
    """Return a bundle's decompressed chunks, or None if it is corrupt.

    Integrity can only be verified at the end of the stream, so a multi-chunk bundle is decompressed twice.
    """
    try:
        chunks = _inflate_chunks(stream := _decode_base64(text))
        first_chunk = next(chunks)
        return (
            _inflate_chunks(stream) if sum(1 for _ in chunks) else iter([first_chunk])
        )
    except (ValueError, zlib.error):
        return None


def _batch_chunks(
    bundles: list[bytes | None],
) -> Iterator[list[tuple[int, int, list[str] | None]]]:
    """Yield batches of about `CHUNK_BYTES`, with one (row index, first line number, lines) tuple per bundle chunk."""
    batch, batch_bytes = [], 0
    for row, chunks in enumerate(map(_try_inflate_bundle, bundles)):
        if chunks is None:
            batch.append((row, 0, None))
        line_no = 0
        for chunk in chunks or ():
            lines = [line.decode(errors="replace") for line in chunk.splitlines()]
            batch.append((row, line_no, lines))
            line_no = line_no + len(lines)
            batch_bytes = batch_bytes + len(chunk)
            if batch_bytes >= CHUNK_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch
