"""Utilities for finding text spans by regex, and for summarizing and replacing them.

A span is (`kind`, `start`, `end`), with offsets in code points and an exclusive end. The `by_pattern` and `by_model`
flags record whether it was detected by a pattern, the operator's statistical model, or both.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.tables import sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean, by_model: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
        "by_model": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Detector:
    """Detects the leftmost non-overlapping matches of `pattern`, filtered by the `accepts` predicate.

    `hint` is an RE2 prefilter that Arrow runs on whole batches. It must match every text that has an accepted match.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[["regex.Match"], bool]


def find_pattern_spans(
    texts: pa.Array, detectors: Sequence[Detector]
) -> list[list[Span]]:
    """Return the spans detected in each text, sorted by start offset and then by detector order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for detector in detectors:
        pattern = regex.compile(detector.pattern)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            matches = filter(
                detector.accepts, pattern.finditer(texts[row_index].as_py())
            )
            spans_by_row[row_index] += (
                Span(detector.kind, *match.span()) for match in matches
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def merge_findings(
    by_pattern: Iterable[list[Span]], by_model: Iterable[list[Span]]
) -> pa.Array:
    """Return a `SPANS_SCHEMA` array of all pattern spans, plus the model spans not contained in any of them."""

    def merge(pattern_spans: list[Span], model_spans: list[Span]) -> list[tuple]:
        if not (pattern_spans and model_spans):
            return [
                (*span, bool(pattern_spans), bool(model_spans))
                for span in pattern_spans or model_spans
            ]
        new_mask = _get_max_span_ends(
            pattern_spans, [span.start for span in model_spans]
        ) < [span.end for span in model_spans]
        confirmed_mask = _get_max_span_ends(
            model_spans, [span.end - 1 for span in pattern_spans]
        ) > [span.start for span in pattern_spans]
        spans = [
            (*span, True, is_confirmed)
            for span, is_confirmed in zip(pattern_spans, confirmed_mask.tolist())
        ]
        spans += [
            (*span, False, True)
            for span, is_new in zip(model_spans, new_mask)
            if is_new
        ]
        return sorted(spans, key=lambda span: span[1])

    return pa.array(list(map(merge, by_pattern, by_model)), pa.list_(_ARROW_SPAN_TYPE))


def _get_max_span_ends(spans: list[Span], positions: list[int]) -> np.ndarray:
    """Return the maximum end offset of the spans starting at or before each position. `spans` must be sorted."""
    max_ends = np.array([-1, *accumulate((span.end for span in spans), max)])
    return max_ends[
        np.searchsorted([span.start for span in spans], positions, side="right")
    ]


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of `kind:start:end`."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )


def summarize_spans(findings: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Summarize each row's `spans` as a count per detector, a digest of the pattern spans, and a formatted string."""

    def count_spans(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", predicate)).cast("long")

    def count_kind(kind: str) -> Column:
        return count_spans(
            lambda span: span["by_pattern"] & (span["kind"] == kind)
        ).alias(f"n_{kind}")

    return findings.select(
        "doc_id",
        *(count_kind(detector.kind) for detector in detectors),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["by_pattern"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(lambda span: span["by_pattern"] & span["by_model"]).alias(
            "n_confirmed"
        ),
        count_spans(lambda span: ~span["by_pattern"]).alias("n_added"),
    )


def replace_spans_arrow(texts: pa.Array, spans: pa.Array, template: str) -> pa.Array:
    """Replace each text's sorted spans with `template`, a format string that may reference span fields.

    Overlapping spans are merged into one replacement using the first span's fields. Texts without spans return null.
    """

    def replace(text: pa.Scalar, row_spans: list[dict] | None) -> str | None:
        if not row_spans:
            return None
        original, parts, cursor = text.as_py(), [], 0
        for span in row_spans:
            if span["start"] >= cursor:
                parts += original[cursor : span["start"]], template.format(**span)
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    return pa.array(map(replace, texts, spans.to_pylist()), pa.string())


def replace_spans(text: Column, spans: Column, template: str) -> Column:
    """Apply `replace_spans_arrow` to a text column. Texts without spans are left unchanged and not sent to Python."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return replace_spans_arrow(texts, span_lists, template)

    return F.coalesce(
        replace(F.when(F.size(spans) > 0, sanitize_text(text)), spans), text
    )
