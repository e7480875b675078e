"""Detect personal data (PII) using regex patterns and a character-level tagger that scans the full text.

The tagger can be trained on any labelled spans. If none are available, the regex matches serve as weak labels.
Augmenting them with other common formats lets the tagger learn variants that the patterns miss.
"""

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import bounded_slices
from roadtally.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    Span,
    merge_findings,
    find_pattern_spans,
)
from roadtally.llm.tables import sample_rows, store, sanitize_text
from roadtally.llm.tagger import SpanTagger

SNIPPET_CHARS = 72


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(text: str) -> bool:
    return 12 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15 and not re.search("[A-Za-z]", text)


def _is_email_address(text: str) -> bool:
    return "." in text and re.search(r"@|[\[(]at[\])]", text) is not None


# Format-independent validation for each PII kind. The model is too small to learn to compute a check digit.
VALIDATORS = {
    "email": _is_email_address,
    "ip": _is_ipv4_address,
    "card": _is_card_number,
    "phone": _is_phone_number,
}


def _build_detector(kind: str, pattern: str, hint: str) -> Detector:
    return Detector(
        kind, pattern, hint, accepts=lambda match: VALIDATORS[kind](match[0])
    )


# (*SKIP) does not change the matches. It avoids retrying a long non-matching run from each of its characters.
DETECTORS = (
    _build_detector(
        "email", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", hint="@"
    ),
    _build_detector("ip", r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", hint=r"[0-9]\.[0-9]+\."),
    _build_detector("card", r"[0-9](?:[\x20-]?[0-9])+", hint=r"([\x20-]?[0-9]){12}"),
    _build_detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", hint=r"\+[0-9]"),
)

# Alternative formats for each PII kind, as (pattern, replacement) pairs.
FORMAT_VARIANTS = {
    "email": [("@", " [at] "), ("@", "(at)"), (r"\.?[0-9]+", "")],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})(?=[0-9])", rf"\1{separator}") for separator in " -."],
    "phone": [
        (r"^\+[0-9]+ ", ""),
        (r"^\+", "00"),
        (r"^\+[0-9]+ \(([0-9]+)\) ", r"\1-"),
    ],
}


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return each row's `text` and regex-matched `spans` for use as labels in `train_tagger`."""

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return merge_findings(find_pattern_spans(texts, DETECTORS), [[]] * len(texts))

    return docs.select(sanitize_text()).withColumn("spans", detect_spans("text"))


def train_tagger(
    labelled: DataFrame, *, max_snippets: int = 4000, steps: int = 300, seed: int = 0
) -> SpanTagger:
    """Train a tagger on rows of `text` and `spans`, a sorted list of (`kind`, `start`, `end`).

    Samples at most `max_snippets` snippets of `SNIPPET_CHARS` characters. Half are positive examples around a span; half
    are negative examples, taken near a digit if the text has one. With no labelled spans, the tagger detects nothing.
    """
    text = F.col("text")
    text_hash = F.xxhash64("text", F.lit(seed))
    span_pos = F.get(
        "spans", F.pmod(text_hash, F.greatest(F.size("spans"), F.lit(1))).cast("int")
    )["start"]
    digit_pos = F.nullif(F.regexp_instr(text, F.lit("[0-9]")), F.lit(0))
    anchor = F.coalesce(span_pos, digit_pos, F.pmod(text_hash, F.length(text) + 1))
    snippet_start = F.greatest(
        anchor - F.pmod(F.hash(text_hash), SNIPPET_CHARS // 2 + 4), F.lit(0)
    ).cast("int")
    snippets = labelled.select(sanitize_text(), "spans").select(
        "*", snippet_start.alias("first")
    )
    snippets = store(
        snippets.selectExpr(
            f"substring(text, first + 1, {SNIPPET_CHARS}) AS text",
            f"""transform(filter(coalesce(spans, array()), s -> s.end > first AND s.start < first + {SNIPPET_CHARS}),
                          s -> struct(s.kind, s.start - first AS start, s.end - first AS `end`)) AS spans""",
        )
    )
    has_span = F.size("spans") > 0
    has_digit = text.rlike("[0-9]")
    strata = [(has_span, 2), (~has_span & has_digit, 4), (~has_span & ~has_digit, 4)]
    samples = (
        sample_rows(snippets.filter(condition), max_snippets // divisor, "text")
        for condition, divisor in strata
    )
    rows = [row for sample in samples for row in sample.collect()]

    examples, rng = [
        (row.text, [Span(*span) for span in row.spans]) for row in rows
    ], random.Random(seed)
    positives = [example for example in examples if example[1]]
    examples += [
        _augment_snippet(*example, rng)
        for example in rng.choices(positives, k=len(examples) * bool(positives))
    ]
    tagger = SpanTagger(
        sorted({span.kind for _, spans in positives for span in spans}), seed=seed
    )
    if positives:
        tagger.fit(
            pa.array([text for text, _ in examples]),
            [spans for _, spans in examples],
            steps,
        )
    return tagger


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for every row of `docs` (`doc_id`, `text`), without a shuffle.

    All spans from `DETECTORS` are kept. Tagger spans are added, with their kind prefixed by `likely_`, if they are not
    contained in a detector span and pass the `VALIDATORS` entry for their kind, if there is one.

    Null or empty text produces no spans. Rows with null or duplicate IDs are all scanned. Spans of different kinds
    may overlap; ties on start offset follow the order of `DETECTORS`. Empty input returns no rows.
    """

    def validate_predictions(text: pa.Scalar, spans: list[Span]) -> list[Span]:
        full_text = text.as_py() if spans else ""
        valid_spans = (
            span
            for span in spans
            if VALIDATORS.get(span.kind, bool)(full_text[span.start : span.end])
        )
        return [Span(f"likely_{kind}", start, end) for kind, start, end in valid_spans]

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            predictions = (
                spans
                for chunk in bounded_slices(texts)
                for spans in tagger.tag(texts[chunk])
            )
            yield merge_findings(
                find_pattern_spans(texts, DETECTORS),
                map(validate_predictions, texts, predictions),
            )

    return docs.select("doc_id", detect_spans(sanitize_text()).alias("spans"))


def _augment_snippet(
    text: str, spans: Sequence[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Randomly reformat fully contained spans using `FORMAT_VARIANTS`, returning the new text and adjusted spans."""
    result, adjusted_spans, cursor = "", [], 0
    for kind, start, end in spans:
        if adjusted_spans and start < cursor:
            continue
        result += text[cursor : max(start, 0)]
        span_text = text[max(start, 0) : end]
        if (
            kind in FORMAT_VARIANTS
            and 0 <= start
            and end <= len(text)
            and rng.random() < 0.7
        ):
            span_text = re.sub(*rng.choice(FORMAT_VARIANTS[kind]), span_text)
        adjusted_spans.append(
            Span(kind, len(result) + min(start, 0), len(result) + len(span_text))
        )
        result, cursor = result + span_text, end
    return (result + text[cursor:])[:SNIPPET_CHARS], [
        span for span in adjusted_spans if span.start < SNIPPET_CHARS
    ]
