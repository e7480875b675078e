"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
import string
import uuid
from pathlib import Path

import pytest

from roadtally.llm import queries
from roadtally.llm.secret_scan import (
    DETECTORS,
    VOCABULARY,
    TokenEfficiencyClassifier,
    find_secrets,
    redact_secrets,
)
from roadtally.llm.spans import summarize_spans
from roadtally.llm.tables import get_tokenizer_path
from tests.llm.support import make_documents
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    collect_sorted_tuples,
)

RANDOM_KEY = "q8ZrT2vXk9LmW4bN7yHc"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def scan_with_regex(doc_id: int | None, text: str | None) -> dict:
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = {f"n_{kind}": sum(span[2] == kind for span in spans) for kind in PATTERNS}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


@pytest.fixture(scope="module")
def token_test() -> TokenEfficiencyClassifier:
    return TokenEfficiencyClassifier(Path(get_tokenizer_path(VOCABULARY)).read_bytes())


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + "+/", string.ascii_uppercase, string.ascii_lowercase],
)
def test_detects_random_strings(token_test, alphabet):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=rng.randint(16, 60)))
        for _ in range(300)
    ]
    assert sum(map(token_test.is_random, keys)) >= 290


def test_does_not_flag_digests_identifiers_or_words(token_test):
    non_secrets = [
        hashlib.sha1(b"").hexdigest().upper(),
        f"sha384-{RANDOM_KEY}",
        str(uuid.UUID(int=3**80)),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-01-20T091502Z",
        "usr/lib/x86_64-linux-gnu",
        "getElementsByTagName",
        "Donaudampfschifffahrt",
        "gepfzuchpfkeitbe",
        "INTERNATIONALIZATION",
        "xq" * 20,
    ]
    assert not list(filter(token_test.is_random, non_secrets))


def test_redacts_single_case_keys_that_resemble_identifiers_or_words(spark):
    # These keys are fake.
    keys = [
        "key_qzxwvjkhtrpmnbdfgsxkwqzj",
        "qzxw-vjkh-trpm-nbdf",
        "QZXW-VJKH-TRPM-NBDF",
        "production/database/connection_qzxw-vjkh-trpm-nbdf/settings",
        "qzxwvjkhtrpmnbdf",
        "QZXWVJKHTRPMNBDFGSXKWQZ",
    ]
    identifiers = [
        "etc/nginx/conf/ssl_dhparam",
        "aws_sdk_cpp_s3_crt",
        "MAX_CONNECTION_RETRIES",
        "x86_64-v3-2024-01-20",
    ]
    actual = collect_sorted_tuples(
        redact_secrets(make_documents(spark, enumerate(keys + identifiers))),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == ["[REDACTED]"] * len(keys) + identifiers


def test_edge_case_rows_match_regex_reference(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"😀 API_KEY' : '{'ab' * 16}' token=short paſſword=notAnAsciiMatch"),
        *[(3, f"AKIA{'A' * 12} AKIA{'A' * 11} {'f' * 31}")] * 2,
        (4, "é" * 1_000_000 + " " + "z" * 500_000 + " secret:12345678"),
    ]
    actual = summarize_spans(find_secrets(make_documents(spark, rows)), DETECTORS).drop(
        "n_confirmed", "n_added"
    )
    assert_same_rows(actual, (scan_with_regex(*row) for row in rows))
    assert find_secrets(make_documents(spark, [])).count() == 0


def test_sample_matches_regex_reference_with_no_false_positives_on_prose(
    spark, sample, corpus
):
    actual = queries.document_secrets(spark, sample.tables).drop(
        "n_confirmed", "n_added"
    )
    assert get_query_plan(actual).count("ArrowEvalPython") == 1
    assert_same_rows(
        actual, (scan_with_regex(doc["doc_id"], doc["text"]) for doc in corpus)
    )


def test_detects_standalone_key_and_redacts_all_spans(spark):
    docs = make_documents(
        spark,
        [
            (1, f"é {RANDOM_KEY}, token={'ab' * 16} ok"),
            (2, None),
            (3, f"secret={RANDOM_KEY}"),
        ],
    )
    report = collect_sorted_tuples(
        summarize_spans(find_secrets(docs), DETECTORS), "doc_id", "spans", "n_confirmed"
    )
    assert report == [
        (1, "random:2:22,assign:24:62,hex:30:62", 0),
        (2, "", 0),
        (3, "assign:0:27", 1),
    ]
    expected = {1: "é [REDACTED], [REDACTED] ok", 2: None, 3: "[REDACTED]"}
    assert_same_rows(
        redact_secrets(docs),
        (row | {"text": expected[row["doc_id"]]} for row in collect_rows(docs)),
    )
