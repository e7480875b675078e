"""Secret detection using known credential patterns and token efficiency (characters per token).

A BPE vocabulary encodes words and names at several characters per token, but random strings at only one or two.
Digests and identifiers can be random or abbreviated without being secret, so they are allowlisted before the token
efficiency check. Strings that look like a name or a path are classified by their runs of letters.
"""

import base64
import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    merge_findings,
    find_pattern_spans,
    replace_spans_arrow,
)
from roadtally.llm.tables import get_tokenizer_path, sanitize_text

VOCABULARY = "byte_bpe_50k.tiktoken"

# GPT-2 pre-tokenization pattern, used to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEYWORDS = "password|passwd|secret|token|api_?key"
DETECTORS = (
    Detector(
        "assign",
        rf"""(?ai)({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=f"(?i){_KEYWORDS}",
        accepts=lambda match: len(match[2]) >= 8,
    ),
    Detector(
        "access",
        "AKIA[A-Z0-9]+",
        hint="AKIA",
        accepts=lambda match: len(match[0]) >= 16,
    ),
    Detector("hex", "[0-9a-f]{32,}", hint="[0-9a-f]{32}", accepts=bool),
)

# Allowlist of formats that may tokenize inefficiently but are not credentials.
HARMLESS = {
    "hex digest or object id": r"(?i:(0x)?([0-9a-f]{8}){3,16})",
    "integrity digest": r"(md5|sha1|sha256|sha384|sha512)-.+",
    "base32 SHA-1": r"[A-Z2-7]{32}",
    "UUID": r"(?i:([a-z]+[-_/])*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number, date or time": r"[-+/_0-9TZ]+",
    "name in camel case": r"[a-z]*+([A-Z][a-z]{2,}+[0-9]{0,3}+){2,}",
}
_HARMLESS = regex.compile("|".join(f"(?:{pattern})" for pattern in HARMLESS.values()))
_NAME_OR_PATH = regex.compile(
    r"[-_/]*+(([A-Z]?[a-z]++|[A-Z]++)?[0-9]*+([-_/]++|$)){2,}(?<=[-_/].*)"
)
_NAME_PART = regex.compile("([a-z]+)[0-9]*")


@dataclass(frozen=True)
class TokenEfficiencyClassifier:
    """Classifies strings as random or natural language by their characters-per-token ratio.

    `ranks` is the content of a tiktoken rank file. Strings of at least `min_length` characters are flagged at or
    below `max_ratio`. Rare words tokenize less efficiently than common ones, so word-like strings (letters of a
    single case) use `min_word_length` and `max_word_ratio` instead. Multiple such runs joined by separators use
    `min_length` letters and `max_word_ratio`. Outside those limits, they are still flagged at or below `max_ratio`
    if their letter bigrams are `min_odds` times more likely in random text than in the vocabulary's words.
    """

    ranks: bytes
    min_length: int = 16
    max_ratio: float = 1.9
    min_word_length: int = 24
    max_word_ratio: float = 1.75
    min_odds: float = 1000.0

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _pair_log_odds(self) -> dict[tuple[str, str], float]:
        """Log-likelihood ratio (random vs. natural language) of each letter bigram. A space marks a word start."""
        tokens = (token.strip() for token in self._encoding.token_byte_values())
        words = [
            token.decode()
            for token in tokens
            if len(token) > 1 and token.isalpha() and token.islower()
        ]
        unigrams = Counter("".join(words) + ascii_lowercase)
        contexts = Counter("".join(word[:-1] for word in words))
        bigrams = Counter(pair for word in words for pair in pairwise(word))
        log_odds = {}
        for previous, letter in product(f" {ascii_lowercase}", ascii_lowercase):
            unigram_prob = unigrams[letter] / unigrams.total()
            bigram_prob = (
                bigrams[previous, letter] / contexts[previous]
                if contexts[previous]
                else unigram_prob
            )
            log_odds[previous, letter] = -math.log(
                len(ascii_lowercase) * (unigram_prob + bigram_prob) / 2
            )
        return log_odds

    def characters_per_token(self, candidate: str) -> float:
        """Return the mean characters per token, encoding in chunks because BPE merging is quadratic in length."""
        chunks = (
            candidate[start : start + 256] for start in range(0, len(candidate), 256)
        )
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def is_random(self, candidate: str) -> bool:
        if len(set(candidate)) < self.min_length // 2 or _HARMLESS.fullmatch(candidate):
            return False
        if candidate.isalpha() and (candidate[1:].islower() or candidate.isupper()):
            return self._are_random_letters([candidate.lower()])
        if _NAME_OR_PATH.fullmatch(candidate):
            return self._has_random_parts(candidate.lower())
        return self.characters_per_token(candidate) <= self.max_ratio

    def _has_random_parts(self, name: str) -> bool:
        """Check the full name and sliding windows of `min_length` characters, as surrounding words can mask a key."""
        parts = list(_NAME_PART.finditer(name))
        runs = [part[1] for part in parts]
        for start, part in enumerate(parts):
            ends = (
                i + 1
                for i in range(start, len(parts))
                if parts[i].end() - part.start() >= self.min_length
            )
            if (end := next(ends, None)) and self._are_random_letters(runs[start:end]):
                return True
        return bool(runs) and self._are_random_letters(runs)

    def _are_random_letters(self, runs: list[str]) -> bool:
        num_letters = sum(map(len, runs))
        ratio = num_letters / sum(
            round(len(run) / self.characters_per_token(run)) for run in runs
        )
        if ratio > self.max_word_ratio or num_letters < (
            self.min_word_length if len(runs) == 1 else self.min_length
        ):
            log_odds = (
                self._pair_log_odds[pair]
                for run in runs
                for pair in pairwise(f" {run}")
            )
            return ratio <= self.max_ratio and sum(log_odds) >= math.log(self.min_odds)
        return True

    def detector(self) -> Detector:
        run_pattern = f"[A-Za-z0-9+/_-]{{{self.min_length},}}"
        full_pattern = rf"(?<![\w+/-])({run_pattern}+)(?!\w)={{0,2}}"
        return Detector(
            "random",
            full_pattern,
            hint=run_pattern,
            accepts=lambda match: self.is_random(match[1]),
        )


def find_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, **thresholds
) -> DataFrame:
    """Scan `docs` (`doc_id`, `text`) for secrets and return `doc_id` and `spans` for every row, without a shuffle.

    Spans come from `DETECTORS`, or have kind `random` if only the classifier finds them. `vocabulary_path` points to
    a tiktoken rank file, and `thresholds` are passed to `TokenEfficiencyClassifier`.

    Null or empty text has no spans. Rows with a null or duplicate id are scanned independently. Spans of different
    kinds may overlap, and ties on start offset follow the order of `DETECTORS`. Empty input returns no rows.
    """
    classifier = _load_classifier(vocabulary_path, thresholds)

    @F.arrow_udf(SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return _find_secret_spans(texts, classifier)

    return docs.select("doc_id", scan(sanitize_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, **thresholds
) -> DataFrame:
    """Replace `find_secrets` matches in `text` with `[REDACTED]`, keeping all rows and columns. Null stays null."""
    classifier = _load_classifier(vocabulary_path, thresholds)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return replace_spans_arrow(
            texts, _find_secret_spans(texts, classifier), "[REDACTED]"
        )

    return docs.withColumn("text", F.coalesce(redact(sanitize_text()), "text"))


def _load_classifier(
    vocabulary_path: str | None, thresholds: dict
) -> TokenEfficiencyClassifier:
    return TokenEfficiencyClassifier(
        Path(vocabulary_path or get_tokenizer_path(VOCABULARY)).read_bytes(),
        **thresholds,
    )


def _find_secret_spans(
    texts: pa.Array, classifier: TokenEfficiencyClassifier
) -> pa.Array:
    return merge_findings(
        find_pattern_spans(texts, DETECTORS),
        find_pattern_spans(texts, [classifier.detector()]),
    )
