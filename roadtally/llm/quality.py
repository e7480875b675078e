"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Labels are split into a tuning set and a holdout set. The tuning set selects a threshold for each rule. For each
stratum, progressively stricter multiples of these thresholds are then checked on the holdout with an exact binomial
test, stopping before the first that fails ("Learn then Test", Angelopoulos et al., 2021). Fixed-sequence testing
needs no multiple-testing correction within a stratum, and a Bonferroni correction is applied across strata.
Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.tables import sanitize_text
from roadtally.llm.words import WORD_PATTERN
from roadtally.operators.lineage import stage
from roadtally.operators.lookup import LookupTable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# Each rule is a ratio between 0 and 1, given as (numerator, denominator) columns. Higher means lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_SHARE_STEPS = 1000
_SLACK_STEPS = 100
_TUNING_SPLIT_MODULUS = 4


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate `docs` (`doc_id`, `text` and the strata) against rules calibrated on `labels` (`doc_id`, `quality`).

    Returns `doc_id`, `stratum`, the counts from `compute_text_signals`, `base_failed` (too short or too repetitive),
    `severity` (the maximum of each rule's ratio divided by its tuned threshold), the stratum's `slack` and `kept`.
    With probability `confidence`, no stratum's rejection rate exceeds `max_false_rejection` among good documents
    that pass the base rule.

    A stratum with too few labels to calibrate has a null slack, and only the base rule applies to it. Null is
    treated as its own stratum. Null or empty text has no words and fails. Rows with a null or duplicate id are
    evaluated independently. Null labels are ignored, and an id is good if any of its labels is 1.
    A severity equal to the slack passes. Empty input returns no rows.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    stratum = F.to_json(F.struct(*strata)) if strata else F.lit("{}")
    counts = docs.select(
        "doc_id",
        stratum.alias("stratum"),
        F.inline(F.array(compute_text_signals(sanitize_text()))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = stage(
        counts.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
        )
    )

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    labelled = signals.filter("NOT base_failed").join(doc_labels, "doc_id").distinct()
    in_tuning_set = F.pmod(F.xxhash64("doc_id"), _TUNING_SPLIT_MODULUS) == 0
    severity = _compute_severity(tune_thresholds(labelled.filter(in_tuning_set)))
    holdout = labelled.filter(~in_tuning_set & F.col("good")).select(
        "stratum", severity.alias("severity")
    )
    slack_factors = calibrate_slack_factors(
        holdout, max_false_rejection, confidence
    ).select("stratum", "slack")

    scored = LookupTable(slack_factors, ["stratum"]).attach(
        signals.withColumn("severity", severity), "left"
    )
    passes = F.coalesce(F.col("severity") <= F.col("slack"), F.lit(True))
    return scored.select(
        *signals.columns,
        "severity",
        "slack",
        (~F.col("base_failed") & passes).alias("kept"),
    )


def filter_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all input columns. See that function for edge cases."""
    rejected = (
        evaluate_quality(docs, labels, **options)
        .filter("NOT kept")
        .select("doc_id", "text_hash")
    )
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("rejected.doc_id"))
    same_text = F.xxhash64(sanitize_text("doc.text")) == F.col("rejected.text_hash")
    return docs.alias("doc").join(
        rejected.alias("rejected").hint("shuffle_hash"),
        same_id & same_text,
        "left_anti",
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the rules, plus `text_hash` to distinguish rows with the same id."""

    def compute_counts(parts: Column) -> Column:
        letters, lines = parts["letters"], parts["lines"]
        counts = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(letters),
            "n_symbols": _count_characters(letters, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(parts["words"]),
            "n_lines": F.size(lines),
            "n_capitals": _count_characters(letters, r"\p{Lu}"),
            "n_non_letters": _count_characters(letters, r"[^\p{L}\p{M}]"),
            "text_hash": F.xxhash64(text),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def build_text_parts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return F.struct(
            words.alias("words"),
            F.array_join(words, "").alias("letters"),
            lines.alias("lines"),
        )

    return _let(
        _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_text_parts),
        compute_counts,
    )


def tune_thresholds(labelled: DataFrame) -> dict[str, float]:
    """Return the threshold for each rule that misclassifies the fewest labelled rows, preferring the highest on ties.

    Each threshold is the midpoint of two observed ratios. A rule that does not reduce errors gets 1, which disables it.
    """
    buckets = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_compute_rule_ratio(rule) * _SHARE_STEPS).alias("step"),
        )
        for rule in RULES
    )
    good_minus_bad = F.sum(F.when(F.col("good"), 1).otherwise(-1)).alias("balance")
    histogram = (
        labelled.select("good", F.inline(F.array(*buckets)))
        .groupBy("rule", "step")
        .agg(good_minus_bad)
    )
    window = Window.partitionBy("rule").orderBy("step")
    threshold = F.coalesce(
        (F.col("step") + F.lead("step").over(window)) / (2 * _SHARE_STEPS), F.lit(1.0)
    )
    candidates = histogram.select(
        "rule",
        F.struct(F.sum("balance").over(window), threshold.alias("cutoff")).alias(
            "choice"
        ),
    )
    return dict.fromkeys(RULES, 1.0) | dict(
        candidates.groupBy("rule").agg(F.max("choice")["cutoff"]).collect()
    )


def calibrate_slack_factors(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Return the smallest `slack` (a `severity` limit of at least 1) that passes the binomial test for each `stratum`.

    `holdout` contains good documents only. Also returns the sample size `n_good`, the number of rejections `allowed`
    by the test, and the number actually `rejected`. Strata too small to pass even with zero rejections are omitted.
    """
    step = F.greatest(F.ceil(F.col("severity") * _SLACK_STEPS), F.lit(_SLACK_STEPS))
    histogram = stage(holdout.groupBy("stratum", step.alias("step")).count())
    sample_sizes = histogram.groupBy("stratum").agg(F.sum("count").alias("n_good"))
    alpha = (1 - confidence) / max(1, sample_sizes.count())
    limits = sample_sizes.withColumn(
        "allowed", max_allowed_failures(F.col("n_good"), max_false_rejection, alpha)
    )
    num_rejected = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("step"))
    ) - F.col("count")
    passing_steps = (
        histogram.withColumn("rejected", num_rejected)
        .join(limits, "stratum")
        .filter("rejected <= allowed")
    )
    return passing_steps.groupBy("stratum", "n_good", "allowed").agg(
        (F.min("step") / _SLACK_STEPS).alias("slack"),
        F.max("rejected").alias("rejected"),
    )


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if none. `alpha` must be below 0.5."""

    def make_state(log_pmf: Column, cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"),
            cdf.alias("tail"),
            allowed.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_mass"])
        next_log_pmf = (
            acc["log_mass"]
            + F.log((trials - k) / (k + 1))
            + math.log(rate / (1 - rate))
        )
        return make_state(
            next_log_pmf, cdf, F.when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    initial_state = make_state(trials * math.log1p(-rate), F.lit(0.0), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial_state, add_term
    )["allowed"]


def _compute_rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _compute_severity(thresholds: Mapping[str, float]) -> Column:
    return F.greatest(
        *(
            _compute_rule_ratio(rule) / threshold
            for rule, threshold in thresholds.items()
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often `body` or its lambdas reference it."""
    return F.get(F.transform(F.array(value), body), 0)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into one long, and sorting these finds candidate duplicates cheaply.
    Only the candidates are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    candidates = _find_duplicates(packed, lambda value: F.shiftright(value, 32))
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["window"]
    )
    positions = F.flatten(
        F.transform(
            duplicates,
            lambda trigram: F.array(*(trigram["start"] + i for i in range(3))),
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: (key(x) == key(F.get(sorted_items, i - 1)))
            | (key(x) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), filter_adjacent_duplicates)
