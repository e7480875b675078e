"""Document scoring with a neural language model trained on the corpus itself.

Each text is tokenized into words followed by an end token. The network's vocabulary holds the most frequent tokens
plus one out-of-vocabulary (OOV) symbol, whose probability is split among all other tokens by smoothed count. Its
probabilities therefore sum to 1 over the same tokens as the unigram baseline, so the two scores are comparable.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    bounded_batches,
    find,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from roadtally.llm.log_bilinear import LogBilinear
from roadtally.llm.tables import sample_rows, store, sanitize_text
from roadtally.llm.words import split_words

SMOOTHING = 0.1
END_TOKEN = ""

_OTHER_SYMBOL = 0
_WARM_UP_TEXT_BYTES = 16 * 2**10
_WARM_UP_STEP_TOKENS = 1024
_STEP_TOKENS = 8192
_WEIGHTS_PER_ROW = 8192


@dataclass(frozen=True)
class LanguageModel:
    """`counts` holds `token` and `count` for all `n_types` distinct tokens; `head` holds its most frequent rows."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    head: pa.RecordBatch
    network: LogBilinear

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed counts, including one entry for unknown tokens."""
        return self.n_tokens + SMOOTHING * (self.n_types + 1)


def train_language_model(
    docs: DataFrame,
    *,
    symbols: int = 8192,
    head_tokens: int = 2**17,
    warm_up_docs: int = 1000,
    **network_kwargs
) -> LanguageModel:
    """Count all tokens in `text` and train a `LogBilinear` network, configured by `network_kwargs`, on all of them.

    Each task trains a replica on its partition, and the weights are averaged. To keep their embedding spaces aligned,
    all replicas start from a network fitted to at most `warm_up_docs` texts of bounded length. The vocabulary has at
    most `symbols` symbols. The top `head_tokens` token counts are sent to every task; the rest stay in a DataFrame.
    """
    texts = docs.select(sanitize_text())
    batch_counts = texts.mapInArrow(_count_tokens, "token string, count bigint")
    counts = store(batch_counts.groupBy("token").agg(F.sum("count").alias("count")))
    n_tokens, n_types = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    # Only a bounded number of tokens can reach this threshold, so the top-k input stays small for any task count.
    frequent = counts.filter(F.col("count") >= n_tokens / (32 * head_tokens))
    head = frequent.orderBy(F.desc("count"), "token").limit(head_tokens).toArrow()
    head = pa.record_batch(
        {name: head[name].combine_chunks() for name in head.column_names}
    )

    masses = head["count"].to_numpy()[: symbols - 1] + SMOOTHING
    total_mass = n_tokens + SMOOTHING * (n_types + 1)
    network = LogBilinear(
        np.append(total_mass - masses.sum(), masses) / total_mass, **network_kwargs
    )
    vocab = head["token"][: symbols - 1]
    if n_tokens:
        _warm_up(network, vocab, texts, warm_up_docs)
        network.weights[:] = _train_distributed(network, vocab, texts)
    return LanguageModel(counts, n_tokens, n_types, head, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and the log10 probability of the whole text
    under the smoothed unigram model (`base_score`) and under the network (`score`).

    A null or empty text yields only the end token. Rows with a null or duplicate id are scored separately. A model
    trained on no rows has no known tokens and assigns probability 1 to every text. Empty input returns no rows.
    """
    network, head = model.network, model.head
    oov_mass = (
        model.total_mass
        - (head["count"].to_numpy()[: network.size - 1] + SMOOTHING).sum()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            yield _score_head(batch, network, head, oov_mass)

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, tail map<string, bigint>"
    head_scores = docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        score_batches, schema
    )
    head_scores = store(head_scores.withColumn("row", F.monotonically_increasing_id()))

    # Tokens outside the head are rare, so this join has no skewed keys.
    tail_df = head_scores.select("row", F.explode("tail").alias("token", "times")).join(
        model.counts, "token", "left"
    )
    tail_scores = tail_df.groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("tail_known"),
        F.sum(F.col("times") * F.log10(F.zeroifnull("count") + SMOOTHING)).alias(
            "tail_mass"
        ),
    )
    tail_mass = F.zeroifnull("tail_mass")
    normaliser = F.col("n_tokens") * math.log10(model.total_mass)
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
        (F.col("base") + tail_mass - normaliser).alias("base_score"),
        (F.col("score") + tail_mass).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's token dictionary, each token's dictionary index, and the text offsets."""
    words, offsets = split_words(texts)
    dictionary = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    token_ids = np.insert(words.indices.to_numpy(), offsets[1:], len(dictionary) - 1)
    return dictionary, token_ids, offsets + np.arange(len(offsets))


def _encode_symbols(texts: pa.Array, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    dictionary, token_ids, offsets = _tokenize(texts)
    return (find(dictionary, vocab) + 1)[token_ids], offsets


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, 3 * BATCH_BYTES):
        dictionary, token_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": dictionary, "count": np.bincount(token_ids)})


def _warm_up(
    network: LogBilinear, vocab: pa.Array, texts: DataFrame, limit: int
) -> None:
    subset = texts.filter(F.pmod(F.hash("text"), max(1, texts.count())) < 2 * limit)
    sample = sample_rows(
        subset.filter(F.octet_length("text") <= _WARM_UP_TEXT_BYTES).distinct(),
        limit,
        "text",
    ).toArrow()
    if len(sample):
        symbols, offsets = _encode_symbols(sample["text"].combine_chunks(), vocab)
        network.train(symbols, offsets, _WARM_UP_STEP_TOKENS, np.random.default_rng(0))


def _train_distributed(
    initial_network: LogBilinear, vocab: pa.Array, texts: DataFrame
) -> np.ndarray:
    """Train one replica per partition and return the mean of their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = copy.deepcopy(initial_network)
        n_tokens = 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in bounded_batches(batches):
            symbols, offsets = _encode_symbols(batch["text"], vocab)
            network.train(symbols, offsets, _STEP_TOKENS, rng)
            n_tokens += len(symbols)
        if n_tokens:
            starts = np.arange(0, len(network.weights), _WEIGHTS_PER_ROW)
            weights = to_list_array(
                network.weights, np.append(starts, len(network.weights))
            )
            yield pa.record_batch(
                {
                    "first": starts,
                    "seen": np.full(len(starts), n_tokens),
                    "weights": weights,
                }
            )

    def average_weights(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for batch in batches:
            weighted_sum += batch["seen"].to_numpy() @ batch[
                "weights"
            ].flatten().to_numpy().reshape(len(batch), -1)
            n_tokens += batch["seen"].to_numpy().sum()
        yield pa.record_batch(
            {"first": [key[0].as_py()], "weights": [weighted_sum / n_tokens]}
        )

    replicas = texts.mapInArrow(
        train_partition, "first bigint, seen bigint, weights array<float>"
    )
    means = (
        replicas.groupBy("first")
        .applyInArrow(average_weights, "first bigint, weights array<double>")
        .toArrow()
    )
    return pc.list_flatten(means.sort_by("first")["weights"]).to_numpy()


def _score_head(
    batch: pa.RecordBatch, network: LogBilinear, head: pa.RecordBatch, oov_mass: float
) -> pa.RecordBatch:
    """Compute partial scores per text, omitting the smoothed counts of `tail` tokens (those not in the head)."""
    dictionary, token_ids, offsets = _tokenize(batch["text"])
    ranks = find(dictionary, head["token"])[token_ids]
    row_indices = offsets_to_row_indices(offsets)
    log_masses = np.append(np.log10(head["count"].to_numpy() + SMOOTHING), 0)[ranks]
    symbols = np.where(ranks + 1 < network.size, ranks + 1, _OTHER_SYMBOL)
    scores = network.log_probabilities(symbols, offsets) / math.log(10)
    scores += np.where(symbols == _OTHER_SYMBOL, log_masses - math.log10(oov_mass), 0)

    pair_keys, counts = np.unique(
        row_indices[ranks < 0] * len(dictionary) + token_ids[ranks < 0],
        return_counts=True,
    )
    tail_offsets = sizes_to_offsets(
        np.bincount(pair_keys // len(dictionary), minlength=len(batch))
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(ranks >= 0, offsets),
            "base": np.add.reduceat(log_masses, offsets[:-1]),
            "score": np.add.reduceat(scores, offsets[:-1]),
            "tail": pa.MapArray.from_arrays(
                tail_offsets, dictionary.take(pair_keys % len(dictionary)), counts
            ),
        }
    )
