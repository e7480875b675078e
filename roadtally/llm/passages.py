"""Finding and cutting passages that repeat, word for word or nearly, what a document with a lesser id says.

Tokens are word shingles. Under each of several hash functions a document falls into compact windows, and every
window is matched with the first document that has its min-hash. Where the windows of enough hash functions overlap
and name the same source, the two passages are compared exactly.

The first holder settles most repeats with linear work, however many documents share a passage. But it may have only
a part or a loose version of the passage. So the stretches that recur are also checked word for word among each other,
and one that could still lose a word is compared, tile by tile, with every distinct earlier stretch that could be its
source. Its rarest shingles tell which those are.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import (
    bounded_batches,
    to_utf8_buffer,
    find,
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
    row_sums,
    run_offsets,
)
from roadtally.llm.blocks import (
    BLOCK_BYTES,
    choose_bucket_count,
    deduplicate_block,
    flatten_list_column,
    assign_blocks,
    estimate_text_bytes,
    route_to_blocks,
    route_to_buckets,
)
from roadtally.llm.compact_windows import build_compact_windows, merge_intervals
from roadtally.llm.spans import replace_spans
from roadtally.llm.tables import deduplicate_by_id, store, sanitize_text
from roadtally.llm.words import combine_hashes, rehash, find_word_bounds, hash_words
from roadtally.operators.lookup import salted_join

PASSAGE_SCHEMA = "doc_id bigint, start bigint, end bigint, n_words bigint, source_id bigint, similarity double"
_PASSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end", "n_words", "source_id"], pa.int64())
    | {"similarity": pa.float64()}
)
_EXCERPT_SCHEMA = "doc_id bigint, start bigint, text string, source_id bigint, source_start bigint, source_end bigint"
# Both have a byte per shingle: the bits in the number of other documents that hold it, and whether one is earlier.
_SPAN_SCHEMA = "doc_id bigint, start bigint, text string, spread binary, is_old binary"
_UNSPLIT_SPAN_SCHEMA = (
    f"{_SPAN_SCHEMA}, open array<int>, keys array<bigint>, anchor bigint"
)
_UNSPLIT_SPAN_ARROW_SCHEMA = pa.schema(
    {"open": pa.list_(pa.int32()), "keys": pa.list_(pa.int64()), "anchor": pa.int64()}
)
_SORT_KEYS = [("doc_id", "ascending"), ("start", "ascending")]
_ROUNDING_TOLERANCE = 1e-6
_POSITIONS_PER_BATCH = 2**20


def find_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hashes: int = 8,
    min_agreeing: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The passages of `min_words` words or more in `docs` (`doc_id`, `text`) that an earlier document has too.

    Returns `doc_id`, `start` and `end` in code points, `n_words`, `source_id` and `similarity`: the Jaccard
    similarity of the two passages' shingles, at least `threshold`, or 1 where every `min_words` words stand so in
    the source. Passages may overlap. Every exact repeat is covered; a near one is found if `min_agreeing` of the
    `hashes` min-hashes of some stretch of it are those of a stretch of its source, whoever else holds them.

    Repeats within one document do not count. Null, empty and short texts have no passages. Rows with a null id are
    left out, and of rows that share an id the greatest text counts. An empty table gives no rows.
    """
    if not (
        0 < shingle_words <= min_words
        and 0 < min_agreeing <= hashes
        and 0 < threshold <= 1
    ):
        raise ValueError(
            "need 0 < shingle_words <= min_words, 0 < min_agreeing <= hashes and 0 < threshold <= 1"
        )
    search = _Search(min_words, shingle_words, threshold, hashes, min_agreeing)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).dropna()
    size = estimate_text_bytes(texts)
    extent = ("from", "to")
    excerpts = store(
        _apply_with_first_occurrences(
            texts,
            size,
            block_bytes,
            search.windows,
            search.excerpts,
            _EXCERPT_SCHEMA,
            extent,
            store,
        )
    )

    place = ["source_id", "source_start", "source_end"]
    candidates = excerpts.filter("source_id IS NOT NULL")
    originals = deduplicate_by_id(texts).selectExpr("doc_id AS source_id", "row.text")
    quoted = F.expr(
        "substring(text, source_start + 1, source_end - source_start) AS source_text"
    )
    sources = (
        candidates.select(*place)
        .distinct()
        .join(originals, "source_id")
        .select(*place, quoted)
    )
    pairs = salted_join(candidates, sources, place)
    verified = store(
        pairs.mapInArrow(lambda batches: search.verify(batches), PASSAGE_SCHEMA)
    )

    recurring = excerpts.filter("source_id IS NULL").select("doc_id", "start", "text")
    stretches = store(
        _apply_with_first_occurrences(
            recurring,
            estimate_text_bytes(recurring),
            block_bytes // 2,
            search.shingles,
            search.dense,
            _SPAN_SCHEMA,
        )
    )
    dense = stretches.select(*recurring.columns)
    verbatim = _apply_with_first_occurrences(
        dense,
        estimate_text_bytes(dense),
        block_bytes // 2,
        search.phrases,
        search.verbatim,
        PASSAGE_SCHEMA,
    )
    covered = F.expr(
        "exact.doc_id = near.doc_id AND near.start <= exact.start AND exact.end <= near.end"
    )
    found = verified.union(
        store(
            verbatim.alias("exact").join(verified.alias("near"), covered, "left_anti")
        )
    )
    return found.union(
        _from_all_holders(
            stretches, found, search, max(1, block_bytes // 4), max(size, block_bytes)
        )
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """For each document that `repeated_passages` takes: `doc_id`, its `text` without the `passages`, and their list."""
    passage = F.struct("start", "end", "n_words", "source_id", "similarity")
    lists = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )
    marked = deduplicate_by_id(docs.select("doc_id", "text")).join(
        lists, "doc_id", "left"
    )
    cut = replace_spans(F.col("row.text"), F.col("passages"), "")
    return marked.select(
        "doc_id", cut.alias("text"), F.coalesce("passages", F.array()).alias("passages")
    )


@dataclass
class _KeyedIntervals:
    """Intervals of start positions in a block's words, each with a key that the passages starting there share."""

    rows: pa.RecordBatch
    row_of_word: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    key: np.ndarray
    first: np.ndarray
    end: np.ndarray
    words: int

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.row_of_word[positions]]

    def characters(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The code points of their row that the passages starting in these intervals cover."""
        return self.word_starts[first], self.word_ends[end + self.words - 2]


def _apply_with_first_occurrences(
    texts: DataFrame,
    total_bytes: int,
    block_bytes: int,
    keyed_of: Callable[[pa.Table], _KeyedIntervals],
    finish: Callable[[_KeyedIntervals, dict[str, np.ndarray]], pa.Table],
    schema: str,
    extent: tuple[str, ...] = (),
    keep: Callable[[DataFrame], DataFrame] = lambda answers: answers,
) -> DataFrame:
    """Run `finish` on each block's intervals whose key another document has too, given that key's first holder.

    The holder is described by its id, `holder`, and if `extent` has two names, by its characters with that key.
    `spread` is the bit length of the number of other holders. If `keep` stores the answers, the disk that the
    questions took is free again before the result is written.
    """
    blocks, _ = assign_blocks(texts, block_bytes, total_bytes)
    buckets = choose_bucket_count(texts, total_bytes, block_bytes)
    columns = ["key", "holder", *extent]
    lists = ", ".join(
        f"`{name}` array<{'int' if name in extent else 'bigint'}>" for name in columns
    )

    def ask(block: pa.Table) -> pa.Table:
        keyed = keyed_of(block)
        order = np.lexsort((keyed.first, keyed.key))
        runs = run_offsets(keyed.key[order])
        ids = keyed.doc_ids(keyed.first)
        first = order[runs[:-1]]
        is_further = ids[order] != np.roll(ids[order], 1)
        is_further[runs[:-1]] = False
        further = (
            row_sums(is_further, runs).clip(max=np.iinfo(np.int16).max).astype(np.int16)
        )
        bounds = (
            bound.astype(np.int32)
            for bound in keyed.characters(keyed.first[first], keyed.end[first])
        )
        described = {
            "key": keyed.key[first],
            "holder": ids[first],
            **dict(zip(extent, bounds)),
        }
        return route_to_buckets(
            block, keyed.key[first] % buckets, **described, further=further
        )

    def answer(questions: pa.Table) -> pa.Table:
        asked = {name: flatten_list_column(questions, name) for name in columns}
        groups = pa.array(asked["key"]).dictionary_encode().indices.to_numpy()
        spreads = np.frexp(
            np.bincount(groups, flatten_list_column(questions, "further") + 1.0) - 1
        )[1].astype(np.int8)
        shared = np.flatnonzero(spreads[groups])
        shared = shared[np.lexsort((asked["holder"][shared], groups[shared]))]
        runs = run_offsets(groups[shared])
        firsts = shared[runs[offsets_to_row_indices(runs)]]
        described = {name: values[firsts] for name, values in asked.items()}
        return route_to_blocks(
            questions, shared, **described, spread=spreads[groups[shared]]
        )

    def conclude(block: pa.Table, answers: pa.Table) -> pa.Table:
        keyed = keyed_of(block)
        known = find(keyed.key, flatten_list_column(answers, "key"))
        keyed.key, keyed.first, keyed.end = (
            values[known >= 0] for values in (keyed.key, keyed.first, keyed.end)
        )
        return finish(
            keyed,
            {
                name: flatten_list_column(answers, name)[known[known >= 0]]
                for name in [*columns, "spread"]
            },
        )

    questions = blocks.groupBy("block").applyInArrow(
        ask, f"bucket int, block int, {lists}, further array<short>"
    )
    answers = keep(
        questions.groupBy("bucket").applyInArrow(
            answer, f"block int, {lists}, spread array<byte>"
        )
    )
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(conclude, schema)
    )


def _from_all_holders(
    stretches: DataFrame,
    found: DataFrame,
    search: "_Search",
    tile_bytes: int,
    wave_bytes: int,
) -> DataFrame:
    """For each word of the stretches that is not `found` yet, the passage around it with the least source, if any.

    Stretches that could lose such a word are dealt into groups, like ones together. A group meets the earlier holders
    of its members' `keys`, so a stretch goes to a few groups however many there are, and no pair becomes a row.
    """
    # Later copies of a stretch are cut whole as exact repeats, and as sources they add nothing to the first.
    digested = stretches.withColumn("digest", F.unhex(F.sha2("text", 256)))
    firsts = digested.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cuts = found.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("cuts")
    )
    marked = (
        digested.join(firsts, ["digest", "doc_id"])
        .drop("digest")
        .join(cuts, "doc_id", "left")
    )
    distinct = store(
        marked.mapInArrow(lambda batches: search.uncut(batches), _UNSPLIT_SPAN_SCHEMA)
    )

    unsettled = distinct.filter("anchor IS NOT NULL")
    if not (total_bytes := estimate_text_bytes(unsettled)):
        return found.limit(0)
    # Half a tile on average, so that only a group with a large family has to be divided.
    group = F.pmod("anchor", math.ceil(2 * total_bytes / tile_bytes)).alias("group")
    askers = unsettled.select(group, "doc_id", "start", "text", "open", "keys")
    asked = askers.select("group", "doc_id", F.explode("keys").alias("key"))
    wanted = asked.groupBy("group", "key").agg(F.max("doc_id").alias("last_asker"))
    held = distinct.select(*stretches.columns).mapInArrow(
        lambda batches: search.offered(batches),
        "doc_id bigint, start bigint, key bigint",
    )
    earlier = held.join(wanted, "key").filter("doc_id < last_asker")
    partners = store(earlier.select("group", "doc_id", "start").distinct())
    sources = partners.join(
        distinct.select("doc_id", "start", "text"), ["doc_id", "start"]
    )

    schema = f"{PASSAGE_SCHEMA}, source_start bigint, words array<bigint>"
    least = None
    passage = F.struct(
        "source_id", "source_start", "start", "end", "n_words", "similarity"
    ).alias("passage")
    for asking, offering in _assign_tiles(askers, sources, tile_bytes, wave_bytes):
        tiled = asking.groupBy("tile").cogroup(offering.groupBy("tile"))
        passages = tiled.applyInArrow(
            lambda ours, theirs: search.compare(ours, theirs), schema
        )
        by_word = passages.select("doc_id", F.explode("words").alias("word"), passage)
        so_far = by_word if least is None else by_word.union(least)
        least = store(
            so_far.groupBy("doc_id", "word").agg(F.min("passage").alias("passage"))
        )
    return (
        least.select("doc_id", "passage.*")
        .select(*_PASSAGE_ARROW_SCHEMA.names)
        .distinct()
    )


def _assign_tiles(
    askers: DataFrame, sources: DataFrame, tile_bytes: int, wave_bytes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Both sides as `tile` and `row`, so that every asker and source of a `group` share exactly one tile.

    A tile has about `tile_bytes` of text a side. The tiles of a large group hold many copies of its texts, so they
    come in one wave or more of about `wave_bytes`, and only one wave at a time need lie on disk.
    """

    def measured(rows: DataFrame, side: str) -> DataFrame:
        size = F.sum(F.octet_length("text"))
        return rows.groupBy("group").agg(
            size.alias(f"{side}_bytes"),
            F.ceil(size / tile_bytes).alias(f"{side}_parts"),
        )

    sizes = store(measured(askers, "asker").join(measured(sources, "source"), "group"))
    total_bytes = sizes.selectExpr(
        "sum(asker_bytes * source_parts + source_bytes * asker_parts)"
    ).first()[0]
    waves = math.ceil((total_bytes or 1) / wave_bytes)

    def dealt(rows: DataFrame, side: str, other: str, wave: int) -> DataFrame:
        return (
            rows.join(F.broadcast(sizes), "group")
            .withColumn(side, F.pmod(F.xxhash64("doc_id", "start"), f"{side}_parts"))
            .selectExpr("*", f"explode(sequence(0, {other}_parts - 1)) AS {other}")
            .select(
                F.concat_ws(":", "group", "asker", "source").alias("tile"),
                F.struct(*rows.columns).alias("row"),
            )
            .filter(F.pmod(F.xxhash64("tile"), waves) == wave)
        )

    return (
        (
            dealt(askers, "asker", "source", wave),
            dealt(sources, "source", "asker", wave),
        )
        for wave in range(waves)
    )


class _ShingleIndex:
    """Which of some texts hold each shingle, and where first. A place counts through all the texts, end to end."""

    def __init__(self, texts: list[np.ndarray]):
        shingles = np.concatenate(texts)
        owners = offsets_to_row_indices(sizes_to_offsets([len(own) for own in texts]))
        is_first = _is_first_occurrence(shingles + rehash(owners.astype(np.uint64)))
        self._places = np.flatnonzero(is_first)[np.argsort(shingles[is_first])].astype(
            np.int32
        )
        self._shingles, self._holders, self._size = (
            shingles[self._places],
            owners[self._places],
            len(texts),
        )
        self.firsts_before = sizes_to_offsets(is_first)

    def holders(self, shingles: np.ndarray) -> np.ndarray:
        """Which texts hold any of these shingles."""
        return (
            np.bincount(self._holders[self._entries(shingles)[1]], minlength=self._size)
            > 0
        )

    def places(self, shingles: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """For each of these texts, a row with the first place of each shingle in it, or -1."""
        distinct, inverse = np.unique(shingles, return_inverse=True)
        columns, found = self._entries(distinct)
        rows = np.full(self._size, len(texts))
        table = np.full((len(texts) + 1, len(distinct)), -1, np.int32)
        rows[texts] = np.arange(len(texts))
        table[rows[self._holders[found]], columns] = self._places[found]
        return table[:-1].take(inverse, axis=1)

    def _entries(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, end = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        offsets = sizes_to_offsets(end - first)
        asked = offsets_to_row_indices(offsets)
        return asked, (first - offsets[:-1])[asked] + np.arange(len(asked))


@dataclass(frozen=True)
class _Search:
    """The steps that run inside tasks."""

    min_words: int
    shingle_words: int
    threshold: float
    hashes: int
    min_agreeing: int

    @property
    def width(self) -> int:
        """The shingles of the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_matches(self) -> int:
        """The fewest shingles of a passage that its source has."""
        return math.ceil(self.threshold * self.width)

    @property
    def longest_step(self) -> int:
        """The farthest that a passage goes from one shingle that its source has to the next."""
        return self.width // 2 + 1

    def windows(self, block: pa.Table) -> _KeyedIntervals:
        """The compact windows under every hash function, keyed by their min-hash."""
        return self._windows(deduplicate_block(block))

    def _windows(self, docs: pa.RecordBatch) -> _KeyedIntervals:
        shingles, offsets = self._shingles(docs["text"])
        parts = []
        # Shingle hashes are well mixed already, so an odd factor is enough to order them anew.
        for seed, factor in enumerate(
            rehash(np.arange(self.hashes, dtype=np.uint64)) | np.uint64(1)
        ):
            windows = build_compact_windows(
                shingles * factor,
                offsets[:-1],
                offsets[1:] - self.shingle_words + 1,
                self.width,
            )
            parts.append(
                [
                    rehash(shingles[windows.centre], seed).view(np.int64),
                    *windows.starts(self.width),
                ]
            )
        return _KeyedIntervals(
            docs,
            offsets_to_row_indices(offsets),
            *find_word_bounds(docs["text"]),
            *np.hstack(parts),
            self.min_words,
        )

    def excerpts(
        self, windows: _KeyedIntervals, held: dict[str, np.ndarray]
    ) -> pa.Table:
        """Candidate passages with where to look in their source, and without a source, the stretches that recur."""
        later = np.flatnonzero(held["holder"] < windows.doc_ids(windows.first))
        agreed = merge_intervals(
            held["holder"][later],
            windows.first[later],
            windows.end[later],
            1,
            self.min_agreeing,
        )
        members = np.flatnonzero(agreed.of_interval >= 0)
        members = members[np.argsort(agreed.of_interval[members])]
        firsts = run_offsets(agreed.of_interval[members])[:-1]
        members = later[members]
        sources = {
            "source_id": held["holder"][members[firsts]],
            "source_start": np.minimum.reduceat(held["from"][members], firsts).astype(
                np.int64
            ),
            "source_end": np.maximum.reduceat(held["to"][members], firsts).astype(
                np.int64
            ),
        }
        recurring = merge_intervals(
            np.zeros_like(windows.first),
            windows.first,
            windows.end,
            1,
            self.min_agreeing,
        )

        first = np.append(agreed.start, recurring.start)
        end = np.append(agreed.end, recurring.end)
        starts, ends = windows.characters(first, end)
        texts = windows.rows["text"].to_numpy(zero_copy_only=False)[
            windows.row_of_word[first]
        ]
        quoted = pa.array(
            [text[start:end] for text, start, end in zip(texts, starts, ends)],
            pa.string(),
        )
        unknown = pa.nulls(len(recurring.start), pa.int64())
        sources = {
            name: pa.concat_arrays([pa.array(values), unknown])
            for name, values in sources.items()
        }
        return pa.table(
            {
                "doc_id": windows.doc_ids(first),
                "start": starts,
                "text": quoted,
                **sources,
            }
        )

    def verify(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each candidate that really are similar to a part of its source."""
        for batch in bounded_batches(candidates):
            own, offsets = self._shingles(batch["text"])
            theirs, their_offsets = self._shingles(batch["source_text"])
            word_starts, word_ends = find_word_bounds(batch["text"])
            tail, found = self.shingle_words - 1, []
            for row, candidate in enumerate(
                batch.select(["doc_id", "start", "source_id"]).to_pylist()
            ):
                passage = own[offsets[row] : offsets[row + 1] - tail]
                source = theirs[their_offsets[row] : their_offsets[row + 1] - tail]
                for first, end, similarity in self._similar_parts(passage, source):
                    start = word_starts[offsets[row] + first]
                    stop = word_ends[offsets[row] + end + tail - 1]
                    where = {
                        "start": candidate["start"] + start,
                        "end": candidate["start"] + stop,
                    }
                    found.append(
                        candidate
                        | where
                        | {"n_words": end + tail - first, "similarity": similarity}
                    )
            yield pa.RecordBatch.from_pylist(found, _PASSAGE_ARROW_SCHEMA)

    def shingles(self, block: pa.Table) -> _KeyedIntervals:
        """Every position in the stretches, keyed by the shingle that starts there."""
        return self._runs(block, self.shingle_words)

    def dense(self, shared: _KeyedIntervals, held: dict[str, np.ndarray]) -> pa.Table:
        """The stretches that share enough shingles with other documents to hold a passage or its source.

        They come with the `spread` of each shingle, and whether it `is_old`: held by an earlier document.
        """
        shingles, offsets = self._shingles(shared.rows["text"])
        is_first = _is_first_occurrence(
            shingles + rehash(shared.row_of_word.astype(np.uint64))
        )
        spread, is_old = np.zeros((2, len(shingles)), np.int8)
        spread[shared.first], is_old[shared.first] = held["spread"], held[
            "holder"
        ] < shared.doc_ids(shared.first)
        kept = {}
        for row in range(len(shared.rows)):
            own = slice(offsets[row], offsets[row + 1] - self.shingle_words + 1)
            lead = self._lead(spread[own] > 0, is_first[own])
            if (
                lead[self.width :]
                >= np.minimum.accumulate(lead[: -self.width]) - _ROUNDING_TOLERANCE
            ).any():
                kept[row] = own
        rows = shared.rows.select(["doc_id", "start", "text"]).take(
            pa.array(list(kept), pa.int64())
        )
        for name, values in (("spread", spread), ("is_old", is_old)):
            rows = rows.append_column(
                name,
                pa.array([values[own].tobytes() for own in kept.values()], pa.binary()),
            )
        return pa.table(rows)

    def phrases(self, block: pa.Table) -> _KeyedIntervals:
        """Every position in the stretches, keyed by the `min_words` words that start there."""
        return self._runs(block, self.min_words)

    def verbatim(
        self, phrases: _KeyedIntervals, held: dict[str, np.ndarray]
    ) -> pa.Table:
        """The runs of phrases that one earlier document holds first."""
        later = held["holder"] < phrases.doc_ids(phrases.first)
        runs = merge_intervals(
            held["holder"][later], phrases.first[later], phrases.end[later], 1, 1
        )
        sources = np.zeros(len(runs.start), np.int64)
        sources[runs.of_interval] = held["holder"][later]
        origin = phrases.rows["start"].to_numpy()[phrases.row_of_word[runs.start]]
        bounds = (origin + bound for bound in phrases.characters(runs.start, runs.end))
        n_words = runs.end - runs.start + self.min_words - 1
        columns = [
            phrases.doc_ids(runs.start),
            *bounds,
            n_words,
            sources,
            np.ones(len(sources)),
        ]
        return pa.table(columns, _PASSAGE_ARROW_SCHEMA.names)

    def uncut(self, stretches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches, with what `_needs` says about those that could lose a word beyond their document's `cuts`."""
        for batch in bounded_batches(stretches):
            needs = []
            for stretch, own, starts, _ in self._unpacked(batch):
                is_open = np.ones(len(starts), bool)
                for first, end in np.searchsorted(starts, stretch["cuts"] or []):
                    is_open[first:end] = False
                spread = np.frombuffer(stretch["spread"], np.int8)
                is_old = np.frombuffer(stretch["is_old"], bool)
                could_lose = (
                    is_open.any() and np.count_nonzero(is_old) >= self.least_matches
                )
                needs.append(
                    self._needs(own, spread, is_old, is_open) if could_lose else {}
                )
            kept = batch.drop_columns("cuts")
            added = pa.RecordBatch.from_pylist(needs, _UNSPLIT_SPAN_ARROW_SCHEMA)
            yield pa.record_batch(
                kept.columns + added.columns, kept.column_names + added.column_names
            )

    def _needs(
        self,
        shingles: np.ndarray,
        spread: np.ndarray,
        is_old: np.ndarray,
        is_open: np.ndarray,
    ) -> dict:
        """The edges of the runs of `open` words that a passage could cover, and the `keys` of which its source has one.

        Keys are taken rarest first, until the remaining shingles could cover no open word even if one source had them
        all. The `anchor` is the least shingle that is about as common as the last key; near copies mostly share it.
        """
        previous = _find_previous_occurrences(shingles)
        remain = is_old.copy()
        level = None
        coverable = self._coverable(remain, previous)
        is_open = is_open & coverable
        while (at_stake := is_open & coverable).any():
            runs = run_offsets(coverable)
            nearby = (
                remain
                & (row_sums(at_stake, runs) > 0)[
                    offsets_to_row_indices(runs)[: len(shingles)]
                ]
            )
            level = spread[nearby].min()
            remain &= find(shingles, shingles[nearby & (spread == level)]) < 0
            coverable = self._coverable(remain, previous)
        if level is None:
            return {}
        signed = shingles.view(np.int64)
        anchor = signed[is_old & (np.abs(spread - level) <= 1)].min()
        return {
            "open": _mask_to_boundaries(is_open),
            "keys": np.unique(signed[is_old & ~remain]),
            "anchor": anchor,
        }

    def offered(self, stretches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each distinct shingle of each stretch, unless it is certain that no later document has it."""
        for batch in bounded_batches(stretches):
            shingles, offsets = self._shingles(batch["text"])
            owners = offsets_to_row_indices(offsets)
            whole = np.flatnonzero(
                offsets_to_positions(offsets) + self.shingle_words
                <= np.diff(offsets)[owners]
            )
            shared = whole[
                to_utf8_buffer(batch["spread"])[0] > to_utf8_buffer(batch["is_old"])[0]
            ]
            shared = shared[
                _is_first_occurrence(
                    shingles[shared] + rehash(owners[shared].astype(np.uint64))
                )
            ]
            keys = pa.array(shingles[shared].view(np.int64))
            yield batch.select(["doc_id", "start"]).take(owners[shared]).append_column(
                "key", keys
            )

    def compare(self, askers: pa.Table, sources: pa.Table) -> pa.Table:
        """A tile's passages, each with the starts of the open `words` that no earlier source of the tile covers."""
        types = pa.schema(
            [
                *_PASSAGE_ARROW_SCHEMA,
                ("source_start", pa.int64()),
                ("words", pa.list_(pa.int64())),
            ]
        )
        if not (len(askers) and len(sources)):
            return types.empty_table()
        rows = pa.RecordBatch.from_struct_array(
            sources["row"].combine_chunks()
        ).sort_by(_SORT_KEYS)
        ids = rows["doc_id"].to_numpy()
        origins = rows["start"].to_numpy()
        theirs = [shingles for _, shingles, _, _ in self._unpacked(rows)]
        index = _ShingleIndex(theirs)
        tail = self.shingle_words - 1
        found = []
        asking = pa.RecordBatch.from_struct_array(askers["row"].combine_chunks())
        for stretch, own, starts, ends in self._unpacked(asking):
            is_open, tried = _boundaries_to_mask(stretch["open"], len(starts)), None
            has_key = index.holders(np.array(stretch["keys"], np.int64).view(np.uint64))
            holders, at_once = np.flatnonzero(
                has_key & (ids < stretch["doc_id"])
            ), 1 + _POSITIONS_PER_BATCH // len(own)
            parts = (
                holders[done : done + at_once]
                for done in range(0, len(holders), at_once)
            )
            for source, low, high in (
                hope
                for part in parts
                for hope in self._promising(own, is_open, index, part)
            ):
                if source == tried or not is_open[low : high + tail].any():
                    continue
                tried = source
                for first, end, similarity in sorted(
                    self._similar_parts(own, theirs[source])
                ):
                    words = slice(first, end + tail)
                    if is_open[words].any():
                        where = (
                            stretch["doc_id"],
                            starts[first],
                            ends[end + tail - 1],
                            end + tail - first,
                        )
                        found.append(
                            (
                                *where,
                                ids[source],
                                similarity,
                                origins[source],
                                starts[words][is_open[words]],
                            )
                        )
                        is_open[words] = False
        return pa.Table.from_pylist(
            [dict(zip(types.names, passage)) for passage in found], types
        )

    def _promising(
        self,
        own: np.ndarray,
        is_open: np.ndarray,
        index: _ShingleIndex,
        texts: np.ndarray,
    ) -> list[tuple]:
        """The sorted (text, first, end) of ranges, outside of which `_similar_parts` finds nothing with an open word.

        It makes the same splits, but for all the texts at once and on whole runs of matches. It stops at a range as
        soon as an upper bound of its similarity reaches the threshold.
        """
        places = index.places(own, texts)
        is_matched = places >= 0
        continues = np.zeros((len(texts), len(own) + 1), bool)
        continues[:, 1:-1] = is_matched[:, :-1] & (np.diff(places).view(np.uint32) <= 1)
        begins, closes = (
            np.flatnonzero(is_matched > side)
            for side in (continues[:, :-1], continues[:, 1:])
        )
        (rows, first), low, high = (
            np.divmod(begins, len(own)),
            places.ravel()[begins],
            places.ravel()[closes] + 1,
        )
        end = first + closes - begins + 1
        breaks = np.maximum(
            first - np.roll(end, 1) + 1, np.abs(low - np.roll(high, 1) + 1)
        )
        firsts_before = sizes_to_offsets(_is_first_occurrence(own))
        open_before = sizes_to_offsets(is_open)
        counts = np.stack(
            [end - first, high - low, firsts_before[end] - firsts_before[first]]
        )

        runs, is_head, promising = (
            np.arange(len(rows)),
            np.diff(rows, prepend=-1) > 0,
            [],
        )
        while len(runs):
            heads = np.flatnonzero(is_head[runs])
            offsets = np.append(heads, len(runs))
            start, stop, range_of_run = (
                first[runs[heads]],
                end[runs[offsets[1:] - 1]],
                offsets_to_row_indices(offsets),
            )
            matched, common, matched_firsts = np.add.reduceat(
                counts[:, runs], heads, axis=1
            )
            matters = (matched >= self.least_matches) & (stop - start >= self.width)
            matters &= open_before[stop + self.shingle_words - 1] > open_before[start]

            lowest = np.minimum.reduceat(low[runs], heads)
            highest = np.maximum.reduceat(high[runs], heads)
            theirs = index.firsts_before[highest] - index.firsts_before[lowest]
            union = theirs + firsts_before[stop] - firsts_before[start] - matched_firsts
            breaks[runs[heads]] = 0
            widest = np.maximum.reduceat(breaks[runs], heads)
            fails = (
                np.minimum(common, theirs)
                < self.threshold * union - _ROUNDING_TOLERANCE
            ) & (widest > 1)
            promising += zip(
                *(
                    part[matters & ~fails].tolist()
                    for part in (texts[rows[runs[heads]]], start, stop)
                )
            )

            is_split = (matters & fails)[range_of_run]
            ties = np.flatnonzero(is_split & (breaks[runs] == widest[range_of_run]))
            per_range = run_offsets(range_of_run[ties])
            is_head[runs[ties[(per_range[:-1] + per_range[1:]) // 2]]] = True
            runs = runs[is_split]
        return sorted(promising)

    def _lead(self, matches: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """A running sum that does not fall across any range of shingles whose similarity reaches the threshold."""
        return (1 - self.threshold) * sizes_to_offsets(
            matches
        ) - self.threshold * sizes_to_offsets(is_first & ~matches)

    def _coverable(self, matches: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Which words lie in a range of shingles that is long enough, and `matches` enough, to be a passage.

        A shingle that soon follows its `previous` equal counts only for the ranges that start between the two.
        """
        is_echo = (previous >= 0) & (np.arange(len(matches)) - previous <= self.width)
        matched = np.flatnonzero(matches)
        lead = self._lead(matches & ~is_echo, previous < 0)
        echoes = np.flatnonzero(is_echo)
        changes = np.zeros(len(lead))
        changes[previous[echoes] + 1] += matches[echoes] - self.threshold
        changes[echoes + 1] -= matches[echoes] - self.threshold
        needed = lead - np.cumsum(changes) - _ROUNDING_TOLERANCE
        ends = np.zeros(len(matches) + self.shingle_words - 1, np.int64)
        for chain in np.split(
            matched, np.flatnonzero(np.diff(matched) > self.longest_step) + 1
        ):
            if len(chain) >= self.least_matches:
                backwards = chain[::-1]
                reached = np.searchsorted(
                    np.maximum.accumulate(lead[backwards + 1]), needed[chain]
                )
                last = backwards.take(reached, mode="clip")
                ends[chain] = np.where(
                    last + 1 - chain >= self.width, last + self.shingle_words, 0
                )
        return np.maximum.accumulate(ends) > np.arange(len(ends))

    def _unpacked(
        self, stretches: pa.RecordBatch
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
        """Each stretch's columns other than the text, its shingles, and its words' starts and ends in the document."""
        shingles, offsets = self._shingles(stretches["text"])
        starts, ends = find_word_bounds(stretches["text"])
        for stretch, first, end in zip(
            stretches.drop_columns("text").to_pylist(), offsets, offsets[1:]
        ):
            bounds = (stretch["start"] + bound[first:end] for bound in (starts, ends))
            yield stretch, shingles[first : end - self.shingle_words + 1], *bounds

    def _runs(self, block: pa.Table, words: int) -> _KeyedIntervals:
        stretches = pa.concat_batches(block.sort_by(_SORT_KEYS).to_batches())
        shingles, offsets = self._shingles(stretches["text"])
        owners = offsets_to_row_indices(offsets)
        last = words - self.shingle_words
        first = np.flatnonzero(
            offsets_to_positions(offsets) + words <= np.diff(offsets)[owners]
        )
        keys = combine_hashes(
            shingles, [*range(0, last, self.shingle_words), last]
        ).view(np.int64)
        return _KeyedIntervals(
            stretches,
            owners,
            *find_word_bounds(stretches["text"]),
            keys[first],
            first,
            first + 1,
            words,
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = hash_words(texts)
        return combine_hashes(words, range(self.shingle_words)), offsets

    def _similar_parts(
        self, passage: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Ranges of the passage's shingles that reach the threshold against the part of the source that they match.

        A range that fails is split where it agrees least with the source: at its longest run of unmatched shingles,
        or where the source's longest run is skipped.
        """
        places = find(passage, source)
        pending = [np.flatnonzero(places >= 0)]
        while pending:
            matched = pending.pop()
            if (
                len(matched) < self.least_matches
                or matched[-1] + 1 - matched[0] < self.width
            ):
                continue
            low = max(0, min(places[matched].min(), len(source) - self.width))
            high = max(places[matched].max() + 1, low + self.width)
            ours = passage[matched[0] : matched[-1] + 1]
            theirs = source[low:high]
            common = _count_distinct(places[matched])
            similarity = common / (
                _count_distinct(ours) + _count_distinct(theirs) - common
            )
            breaks = np.maximum(
                np.diff(matched),
                np.abs(np.diff(places[matched])) * (similarity < self.threshold),
            )
            if (
                similarity >= self.threshold
                and breaks.max(initial=0) <= self.longest_step
            ):
                yield matched[0], matched[-1] + 1, similarity
            else:
                widest = np.flatnonzero(breaks == breaks.max())
                pending += np.split(matched, [widest[len(widest) // 2] + 1])


def _mask_to_boundaries(mask: np.ndarray) -> np.ndarray:
    """Where the runs of true values start and end, in turn."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).astype(np.int32)


def _boundaries_to_mask(edges: list[int], length: int) -> np.ndarray:
    return np.searchsorted(edges, np.arange(length), "right") % 2 == 1


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    return find(values, values) == np.arange(len(values))


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """The index of the last equal value before each, or -1."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    repeats = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous[order[repeats + 1]] = order[repeats]
    return previous


def _count_distinct(values: np.ndarray) -> int:
    return len(run_offsets(np.sort(values))) - 1
