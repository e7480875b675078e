"""Batch text encoding with a `tokenizers` file, cached so that cost scales with the number of distinct words."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadtally.llm.arrays import to_binary_array, to_utf8_buffer, find, sizes_to_offsets

CACHE_BYTES = 64 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across the start of a word, or from a letter to punctuation. Texts are split
    at these boundaries, and each fragment is encoded once and cached, up to about `CACHE_BYTES` in total. For other
    kinds of tokenizer, texts are not split.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_words(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and per-text offsets into it."""
        data, text_offsets = to_utf8_buffer(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[text_offsets] = True
        if self._may_cut:
            is_split_point[_find_safe_split_points(data)] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        token_ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        fragment_offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())
        return (
            token_ids.flatten().to_numpy(),
            fragment_offsets[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        fragment_indices = find(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        encoded = [
            self._encode_each(uncached[start : start + 4096])
            for start in range(0, len(uncached), 4096)
        ]
        self._known, self._ids = pa.concat_arrays(
            [self._known, uncached]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find the last space or newline before each word, and each full stop or comma after a lower-case ASCII letter."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_bytes = data[punctuation - 1]
    return np.concatenate(
        [
            spaces[_IS_WORD_START_BYTE[data[spaces + 1]]],
            punctuation[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))],
        ]
    )
