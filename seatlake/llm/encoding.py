"""Tokenize a chunk of texts, either as whole texts or word by word with a cache."""

from __future__ import annotations

import os
from array import array
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from seatlake.llm.arrays import TokenizedTexts, sizes_to_offsets, concat_ranges
from seatlake.llm.repeats import group_equal_keys

MAX_TOKENIZER_BYTES = 64 << 20
# The cache is reset once it exceeds this many token ids, at which point it uses about 100 MB in total.
MEMO_IDS, MEMO_SLOTS = 8_000_000, 1 << 23


class TextEncoder:
    """Encodes each text as a whole, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text."""
        decoded = [text.decode(errors="replace") for text in texts]
        token_ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(token_ids), np.uint32), sizes_to_offsets(
            [len(ids) for ids in token_ids]
        )


class CachedWordEncoder(TextEncoder):
    """Encodes only uncached words. Produces the same ids as `TextEncoder` for tokenizers that discard whitespace.

    The cache key is a word's hash and its first eight bytes. The hash selects a slot, which points
    to the latest entry written for that slot. Entry 0 is a sentinel that matches no word.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(MEMO_SLOTS, np.int32)
        self._hashes, self._heads = array("Q", [0]), array("Q", b" " * 8)
        self._ids, self._bounds = array("I"), array("i", [0, 0])

    def _learn(self, words: TokenizedTexts, new_word_idx: np.ndarray) -> None:
        for spans in batched(
            zip(words.starts[new_word_idx].tolist(), words.ends[new_word_idx].tolist()),
            1024,
        ):
            texts = [
                words.data[start:end].decode(errors="replace") for start, end in spans
            ]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            end_offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(texts)), "right"
            )
            self._bounds.extend((len(self._ids) + end_offsets).tolist())
            self._ids.extend(encoding.ids)

    def _entries_of(self, words: TokenizedTexts) -> np.ndarray:
        hashes, prefixes = words.hashes(), words.heads()
        slots = hashes.view(np.int64) & (MEMO_SLOTS - 1)
        entries = self._slots[slots].astype(np.int64)
        is_cached = (np.asarray(self._hashes)[entries] == hashes) & (
            np.asarray(self._heads)[entries] == prefixes
        )
        cache_misses = np.flatnonzero(~is_cached)
        order, is_group_start = group_equal_keys(
            np.column_stack([hashes[cache_misses], prefixes[cache_misses]])
        )
        entries[cache_misses[order]] = len(self._hashes) - 1 + np.cumsum(is_group_start)
        new_word_idx = cache_misses[order[is_group_start]]
        self._learn(words, new_word_idx)
        self._hashes.frombytes(hashes[new_word_idx].tobytes())
        self._heads.frombytes(prefixes[new_word_idx].tobytes())
        self._slots[slots[new_word_idx]] = entries[new_word_idx]
        return entries

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > MEMO_IDS:
            self._forget()
        words = TokenizedTexts(texts)
        entries = self._entries_of(words)
        starts = np.asarray(self._bounds)[entries]
        sizes = np.asarray(self._bounds)[entries + 1] - starts
        return (
            np.asarray(self._ids)[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )


def load_tokenizer(path: str, by_word: bool) -> Tokenizer:
    """Load a tokenizer, checking that it is small enough to broadcast and, if `by_word`, supports per-word encoding."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = [b" It's one\ttext,\n\nwith  2 gaps. "]
    if by_word and not np.array_equal(
        *(cls(tokenizer).encode(sample)[0] for cls in (TextEncoder, CachedWordEncoder))
    ):
        raise ValueError(
            "This tokenizer encodes white space, so it cannot be applied word by word."
        )
    return tokenizer
