"""Vectorized array helpers that tasks apply to a few megabytes of text at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can use up to fifty times the memory of their chunk.
CHUNK_BYTES = 1 << 20

SPACE = ord(" ")
# Translation tables that map word separators to spaces: ASCII whitespace only, or ASCII punctuation as well.
WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
)
# UTF-8 byte patterns for Latin-1 symbols, general punctuation and CJK punctuation.
MULTIBYTE_PUNCTUATION = [
    re.compile(pattern) for pattern in (rb"\xc2.", rb"\xe2[\x80\x81].", rb"\xe3\x80.")
]

# The constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `size` bytes of `text`. Longer texts stay whole."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // size
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(chunk_ids)), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from the text. Spans must be sorted and disjoint."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN
    for shift, multiplier in ((30, MIX_1), (27, MIX_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def sliding_uint64_view(padded: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=(1,))


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of `width` items by doubling. Each input value already aggregates `covered` items."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def window_hashes(
    values: np.ndarray, width: int, seed: int = 0, covered: int = 1
) -> np.ndarray:
    """Hash each sliding window of `width` item hashes. Different seeds give independent hashes."""
    salts = count(64 * seed)

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * (hash_integers(np.array([next(salts)]))[0] | 1)
        combined += right
        return combined

    return sliding_window_reduce(values, width, combine, covered)


class TokenizedTexts:
    """A batch of texts tokenized into one flat sequence of words.

    `starts` and `ends` are each word's byte offsets in `data`, where text `i` begins at `origins[i]`.
    Its word indices run from `bounds[i]` to `bounds[i + 1]`, and `owners` maps each word to its text index.
    """

    def __init__(
        self, texts: Sequence[bytes], separator_table: bytes = WHITESPACE_TO_SPACE
    ):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(separator_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        self.starts, self.ends = (
            np.flatnonzero(run_start_mask(is_word_byte))[1:].reshape(-1, 2).T.copy()
        )
        self.origins = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def heads(self, size: int = 8) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        sizes = self.ends - self.starts
        hashes = hash_integers(self.heads()) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        lane_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, lane_counts)
        offset = 8 * concat_ranges(1, lane_counts)
        lanes = (
            sliding_uint64_view(self.data)[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            hash_integers(lanes ^ hash_integers(offset)),
            sizes_to_offsets(lane_counts)[:-1],
        )
        return hash_integers(hashes)

    def positions(self) -> np.ndarray:
        """Return the index of each word within its text."""
        return concat_ranges(0, self.counts)

    def fits(self, width: int) -> np.ndarray:
        """Return a boolean mask of the `width`-word windows that lie within a single text."""
        end_text_idx = self.owners[width - 1 :]
        return end_text_idx == self.owners[: len(end_text_idx)]


def split_normalized_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Lowercase the texts and split them into words on whitespace and punctuation."""

    def normalize(text: bytes) -> bytes:
        if text.isascii():
            return text.lower()
        text = text.decode(errors="replace").lower().encode()
        for pattern in MULTIBYTE_PUNCTUATION:
            text = pattern.sub(b" ", text)
        return text

    return TokenizedTexts([normalize(text) for text in texts], PUNCTUATION_TO_SPACE)


def flatten_positions(
    position_lists: pa.ListArray, text_offsets: np.ndarray
) -> np.ndarray:
    """Flatten per-text position lists, adding each text's start offset. Null lists are treated as empty."""
    sizes = pc.list_value_length(position_lists).fill_null(0).to_numpy()
    return position_lists.flatten().to_numpy() + np.repeat(
        text_offsets[: len(sizes)], sizes
    )
