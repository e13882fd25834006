"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into it by the same offset, smaller than the period. If two documents share a window of words at
any offsets, they therefore share a shorter *anchor* that starts at a cover position in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatlake.llm.arrays import (
    TokenizedTexts,
    chunks,
    remove_spans,
    flatten_positions,
    merge_spans,
    hash_integers,
    sliding_window_reduce,
    window_hashes,
)
from seatlake.llm.corpus import select_texts
from seatlake.llm.repeats import (
    choose_bucket_count,
    group_equal_keys,
    find_repeated_positions,
)

# The minimum cover is found by brute-force search, which is fast up to this period.
MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every residue modulo `period`."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _hash_anchors(
    chunk: pa.RecordBatch, width: int, in_cover: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash the `width` words starting at each cover position."""
    words = TokenizedTexts(chunk["text"].to_pylist())
    is_valid_start = words.fits(width)
    positions = words.positions()
    anchor_starts = np.flatnonzero(
        is_valid_start & in_cover[positions[: len(is_valid_start)] % len(in_cover)]
    )
    word_hashes = words.hashes()
    multipliers = hash_integers(np.arange(width)) | 1
    anchor_hashes = sum(
        word_hashes[anchor_starts + offset] * multiplier
        for offset, multiplier in enumerate(multipliers)
    )
    return (
        anchor_hashes,
        chunk["doc_id"].to_numpy()[words.owners[anchor_starts]],
        positions[anchor_starts],
    )


def _window_fingerprints(words: TokenizedTexts, window: int) -> list[np.ndarray]:
    """Return each window's 128-bit fingerprint as two 64-bit halves."""
    hashes = words.hashes()
    return [
        window_hashes(hashes, window, seed=1),
        window_hashes(hash_integers(hashes), window, seed=2),
    ]


def _extend_anchors(
    chunk: pa.RecordBatch, window: int, period: int
) -> tuple[np.ndarray, ...]:
    """Extend each shared anchor in both directions and fingerprint every window that contains it."""
    words = TokenizedTexts(chunk["text"].to_pylist())
    is_valid_start = words.fits(window)
    is_shared_anchor = np.zeros(len(words.starts), bool)
    is_shared_anchor[flatten_positions(chunk["positions"], words.bounds)] = True
    window_starts = np.flatnonzero(
        is_valid_start
        & sliding_window_reduce(is_shared_anchor, period, np.logical_or)[
            : len(is_valid_start)
        ]
    )
    fingerprint_halves = [
        half[window_starts] for half in _window_fingerprints(words, window)
    ]
    return (
        *fingerprint_halves,
        chunk["doc_id"].to_numpy()[words.owners[window_starts]],
        words.positions()[window_starts],
    )


def _remove_windows(
    texts: list[bytes], positions: pa.ListArray, window: int
) -> Iterator[tuple[bytes, int]]:
    """Remove the windows at `positions` and their repeats within each text, yielding the text and removed word count."""
    words = TokenizedTexts(texts)
    is_flagged, window_starts = np.zeros(len(words.starts), bool), np.flatnonzero(
        words.fits(window)
    )
    is_flagged[flatten_positions(positions, words.bounds)] = True
    doc_salts = hash_integers(words.owners[window_starts])
    sort_order, is_group_start = group_equal_keys(
        np.column_stack(
            [
                half[window_starts] ^ doc_salts
                for half in _window_fingerprints(words, window)
            ]
        )
    )
    window_starts = window_starts[sort_order]
    duplicate_starts = np.sort(
        window_starts[
            np.logical_or.reduceat(
                is_flagged[window_starts], np.flatnonzero(is_group_start)
            )[np.cumsum(is_group_start) - 1]
        ]
    )
    for text, text_offset, starts in zip(
        texts,
        words.origins,
        np.split(
            duplicate_starts, np.searchsorted(duplicate_starts, words.bounds[1:-1])
        ),
    ):
        span_starts, span_ends = merge_spans(starts, starts + window)
        yield remove_spans(
            text,
            words.starts[span_starts] - text_offset,
            words.ends[span_ends - 1] - text_offset,
        ), (span_ends - span_starts).sum()


def remove_duplicate_passages(
    documents: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller `doc_id`.

    Returns `doc_id`, the cleaned `text` (whitespace around removed spans is preserved), `n_words` and
    `n_removed`. Words are split on ASCII whitespace and matched against the original input without
    normalization. Repeats confined to one document are kept, as are texts shorter than the window.
    Ids and null texts follow the rules in `corpus`, and empty input returns no rows.

    The first pass compares only anchors of `window - period + 1` words at cover positions (three in
    seven by default). Repeated anchors are extended to windows and compared by 128-bit fingerprint.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"The period must lie between 1 and the window, and be at most {MAX_PERIOD}."
        )
    texts = select_texts(documents)
    num_buckets = choose_bucket_count(texts)
    in_cover = np.isin(np.arange(period), difference_cover(period))
    shared_anchors = find_repeated_positions(
        texts,
        partial(_hash_anchors, width=window - period + 1, in_cover=in_cover),
        num_buckets,
    )
    extend_fn = partial(_extend_anchors, window=window, period=period)
    duplicate_windows = find_repeated_positions(
        texts.join(shared_anchors, "doc_id"), extend_fn, num_buckets, spare_first=True
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            chunk_texts, removed_counts = chunk["text"].to_pylist(), np.zeros(
                chunk.num_rows, np.int64
            )
            word_counts, matched_rows = TokenizedTexts(
                chunk_texts
            ).counts, np.flatnonzero(chunk["positions"].is_valid())
            for row, result in zip(
                matched_rows,
                _remove_windows(
                    [chunk_texts[row] for row in matched_rows],
                    chunk["positions"].take(matched_rows),
                    window,
                ),
            ):
                chunk_texts[row], removed_counts[row] = result
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": chunk_texts,
                    "n_words": word_counts,
                    "n_removed": removed_counts,
                }
            )

    schema = "doc_id long, text binary, n_words long, n_removed long"
    cleaned_df = texts.join(duplicate_windows, "doc_id", "left").mapInArrow(
        deduplicate_batches, schema
    )
    return cleaned_df.withColumn("text", cleaned_df["text"].cast("string"))
