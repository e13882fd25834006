"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

A seed hashes the words where its mask is 1 and ignores those where it is 0. The masks are chosen
so that, wherever the substitutions fall in a window, at least one seed within it avoids them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, sequence

from seatlake.llm.arrays import chunks, split_normalized_words, hash_integers
from seatlake.llm.corpus import store, select_texts, utf8_bytes

# The Bloom filter is capped at 32 MB. Beyond a million benchmark seeds, more false positives simply reach the join.
FILTER_BITS_PER_SEED = 256
MAX_FILTER_WORDS = 1 << 22
# A seed's low bits select a 64-bit filter word, and the six-bit field at each of these shifts selects a bit in it.
BLOOM_FILTER_SHIFTS = (28, 34, 40, 46, 52, 58)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` aligned words, of which at most `substitutions` differ.

    Raises `ValueError` if the masks could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1011111", "1110001101")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "The window must be longer than the substitutions, and at most 32 words."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if all(
                mask & sum(1 << position for position in substituted_positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss some overlaps with {self.substitutions} substitutions."
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    filter_words = bloom[seeds & (len(bloom) - 1)]
    candidates = np.flatnonzero(filter_words)
    for shift in BLOOM_FILTER_SHIFTS:
        candidates = candidates[
            (filter_words[candidates] >> (seeds[candidates] >> shift & 63) & 1).astype(
                bool
            )
        ]
    return candidates


def _extract_seeds(
    texts: DataFrame, config: OverlapConfig, bloom: Broadcast | None = None
) -> DataFrame:
    """Extract the spaced seeds of each text, keeping only those that pass the Bloom filter if one is given.

    `around` holds the word hashes of each seed's context, zero-padded at the text boundaries.
    """
    context_offsets = np.arange(-config.lead, config.window)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = split_normalized_words(chunk["text"].to_pylist())
            hashes = words.hashes().view(np.int64)
            for mask_idx, mask in enumerate(config.masks):
                is_valid = words.fits(len(mask))
                multipliers = (
                    hash_integers(64 * mask_idx + np.arange(len(mask))).view(np.int64)
                    | 1
                )
                seeds = sum(
                    hashes[k : k + len(is_valid)] * multipliers[k]
                    for k, bit in enumerate(mask)
                    if bit == "1"
                )
                seed_idx = (
                    _probe_bloom_filter(seeds, bloom.value)
                    if bloom
                    else np.arange(len(seeds))
                )
                seed_idx = seed_idx[is_valid[seed_idx]]
                text_idx = words.owners[seed_idx]
                word_idx = seed_idx[:, None] + context_offsets
                in_bounds = (word_idx >= words.bounds[text_idx, None]) & (
                    word_idx < words.bounds[text_idx + 1, None]
                )
                context_hashes = np.where(
                    in_bounds, hashes.take(word_idx, mode="clip"), 0
                ).ravel()
                list_offsets = np.arange(
                    0, len(context_hashes) + 1, len(context_offsets), dtype=np.int32
                )
                yield pa.record_batch(
                    {
                        "id": chunk["id"].take(text_idx),
                        "position": seed_idx - words.bounds[text_idx],
                        "seed": seeds[seed_idx],
                        "around": pa.ListArray.from_arrays(
                            list_offsets, context_hashes
                        ),
                    }
                )

    return texts.toDF("id", "text").mapInArrow(
        extract, "id long, position long, seed long, around array<long>"
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Aggregate the seeds into a blocked Bloom filter of bounded size, and broadcast it."""
    size = min(
        1 << (seeds.count() * FILTER_BITS_PER_SEED // 64).bit_length(), MAX_FILTER_WORDS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    filter_words = (
        seeds.groupBy(expr(f"seed & {size - 1} AS word"))
        .agg(expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _find_overlapping_words(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the `doc_id`, `item_id` and `word` index of each matching word within an overlap."""
    item_seeds = _extract_seeds(
        benchmark.select(col("item_id").cast("long"), utf8_bytes()), config
    )
    seed_lookup = store(
        item_seeds.groupBy("seed", col("around").alias("expected")).agg(
            F.min("id").alias("item_id")
        )
    )
    hits = _extract_seeds(texts, config, _build_bloom_filter(seed_lookup)).join(
        seed_lookup, "seed"
    )

    # Bit k of `agree` is set if the document and benchmark contexts have the same word at position k.
    matches_expr = "reverse(zip_with(around, expected, (x, y) -> x = y AND x != 0))"
    hits = hits.withColumn(
        "agree",
        expr(f"aggregate({matches_expr}, 0L, (bits, same) -> 2 * bits + int(same))"),
    )
    windows = [
        f"(agree & {(1 << config.window) - 1 << start}L)"
        for start in range(config.lead + 1)
    ]
    min_matches = config.window - config.substitutions
    confirmed_expr = " | ".join(
        f"IF(bit_count({window}) >= {min_matches}, {window}, 0L)" for window in windows
    )
    context_positions = explode(sequence(lit(0), lit(config.lead + config.window - 1)))
    words = hits.withColumn("confirmed", expr(confirmed_expr)).withColumn(
        "place", context_positions
    )
    return words.filter("getbit(confirmed, place) = 1").selectExpr(
        "id AS doc_id", "item_id", f"position + place - {config.lead} AS word"
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check every document for overlaps with the `text` of every benchmark `item_id`.

    Returns `doc_id`, a `contaminated` flag, `n_matched` (the number of matching words within overlaps)
    and the lowest matching `item_id`. Case and punctuation are ignored. A window may extend beyond
    either text, and those positions count as substitutions: by default, items of 11 or 12 words can also
    match, but shorter or null ones never do. Duplicate items count once. Document ids and null texts
    follow the rules in `corpus`. An empty corpus returns no rows, and an empty benchmark flags nothing.

    Texts are not shuffled: only the seeds that pass a Bloom filter of the benchmark are joined.
    """
    texts = select_texts(documents)
    aggregates = count_distinct("word").alias("n_matched"), F.min("item_id").alias(
        "item_id"
    )
    matches = (
        _find_overlapping_words(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(*aggregates)
    )
    return texts.join(matches, "doc_id", "left").selectExpr(
        "doc_id",
        "n_matched IS NOT NULL AS contaminated",
        "coalesce(n_matched, 0) AS n_matched",
        "item_id",
    )
