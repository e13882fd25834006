"""Detect near-duplicate documents using SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, from_json, lit

from seatlake.llm.arrays import chunks
from seatlake.llm.corpus import store, select_texts
from seatlake.llm.groups import find_connected_components, with_group_aggregates
from seatlake.operators.joins import lookup

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
MAX_PER_SEGMENT = 32


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `doc_id` and SimHash `fingerprint` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in over half of the
    shingles' XXH64 hashes. A text shorter than `shingle_words` is one shingle; one with no words hashes to 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            fingerprints = [
                _simhash(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _build_bit_masks(bit_sets: Iterable[Iterable[int]]) -> Column:
    """Build an array column with one signed 64-bit mask per set of bit positions."""
    unsigned_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    return from_json(lit(str(unsigned_masks.view(np.int64).tolist())), "array<long>")


def _explode_mask_bits(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per `bit` set in its `mask`."""
    return segments.withColumn(
        "bit", explode(_build_bit_masks([bit] for bit in range(64)))
    ).filter("bit & mask != 0")


def _signature_links(
    segments: DataFrame, lowest_bits_mask: int, max_distance: int
) -> DataFrame:
    """Self-join segments that match except for one wildcard bit, then filter on the full Hamming distance."""
    signatures = _explode_mask_bits(segments).selectExpr(
        "first", "fingerprint", "bit", "value & ~bit AS variant"
    )
    # Identical segments match on every variant, so keep only the match on their lowest bit.
    dedup_filter = f"((a.fingerprint ^ b.fingerprint) | {lowest_bits_mask}L) & bit != 0"
    distance_filter = f"a.first < b.first AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}"
    candidate_pairs = signatures.alias("a").join(
        signatures.alias("b").hint("merge"), ["bit", "variant"]
    )
    return candidate_pairs.filter(f"{distance_filter} AND {dedup_filter}").selectExpr(
        "a.first AS a", "b.first AS b"
    )


def _midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints through Hamming midpoints, avoiding an all-pairs comparison.

    Two fingerprints are within `max_distance` if and only if they share a midpoint. All fingerprints within
    half that distance of a midpoint match each other, so an edge to the one with the minimum id is enough.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = _build_bit_masks(
            bits
            for num_bits in range(radius + 1)
            for bits in combinations(range(64), num_bits)
        )
        return fingerprints.withColumn("flip", explode(flip_masks)).selectExpr(
            "first AS b", "fingerprint ^ flip AS midpoint"
        )

    min_ids = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("b").alias("a"))
    )
    return (
        expand_hamming_ball((max_distance + 1) // 2)
        .join(min_ids, "midpoint")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_per_segment: int = MAX_PER_SEGMENT,
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` reachable through fingerprints within Hamming distance `max_distance`.

    Distinct fingerprints are split into `max_distance // 2 + 1` segments, so any matching pair has a
    segment that differs by at most one bit. Segments are indexed with each bit in turn as a
    wildcard, then equi-joined. A segment value shared by more than `max_per_segment` fingerprints
    is a hot key that would make the join quadratic. Fingerprints with that value, or a value one bit
    away, are linked through their midpoints instead. Neither path loses any connections.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("The distance must lie between 0 and 4 bits.")
    exact_groups = store(
        with_group_aggregates(
            store(fingerprints), ["fingerprint"], "doc_id", first=(F.min, "doc_id")
        )
    )
    num_segments = max_distance // 2 + 1
    bit_offsets = [64 * i // num_segments for i in range(num_segments + 1)]
    masks = _build_bit_masks(range(low, high) for low, high in pairwise(bit_offsets))
    exploded_df = exact_groups.filter("doc_id = first").select(
        "first", "fingerprint", explode(masks).alias("mask")
    )
    exploded_df = exploded_df.withColumn("value", expr("fingerprint & mask"))
    segments = store(
        with_group_aggregates(
            exploded_df, ["mask", "value"], "first", holders=(F.sum, lit(1))
        )
    )
    is_skewed = col("holders") > max_per_segment
    skewed_df = segments.filter(is_skewed)
    non_skewed_df = segments.filter(~is_skewed)
    edges = _signature_links(
        non_skewed_df, sum(1 << low for low in bit_offsets[:-1]), max_distance
    )
    if not skewed_df.isEmpty():
        neighbor_keys = _explode_mask_bits(
            skewed_df.select("mask", "value").distinct()
        ).selectExpr("mask", "value ^ bit AS value")
        candidates = skewed_df.unionByName(
            non_skewed_df.join(neighbor_keys, ["mask", "value"], "left_semi")
        )
        edges = edges.union(
            _midpoint_links(
                store(candidates.select("first", "fingerprint").distinct()),
                max_distance,
            )
        )
    components = find_connected_components(edges).withColumnRenamed("node", "first")
    labeled_df = lookup(exact_groups, components, "first")
    return labeled_df.select(
        "doc_id", "fingerprint", coalesce("component_id", "first").alias("component_id")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the minimum id in its near-duplicate group.

    Texts with no words have fingerprint 0 and are matched like any other. Ids and null texts follow
    the rules in `corpus`, and empty input returns no rows.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )
