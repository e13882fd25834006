"""Remove long byte strings that occur more than once, using one small suffix index per shard.

The corpus is too large to index in one task, and indexing a subset of documents would miss repeats
in the rest, so text is partitioned by content. The *anchor* (minimizer) of a `min_length`-byte window
is the minimum hash of its shorter substrings. Consecutive windows with the same anchor form a *piece*.
Identical windows have the same anchor, so they go to the same shard, where `bwt` finds them.

Pieces with a unique anchor are never shuffled, and identical pieces are counted and indexed once.
If an anchor has too many distinct pieces, as at the ends of a common passage, they are split again
with a longer anchor. This terminates because an anchor as long as the window has few pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod, struct, xxhash64

from seatlake.llm import arrays
from seatlake.llm.bwt import substring_class_ids
from seatlake.llm.corpus import get_shuffle_partitions, store, select_texts
from seatlake.llm.repeats import choose_bucket_count, find_repeated_positions
from seatlake.operators.joins import lookup, union_all

SHARD_BYTES = 256 << 10
MAX_PIECES_PER_ANCHOR = 1024

# `doc_id` and `start` are only meaningful when `copies` is 1.
PIECES_SCHEMA = "doc_id long, start long, copies long, anchor long, text binary"
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Pieces(NamedTuple):
    """Pieces of a batch of texts, as parallel arrays. Only a `periodic` piece can contain the same window twice."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _find_pieces(texts: list[bytes], window: int, anchor_length: int) -> Pieces:
    """Group consecutive windows with the same anchor into pieces of at most `window` windows each."""
    offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    block_hashes = (
        arrays.sliding_uint64_view(b"".join([*texts, bytes(window)])) * arrays.GOLDEN
    )
    block_hashes ^= block_hashes >> 32
    hashes = arrays.window_hashes(block_hashes, anchor_length, covered=8).view(np.int64)
    anchors = arrays.sliding_window_reduce(
        hashes, window - anchor_length + 1, np.minimum
    )
    is_run_start = arrays.run_start_mask(anchors)
    # If the minimum hash is unchanged after its substring leaves the window, that substring repeats.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    )
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start[offsets] = is_run_start[start_limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    piece_counts = np.where(
        run_bounds[:-1] < start_limits[rows], -(-np.diff(run_bounds) // window), 0
    )
    rows = np.repeat(rows, piece_counts)
    first_starts = np.repeat(
        run_bounds[:-1], piece_counts
    ) + window * arrays.concat_ranges(0, piece_counts)
    last_starts = (
        np.minimum(first_starts + window, np.repeat(run_bounds[1:], piece_counts)) - 1
    )
    is_periodic = np.searchsorted(repeat_positions, last_starts) > np.searchsorted(
        repeat_positions, first_starts
    )
    return Pieces(
        rows,
        first_starts - offsets[rows],
        last_starts + window - offsets[rows],
        anchors[first_starts],
        is_periodic,
    )


def _anchor_entries(
    chunk: pa.RecordBatch, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's anchor, document id and start. Periodic pieces appear twice, as they may match themselves."""
    pieces = _find_pieces(chunk["text"].to_pylist(), window, anchor_length)
    columns = pieces.anchor, chunk["doc_id"].to_numpy()[pieces.row], pieces.start
    return tuple(np.repeat(column, 1 + pieces.periodic) for column in columns)


def _split_into_pieces(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Split texts or larger pieces and materialize the result, keeping only pieces that start at `positions`, if present."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            chunk_texts = chunk["text"].to_pylist()
            pieces = _find_pieces(chunk_texts, window, anchor_length)
            if "positions" in chunk.column_names:
                selected_keys = arrays.flatten_positions(
                    chunk["positions"], np.arange(len(chunk_texts)) << 32
                )
                is_selected = np.isin(
                    pieces.row << 32 | pieces.start, selected_keys, assume_unique=True
                )
                pieces = Pieces(*(column[is_selected] for column in pieces))
            spans = zip(pieces.row.tolist(), pieces.start.tolist(), pieces.end.tolist())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(pieces.row),
                    "start": chunk["start"].to_numpy()[pieces.row] + pieces.start,
                    "copies": chunk["copies"].take(pieces.row),
                    "anchor": pieces.anchor,
                    "text": pa.array(
                        [chunk_texts[row][start:end] for row, start, end in spans],
                        pa.binary(),
                    ),
                }
            )

    return store(texts.mapInArrow(split_batches, PIECES_SCHEMA))


def _search_shards(pieces: DataFrame, window: int, text_bytes: int) -> DataFrame:
    """Index the distinct pieces in each shard and return the repeated spans within pieces that occur only once."""

    def search_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].to_pylist()
        # A separator byte prevents spans in adjacent pieces from merging.
        offsets = arrays.sizes_to_offsets([len(text) + 1 for text in texts])
        window_counts = np.diff(offsets) - window
        starts = arrays.concat_ranges(offsets[:-1], window_counts)
        class_ids = substring_class_ids(b" ".join(texts), window)[starts]
        duplicate_starts = starts[
            (np.bincount(class_ids)[class_ids] > 1)
            & np.repeat(shard["copies"].to_numpy() == 1, window_counts)
        ]
        starts, ends = arrays.merge_spans(duplicate_starts, duplicate_starts + window)
        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["start"].to_numpy()[piece_indices] - offsets[piece_indices]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(piece_indices),
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    num_partitions = get_shuffle_partitions(pieces)
    shard_id = pmod(
        xxhash64("anchor"), lit(max(num_partitions, text_bytes // SHARD_BYTES))
    )
    # Indexing costs far more than reading, so fix the partition count to stop AQE from coalescing by size.
    shards = (
        pieces.withColumn("shard", shard_id)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    return shards.applyInArrow(search_shard, "doc_id long, start long, end long")


def _find_repeated_spans(
    texts: DataFrame, window: int, max_pieces: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `doc_id`, `start` and `end` whose union covers exactly the repeated windows."""
    slack = window // 2
    entries_fn = partial(_anchor_entries, window=window, anchor_length=window - slack)
    shared_anchors = find_repeated_positions(
        texts, entries_fn, choose_bucket_count(texts)
    )
    pending_df = texts.join(shared_anchors, "doc_id").selectExpr(
        "*", "0L AS start", "1L AS copies"
    )
    while True:
        pieces = _split_into_pieces(pending_df, window, window - slack)
        piece_aggs = [
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
        ]
        distinct_pieces = store(pieces.groupBy("anchor", "text").agg(*piece_aggs))
        piece_spans = pieces.filter("copies = 1").selectExpr(
            "doc_id", "start", "start + octet_length(text) AS end"
        )
        yield piece_spans.join(
            distinct_pieces.filter("copies = 1"), ["doc_id", "start"], "left_anti"
        )

        is_skewed = expr(f"count(1) > {max_pieces} AND {slack} > 0 AS crowded")
        anchor_aggs = [
            is_skewed,
            expr("sum(octet_length(text)) AS bytes"),
            expr("min(copies) = 1 AS undecided"),
        ]
        anchor_stats = store(
            distinct_pieces.groupBy("anchor").agg(*anchor_aggs).filter("undecided")
        )
        bytes_by_skew = dict(anchor_stats.groupBy("crowded").sum("bytes").collect())
        if False in bytes_by_skew:
            non_skewed_df = lookup(
                distinct_pieces,
                anchor_stats.filter("NOT crowded"),
                "anchor",
                "left_semi",
            )
            yield store(_search_shards(non_skewed_df, window, bytes_by_skew[False]))
        if True not in bytes_by_skew:
            return
        pending_df = lookup(
            distinct_pieces, anchor_stats.filter("crowded"), "anchor", "left_semi"
        )
        slack = slack // 12


def remove_repeated_strings(
    documents: DataFrame, min_length: int = 200, max_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches use
    the original input and never cross document boundaries. Returns `doc_id`, `n_bytes`, `n_removed`,
    the maximal removed `spans` as byte offsets, and the `kept` bytes, which may contain partial characters.
    Shorter texts are unchanged. Ids and null texts follow the rules in `corpus`, and empty input
    returns no rows. `max_pieces` limits memory use per shard and does not affect the result.
    """
    if min_length < 16:
        raise ValueError("The minimum length must be at least 16 bytes.")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            chunk_texts, removed_spans = chunk["text"].to_pylist(), [
                [] for _ in range(chunk.num_rows)
            ]
            original_sizes = [len(text) for text in chunk_texts]
            for row in np.flatnonzero(chunk["spans"].is_valid()):
                starts, ends = arrays.merge_spans(
                    *map(np.asarray, chunk["spans"][row].values.flatten())
                )
                chunk_texts[row], removed_spans[row] = arrays.remove_spans(
                    chunk_texts[row], starts, ends
                ), list(zip(starts, ends))
            spans = pa.array(removed_spans, SPAN_LIST_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": original_sizes,
                    "spans": spans,
                    "kept": chunk_texts,
                }
            )

    texts = select_texts(documents)
    repeated_spans = union_all(_find_repeated_spans(texts, min_length, max_pieces))
    spans_by_document = repeated_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    cleaned_df = texts.join(spans_by_document, "doc_id", "left").mapInArrow(
        deduplicate_batches, schema
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "spans",
        "kept",
    )
