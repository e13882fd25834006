"""Find the positions in a corpus whose hash occurs more than once.

There is an entry for every few words, so one Spark row per entry would cost more than the text itself.
Instead, each task packs its entries into one binary value per hash bucket. Before the shuffle, it
resolves duplicates within its own chunk of text and emits one representative entry per hash. This
limits skew: even a hot hash sends only one entry per chunk to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatlake.llm.arrays import run_start_mask, chunks, hash_integers
from seatlake.llm.corpus import get_shuffle_partitions, store, total_text_bytes

TEXT_BYTES_PER_BUCKET = 4 << 20
# Buffer this many entries from consecutive chunks to avoid small packed values.
ENTRIES_PER_PACK = 500_000

PACKED_SCHEMA = "bucket long, settled boolean, width int, entries binary"
DOC, POSITION = -2, -1

# Maps a chunk of rows to one array per 64 bits of hash, followed by document ids and positions within documents.
EntryExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]


def choose_bucket_count(texts: DataFrame) -> int:
    """Choose enough buckets for each to fit in task memory, and at least one per shuffle partition.

    More buckets would only make the packed values smaller.
    """
    return max(
        get_shuffle_partitions(texts), total_text_bytes(texts) // TEXT_BYTES_PER_BUCKET
    )


def group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that make equal rows of `keys` adjacent, and a mask of group starts in that order."""
    order = np.argsort(keys[:, 0])
    is_group_start, *other_masks = (run_start_mask(column[order]) for column in keys.T)
    if any((mask & ~is_group_start).any() for mask in other_masks):
        order = np.lexsort(keys.T[::-1])
        is_group_start = np.logical_or.reduce(
            [run_start_mask(column[order]) for column in keys.T]
        )
    return order, is_group_start


def _resolve_local_duplicates(
    entries: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations of duplicates within `entries`, and one entry per hash from its smallest document id."""
    order, is_group_start = group_equal_keys(entries[:, :DOC])
    entries = entries.take(order, axis=0)
    group_ids = np.cumsum(is_group_start) - 1
    in_later_doc = (
        entries[:, DOC]
        > np.minimum.reduceat(entries[:, DOC], np.flatnonzero(is_group_start))[
            group_ids
        ]
    )
    first_doc_indices = np.flatnonzero(~in_later_doc)
    is_duplicate = (
        in_later_doc if spare_first else ~(is_group_start & np.roll(is_group_start, -1))
    )
    return entries[is_duplicate, DOC:], entries.take(
        first_doc_indices[run_start_mask(group_ids[first_doc_indices])], axis=0
    )


def _pack_entries(
    entries: np.ndarray, num_buckets: int, settled: bool
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, keyed on their first column: the hash, or the document id if `settled`."""
    bucket_ids = (hash_integers(entries[:, 0]) % num_buckets).astype(np.int64)
    order = np.argsort(bucket_ids)
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = (
        np.append(starts, len(order)) * entries.itemsize * entries.shape[1]
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(order, axis=0).ravel()),
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "settled": np.full(len(starts), settled),
            "width": np.full(len(starts), entries.shape[1], np.int32),
            "entries": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _unpack_entries(table: pa.Table, settled: bool) -> np.ndarray:
    table = table.filter(table["settled"].to_numpy() == settled)
    width = table["width"][0].as_py() if table.num_rows else 2
    return np.frombuffer(b"".join(table["entries"].to_pylist()), np.int64).reshape(
        -1, width
    )


def _buffer_entries(
    batches: Iterator[pa.RecordBatch], extract_entries: EntryExtractor
) -> Iterator[np.ndarray]:
    pending = []
    for chunk in chunks(batches):
        pending.append(
            np.column_stack(
                [column.astype(np.int64) for column in extract_entries(chunk)]
            )
        )
        if sum(map(len, pending)) >= ENTRIES_PER_PACK:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def find_repeated_positions(
    df: DataFrame,
    extract_entries: EntryExtractor,
    num_buckets: int,
    spare_first: bool = False,
) -> DataFrame:
    """Materialize `doc_id` and the sorted `positions` of duplicate hashes, omitting documents with none.

    With `spare_first`, a position is a duplicate only if its hash occurs in a document with a smaller id.
    """

    def combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_entries(batches, extract_entries):
            duplicates, representatives = _resolve_local_duplicates(
                entries, spare_first
            )
            yield _pack_entries(duplicates, num_buckets, settled=True)
            yield _pack_entries(representatives, num_buckets, settled=False)

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        duplicates = _unpack_entries(bucket, settled=True)
        representatives = _unpack_entries(bucket, settled=False)
        if len(representatives):
            duplicates = np.concatenate(
                [duplicates, _resolve_local_duplicates(representatives, spare_first)[0]]
            )
        return pa.Table.from_batches(
            [_pack_entries(duplicates, num_buckets, settled=True)]
        )

    def group_by_document(bucket: pa.Table) -> pa.Table:
        duplicates = _unpack_entries(bucket, settled=True)
        doc_ids, doc_indices = np.unique(duplicates[:, DOC], return_inverse=True)
        packed_keys = np.sort(doc_indices << 32 | duplicates[:, POSITION])
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        offsets = np.searchsorted(
            packed_keys >> 32, np.arange(len(doc_ids) + 1)
        ).astype(np.int32)
        return pa.table(
            {
                "doc_id": doc_ids,
                "positions": pa.ListArray.from_arrays(
                    offsets, packed_keys.astype(np.int32)
                ),
            }
        )

    duplicates_df = (
        df.mapInArrow(combine_locally, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_bucket, PACKED_SCHEMA)
    )
    return store(
        duplicates_df.groupBy("bucket").applyInArrow(
            group_by_document, "doc_id long, positions array<int>"
        )
    )
