"""Read and write token ids as Arrow stream files of fixed-length sequences.

Documents are concatenated in `doc_id` order, each followed by an EOS token, and packed into rows:

* `input_ids`, `attention_mask`: fixed-size lists. The mask is false for padding in a file's last row.
* `doc_ids`, `doc_starts`: ids and offsets of the documents that start in the row. The EOS id may also
  be an ordinary token, so boundaries are never inferred from it.

Each task attempt writes to a unique filename, and only successful attempts are listed in the manifest.
Retries and speculative execution are therefore safe, provided readers get their file list from the manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seatlake.llm.arrays import sizes_to_offsets, chunks
from seatlake.llm.corpus import (
    get_shuffle_partitions,
    store,
    total_text_bytes,
    utf8_bytes,
)
from seatlake.llm.encoding import TextEncoder, CachedWordEncoder, load_tokenizer
from seatlake.operators.ordered import with_preceding_aggregate
from seatlake.storage.files import Folder

MANIFEST_FILENAME = "manifest.parquet"
MANIFEST_SCHEMA = (
    "part long, path string, n_documents long, n_sequences long, n_tokens long"
)
TEXT_BYTES_PER_FILE = 64 << 20

# Document ids, per-document token counts and concatenated token ids.
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip(
            "/"
        )
    return FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


def _token_id_dtype(max_token_id: int) -> np.dtype:
    return np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")


def _rows(
    tokens: np.ndarray,
    doc_ids: np.ndarray,
    doc_starts: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    """Split tokens into fixed-length rows, zero-padding the last one."""
    padded = np.pad(tokens, (0, -len(tokens) % sequence_length))
    list_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(padded) + 1, sequence_length)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(tokens), sequence_length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, (doc_starts % sequence_length).astype(np.int32)
            ),
        }
    )


def _pack_sequences(
    encoded_batches: Iterable[EncodedBatch], sequence_length: int, token_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Pack tokens into fixed-length sequences, buffering any remainder for the next batch."""
    tokens = np.empty(0, token_dtype)
    doc_ids = np.empty(0, np.int64)
    doc_starts = np.empty(0, np.int64)
    for batch_doc_ids, token_counts, batch_tokens in encoded_batches:
        doc_starts = np.append(
            doc_starts, len(tokens) + sizes_to_offsets(token_counts)[:-1]
        )
        tokens = np.append(tokens, batch_tokens)
        doc_ids = np.append(doc_ids, batch_doc_ids)
        if flush_size := len(tokens) // sequence_length * sequence_length:
            num_docs = np.searchsorted(doc_starts, flush_size)
            yield _rows(
                tokens[:flush_size],
                doc_ids[:num_docs],
                doc_starts[:num_docs],
                sequence_length,
            )
            tokens = tokens[flush_size:]
            doc_ids = doc_ids[num_docs:]
            doc_starts = doc_starts[num_docs:] - flush_size
    if len(tokens):
        yield _rows(tokens, doc_ids, doc_starts, sequence_length)


def _write_file(
    uri: str, first: pa.RecordBatch, others: Iterable[pa.RecordBatch]
) -> dict[str, int]:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    counts = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first.schema
    ) as writer:
        for batch in chain([first], others):
            writer.write_batch(batch)
            counts["n_documents"] += len(batch["doc_ids"].values)
            counts["n_sequences"] += batch.num_rows
            counts["n_tokens"] += batch["attention_mask"].values.true_count
    return counts


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize all texts into `folder`, which must be shared by all executors, and return the manifest.

    The manifest has one row per file: `part` (its partition index), `path`, `n_documents`,
    `n_sequences`, `n_tokens` and `start` (the token count of all preceding files). Use `by_word` only with
    tokenizers that drop whitespace: the ids are the same, but a worker encodes each word only once.

    A null or empty text produces only the EOS token. Rows with a null id are dropped. Rows with duplicate
    ids are all written, ordered by text, so a data mixture can repeat documents. Other columns are ignored,
    and empty input writes no token files. Raises `FileExistsError` if `folder` already has a manifest.
    """
    spark = documents.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.names(MANIFEST_FILENAME):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = load_tokenizer(tokenizer_file, by_word)
    root = output_dir.path
    token_dtype = _token_id_dtype(max(tokenizer.get_vocab_size() - 1, eos_token_id))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode_chunk(chunk: pa.RecordBatch) -> EncodedBatch:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = (
                CachedWordEncoder if by_word else TextEncoder
            )(worker_state.value["tokenizer"])
        token_ids, offsets = worker_state.value["encoder"].encode(
            chunk["text"].to_pylist()
        )
        return (
            chunk["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(token_ids.astype(token_dtype), offsets[1:], eos_token_id),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_batches = _pack_sequences(
            map(encode_chunk, chunks(batches)), sequence_length, token_dtype
        )
        partition_id = TaskContext.get().partitionId()
        if (first_batch := next(packed_batches, None)) is not None:
            path = f"{root}/tokens-{partition_id:07d}-{uuid.uuid4().hex}.arrows"
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": partition_id,
                        "path": path,
                        **_write_file(path, first_batch, packed_batches),
                    }
                ]
            )

    texts = documents.select(
        col("doc_id").cast("long"), utf8_bytes().alias("text")
    ).filter("doc_id IS NOT NULL")
    num_partitions = max(
        get_shuffle_partitions(texts), total_text_bytes(texts) // TEXT_BYTES_PER_FILE
    )
    sorted_df = texts.repartitionByRange(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    file_stats = store(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA))
    manifest = with_preceding_aggregate(
        file_stats,
        "start",
        F.sum,
        col("n_tokens"),
        [],
        col("part"),
        expr("part DIV 4096"),
    )
    manifest.fillna({"start": 0}).write.parquet(f"{root}/{MANIFEST_FILENAME}")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of files that `write_token_files` published in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{MANIFEST_FILENAME}")


class TokenFile:
    """Random-access reader for the sequences in one file. Local and mounted files are memory-mapped."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            self.batches = list(pa.ipc.open_stream(source))
        self._bounds = sizes_to_offsets([batch.num_rows for batch in self.batches])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._bounds, index, "right") - 1
        batch = self.batches[batch_index]
        row = index - int(self._bounds[batch_index])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's id and tokens, including the EOS token."""
        doc_id, fragments = None, []
        for batch in self.batches:
            tokens = batch["input_ids"].values.to_numpy()[
                : batch["attention_mask"].values.true_count
            ]
            rows = batch["doc_starts"].value_parent_indices().to_numpy()
            offsets = batch["doc_starts"].values.to_numpy()
            continuation, *new_fragments = np.split(
                tokens, rows * batch["input_ids"].type.list_size + offsets
            )
            fragments.append(continuation)
            for next_id, fragment in zip(
                batch["doc_ids"].values.to_pylist(), new_fragments
            ):
                if doc_id is not None:
                    yield doc_id, np.concatenate(fragments)
                doc_id, fragments = next_id, [fragment]
        yield doc_id, np.concatenate(fragments)


def audit_token_files(manifest: DataFrame) -> DataFrame:
    """Read the token files and return each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids_crc32`.

    The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_stats = [
                (doc_id, len(tokens), zlib.crc32(tokens.astype("<u4")))
                for doc_id, tokens in TokenFile(entry["path"]).documents()
            ]
            doc_ids, token_counts, checksums = np.array(doc_stats, np.int64).T
            starts = entry["start"] + sizes_to_offsets(token_counts)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": token_counts,
                    "ids_crc32": checksums,
                }
            )

    files = manifest.select("path", "start").repartition(
        get_shuffle_partitions(manifest)
    )
    return files.mapInArrow(
        audit_partition, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
