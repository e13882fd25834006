"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exists, expr, forall, lit, size

from seatlake.llm.corpus import deduplicate_by_id, get_shuffle_partitions, store
from seatlake.llm.groups import find_connected_components, with_group_aggregates
from seatlake.operators.joins import lookup, union_all

BUCKET_ROWS = 128
BLOCK_ROWS = 512
# Each LSH table shuffles the vectors once, so this many copies of them are on disk at a time.
TABLES_PER_PASS = 3
BUCKET_KEYS = ["table", "signature", "dimension"]


def choose_lsh_parameters(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the table count and signature bits that keep buckets small and reach `recall` at the threshold."""
    num_bits = min(max(4, (num_vectors // BUCKET_ROWS).bit_length()), 31)
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log(1 - recall) / math.log(miss_probability)), num_bits


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _to_scaled_doubles(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert same-dimension vectors to doubles, scaling each losslessly by a power of two so no square overflows."""
    values = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class HyperplaneLSH:
    """Numbered LSH tables of `bits` random hyperplanes each, which any task can regenerate from `seed`."""

    bits: int
    seed: int

    def signatures(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's signature in `table`, one sign bit per hyperplane. Elements must be in [-1, 1].

        Vectors and normals are quantized to integers, so their dot products are exact in float64 in any
        summation order. This makes signatures deterministic across batches and machines.
        """
        normals = np.random.default_rng([self.seed, table]).standard_normal(
            (vectors.shape[1], self.bits)
        )
        sign_bits = np.rint(vectors * 2**20) @ np.rint(normals * 2**10) > 0
        return (sign_bits @ (1 << np.arange(self.bits))).astype(np.int32)


def _assign_buckets(vectors: DataFrame, lsh: HyperplaneLSH, tables: range) -> DataFrame:
    """Emit one row per vector and LSH `table`, with the vector's `signature` in that table."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["dimension"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                values = _to_scaled_doubles(rows["embedding"])
                for table in tables:
                    table_rows = rows.append_column(
                        "table", pa.array(np.full(len(rows), table, np.int32))
                    )
                    yield table_rows.append_column(
                        "signature", pa.array(lsh.signatures(values, table))
                    )

    return vectors.mapInArrow(
        add_signatures,
        vectors.selectExpr("*", "int(NULL) AS table", "int(NULL) AS signature").schema,
    )


def _split_into_tiles(bucketed: DataFrame, block_rows: int) -> DataFrame:
    """Split large buckets into blocks and create one tile per pair of blocks. A small bucket is a single tile."""
    block_counts = bucketed.groupBy(*BUCKET_KEYS).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    blocked = lookup(
        bucketed, store(block_counts.filter("blocks > 1")), BUCKET_KEYS
    ).fillna({"blocks": 1})
    blocked = blocked.withColumn("block", expr("pmod(xxhash64(vec_id), blocks)"))
    paired = blocked.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    tile_id = expr("least(block, other) * blocks + greatest(block, other)")
    return paired.withColumns({"tile": tile_id, "inner": expr("block = other")}).drop(
        "blocks", "other"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, or -1 if isolated. `adjacency` must be symmetric."""
    roots = np.full(len(adjacency), -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _drop_earlier_links(
    adjacency: np.ndarray, vectors: np.ndarray, lsh: HyperplaneLSH, table: int
) -> None:
    """Clear, in place, the links between vectors that share a bucket in an earlier table, so each pair counts once.

    Signatures are recomputed for the linked vectors. Attaching all of them to each vector would
    make the shuffle size quadratic in the number of tables.
    """
    for earlier_table in range(table):
        rows = np.flatnonzero(adjacency.any(axis=1))
        if not len(rows):
            return
        signatures = np.zeros(len(vectors), np.int32)
        signatures[rows] = lsh.signatures(vectors[rows], earlier_table)
        adjacency[rows] &= signatures[rows, None] != signatures


def _verify_candidates(
    tiles: DataFrame, lsh: HyperplaneLSH, threshold: float
) -> DataFrame:
    """Compute exact similarities per tile, and return each linked vector's `links` count and component `root`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = _to_scaled_doubles(tile["embedding"])
        block = tile["block"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        adjacency = np.triu(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1
        )
        if not tile["inner"][0].as_py():
            adjacency &= block[:, None] != block
        adjacency |= adjacency.T
        _drop_earlier_links(adjacency, vectors, lsh, tile["table"][0].as_py())
        roots = _find_component_roots(adjacency)
        has_links = roots >= 0
        link_counts = adjacency[has_links] @ tile["copies"].to_numpy()
        return pa.table(
            {
                "first": ids[has_links],
                "links": link_counts,
                "root": ids[roots[has_links]],
            }
        )

    # This stage is CPU-bound, so fix the partition count to stop AQE from coalescing partitions by size.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles), *BUCKET_KEYS, "tile"
    )
    return repartitioned.groupBy(*BUCKET_KEYS, "tile").applyInArrow(
        verify_tile, "first long, links long, root long"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link `embedding` vectors with cosine similarity of at least `threshold`, and find their connected components.

    Returns `vec_id`, `n_links` to other vectors, `component_id` (the lowest id in the component) and
    `kept` (true for the vector with that id). No link is below the threshold. Pairs exactly at the
    threshold are found with probability `recall` at any input size, more similar pairs with higher
    probability, and identical vectors always.

    Identical vectors are hashed and compared once. Tasks emit counts and a spanning forest rather than
    pairs, and each compares at most twice `block_rows` vectors. Counting links in a dense cluster of
    distinct vectors is still quadratic, but the work is spread over many tasks. LSH tables are processed
    a few per pass, and each pass checkpoints its results and releases its shuffle files. This bounds the
    vector copies on disk regardless of the table count, and an executor failure reruns only one pass.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Rows with a null id are dropped, duplicate ids keep the vector
    that sorts last, other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("Threshold and recall must lie strictly between 0 and 1.")
    vectors = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    aggregates = {"first": (F.min, "vec_id"), "copies": (F.sum, lit(1))}
    with_group_stats = store(
        with_group_aggregates(valid_vectors, ["embedding"], "vec_id", **aggregates)
    )
    unique_vectors = (
        with_group_stats.filter("vec_id = first")
        .drop("first")
        .withColumn("dimension", size("embedding"))
    )

    num_tables, num_bits = choose_lsh_parameters(
        unique_vectors.count(), threshold, recall
    )
    lsh = HyperplaneLSH(num_bits, seed)
    passes = (
        range(num_tables)[start : start + TABLES_PER_PASS]
        for start in range(0, num_tables, TABLES_PER_PASS)
    )
    tiles_by_pass = (
        _split_into_tiles(_assign_buckets(unique_vectors, lsh, tables), block_rows)
        for tables in passes
    )
    matches = union_all(
        store(_verify_candidates(tiles, lsh, threshold)) for tiles in tiles_by_pass
    )
    components = find_connected_components(
        matches.selectExpr("first AS a", "root AS b")
    ).withColumnRenamed("node", "first")
    link_stats = (
        matches.groupBy("first")
        .agg(F.sum("links").alias("links"))
        .join(components, "first")
    )

    return (
        vectors.select("vec_id")
        .join(lookup(with_group_stats, link_stats, "first"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
            "coalesce(component_id, first, vec_id) AS component_id",
            "vec_id = coalesce(component_id, first, vec_id) AS kept",
        )
    )
