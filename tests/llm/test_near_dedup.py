"""Test near-duplicate grouping of SimHash fingerprints and embeddings against an all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seatlake.llm.embedding_dedup import (
    HyperplaneLSH,
    find_near_duplicate_vectors,
    choose_lsh_parameters,
)
from seatlake.llm.simhash import group_fingerprints
from tests.llm import plain
from tests.support import assert_rows, rows_of


@pytest.mark.parametrize(
    ("max_distance", "max_per_segment"), [(2, 1000), (2, 2), (3, 2)]
)
def test_fingerprint_groups_match_brute_force_with_and_without_segment_skew(
    spark, max_distance, max_per_segment
):
    rng = Random(3)
    fingerprints = (
        [rng.getrandbits(64) for _ in range(10)]
        + [rng.getrandbits(32) << 32 for _ in range(10)]
        + [0]
    )
    for _ in range(130):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    table = pa.table(
        {
            "doc_id": np.arange(len(fingerprints)),
            "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        }
    )
    groups_df = group_fingerprints(
        spark.createDataFrame(table), max_distance, max_per_segment
    )
    assert_rows(
        groups_df.drop("fingerprint"),
        plain.group_by_fingerprint(dict(enumerate(fingerprints)), max_distance).items(),
    )


def find_near_duplicates(spark, vectors, **kwargs):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    return find_near_duplicate_vectors(spark.createDataFrame(table), **kwargs)


def test_vector_groups_match_brute_force_for_dense_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 32))
    angles = 0.3 * np.arange(8)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = np.vstack(
        [
            centres,
            centres[0] + rng.normal(0, 0.1, (70, 32)),
            centres[[0] * 5 + [1] * 70],
            chain,
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = plain.find_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]
    assert_rows(find_near_duplicates(spark, vectors * 1e200, block_rows=16), expected)


def test_links_pairs_just_above_similarity_threshold_but_not_below(spark):
    cosines = np.repeat([0.9001, 0.8999], 200)[:, None]
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(400, 64, 2)))[0]
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    link_counts = dict(
        rows_of(
            find_near_duplicates(spark, np.vstack([planes[..., 0], rotated])).select(
                "vec_id", "n_links"
            )
        )
    )
    assert sum(link_counts[vec_id] for vec_id in range(200)) >= 198
    assert not any(link_counts[vec_id] for vec_id in range(200, 400))


def test_lsh_signatures_are_batch_independent_and_differ_between_tables():
    vectors = np.random.default_rng(2).uniform(-1, 1, (200, 768))
    lsh = HyperplaneLSH(bits=31, seed=0)
    batch_signatures = lsh.signatures(vectors, table=5)
    assert batch_signatures.tolist() == [
        lsh.signatures(vector[None], table=5).item() for vector in vectors
    ]
    assert not (batch_signatures == lsh.signatures(vectors, table=6)).any()


@pytest.mark.parametrize("vectors", [0, 10**4, 10**7, 10**10])
def test_lsh_parameters_meet_target_recall_at_any_scale(vectors):
    num_tables, num_bits = choose_lsh_parameters(vectors, 0.9, 0.99)
    assert 1 - (1 - (1 - np.arccos(0.9) / np.pi) ** num_bits) ** num_tables >= 0.99
    assert vectors / 2**num_bits <= 128
