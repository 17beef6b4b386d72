"""Tests for near-duplicate embedding detection against an all-pairs NumPy reference implementation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from sortyard.llm import similar_embeddings
from sortyard.llm.quantiser import Quantiser, l2_normalize
from sortyard.llm.queries import near_duplicate_embeddings
from sortyard.llm.queries_sql import NEAR_DUPLICATE_EMBEDDINGS
from sortyard.llm.similar_embeddings import find_similar_embedding_groups
from tests.llm import plain
from tests.support.rows import collect_multiset, keyed, collect_tuples
from tests.support.stated import assert_matches_sql

_VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture
def normal():
    return lambda *shape: np.random.default_rng(shape).normal(size=shape)


def _make_vectors_at_cosine(points, directions, cosine):
    orthogonal = l2_normalize(
        directions - (directions * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _expected_clusters(vectors):
    adjacency = plain.cosine_adjacency_matrix(vectors, 0.95)
    components = plain.connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        row: (n, components[row], components[row] == row)
        for row, n in enumerate(adjacency.sum(axis=1))
    }


def test_approximate_distances_are_within_quantisation_error(normal):
    points = l2_normalize(normal(2000, 20))
    quantiser = Quantiser.fit(points, n_lists=8, threshold=0.95, recall=0.99)
    indexed = quantiser.project(points[:200])
    queries = quantiser.project(points[200:300])
    codes, errors = quantiser.encode(indexed, np.zeros(200, int))
    approx_distances = np.sqrt(quantiser.squared_distances(codes, 0, queries))
    exact_distances = np.linalg.norm(indexed[:, None] - queries, axis=2)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-4).all()
    assert errors.mean() < 0.5 * exact_distances.mean()


def test_high_recall_at_threshold_with_no_false_positives(table, normal):
    points = l2_normalize(normal(3000, 64))
    above_threshold = _make_vectors_at_cosine(points[:600], normal(600, 64), 0.9501)
    below_threshold = _make_vectors_at_cosine(points[600:900], normal(300, 64), 0.9499)
    vectors = np.concatenate([points, above_threshold, below_threshold]).astype(
        np.float32
    )
    actual = keyed(
        find_similar_embedding_groups(
            table(_VECTOR_SCHEMA, enumerate(vectors.tolist()), n_files=2)
        )
    )
    n_links = np.array([actual[row][0] for row in range(len(vectors))])
    expected_n_links = plain.cosine_adjacency_matrix(vectors, 0.95).sum(axis=1)
    assert (n_links <= expected_n_links).all()
    assert n_links.sum() >= 0.97 * expected_n_links.sum() == 0.97 * 1200


def test_link_counts_are_exact_for_skewed_cluster(table, huge, normal, monkeypatch):
    monkeypatch.setattr(similar_embeddings, "BLOCK_MEMBERS", 50)
    monkeypatch.setattr(similar_embeddings, "BLOCK_QUERIES", 70)
    points = l2_normalize(normal(500, 32))
    dense_cluster = points[0] + np.linspace(0.005, 0.04, 200)[:, None] * normal(200, 32)
    vectors = np.concatenate(
        [points, dense_cluster, dense_cluster[:30], dense_cluster[:5] * 3]
    ).astype(np.float32)
    vectors_df = table(
        _VECTOR_SCHEMA, enumerate(vectors.tolist()), n_files=3, session=huge
    )
    assert keyed(find_similar_embedding_groups(vectors_df)) == _expected_clusters(
        vectors
    )


def test_sample_embeddings_match_reference(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    assert sample["vec_id"].to_pylist() == list(range(len(sample)))
    vectors = np.array(sample["embedding"].to_pylist())
    result = near_duplicate_embeddings(spark, sample_dir).toArrow()
    assert_matches_sql(result, NEAR_DUPLICATE_EMBEDDINGS, sample_dir)
    assert keyed(result) == _expected_clusters(vectors)


def test_handles_edge_case_rows(table):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings, 100),
        (1, [1.0, 0.0]),
        (2, [3e38, 1e30]),
        (3, [1e-40, 0.0]),
        (3, [1e-40, 0.0]),
        (None, [1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0, *[0.0] * 5000]),
        (6, [1.0, *[0.001] * 5000]),
    ]
    vectors_df = table(
        f"{_VECTOR_SCHEMA}, n_links string, node int", [(*row, "x", 0) for row in rows]
    )
    assert collect_multiset(find_similar_embedding_groups(vectors_df)) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (*range(100, 112), None, 4)},
        (1, 3, 1, True): 1,
        (2, 3, 1, False): 1,
        (3, 3, 1, False): 2,
        (5, 1, 5, True): 1,
        (6, 1, 5, False): 1,
    }


def test_handles_empty_input(table):
    assert (
        collect_tuples(find_similar_embedding_groups(table(_VECTOR_SCHEMA, []))) == []
    )
