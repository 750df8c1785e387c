"""Tests for embedding near-duplicate detection against all-pairs cosine similarity."""

import numpy as np
import pytest

from fleetmart.llm.binary_codes import fit_index, learn_rotation, normalize_vectors
from fleetmart.llm.similar_vectors import similar_vector_groups
from tests.llm.corpus import sorted_rows, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def compute_vector_groups(spark, rows, **options):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    return similar_vector_groups(with_conflicting_columns(vectors_df), **options)


def brute_force_vector_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


def make_high_dimensional_pairs(n_pairs, n_perturbed_dims):
    """Return vector pairs just above the cosine threshold, in 768 dimensions of decreasing variance."""
    rng = np.random.default_rng(0)
    scales = np.arange(1, 769) ** -0.5
    unit_vectors = normalize_vectors(rng.standard_normal((n_pairs, 768)) * scales)
    noise = (
        rng.standard_normal(unit_vectors.shape)
        * scales
        * (np.arange(768) < n_perturbed_dims)
    )
    noise = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return unit_vectors, 0.9801 * unit_vectors + np.sqrt(1 - 0.9801**2) * noise


@pytest.mark.parametrize("offset", [0, 1])
def test_links_have_no_false_positives_and_high_recall(
    spark, monkeypatch, eager_salting, offset
):
    monkeypatch.setattr("fleetmart.llm.similar_vectors.BLOCK_POINTS", 40)
    rng = np.random.default_rng(offset)
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(1, 500, 1200)])
    centroids = normalize_vectors(rng.standard_normal((500, 64)) + offset)
    vectors = centroids[cluster_ids] + 0.0175 * rng.standard_normal(
        (len(cluster_ids), 64)
    )
    vectors[100:150] = vectors[0]
    labels = (rng.random(len(cluster_ids)) < 0.2).astype(int)
    rows = list(
        zip(range(len(cluster_ids)), vectors.tolist(), labels.tolist(), strict=True)
    )

    result = (
        compute_vector_groups(spark, rows, sample_rows=600).orderBy("vec_id").toPandas()
    )

    n_links, component_ids = brute_force_vector_groups(vectors, labels)
    assert (result.n_links <= n_links).all()
    assert result.n_links.sum() >= 0.99 * n_links.sum()
    assert result.n_links[300:].sum() >= 0.99 * n_links[300:].sum()
    assert (component_ids[result.component_id] == component_ids).all()
    assert (result.component_id == component_ids).mean() >= 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INFINITY]]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    singletons.append((None, [1.0, 0.0], 1))
    duplicates = [
        (30, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (31, [1.0, 0.0], 1),
        (32, [1e300, 1.0], 1),
    ]
    assert sorted_rows(
        compute_vector_groups(spark, singletons + duplicates)
    ) == sorted_rows(
        [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates]
    )


def test_links_vectors_wider_than_index_in_mixed_dimension_input(spark):
    rng, rows, expected = np.random.default_rng(0), [], []
    for n_dims, n_pairs in [(16, 100), (3000, 150), (100_000, 1)]:
        centroids = np.repeat(rng.standard_normal((n_pairs, n_dims)), 2, axis=0)
        vectors = centroids + 0.14 * rng.standard_normal(centroids.shape)
        expected.extend(brute_force_vector_groups(vectors, np.zeros(len(vectors)))[0])
        rows += [
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(vectors.tolist(), len(rows))
        ]

    result = compute_vector_groups(spark, rows).orderBy("vec_id").toPandas()

    assert (result.n_links <= expected).all()
    assert result.n_links.sum() >= 0.99 * sum(expected) > 300
    assert list(result.n_links[-2:]) == [1, 1]


def test_links_high_dimensional_vectors_that_differ_along_principal_axes(spark):
    vectors = np.vstack(make_high_dimensional_pairs(1000, 768))
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]

    result = compute_vector_groups(spark, rows).orderBy("vec_id").toPandas()

    n_links, _ = brute_force_vector_groups(vectors, np.zeros(len(vectors)))
    assert (result.n_links <= n_links).all()
    assert result.n_links.sum() >= 0.997 * n_links.sum() > 1900


@pytest.mark.parametrize(("key_bits", "moved_axes"), [(15, 768), (28, 768), (28, 32)])
def test_recall_holds_for_long_keys_and_few_perturbed_dimensions(key_bits, moved_axes):
    unit_vectors, neighbors = make_high_dimensional_pairs(10_000, moved_axes)
    index = fit_index(unit_vectors[:4096], key_bits, 0.98, 0.999)
    assert (index.keys(unit_vectors) == index.keys(neighbors)).any(
        axis=1
    ).mean() >= 0.997


def test_empty_input_returns_no_rows(spark):
    assert compute_vector_groups(spark, []).count() == 0


def test_rotation_reduces_quantization_error_and_codes_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()

    unit_vectors = normalize_vectors(points + 2)
    assert fit_index(unit_vectors, 12, 0.98, 0.99).bits(unit_vectors).mean(
        axis=0
    ) == pytest.approx(0.5, abs=0.1)
