"""Binary codes for unit vectors, learned by iterative quantization (ITQ) for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (CVPR 2011), and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
ITQ_ITERATIONS = 20
MAX_ROTATIONS = 64
MAX_TABLES = 64
NUM_PROBES = 4096


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hash over the sign bits of ``(vector - centre) @ projection``.

    Each code is split into one substring per hash table. Codes with a Hamming distance below
    ``tables`` are guaranteed to collide in some table, and slightly more distant codes nearly
    always do.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each hash table."""
        key_bits = self.projection.shape[1] // self.tables
        substrings = self.bits(unit_vectors).reshape(
            len(unit_vectors), self.tables, key_bits
        )
        return substrings @ (1 << np.arange(key_bits))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Rows must be finite and non-zero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that moves centred ``points`` closest to the vertices of a hypercube.

    Starts from a random rotation, then alternates between taking signs and solving the orthogonal
    Procrustes problem.
    """
    dim = points.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dim, dim), dtype=points.dtype))[0]
    for _ in range(ITQ_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def fit_index(
    unit_vectors: np.ndarray, key_bits: int, threshold: float, recall: float
) -> HammingIndex:
    """Learn codes on half of a sample and tune the number of hash tables on the held-out half.

    Rotations of the top principal components from several random initializations are concatenated
    to get a longer code than one rotation provides. Held-out vectors are paired with synthetic
    neighbours at cosine similarity ``threshold`` using three kinds of perturbation: isotropic,
    along differences between sampled vectors, and within the principal subspace, where the whole
    perturbation affects the code. The index uses the fewest tables that reach ``recall`` for every
    kind. If no table count does, keys are shortened from ``key_bits``, ultimately falling back to a
    single bucket with perfect recall.
    """
    rng = np.random.default_rng(0)
    training = unit_vectors[::2]
    held_out = unit_vectors[len(unit_vectors) > 1 :: 2]
    centre = training.mean(axis=0)
    centred = training - centre
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -ROTATION_BITS:]
    points = (centred @ pca_axes).astype(np.float32)
    num_rotations = min(-(-MAX_TABLES * key_bits // pca_axes.shape[1]), MAX_ROTATIONS)
    projection = np.hstack(
        [pca_axes @ learn_rotation(points, rng) for _ in range(num_rotations)]
    )

    full_index = HammingIndex(centre, projection, 1)
    probes = held_out[rng.integers(len(held_out), size=NUM_PROBES)]
    perturbations = (
        rng.standard_normal(probes.shape),
        rng.choice(held_out, NUM_PROBES) - rng.choice(training, NUM_PROBES),
        rng.standard_normal((NUM_PROBES, pca_axes.shape[1])) @ pca_axes.T,
    )
    codes = np.stack(
        [
            full_index.bits(_synthesize_neighbours(probes, noise, threshold))
            for noise in perturbations
        ]
    )
    bit_matches = codes == full_index.bits(probes)
    for bits in range(min(key_bits, projection.shape[1]), 0, -1):
        num_tables = min(projection.shape[1] // bits, MAX_TABLES)
        collisions = (
            bit_matches[..., : num_tables * bits]
            .reshape(-1, NUM_PROBES, num_tables, bits)
            .all(axis=3)
        )
        meets_recall = (
            np.logical_or.accumulate(collisions, axis=2).mean(axis=1).min(axis=0)
            >= recall
        )
        if meets_recall.any():
            num_tables = int(meets_recall.argmax()) + 1
            return HammingIndex(
                centre, projection[:, : num_tables * bits].copy(), num_tables
            )
    return HammingIndex(centre, projection[:, :0], 1)


def _synthesize_neighbours(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = directions - unit_vectors * (directions * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
