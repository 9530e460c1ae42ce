"""Multi-probe locality-sensitive hashing (LSH) for cosine similarity search.

A vector's bucket encodes the signs of its projections onto random orthogonal directions
(Charikar, STOC 2002). To reach another bucket it must cross the hyperplanes where the signs differ,
and the squared sine of the required angle is the sum of its squared projections onto their normals.
A search probes the buckets within a given radius by that distance (Lv et al., VLDB 2007). Each
vector belongs to exactly one bucket, so candidate pairs are never duplicated.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.operators.batch_scoring import to_lists, to_matrix

# The approximate probe radius is calibrated at these cosines, using this many random pairs.
_COSINE_BANDS = np.linspace(0, 1, 41)
_CALIBRATION_PAIRS = 1_000
_ROUNDING_TOLERANCE = 1e-6


def compute_hash_bits(n_vectors: int, bucket_size: int) -> int:
    """Return the number of hash bits needed for an average bucket size of at most `bucket_size`."""
    return math.ceil(math.log2(max(1, n_vectors / bucket_size)))


def assign_buckets(
    vectors: np.ndarray, bits: int | np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each vector to a bucket using the first `bits` hyperplanes (at most one per dimension)."""
    signs = _project_vectors(vectors, np.max(bits, initial=0), seed) > 0
    return signs @ (1 << np.arange(signs.shape[1])) & (np.int64(1) << bits) - 1


def get_probe_buckets(
    vectors: np.ndarray,
    bits: int | np.ndarray,
    min_cosine: float | np.ndarray,
    miss_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and buckets to probe, sorted by row index.

    A neighbour at exactly `min_cosine` is missed with probability `miss_rate`, and closer ones
    less often. A rate of 0 guarantees full recall.
    """
    squared_projections = _project_vectors(vectors, np.max(bits, initial=0)) ** 2
    cosines, bits = np.broadcast_arrays(min_cosine, bits, vectors[:, :1].ravel())[:2]
    budget = (
        np.where(cosines < 0, 1.0, 1 - np.minimum(cosines, 2) ** 2)
        + _ROUNDING_TOLERANCE
    )
    for n_bits in np.unique(bits) if miss_rate else []:
        mask = (bits == n_bits) & (cosines >= 0)
        radii = _estimate_probe_radii(vectors.shape[1], n_bits, miss_rate)
        budget[mask] = np.minimum(
            budget[mask], np.interp(cosines[mask], _COSINE_BANDS, radii)
        )
    rows = np.flatnonzero(budget >= 0)
    buckets = assign_buckets(vectors, bits)[rows]
    budget = budget[rows]
    for plane, costs in enumerate(squared_projections.T):
        can_cross = (costs[rows] <= budget) & (plane < bits[rows])
        budget = np.append(budget, (budget - costs[rows])[can_cross])
        buckets = np.append(buckets, buckets[can_cross] ^ 1 << plane)
        rows = np.append(rows, rows[can_cross])
    order = np.argsort(rows, kind="stable")
    return rows[order], buckets[order]


def bucket_column(vector_col: str, bits: Column, seed: int = 0) -> Column:
    @F.arrow_udf("bigint")
    def compute_buckets(vectors: pa.Array, row_bits: pa.Array) -> pa.Array:
        return pa.array(assign_buckets(to_matrix(vectors), row_bits.to_numpy(), seed))

    return compute_buckets(vector_col, bits)


def probe_column(
    vector_col: str, bits: Column, min_cosine: Column, miss_rate: float
) -> Column:
    """Return each row's `get_probe_buckets` as an array, which is empty if the cosine is null."""

    @F.arrow_udf("array<bigint>")
    def compute_probes(
        vectors: pa.Array, row_bits: pa.Array, cosines: pa.Array
    ) -> pa.Array:
        probe_args = row_bits.to_numpy(), cosines.to_numpy(zero_copy_only=False)
        return to_lists(
            *get_probe_buckets(to_matrix(vectors), *probe_args, miss_rate), len(vectors)
        )

    return compute_probes(vector_col, bits, min_cosine)


def _project_vectors(vectors: np.ndarray, n_planes: int, seed: int = 0) -> np.ndarray:
    dimensions = vectors.shape[1]
    planes, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return _normalize_vectors(vectors) @ planes[:, :n_planes]


def _estimate_probe_radii(dimensions: int, bits: int, miss_rate: float) -> np.ndarray:
    """Estimate the probe radius that gives a recall of `1 - miss_rate` for each cosine band."""
    queries, orthogonal = np.random.default_rng(0).standard_normal(
        (2, _CALIBRATION_PAIRS, dimensions)
    )
    queries = _normalize_vectors(queries)
    orthogonal = _normalize_vectors(
        orthogonal - queries * np.einsum("ij,ij->i", queries, orthogonal)[:, None]
    )
    queries = queries[:, :bits]
    orthogonal = orthogonal[:, :bits]
    cosines = _COSINE_BANDS[:, None, None]
    sign_flips = (
        queries * (cosines * queries + np.sqrt(1 - cosines**2) * orthogonal) < 0
    )
    return np.quantile((queries**2 * sign_flips).sum(axis=2), 1 - miss_rate, axis=1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
