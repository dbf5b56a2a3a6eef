"""Symmetric eigendecomposition, computed in single precision and refined in double precision.

See T. Ogita and K. Aishima, "Iterative Refinement for Symmetric Eigenvalue Decomposition", parts I
(2018) and II: "Clustered Eigenvalues" (2019). Each iteration takes four matrix products and roughly
doubles the number of correct digits.
"""

import numpy as np

# Eigenvalues that are closer than this many times their error form a cluster.
CLUSTER_WIDTH = 100
_MAX_STEPS = 20


def decompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, and the unit eigenvectors as columns.

    Signs are normalised so that each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    approx_vectors = np.linalg.eigh((matrix / scale).astype(np.float32)).eigenvectors
    values, vectors = refine(matrix / scale, approx_vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    return scale * values[order], (signs * vectors)[:, order]


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return double-precision eigenvalues and eigenvectors, given all approximate eigenvectors."""
    vectors = vectors.astype(np.float64)
    identity = np.eye(len(matrix))
    tolerance = 8 * len(matrix) * np.finfo(float).eps
    for _ in range(_MAX_STEPS):
        ortho_error = identity - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        spectral_norm = np.abs(values).max()
        error = np.linalg.norm(
            projected - np.diag(values)
        ) + spectral_norm * np.linalg.norm(ortho_error)
        if error <= tolerance * spectral_norm:
            return values, vectors

        gaps = values - values[:, None]
        min_gap = 2 * CLUSTER_WIDTH * error
        # This step can orthogonalise the vectors of clustered eigenvalues, but not separate them.
        correction = ortho_error / 2
        np.divide(
            projected + values * ortho_error,
            gaps,
            correction,
            where=np.abs(gaps) > min_gap,
        )
        vectors += vectors @ correction
        for cluster in _cluster_eigenvalues(values, min_gap):
            vectors[:, cluster] = _diagonalise_cluster(
                matrix, vectors[:, cluster], values[cluster].mean()
            )
    raise ArithmeticError("The eigenvectors are too far off to be refined")


def _cluster_eigenvalues(values: np.ndarray, min_gap: float) -> list[np.ndarray]:
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > min_gap) + 1)
    return [group for group in groups if len(group) > 1]


def _diagonalise_cluster(
    matrix: np.ndarray, basis: np.ndarray, centre: float
) -> np.ndarray:
    """Diagonalise within a cluster's subspace, shifting by its centre to widen relative gaps."""
    shifted = basis.T @ (matrix @ basis - centre * basis)
    return basis @ np.linalg.eigh((shifted + shifted.T) / 2).eigenvectors
