"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of the shifted matrix tells which side of the shift each eigenvalue lies on, and
so gives the projector onto the eigenvectors above it.  The matrix is split into these two
invariant subspaces, and each part is split again until single components are left.  Polar
factors come from the dynamically weighted Halley iteration, which needs QR decompositions
only and converges in about six steps.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a symmetric matrix: the same eigenvectors, each eigenvalue replaced by its sign."""
    n = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after, change = (after + after.T) / 2, np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if 1 - low < 10 * EPS and change < np.cbrt(EPS):
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two complementary invariant subspaces, neither of them empty."""
    n, diagonal = len(matrix), np.diag(matrix)
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) / np.sqrt(n)
    # the mean always has eigenvalues on both sides; the median halves the work where it does, too
    for shift in [np.median(diagonal), *(diagonal.mean() + spread * f for f in (0, 0.01, -0.01, 0.1, -0.1, 0.3, -0.3))]:
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(projector))
        if not 0 < size < n or np.linalg.norm(projector @ projector - projector) > 1e-10:
            continue  # all on one side, or an eigenvalue at the shift itself
        start = np.random.default_rng(n).standard_normal((n, size))
        for _ in range(3):
            start, _ = np.linalg.qr(projector @ start)
        both, _ = np.linalg.qr(start, mode="complete")
        return both[:, :size], both[:, size:]
    raise ArithmeticError("no shift separates the eigenvalues")


def eigenvectors(matrix: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, in columns, in no particular order."""
    n = len(matrix)
    scale = np.linalg.norm(matrix) if scale is None else scale
    if n < 2 or np.linalg.norm(matrix - np.trace(matrix) / n * np.eye(n)) <= 4 * n * EPS * scale:
        return np.eye(n)  # equal eigenvalues: any basis will do
    parts = []
    for basis in split(matrix):
        inner = basis.T @ matrix @ basis
        parts.append(basis @ eigenvectors((inner + inner.T) / 2, scale))
    return np.hstack(parts)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors in columns) of a covariance matrix, largest first.

    Directions without variance, up to rounding, are left out.
    """
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(covariance) * EPS * max(0.0, values.max(initial=0.0)) * 10]
    return values[order], vectors[:, order]
