"""Eigenvectors of symmetric matrices by spectral divide and conquer on polar decompositions.

The orthogonal polar factor of A - mI is the matrix sign of A about m, so half of it plus
half the identity projects onto the eigenvectors with values above m.  A basis of that
subspace and of the rest turns A into two smaller blocks, which are split in turn until
single components are left.  Polar factors come from the dynamically weighted Halley
iteration, which needs no inverse of an ill-conditioned matrix.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix that isn't singular."""
    size = len(matrix)
    now, low, one = matrix / np.linalg.norm(matrix), EPS / 2, np.eye(size)
    for _ in range(40):
        square = min(low, 1.0) ** 2
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * now, one]))
            step = (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        else:
            step = (a - b / c) * np.linalg.solve(one + c * now.T @ now, now.T).T
        following = b / c * now + step
        following = (following + following.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved, now = np.linalg.norm(following - now), following
        if moved <= np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return now


def _split(block: np.ndarray, shift: float, tolerance: float) -> tuple[np.ndarray, int] | None:
    """An orthonormal basis whose first columns span the eigenvectors above the shift, and their number; None if it fails."""
    size = len(block)
    moved = block - shift * np.eye(size)
    if not moved.any():
        return None
    above = (polar_factor(moved) + np.eye(size)) / 2
    rank = int(np.rint(np.trace(above)))
    if not 0 < rank < size:
        return None
    basis = np.random.default_rng(size).standard_normal((size, size))
    for _ in range(3):
        basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :rank], basis[:, rank:] - above @ basis[:, rank:]]))
    between = basis[:, rank:].T @ block @ basis[:, :rank]
    return (basis, rank) if np.linalg.norm(between) <= tolerance else None


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    tolerance = 100 * EPS * len(matrix) * np.linalg.norm(matrix)
    values, vectors, rng = [], [], np.random.default_rng(0)
    blocks = [(matrix, np.eye(len(matrix)))] if len(matrix) else []
    while blocks:
        block, basis = blocks.pop()
        diagonal = np.diag(block)
        # the mean lies strictly between the lowest and the highest value, so a split exists unless all are equal
        tries = [np.median(diagonal), diagonal.mean(), *rng.uniform(diagonal.min(), diagonal.max(), 20)]
        even = np.linalg.norm(block - diagonal.mean() * np.eye(len(block))) <= tolerance / 100
        found = None if even else next(filter(None, (_split(block, m, tolerance) for m in tries)), None)
        if found is None:
            values += diagonal.tolist()
            vectors += list(basis.T)
            continue
        turn, rank = found
        for part in (turn[:, :rank], turn[:, rank:]):
            inner = part.T @ block @ part
            blocks.append(((inner + inner.T) / 2, basis @ part))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).reshape(len(values), -1)[order].T
