"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections. How many eigenvalues
lie below a number follows from the signs of a Sturm sequence, so bisection
finds the largest ones alone. Inverse iteration gives their vectors; those of
eigenvalues close to each other are kept at right angles as they form.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with ``q.T @ matrix @ q`` tridiagonal and q orthogonal."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
            q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each ``x``."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - x
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - x - e * e / pivot
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, each to the last digits."""
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    wanted = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    while True:
        middle = low + (high - low) / 2
        if not ((middle > low) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_pairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit
    eigenvectors as columns (all, if the matrix has fewer)."""
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = leading_values(diagonal, off, k)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size, found = np.abs(whole).sum(1).max(), np.random.default_rng(7).normal(size=(len(matrix), k))
    for i, value in enumerate(values):
        # A shift of a few roundings keeps the system solvable and equal eigenvalues apart.
        shifted = whole - (value + (i + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(matrix))
        close = [j for j in range(i) if values[j] - value < 1e-3 * size]
        for _ in range(5):
            v = np.linalg.solve(shifted, found[:, i])
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= found[:, close] @ (found[:, close].T @ v)
                v /= np.linalg.norm(v)
            found[:, i] = v
    return values * scale, q @ found
