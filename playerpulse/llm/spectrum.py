"""The largest eigenvalues of a symmetric matrix and their vectors, by contour
integration, with proof that none is missed."""

from __future__ import annotations

import numpy as np

# Points of the half circle at which shifted systems are solved.
POINTS = 8
# Residual, relative to the largest eigenvalue, at which vectors are exact.
EXACT = 1e-13


def count_above(matrix: np.ndarray, level: float) -> int:
    """How many eigenvalues are greater than ``level``.

    By the law of inertia these are the positive pivots of the matrix less
    ``level``.  A pivot is the largest element left; one beside the diagonal
    takes two rows at once, which have one positive and one negative eigenvalue.
    """
    rest, count = matrix - level * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        at = int(np.argmax(np.diag(sizes)))
        i, j = divmod(int(np.argmax(sizes)), len(rest))
        if sizes[i, j] == 0:
            break
        pivot = [at] if sizes[at, at] >= 0.64 * sizes[i, j] else [i, j]
        count += int(rest[at, at] > 0) if len(pivot) == 1 else 1
        left = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
        rest = (rest + rest.T) / 2
    return count


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """Bounds around at least the ``wanted`` largest eigenvalues, and how many
    there are.  More than that are inside only if they can hardly be parted."""
    top = float(np.abs(matrix).sum(axis=1).max())
    low, above = 0.0, 1.001 * top
    for _ in range(12):
        middle = (low + above) / 2
        low, above = (middle, above) if count_above(matrix, middle) else (low, middle)
    above += 1e-6 * top
    low, high, inside = -1e-3 * top, above, len(matrix)
    while inside > wanted and high - low > 1e-12 * top:
        middle = (low + high) / 2
        if (count := count_above(matrix, middle)) >= wanted:
            low, inside = middle, count
        else:
            high = middle
    return low, above, inside


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semi-definite matrix,
    falling, and their unit vectors as columns.

    A random block of vectors is projected onto the eigenvalues of an interval
    by solving with the matrix shifted to points on a circle around it.  The
    projected block then gives approximate pairs, and this repeats until they
    are exact and as many as inertia counts in the interval.
    """
    n, wanted = len(matrix), min(wanted, len(matrix))
    if not wanted or not np.abs(matrix).max():
        return np.zeros(wanted), np.eye(n)[:, :wanted]
    low, high, inside = _interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    size = min(n, inside + max(8, inside // 2))
    block = np.random.default_rng(1).standard_normal((n, size))
    while True:
        for _ in range(50):
            block = sum(
                weight * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(n) - matrix, block)).real
                for weight, turn in zip(weights, turns)
            )
            basis = np.linalg.qr(block)[0]
            values, parts = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ parts
            found = np.flatnonzero((values > low) & (values < high))[::-1]
            off = np.linalg.norm(matrix @ block[:, found] - block[:, found] * values[found], axis=0)
            if len(found) == inside and off.max() <= EXACT * high * np.sqrt(n):
                return values[found[:wanted]], block[:, found[:wanted]]
        if size == n:
            raise ArithmeticError("the eigenvalues do not settle")
        size = min(n, 2 * size)
        block = np.random.default_rng(size).standard_normal((n, size))
