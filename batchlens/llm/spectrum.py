"""Leading eigenvalues of a symmetric matrix by slicing its spectrum.

The pivots of an LDLᵀ factorisation have the signs of the eigenvalues, so
factoring the matrix less a shift counts the eigenvalues above that shift.
Halving intervals by these counts isolates one eigenvalue after the other;
Rayleigh quotient iteration then closes in on it, tripling the right digits
each time, and a last pair of counts certifies that it has the number sought.

The matrix is made tridiagonal first. That keeps its eigenvalues, and a count
then costs one pass over the diagonal.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: its positive LDLᵀ pivots."""
    smallest = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0) + abs(shift)) + 1e-300
    above, pivot = 0, np.inf
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        above += pivot > 0
    return above


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to ``found``."""
    def aside(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found.T @ (found @ x)
        return x / np.linalg.norm(x)

    # A start of its own for each vector: equal eigenvalues would leave nothing of a shared one.
    x = aside(np.random.default_rng(len(found)).normal(size=len(matrix)))
    best = (np.inf, shift, x)
    for turn in range(30):
        try:
            y = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            y = np.linalg.solve(matrix - (shift + noise) * np.eye(len(matrix)), x)
        x = aside(y)
        value = float(x @ matrix @ x)
        error = float(np.linalg.norm(matrix @ x - value * x))
        if error >= best[0] and best[0] <= 100 * noise:
            break
        best = min(best, (error, value, x), key=lambda b: b[0])
        # The first turns keep the shift, so that the vector settles on the nearest eigenvalue.
        shift = value if turn >= 2 else shift
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``k`` largest positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that rounding can't tell from 0 are left out. Equal ones get
    vectors at right angles to each other.
    """
    d = len(matrix)
    values, vectors = np.empty(0), np.empty((0, d))
    size = float(np.abs(matrix).sum(axis=1).max()) if d else 0.0
    noise = np.finfo(float).eps * size
    if not size:
        return values, vectors
    diagonal, beside = tridiagonal(matrix)
    # Known counts by shift; the norm bounds all eigenvalues.
    counts = {-2 * size: d, 2 * size: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(diagonal, beside, shift)
        return counts[shift]

    margin = 8 * d * noise
    for number in range(1, min(k, above(margin)) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        while True:
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low <= margin:
                value, vector = _refined(matrix, (low + high) / 2, vectors, noise)
                if above(value - margin) >= number > above(value + margin):
                    break
                if high - low <= margin:
                    raise ArithmeticError(f"eigenvalue {number} can't be told from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
