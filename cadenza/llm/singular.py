"""Singular values and right singular vectors of a small square matrix, by quotient-difference steps.

Householder reflections make the matrix bidiagonal. The differential quotient-difference algorithm
with shifts (dqds) then finds all singular values to high relative accuracy, the small ones too, as
it never subtracts. A twisted factorisation of the shifted matrix, a top-down and a bottom-up
elimination joined where the pivot is smallest, gives the vector of each value in linear time.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)
#: Values closer than this, relative to their size, get vectors that are made orthogonal explicitly.
CLOSE = 1e-3


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector u and the number a such that ``x - 2 u (u.x)`` is a times the first unit vector."""
    size = float(np.linalg.norm(x))
    head = -size if x[0] > 0 else size
    u = x.copy()
    u[0] -= head
    norm = np.linalg.norm(u)
    return (u / norm, head) if norm > 0 else (np.zeros_like(x), float(x[0]))


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of ``U' M V``, and the reflections that make up V."""
    m, right = matrix.astype(np.float64), []
    size = len(m)
    diagonal, upper = np.zeros(size), np.zeros(max(size - 1, 0))
    for k in range(size):
        u, diagonal[k] = _reflector(m[k:, k])
        m[k:, k + 1:] -= 2 * np.outer(u, u @ m[k:, k + 1:])
        if k + 1 < size:
            v, upper[k] = _reflector(m[k, k + 1:])
            m[k + 1:, k + 1:] -= 2 * np.outer(m[k + 1:, k + 1:] @ v, v)
            right.append(v)
    return diagonal, upper, right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference step, or None if the shift exceeds the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        top = d + e[k]
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A number below the smallest value, from the row sums of the tridiagonal matrix."""
    a, b = np.array(q), np.array(e)
    off = np.sqrt(a[:-1] * b)
    low = a + np.append(b, 0.0) - np.append(np.sqrt(a[1:] * b), 0.0) - np.append(0.0, np.sqrt(a[1:] * b))
    other = a + np.append(0.0, b) - np.append(off, 0.0) - np.append(0.0, off)
    return max(0.0, float(low.min()), float(other.min())) * (1 - 4 * EPS)


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    scale = max(float(np.abs(diagonal).max(initial=0)), float(np.abs(upper).max(initial=0)))
    if scale == 0:
        return np.zeros(len(diagonal))
    parts = [(((diagonal / scale) ** 2).tolist(), ((upper / scale) ** 2).tolist(), 0.0)]
    found, small = [], (10 * EPS) ** 2
    while parts:
        q, e, total = parts.pop()
        while q:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= small * max(total, min(q[k], q[k + 1]))), None)
            if len(q) == 1:
                found.append(q.pop() + total)
            elif cut is not None:
                parts.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
            else:
                shift = _safe_shift(q, e)
                guess = min(q[-1], q[0]) * 0.25 if shift == 0 else shift
                after = _step(q, e, guess)
                if after is None:
                    guess = 0.0 if guess == shift else shift
                    after = _step(q, e, guess)
                if after is None:
                    guess, after = 0.0, _step(q, e, 0.0)
                (q, e), total = after, total + guess
    return np.sort(found)[::-1] * scale ** 2


class _Twisted:
    """``B'B`` less a number, factored from both ends towards the row with the smallest pivot."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        size, tiny = len(diagonal), EPS * EPS * float(np.abs(diagonal).max()) ** 2
        d, b = (diagonal ** 2).tolist(), upper.tolist()
        factor = (upper / diagonal[:-1]).tolist()
        self.down, self.up = [0.0] * size, [0.0] * size  # multipliers from above and from below
        above, below, twist = [0.0] * size, [0.0] * size, [0.0] * size
        s = -value
        for k in range(size):
            twist[k] = s
            above[k] = d[k] + s or tiny
            if k < size - 1:
                self.down[k] = d[k] * factor[k] / above[k]
                s = self.down[k] * factor[k] * s - value
        p = d[-1] - value or tiny
        twist[-1] += d[-1]
        for k in range(size - 2, -1, -1):
            below[k + 1] = b[k] * b[k] + p or tiny
            ratio = d[k] / below[k + 1]
            self.up[k] = factor[k] * ratio
            twist[k] += p * ratio
            p = p * ratio - value or tiny
        self.row = int(np.argmin(np.abs(twist)))
        self.pivots = above[:self.row] + [twist[self.row] or tiny] + below[self.row + 1:]

    def solve(self, right: np.ndarray) -> np.ndarray:
        x, row, size = right.tolist(), self.row, len(right)
        for k in range(row):
            x[k + 1] -= self.down[k] * x[k]
        for k in range(size - 1, row, -1):
            x[k - 1] -= self.up[k - 1] * x[k]
        x = [a / p for a, p in zip(x, self.pivots)]
        for k in range(row - 1, -1, -1):
            x[k] -= self.down[k] * x[k + 1]
        for k in range(row, size - 1):
            x[k + 1] -= self.up[k] * x[k]
        found = np.array(x)
        return found / np.linalg.norm(found)


def right_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the first right vectors as columns.

    There are ``count`` vectors, or fewer: values within rounding of zero have none.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_values(diagonal, upper)
    largest = float(values.max(initial=0))
    count = min(count, int((values > (4 * len(values) * EPS) ** 2 * largest).sum()))
    if not count:
        return values, np.zeros((len(values), 0))
    least = EPS * np.sqrt(largest)
    safe = np.where(np.abs(diagonal) < least, least, diagonal)
    vectors = np.zeros((len(values), count))
    near = 0  # the first of the values close to this one
    for k in range(count):
        if k and values[k - 1] - values[k] > CLOSE * values[k - 1]:
            near = k
        factored = _Twisted(safe, upper, float(values[k]))
        others = vectors[:, near:k]
        x = np.eye(len(values))[factored.row] if k == near else np.random.default_rng(k).normal(size=len(values))
        for _ in range(2 if k == near else 4):
            x = factored.solve(x)
            for _ in range(2):
                x = x - others @ (others.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for k in range(len(right) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(right[k], right[k] @ vectors[k + 1:])
    return values, vectors
