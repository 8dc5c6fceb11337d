"""Singular values and right singular vectors of a small square matrix, by its bidiagonal form.

Householder reflections make the matrix bidiagonal, quotient-difference sweeps with
shifts (dqds) find the squared singular values, and a twisted factorisation gives each
vector.  Sweeps only multiply, divide and add numbers of one sign, so small values come
out as accurate as large ones.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)


def reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector ``u`` for which ``x - 2 u (u.x)`` has its first entry only; None if ``x`` is zero."""
    size = np.linalg.norm(x)
    if size == 0:
        return None
    u = x.copy()
    u[0] += math.copysign(size, u[0])
    return u / np.linalg.norm(u)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of the bidiagonal form, and the rotation applied from the right."""
    a, n = matrix.copy(), len(matrix)
    right = np.eye(n)
    for j in range(n):
        if (u := reflector(a[j:, j])) is not None:
            a[j:, j:] -= 2 * np.outer(u, u @ a[j:, j:])
        if j < n - 2 and (u := reflector(a[j, j + 1:])) is not None:
            a[j:, j + 1:] -= 2 * np.outer(a[j:, j + 1:] @ u, u)
            right[:, j + 1:] -= 2 * np.outer(right[:, j + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds sweep: the same matrix less ``shift``, and a safe next shift; None if ``shift`` is too large."""
    new_q, new_e, inverse = [], [], 0.0
    d = q[0] - shift
    for i, link in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / d if d else math.inf
        new_q.append(d + link)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 1.0
        new_e.append(link * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    inverse += 1 / d if d else math.inf
    return [*new_q, d], new_e, 1 / inverse


def two(q1: float, e: float, q2: float) -> tuple[float, float]:
    """Squared singular values of a block of two, the larger one first."""
    total = q1 + e + q2
    large = (total + math.sqrt((q1 - q2) ** 2 + e * (2 * (q1 + q2) + e))) / 2
    return large, q1 * (q2 / large) if large else 0.0


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of a bidiagonal matrix, in no order."""
    found, blocks = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 2:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (10 * EPS) ** 2 * (moved + q[i + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = two(q[-2], e[-1], q[-1])[1]
            done = sweep(q, e, shift)
            if done is None:  # the last two rows promised too much: the plain sweep names a shift that is safe
                q, e, shift = sweep(q, e, 0.0)
                done = sweep(q, e, shift * (1 - 8 * EPS * len(q))) if shift else None
                shift *= 1 - 8 * EPS * len(q)
                if done is None:
                    continue
            q, e, _ = done
            moved += shift
        found += [moved + x for x in (two(q[0], e[0], q[1]) if len(q) == 2 else q)]
    return found


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, before: list[np.ndarray]) -> np.ndarray:
    """Unit right singular vector of a bidiagonal block for a squared singular value.

    The block's square, less ``value``, is factored from the top and from the bottom.
    Where the two meet with the smallest remainder, the vector starts with a one.
    It is kept at right angles to the vectors in ``before``.
    """
    n, tiny = len(diagonal), EPS ** 2 * value
    d = diagonal ** 2
    link = above / diagonal[:-1]
    down, s = np.zeros(n - 1), np.full(n, -value)
    for i in range(n - 1):
        pivot = (s[i] + d[i]) or tiny
        down[i] = d[i] * link[i] / pivot
        s[i + 1] = down[i] * link[i] * s[i] - value
    up, p = np.zeros(n - 1), np.full(n, d[-1] - value)
    for i in range(n - 2, -1, -1):
        pivot = (d[i] * link[i] ** 2 + p[i + 1]) or tiny
        up[i] = d[i] * link[i] / pivot
        p[i] = p[i + 1] * (d[i] / pivot) - value
    start = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[start] = 1
    for i in range(start - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(start, n - 1):
        z[i + 1] = -up[i] * z[i]
    z /= np.linalg.norm(z)
    if not before:
        return z
    others = np.stack(before)
    if np.abs(others @ z).max() > 1e-10:  # values so close together that the vectors mix
        pivots = np.where(np.abs(s + d) < EPS * value, EPS * value, s + d)
        z = np.cos(np.arange(n) * (len(before) + 1.0))
        for _ in range(4):
            z -= others.T @ (others @ z)
            z /= np.linalg.norm(z)
            for i in range(n - 1):
                z[i + 1] -= down[i] * z[i]
            z /= pivots
            for i in range(n - 2, -1, -1):
                z[i] -= down[i] * z[i + 1]
            z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others.T @ (others @ z)
            z /= np.linalg.norm(z)
    return z


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` squared singular values above zero, falling, their right vectors as columns, and the sum of all."""
    diagonal, above, right = bidiagonalise(matrix)
    n, size = len(diagonal), max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if size == 0:
        return np.zeros(0), np.zeros((n, 0)), 0.0
    # Entries that rounding alone can explain: a missing link splits the matrix, a missing pivot must not be zero.
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    ends = [0, *(np.flatnonzero(np.abs(above) < n * EPS * size) + 1).tolist(), n]
    values = sorted(((value, a, b) for a, b in zip(ends, ends[1:])
                     for value in squared_values(diagonal[a:b], above[a:b - 1])), reverse=True)
    kept = [v for v in values[:most] if v[0] > (n * EPS * size) ** 2]
    vectors = np.zeros((n, len(kept)))
    for i, (value, a, b) in enumerate(kept):
        near = [vectors[a:b, j] for j in range(i) if kept[j][1] == a and kept[j][0] - value < 1e-3 * kept[j][0]]
        vectors[a:b, i] = twisted_vector(diagonal[a:b], above[a:b - 1], value, near)
    return np.array([v[0] for v in kept]), right @ vectors, sum(v[0] for v in values)
