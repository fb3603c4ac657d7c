"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The signs of the pivots in an LDL' factorisation of ``A - s I`` tell how many eigenvalues lie above ``s``.
Bisection with these counts isolates each leading eigenvalue, Rayleigh quotient iteration then converges to
it cubically, and two more counts just beside the result certify that it is the one looked for.
"""

from __future__ import annotations

import numpy as np

#: A pivot must reach this share of the largest entry beside it; the value bounds growth in both kinds of step.
_LEAST_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``, from the pivots of a symmetric factorisation.

    A pivot that is small beside its column gives way to a larger one or to a two-by-two block, which has
    one eigenvalue on either side of zero.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a) > 1:
        beside = np.abs(a[0])
        beside[0] = 0
        other = int(beside.argmax())
        if not beside[other]:
            above += int(a[0, 0] > 0)
            a = a[1:, 1:]
            continue
        pair = False
        if abs(a[0, 0]) < _LEAST_PIVOT * beside[other]:
            row = np.abs(a[other])
            row[other] = 0
            most = row.max()
            if abs(a[0, 0]) * most < _LEAST_PIVOT * beside[other] ** 2:
                pair = abs(a[other, other]) < _LEAST_PIVOT * most
                to = int(pair)
                a[[to, other]] = a[[other, to]]
                a[:, [to, other]] = a[:, [other, to]]
        size = 1 + pair
        above += 1 if pair else int(a[0, 0] > 0)
        side = a[size:, :size]
        a[size:, size:] -= side @ np.linalg.solve(a[:size, :size], side.T) if pair else np.outer(side, side / a[0, 0])
        a = a[size:, size:]
    return above + int(len(a) == 1 and a[0, 0] > 0)


def _without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The vector without its part along those found before, at length one."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def _rayleigh(matrix: np.ndarray, shift: float, found: list[np.ndarray], close: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration: inverse iteration whose shift, after two steps, follows the quotient."""
    n = len(matrix)
    vector = _without(np.cos(np.arange(1, n + 1) * (1.0 + len(found))), found)
    for step in range(50):
        try:
            vector = _without(np.linalg.solve(matrix - shift * np.eye(n), vector), found)
        except np.linalg.LinAlgError:
            shift += close / 8  # the shift is an eigenvalue to the last bit
            continue
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= close / 8:
            break
        shift = value if step > 1 else shift
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out, so there may be fewer.  Equal
    eigenvalues get orthogonal vectors.  Each vector's largest entry is positive.
    """
    matrix = np.asarray(matrix, float)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    close = 8 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = [], []
    for k in range(1, 1 + min(count, count_above(matrix, close) if bound else 0)):
        # The k-th eigenvalue always lies above ``low`` and not above ``high``.
        low, high, above_low, above_high = close, bound + close, len(matrix), 0
        while True:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            if above_low - above_high > 1 and high - low > close:
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, close)
            # The iteration may have run to a neighbour; then halving goes on.
            if count_above(matrix, value + close) < k <= count_above(matrix, value - close):
                break
            if high - low <= close / 1024:
                raise ArithmeticError(f"eigenvalue {k} could not be isolated")
        values.append(value)
        vectors.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))
