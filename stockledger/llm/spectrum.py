"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

Factoring ``A - s`` into L D L-transposed and counting the negative pivots
gives the number of eigenvalues below ``s``.  Halving the shift isolates each
leading eigenvalue in an interval of its own.  Rayleigh quotient iteration then
converges cubically, and two more counts certify that the value found has the
number it was sought for.

Counts are taken of a tridiagonal matrix with the same eigenvalues, for which a
factorization costs one pass over the diagonal and needs no pivoting.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal) of a tridiagonal matrix with the same eigenvalues, by reflections."""
    rest = np.array(matrix, float)
    for k in range(len(rest) - 2):
        column = rest[k + 1:, k]
        mirror = column.copy()
        mirror[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        rest[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ rest[k + 1:, k:])
        rest[k:, k + 1:] -= 2 * np.outer(rest[k:, k + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, -1).copy()


def values_below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie below ``shift``: its factor's negative pivots."""
    least = np.finfo(float).tiny
    below, pivot = 0, 1.0
    for value, square in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = value - square / pivot
        if abs(pivot) < least:
            pivot = least
        below += pivot < 0
    return below


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    """A unit vector along (matrix - shift)^-1 vector; a shift that hits an eigenvalue is moved a little."""
    while True:
        try:
            found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
            if np.isfinite(found).all():
                return found / np.linalg.norm(found)
        except np.linalg.LinAlgError:
            pass
        shift += 4 * np.finfo(float).eps * scale


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero, falling, and their unit vectors as rows.

    Values equal to working precision have no vectors of their own; theirs are
    orthogonal ones out of the space they share.  Each vector's largest entry is
    positive.  Values that are zero to working precision are left out.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if scale == 0:
        return np.zeros(0), np.zeros((0, size))
    close = 64 * np.finfo(float).eps * scale * max(1, size) ** 0.5
    diagonal, beside = tridiagonal(matrix)
    random = np.random.default_rng(1)
    values, vectors = [], np.zeros((0, size))

    def below(shift):
        return values_below(diagonal, beside, shift)

    # All but ``others`` eigenvalues are at least as large as the one sought.
    for others in range(size - 1, size - 1 - min(most, size - below(close)), -1):
        low, high = 0.0, values[-1] + close if values else scale + close
        while high - low > close and not (high - low < 0.01 * high and below(high) - below(low) == 1):
            middle = (low + high) / 2
            low, high = (low, middle) if below(middle) > others else (middle, high)
        value, settled = (low + high) / 2, False
        vector = random.standard_normal(size)
        for step in range(60):
            vector = _solve(matrix, value, vector, scale)
            vector -= vectors.T @ (vectors @ vector)
            vector /= np.linalg.norm(vector)
            image = matrix @ vector
            quotient = float(vector @ image)
            if settled:
                break
            settled = np.linalg.norm(image - quotient * vector) <= close
            # Steps from the middle lead into the interval; from there on the quotient is the shift.
            value = quotient if step > 1 and low <= quotient <= high else (low + high) / 2
        if not (settled and below(quotient - close) <= others < below(quotient + close)):
            raise ArithmeticError(f"eigenvalue {size - others} could not be certified")
        values.append(quotient)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors
