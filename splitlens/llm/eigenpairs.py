"""Leading eigenpairs of a symmetric matrix known only by its products.

Jacobi-Davidson: the best approximations within a small subspace are improved by
solving a correction equation for each with a few steps of MINRES. All equations
advance together, so every step needs one product for all of them. A pair whose
residual is down to rounding error is locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

ROUNDING = 2.0**-52
INNER_STEPS = 3
WIDEST = 10  # columns of the subspace for each pair sought
OUTER_STEPS = 200


def divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros_like(a), where=b != 0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions, column by column, of ``product(x) = right``. A
    column whose Krylov space is exhausted stays as it is."""
    solution, older, old = (np.zeros_like(right) for _ in range(3))
    before, rest = np.zeros_like(right), right
    size = np.linalg.norm(right, axis=0)
    floor = size * ROUNDING * 8
    last, left, bar, carry = np.zeros_like(size), size.copy(), np.zeros_like(size), np.zeros_like(size)
    cos, sin = -np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        size = np.where(size > floor, size, 0)
        if not size.any():
            break
        basis = divided(rest, np.broadcast_to(size, rest.shape))
        new = product(basis) - before * divided(size, last)
        middle = np.sum(basis * new, axis=0)
        new = new - rest * divided(middle, size)
        before, rest, last, size = rest, new, size, np.linalg.norm(new, axis=0)
        # Turn the new column of the tridiagonal matrix upright.
        upper, side, corner = carry, cos * bar + sin * middle, sin * bar - cos * middle
        carry, bar = sin * size, -cos * size
        length = np.hypot(corner, size)
        cos, sin = divided(corner, length), divided(size, length)
        older, old = old, divided(basis - older * upper - old * side, np.broadcast_to(length, basis.shape))
        solution = solution + old * (cos * left)
        left = left * sin
    return solution


def orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the ``others``."""
    length = np.linalg.norm(block, axis=0)
    block = block[:, length > 0] / length[length > 0]
    for _ in range(2):
        for other in others:
            block = block - other @ (other.T @ block)
        length = np.linalg.norm(block, axis=0)
        block = block[:, length > 1e-10] / length[length > 1e-10]
        if not block.shape[1]:
            return block
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def leading_pairs(product: Product, width: int, count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as
    columns. Fewer come back where the matrix has fewer above rounding error."""
    count = min(count, width)
    most = min(width, WIDEST * count)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(seed).normal(size=(width, min(width, 2 * count))))
    image = product(space)
    for _ in range(OUTER_STEPS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max([*np.abs(ritz[:1]), *values[:1]], default=0)
        gap = image - space * ritz
        good = np.linalg.norm(gap, axis=0) <= 128 * ROUNDING * scale
        done = len(good) if good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        space, image, gap, ritz = space[:, done:], image[:, done:], gap[:, done:], ritz[done:]
        worst = np.sort(values)[::-1][count - 1] if len(values) >= count else -np.inf
        if locked.shape[1] == width or len(ritz) and ritz[0] <= worst:
            break
        # Directions for the pairs still open, free of all that is known.
        open_ = max(count - len(values), 1)
        aims, known = ritz[:open_], np.hstack([locked, space[:, :open_]])

        def outside(block: np.ndarray) -> np.ndarray:
            return block - known @ (known.T @ block)

        steps = minres(lambda block: outside(product(block) - block * aims), -outside(gap[:, :open_]), INNER_STEPS) if len(aims) else np.zeros((width, 0))
        if space.shape[1] + open_ > most:
            # Start over from the best, with products free of collected rounding.
            space = orthonormal(space[:, :2 * count], locked)
            image = product(space)
        fresh = orthonormal(steps, locked, space)
        if not fresh.shape[1]:
            fresh = orthonormal(np.random.default_rng(len(values)).normal(size=(width, open_)), locked, space)
        if fresh.shape[1]:
            space, image = np.hstack([space, fresh]), np.hstack([image, product(fresh)])
    else:
        raise ArithmeticError("the eigenpairs did not converge")
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > ROUNDING * width * max(values, default=0)]
    return values[order], locked[:, order]
