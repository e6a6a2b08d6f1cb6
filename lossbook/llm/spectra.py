"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without materializing the matrix.

Adding `z z'` to a diagonal matrix `D` gives eigenvalues that solve the secular equation `1 + sum(z² / (D - x)) = 0`
and interlace the entries of `D` (Bunch, Nielsen and Sorensen, 1978). Directions with negligible update weight, and
all but one direction of each repeated eigenvalue, are deflated first and excluded from the update. The update vector
is then recomputed from the roots, which keeps the eigenvectors orthogonal (Gu and Eisenstat, 1994).
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Bisection alone would narrow any bracket to adjacent doubles within this limit. About six iterations are typical.
_MAX_STEPS = 200


@dataclass
class Spectrum:
    """Running `count` and `mean`, with the scatter matrix's ascending eigenvalues and eigenvectors (columns of `axes`)."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> "Spectrum":
        return cls(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))

    def add_rows(self, rows: np.ndarray) -> None:
        """Add a batch of vectors. QR factorization reduces the centred batch to one update per dimension."""
        mean = rows.mean(axis=0)
        self._absorb(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: "Spectrum") -> None:
        """Merge another spectrum into this one, using one rank-one update per eigenpair."""
        self._absorb(other.count, other.mean, (other.axes * np.sqrt(other.values)).T)

    def _absorb(self, count: int, mean: np.ndarray, scatter_factor: np.ndarray) -> None:
        """Add a group whose scatter matrix about its own mean is `scatter_factor.T @ scatter_factor`."""
        if not count:
            return
        total_count = self.count + count
        mean_delta = mean - self.mean
        # The final update re-centres both groups on their combined mean.
        for vector in (
            *scatter_factor,
            mean_delta * np.sqrt(self.count * count / total_count),
        ):
            self.update(vector)
        self.count, self.mean = total_count, self.mean + mean_delta * (
            count / total_count
        )

    def update(self, vector: np.ndarray) -> None:
        """Apply a rank-one update, adding the outer product of `vector` with itself."""
        weights, active_indices = self._deflated(self.axes.T @ vector)
        if not len(active_indices):
            return
        poles = self.values[active_indices]
        roots, pole_root_diffs = secular_roots(poles, weights**2)
        pole_diffs = poles - poles[:, None]
        np.fill_diagonal(pole_diffs, 1)
        weights = np.copysign(
            np.sqrt(np.abs(np.prod(pole_root_diffs / pole_diffs, axis=0))), weights
        )
        rotation = weights / pole_root_diffs
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        self.values[active_indices], self.axes[:, active_indices] = (
            roots,
            self.axes[:, active_indices] @ rotation.T,
        )
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def _deflated(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deflate the update and return the remaining weights and their axis indices, all with distinct eigenvalues."""
        norm = np.linalg.norm(weights)
        tolerance = 8 * _EPSILON * max(self.values[-1], norm**2)
        active_indices = np.flatnonzero(np.abs(weights) * norm > tolerance)
        group_ends = np.flatnonzero(
            np.diff(self.values[active_indices], append=np.inf) > tolerance
        )
        group_sizes = np.diff(group_ends, prepend=-1)
        # The basis of a repeated eigenvalue is arbitrary. A Householder reflection moves all its weight to the last axis.
        for end, size in zip(group_ends[group_sizes > 1], group_sizes[group_sizes > 1]):
            group = active_indices[end - size + 1 : end + 1]
            normal = weights[group]
            weights[group[-1]] = -np.copysign(np.linalg.norm(normal), normal[-1])
            normal[-1] -= weights[group[-1]]
            self.axes[:, group] -= np.outer(
                self.axes[:, group] @ normal, normal * (2 / (normal @ normal))
            )
        return weights[active_indices[group_ends]], active_indices[group_ends]


def secular_roots(
    poles: np.ndarray, squared_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of `1 + sum(squared_weights / (poles - x))` for ascending poles, and `poles - root` for each.

    Each root is stored as an offset from its nearest pole to preserve the relative accuracy of the differences. Each step
    interpolates using only the two adjacent poles (Li, 1993), falling back to bisection if that would leave the bracket.
    """
    indices = np.arange(len(poles))
    # Append a zero-weight sentinel pole to bound the last interval.
    poles = np.append(poles, poles[-1] + 2 * squared_weights.sum())
    squared_weights = np.append(squared_weights, 0)
    half_widths = np.diff(poles) / 2
    in_lower_half = (
        squared_weights / (poles - poles[:-1, None] - half_widths[:, None])
    ).sum(axis=1) >= -1
    origins = np.where(in_lower_half, poles[:-1], poles[1:])
    shifted_poles = poles - origins[:, None]
    offsets = np.where(in_lower_half, half_widths, -half_widths)
    low = np.minimum(2 * offsets, 0)
    high = np.maximum(2 * offsets, 0)
    is_below = np.tri(len(indices), len(poles))

    for _ in range(_MAX_STEPS):
        gaps = shifted_poles - offsets[:, None]
        terms = squared_weights / gaps
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        unconverged = np.abs(residual) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        unconverged &= high - low > 4 * _EPSILON * np.abs(offsets)
        if not unconverged.any():
            return origins + offsets, gaps[:, :-1]

        slopes = terms / gaps
        gap_below = gaps[indices, indices]
        gap_above = gaps[indices, indices + 1]
        slope_below = (slopes * is_below).sum(axis=1)
        slope_above = (slopes * (1 - is_below)).sum(axis=1)
        a = residual - gap_below * slope_below - gap_above * slope_above
        b = (gap_below + gap_above) * residual - gap_below * gap_above * (
            slope_below + slope_above
        )
        c = gap_below * gap_above * residual
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            fitted = offsets + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offsets = np.where(
            unconverged,
            np.where((low < fitted) & (fitted < high), fitted, (low + high) / 2),
            offsets,
        )
    raise ArithmeticError("the secular equation did not converge")
