"""Flight and landing phases of the cube method for balanced sampling (Deville and Tillé, 2004), on one batch."""

from itertools import product

import numpy as np

# The flight phase has two balancing constraints, so it leaves at most this many units undecided.
MAX_UNDECIDED_AFTER_FLIGHT = 2

# Maximum number of units whose roundings the landing phase searches exhaustively.
_LANDING_UNITS = 8

_MAX_FLIGHTS = 16

_EPSILON = 1e-9


def run_flight_phase(
    probs: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = MAX_UNDECIDED_AFTER_FLIGHT,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `max_undecided` remain fractional.

    Each probability's expectation and both expected totals are preserved. Every step moves forward or backward along
    a direction in the null space of `tokens` and `counts` until a probability reaches a bound. The direction
    maximizes the change to the largest undecided unit, which leaves small units for the landing phase.
    """
    probs = _snap_to_bounds(probs)
    undecided = np.argsort(-tokens, kind="stable")
    while len(undecided := undecided[probs[undecided] % 1 > 0]) > max_undecided:
        current = probs[undecided]
        direction = _null_space_direction(tokens[undecided], counts[undecided])
        forward_step = (
            1 / np.maximum(direction / (1 - current), -direction / current).max()
        )
        backward_step = (
            1 / np.maximum(direction / current, -direction / (1 - current)).max()
        )
        step = (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probs[undecided] = _snap_to_bounds(current + step * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Round the remaining probabilities to minimize the token error, keeping the count error below two units."""
    undecided = np.flatnonzero(probs % 1)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    token_error, count_error = (
        abs((roundings - probs[undecided]) @ values[undecided])
        for values in (tokens, counts)
    )
    sample = probs.copy()
    sample[undecided] = roundings[
        np.lexsort((count_error, token_error, count_error >= 2 * counts.max()))[0]
    ]
    return sample


def draw_balanced_sample(
    probs: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    rng: np.random.Generator,
    tolerance: float,
) -> np.ndarray:
    """Draw a balanced sample, retrying while the token error exceeds `tolerance`.

    In a small batch, the flight phase can exhaust the units needed to offset a large one. Returns the sample with
    the lowest error from at most `_MAX_FLIGHTS` attempts.
    """
    samples, errors = [], []
    while len(samples) < _MAX_FLIGHTS and min(errors, default=np.inf) > tolerance:
        samples.append(
            run_landing_phase(
                run_flight_phase(probs, tokens, counts, rng, _LANDING_UNITS),
                tokens,
                counts,
            )
        )
        errors.append(abs((samples[-1] - probs) @ tokens))
    return samples[np.argmin(errors)]


def _null_space_direction(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the first nonzero projection of a standard basis vector onto the null space of `tokens` and `counts`."""
    basis = [counts / np.linalg.norm(counts)]
    residual = tokens - (tokens @ basis[0]) * basis[0]
    if (residual_norm := np.linalg.norm(residual)) > _EPSILON * tokens[0]:
        basis.append(residual / residual_norm)
    basis_matrix = np.array(basis)
    pivot = np.argmax((basis_matrix**2).sum(axis=0) < 1 - 1e-6)
    direction = -basis_matrix[:, pivot] @ basis_matrix
    direction[pivot] += 1
    return direction


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    nearest = np.rint(probs)
    return np.where(abs(probs - nearest) < _EPSILON, nearest, probs)
