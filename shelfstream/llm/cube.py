"""The cube method of balanced sampling (Deville and Tillé 2004).

Each unit has an inclusion probability and a row of auxiliary (balancing) variables, `aux_vars`. The flight phase runs a
random walk on the probabilities that preserves their expected values and the totals `probabilities @ aux_vars`, until
nearly all are 0 or 1. The landing phase rounds the remaining few.
"""

import numpy as np

_TOLERANCE = 1e-9

# A unit with more than this share of the undecided total is too heavy to balance within a group of adjacent units.
_HEAVY_SHARE = 0.02

_RAKING_SWEEPS = 50


def find_undecided(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def _null_directions(aux_vars: np.ndarray) -> np.ndarray:
    """Return a null-space direction, which preserves all totals, for each group of (constraints + 1) units."""
    scaled = aux_vars / np.maximum(
        np.abs(aux_vars).max(axis=1, keepdims=True), _TOLERANCE
    )
    return np.linalg.qr(scaled, mode="complete").Q[:, :, -1]


def _pivot_direction(probabilities: np.ndarray, aux_vars: np.ndarray) -> np.ndarray:
    """Return the null-space direction that moves the first unit with the smallest adjustment to the others."""
    std_devs = np.sqrt(probabilities * (1 - probabilities))
    basis = np.linalg.qr(aux_vars * std_devs[:, None]).Q
    direction = -basis @ basis[0]
    direction[0] += 1
    return direction * std_devs


def _max_step_sizes(probabilities: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step each group can take in its direction before a probability reaches 0 or 1."""
    gaps = np.where(directions > 0, 1 - probabilities, probabilities)
    return (gaps / np.maximum(np.abs(directions), 1e-300)).min(axis=1)


def run_flight_phase(
    probabilities: np.ndarray,
    aux_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most `max_undecided` remain, or the number of constraints if larger.

    Units should be sorted by their first auxiliary variable, descending. Adjacent units form groups that are updated
    simultaneously, and each step decides a unit per group. A heavy unit is balanced against all other undecided units,
    so that only light ones remain for the landing phase.
    """
    probabilities = probabilities.astype(np.float64)
    group_size = aux_vars.shape[1] + 1
    undecided = find_undecided(probabilities)
    while (
        num_groups := min(len(undecided) // group_size, len(undecided) - max_undecided)
    ) > 0:
        is_heavy = (
            aux_vars[undecided[0], 0] > _HEAVY_SHARE * aux_vars[undecided, 0].sum()
        )
        if (
            is_heavy
            and (
                direction := _pivot_direction(
                    probabilities[undecided], aux_vars[undecided]
                )
            )[0]
            > _TOLERANCE
        ):
            groups = undecided[None]
            directions = direction[None]
        else:
            groups = undecided[: num_groups * group_size].reshape(
                num_groups, group_size
            )
            directions = _null_directions(aux_vars[groups])
        current = probabilities[groups]
        forward = _max_step_sizes(current, directions)
        backward = _max_step_sizes(current, -directions)
        steps = np.where(
            rng.random(len(groups)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + steps[:, None] * directions
        probabilities[groups] = np.where(
            np.abs(updated - np.round(updated)) < _TOLERANCE,
            np.abs(np.round(updated)),
            updated,
        )
        undecided = undecided[find_undecided(probabilities[undecided])]
    return probabilities


def _rake_probabilities(
    candidates: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Weight candidate samples to approximate the inclusion probabilities, using iterative proportional fitting."""
    weights = np.full(len(candidates), 1 / len(candidates))
    marginals = [
        (included == 1, target)
        for included, target in zip(candidates.T, probabilities)
        if 0 < included.sum() < len(candidates)
    ]
    for included, target in marginals * _RAKING_SWEEPS:
        current = np.clip(weights @ included, _TOLERANCE, 1 - _TOLERANCE)
        # Half steps spread any residual error across units; full steps would concentrate it on the first ones.
        weights *= np.sqrt(
            np.where(included, target / current, (1 - target) / (1 - current))
        )
        weights /= weights.sum()
    return weights


def run_landing_phase(
    probabilities: np.ndarray,
    aux_vars: np.ndarray,
    slack: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round the few undecided units by enumerating all candidate samples.

    Draws from the candidates that keep each total within its `slack`, preserving the inclusion probabilities as closely
    as those candidates allow. If none qualifies, those with the smallest error are kept. Earlier constraints take
    priority over later ones.
    """
    undecided = find_undecided(probabilities)
    candidates = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    for column, max_error in zip(aux_vars[undecided].T, slack):
        errors = np.abs((candidates - probabilities[undecided]) @ column)
        candidates = candidates[errors <= max(max_error, errors.min()) + _TOLERANCE]
    rounded = probabilities.copy()
    rounded[undecided] = candidates[
        rng.choice(
            len(candidates), p=_rake_probabilities(candidates, probabilities[undecided])
        )
    ]
    return rounded
