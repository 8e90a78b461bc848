"""BagMinHash (Ertl, 2018): signatures for estimating weighted Jaccard similarity.

Weights are integers. Every element has a rate-1 Poisson process for each weight level 1, 2, 3, ...,
and a bag includes the levels up to its weight for that element. Each point is assigned to a random
signature component, which stores the minimum arrival time. Two bags collide in a component if and
only if the earliest point of their union belongs to both, which has probability sum(min) /
sum(max).

To avoid enumerating levels, a range of levels is treated as one process with the sum of their rates
and is bisected only if it has a point within the time horizon. All draws are seeded by the element
and the range, so the points are consistent across bags.
"""

from __future__ import annotations

import numpy as np

from labelmill.llm.arrays import (
    random_bits,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)

# A draw's low bits select a component or subrange; the remaining bits give the interarrival time.
_LEVEL_CHOICE_BITS = 20


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of length ``size`` for each non-empty bag of weighted element hashes."""
    bag_ids = parent_indices(offsets)
    min_times = np.full((len(offsets) - 1, size), np.inf)
    # By this time most bags have a point in every component, so later points have no effect.
    horizon = size * (np.log(size) + 2.5) / list_sums(weights, offsets)
    while len(bag_ids):
        _update_min_points(
            min_times,
            horizon,
            *_levels_before_horizon(bag_ids, elements, weights, horizon),
        )
        is_incomplete = np.isinf(min_times).any(axis=1)[bag_ids]
        bag_ids = bag_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        horizon *= 2
    return min_times.view(np.uint64)


def _sample_exponential(draws: np.ndarray) -> np.ndarray:
    uniform = ((draws >> _LEVEL_CHOICE_BITS).view(np.int64) + 0.5) * 2.0 ** (
        _LEVEL_CHOICE_BITS - 64
    )
    return -np.log(uniform)


def _levels_before_horizon(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the bag id, seed and first arrival time of each included level within the horizon."""

    def derive_seed(
        indices: np.ndarray, low: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        return random_bits(elements[indices], 2 * low + width)

    # The root ranges are (0, 1], (1, 2], (2, 4], (4, 8] and so on, until they cover the weight.
    root_offsets = lengths_to_offsets(np.frexp(weights - 1)[1] + 1)
    indices, low = parent_indices(root_offsets), (1 << local_indices(root_offsets)) >> 1
    width = np.maximum(low, 1)
    time = _sample_exponential(derive_seed(indices, low, width)) / width

    leaves = []
    while len(indices):
        active = np.flatnonzero(
            (low < weights[indices]) & (time <= horizon[bag_ids[indices]])
        )
        indices, low, width, time = (
            values[active] for values in (indices, low, width, time)
        )
        seed, is_range = derive_seed(indices, low, width), width > 1
        leaves.append([values[~is_range] for values in (bag_ids[indices], seed, time)])

        # One half inherits the range's point. The other half's process starts from that time.
        indices, low, half_width, time = (
            values[is_range] for values in (indices, low, width // 2, time)
        )
        shift = half_width * (seed[is_range] & 1).astype(np.int64)
        sibling_low = low + half_width - shift
        sibling_time = (
            time
            + _sample_exponential(derive_seed(indices, sibling_low, half_width))
            / half_width
        )
        indices, width = np.tile(indices, 2), np.tile(half_width, 2)
        low, time = np.append(low + shift, sibling_low), np.append(time, sibling_time)
    return list(map(np.concatenate, zip(*leaves)))


def _update_min_points(
    min_times: np.ndarray,
    horizon: np.ndarray,
    bag_ids: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
) -> None:
    """Update ``min_times`` with all points up to the horizon, doubling the batch size each step."""
    size, batch_size = min_times.shape[1], 1
    while len(bag_ids):
        draws = random_bits(seed, np.arange(batch_size, 2 * batch_size)[:, None])
        times = np.cumsum(np.vstack([time, _sample_exponential(draws)]), axis=0)
        components = (
            draws.view(np.int64) & (2**_LEVEL_CHOICE_BITS - 1)
        ) * size >> _LEVEL_CHOICE_BITS
        within_horizon = times <= horizon[bag_ids]
        points = np.where(within_horizon[:-1], times[:-1], np.inf)
        np.minimum.at(
            min_times.ravel(), (bag_ids * size + components).ravel(), points.ravel()
        )
        active = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active]
        seed = seed[active]
        time = times[-1][active]
        batch_size = 2 * batch_size
