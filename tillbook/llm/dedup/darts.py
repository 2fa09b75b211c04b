"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time linear in the set size.

Each element has a weight-rank plane of pseudorandom points ("darts"), generated by hashing so that
they are the same for all sets. A dart hits a set if it lies below the element's weight in that set.
Each dart maps to one signature slot, which keeps the hit with the lowest rank. The probability that
two sets match in a slot equals their weighted Jaccard similarity.

The plane is divided into regions of doubling width, and each region into cells containing one dart
on average, so only the cells below a rank limit need to be visited.
"""

from math import exp, factorial, log

import numpy as np

from tillbook.llm.common.ragged import row_indices, concat_ranges
from tillbook.llm.common.words import mix64

# Inverse CDF table for Poisson(1): maps 16 random bits to the number of darts in a cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([exp(-1) / factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def _expand_seeds(
    seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive ``counts`` children per seed and return their parent indices, child indices and hashes."""
    parent_idx = row_indices(counts)
    child_idx = concat_ranges(0, counts)
    return parent_idx, child_idx, mix64(seeds[parent_idx] + child_idx.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of each dart below its element's weight and rank limit."""
    region_counts = np.frexp(np.ceil(weights))[1]
    element_idx, level, region_hash = _expand_seeds(mix64(elements), region_counts)
    # Region n starts at weight 2 ** n - 1, and each of its cells spans a rank interval of 2 ** -n.
    width = np.ldexp(1.0, level)
    scaled_weight = (weights[element_idx] + 1) / width - 1
    scaled_limit = rank_limits[element_idx] * width

    region_idx, cell_row, cell_hash = _expand_seeds(
        region_hash, np.ceil(scaled_limit).astype(np.int64)
    )
    cell_idx, _, dart_hash = _expand_seeds(
        cell_hash, _POISSON_DART_COUNTS[(cell_hash >> 48).view(np.int64)]
    )
    region_idx = region_idx[cell_idx]
    weight_offset, rank_offset = (
        dart_hash.astype("<u8", copy=False).view("<u4").reshape(-1, 2) / 2**32
    ).T
    scaled_rank = cell_row[cell_idx] + rank_offset
    hits = np.flatnonzero(
        (scaled_rank < scaled_limit[region_idx])
        & (weight_offset < scaled_weight[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        scaled_rank[hits] / width[region_idx],
        mix64(dart_hash[hits]),
    )


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` hashes per set of distinct, positively weighted elements.

    Empty sets get an all-zero signature.
    """
    set_sizes = np.diff(offsets)
    set_idx = row_indices(set_sizes)
    total_weights = np.bincount(set_idx, weights, len(set_sizes))
    signatures = np.zeros(len(set_sizes) * num_hashes, np.uint64)
    min_ranks = np.full(len(set_sizes) * num_hashes, np.inf)

    # This leaves about 1 in 8 sets with an empty slot; those are retried with twice as many darts.
    num_darts = num_hashes * (log(num_hashes) + 2)
    has_empty_slot = set_sizes > 0
    while has_empty_slot.any():
        pending_idx = np.flatnonzero(has_empty_slot[set_idx])
        pending_set_idx = set_idx[pending_idx]
        element_idx, rank, dart_hash = _generate_darts(
            elements[pending_idx],
            weights[pending_idx],
            num_darts / total_weights[pending_set_idx],
        )
        slot = pending_set_idx[element_idx] * num_hashes + (
            (dart_hash >> 32) * num_hashes >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, slot, rank)
        min_rank_idx = np.flatnonzero(rank == min_ranks[slot])
        signatures[slot[min_rank_idx]] = dart_hash[min_rank_idx]
        has_empty_slot &= np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        num_darts *= 2
    return signatures.reshape(-1, num_hashes)
