"""Choose how many documents of each length to select to fill a token budget."""

import numpy as np

# Token counts reserved for the dynamic programming step. A larger reserve is tried if a smaller one misses the budget.
RESERVES = (1 << 12, 1 << 16, 1 << 20)


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each length to select so that their total is closest to ``budget``.

    There are ``counts[i]`` documents of length ``lengths[i]``. Lengths must be positive and distinct.

    Most of the budget is allocated proportionally, which preserves the length distribution. A bounded knapsack fits the
    remainder. The result is optimal for budgets up to the largest of the :data:`RESERVES`.
    """
    if not len(lengths):
        return counts
    length_gcd = int(np.gcd.reduce(lengths))
    error_lower_bound = min(budget % length_gcd, -budget % length_gcd)
    attempts = []
    for reserve in RESERVES:
        allocation = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        allocation += solve_bounded_subset_sum(
            lengths, counts - allocation, budget - int(allocation @ lengths)
        )
        error = abs(int(allocation @ lengths) - budget)
        attempts.append((error, allocation))
        if error == error_lower_bound or reserve >= budget:
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]


def solve_bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int
) -> np.ndarray:
    """Select at most ``counts[i]`` of each length so the sum is closest to ``target``. Ties go to the smaller sum.

    Each count is split into bundles of 1, 2, 4, ... documents, which can combine to form any smaller count. For each
    sum up to twice the target, the dynamic programming table records the first bundle that reached it.
    """
    max_sum = 2 * target
    bundles = [
        (length_index, n_docs)
        for length_index in np.flatnonzero(lengths <= max_sum)
        for n_docs in _split_into_powers_of_two(
            int(min(counts[length_index], max_sum // lengths[length_index]))
        )
    ]
    # Randomize the order so that the first exact fit isn't biased towards short or long documents.
    bundles = [bundles[i] for i in np.random.RandomState(0).permutation(len(bundles))]
    reachable = np.zeros(max_sum + 1, bool)
    backpointers = np.zeros(max_sum + 1, np.int32)
    reachable[0] = True
    for bundle_index, (length_index, n_docs) in enumerate(bundles):
        if reachable[target]:
            break
        n_tokens = n_docs * lengths[length_index]
        new_sums = (
            np.flatnonzero(reachable[:-n_tokens] > reachable[n_tokens:]) + n_tokens
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - target))]
    allocation = np.zeros_like(counts)
    while remaining:
        length_index, n_docs = bundles[backpointers[remaining]]
        allocation[length_index] += n_docs
        remaining -= n_docs * lengths[length_index]
    return allocation


def _split_into_powers_of_two(count: int) -> list[int]:
    powers = [1 << bit for bit in range(count.bit_length() - 1)]
    return [*powers, count - sum(powers)] if count else []


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying rounding error over to shorter lengths."""
    allocation = np.zeros_like(counts)
    total_tokens = int(counts @ lengths)
    cumulative_tokens = allocated_tokens = 0
    for length_index in np.argsort(-lengths):
        length = int(lengths[length_index])
        count = int(counts[length_index])
        cumulative_tokens += length * count
        quota = budget * cumulative_tokens // total_tokens - allocated_tokens
        allocation[length_index] = max(
            min(
                (quota + length // 2) // length,
                (budget - allocated_tokens) // length,
                count,
            ),
            0,
        )
        allocated_tokens += int(allocation[length_index]) * length
    return allocation
