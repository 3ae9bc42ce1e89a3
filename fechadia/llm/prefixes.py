"""Prefix filtering with k-wise signatures: any two similar sets share at least one signature.

See Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are sorted by
ascending frequency and grouped into frequency classes. A rare token is a signature by itself.
Signatures in class k are combinations of k tokens, which are far more selective than single tokens.

A set that shares no combination from n tokens of class k is missing at least n - k + 1 of them.
This count is their coverage. The prefix is extended until its total coverage exceeds the number of
tokens a similar set can be missing.
"""

import numpy as np

from fechadia.llm.hashing import positions_within_groups, run_lengths

# Tokens in up to 16 sets are class 1, those in up to 1,024 are class 2, and the rest are class 3.
CLASS_LIMITS = (16, 1024)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold_percent: int,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> np.ndarray:
    """Return a set's prefix signatures for a Jaccard similarity of at least ``threshold_percent``.

    ``tokens`` contains only tokens shared with other sets, sorted by ``frequencies`` and then by
    value. ``set_size`` also counts the tokens unique to this set. Those are the rarest, so they
    occupy the start of the prefix and need no signatures.
    """
    overlap = min_overlap(set_size, threshold_percent)
    classes = 1 + np.searchsorted(class_limits, frequencies)
    # A pair is matched using the cell count of its smaller set, which has at least `overlap` tokens.
    min_bits, max_bits = (
        _cell_bits(n, threshold_percent, len(class_limits) + 1)
        for n in (overlap, set_size)
    )
    signatures = [
        _combination_signatures(
            tokens, classes, len(tokens) - overlap + 1, cells=(1 << bits) >> 1
        )
        for bits in range(min_bits, max_bits + 1)
    ]
    return np.concatenate(signatures)


def min_overlap(set_size: int, threshold_percent: int) -> int:
    return -(-set_size * threshold_percent // 100)


def _cell_bits(set_size: int, threshold_percent: int, n_classes: int) -> int:
    """Return the bit length of the number of hash cells each class is partitioned into.

    Larger sets get more cells, and combinations are formed only within a cell, which keeps their
    number linear in the set size. The first k - 1 tokens of each cell add no coverage, so the cell
    count is capped to keep those tokens to at most half of the minimum overlap.
    """
    return (
        (min_overlap(set_size, threshold_percent) - 1)
        // max(n_classes * (n_classes - 1), 1)
    ).bit_length()


def _combination_signatures(
    tokens: np.ndarray, classes: np.ndarray, min_coverage: int, cells: int
) -> np.ndarray:
    if min_coverage <= 0:
        return tokens[:0]
    if not cells or classes[min_coverage - 1] == 1:
        return tokens[:min_coverage] + cells

    cell_ids = classes * cells + tokens % cells
    cell_order = np.argsort(cell_ids, kind="stable")
    rank_in_cell = positions_within_groups(run_lengths(cell_ids[cell_order]))
    covering_indices = np.sort(cell_order[rank_in_cell >= classes[cell_order] - 1])
    in_prefix = cell_order <= covering_indices[min_coverage - 1]
    prefix_indices = cell_order[in_prefix]
    rank_in_cell = rank_in_cell[in_prefix]
    tokens = tokens[prefix_indices]
    classes = classes[prefix_indices]

    # Extend each combination with every preceding token in its cell; use token sums as signatures.
    last_indices = np.arange(len(tokens))
    sums = tokens + cells
    signatures = []
    for k in range(1, classes.max() + 1):
        is_complete = classes[last_indices] == k
        signatures.append(sums[is_complete])
        n_extensions = np.where(is_complete, 0, rank_in_cell[last_indices])
        last_indices = (
            np.repeat(last_indices, n_extensions)
            - 1
            - positions_within_groups(n_extensions)
        )
        sums = np.repeat(sums, n_extensions) + tokens[last_indices]
    return np.concatenate(signatures)
