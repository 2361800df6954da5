"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from fieldlake.llm.words import counts_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each row's label (column index) on the path maximizing score minus switch penalties.

    Sequence i is rows ``offsets[i]:offsets[i + 1]``. Rows are packed by time step, longest sequence
    first, so each step is one contiguous slice. Ties keep the current label, or else take the first.
    """
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    row_indices = (
        offsets[length_order][concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        + steps
    )
    step_offsets = counts_to_offsets(batch_sizes).tolist()

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    relative_scores = scores[row_indices]
    for prev_start, start, end in zip(
        [None, *step_offsets], step_offsets, step_offsets[1:]
    ):
        step_scores = relative_scores[start:end]
        if prev_start is not None:
            step_scores += np.maximum(
                relative_scores[prev_start : prev_start + end - start], -penalty
            )
        step_scores -= step_scores.max(axis=1, keepdims=True)
    relative_scores[row_indices] = relative_scores.copy()

    # Backtrack: keep the current label until it falls behind the best by more than the penalty.
    positions = np.arange(len(scores), dtype=np.int32)[:, None]
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -penalty, positions, -1), axis=0
    )
    labels = np.empty(len(scores), np.int64)
    first_rows = offsets[:-1][lengths > 0]
    last_rows = offsets[1:][lengths > 0] - 1
    while len(last_rows):
        best_labels = relative_scores[last_rows].argmax(axis=1)
        starts = np.maximum(last_switch[last_rows, best_labels] + 1, first_rows)
        labels[concat_ranges(starts, last_rows - starts + 1)] = np.repeat(
            best_labels, last_rows - starts + 1
        )
        first_rows, last_rows = (
            first_rows[starts > first_rows],
            starts[starts > first_rows] - 1,
        )
    return labels
