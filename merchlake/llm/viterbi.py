"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

BLOCK_STEPS = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span, in order, on the best path through each sequence.

    ``scores`` holds integer values, with one row per step and one column per label. Sequences start at ``offsets``.
    Ties favour the current label, then the lowest label.
    """
    if not len(scores):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    is_sequence_start = np.zeros(len(scores) + 1, bool)
    is_sequence_start[offsets] = True
    is_sequence_start = is_sequence_start[:-1]
    path_scores = _forward_pass(
        scores, np.where(is_sequence_start, 0, -penalty).astype(scores.dtype)
    )

    # A label's span starts at the latest step where its previous score trailed the best by more than the penalty.
    is_switch = (np.roll(path_scores, 1, axis=1) < -penalty) | is_sequence_start
    last_switch = np.maximum.accumulate(
        is_switch * np.arange(len(scores), dtype=np.int32), axis=1
    )
    label_by_start = np.full(len(scores), -1)
    span_ends = offsets[1:][np.diff(offsets) > 0] - 1
    while len(span_ends):
        labels = path_scores[:, span_ends].argmax(axis=0)
        span_starts = last_switch[labels, span_ends]
        label_by_start[span_starts] = labels
        span_ends = span_starts[~is_sequence_start[span_starts]] - 1
    span_starts = np.flatnonzero(label_by_start >= 0)
    return span_starts, label_by_start[span_starts]


def _forward_pass(scores: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each label and step, relative to the best score at that step.

    Label switching bounds the relative scores, so the recurrence quickly becomes independent of its initial state.
    Blocks of steps can therefore run in parallel from speculative initial scores. Each block is recomputed until its
    initial scores match the previous block's final scores (Maleki et al., PPoPP 2014).
    """
    n_steps, n_labels = scores.shape
    padding = -n_steps % BLOCK_STEPS
    scores = np.pad(scores, ((0, padding), (0, 0))).reshape(-1, BLOCK_STEPS, n_labels)
    lower_bounds = np.pad(lower_bounds, (0, padding)).reshape(-1, BLOCK_STEPS)
    path_scores = np.empty((n_labels, len(scores), BLOCK_STEPS), scores.dtype)
    initial_scores = np.zeros((n_labels, len(scores)), scores.dtype)

    stale_blocks = np.arange(len(scores))
    while len(stale_blocks):
        rows = np.ascontiguousarray(scores[stale_blocks].transpose(1, 2, 0))
        prev_row = initial_scores[:, stale_blocks]
        for row, lower_bound in zip(rows, lower_bounds[stale_blocks].T):
            row += np.maximum(prev_row, lower_bound)
            row -= row.max(axis=0)
            prev_row = row
        path_scores[:, stale_blocks] = rows.transpose(1, 2, 0)
        stale_blocks = 1 + np.flatnonzero(
            (path_scores[:, :-1, -1] != initial_scores[:, 1:]).any(axis=0)
        )
        initial_scores[:, stale_blocks] = path_scores[:, stale_blocks - 1, -1]
    return path_scores.reshape(n_labels, -1)[:, :n_steps]
