"""Viterbi decoding for sequence labelling with a fixed penalty per label transition."""

import numpy as np

_LANE_LENGTH = 64


def best_spans(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the Viterbi path.

    ``scores`` is an integer matrix with one row per label and one column per item. Sequences are
    concatenated and begin at ``sequence_starts``; spans never cross a sequence boundary. Ties are
    broken by fewer transitions, then by the lower label.
    """
    num_items = scores.shape[1]
    penalties = np.full(num_items, penalty, np.int32)
    penalties[sequence_starts] = 0
    path_scores = _relative_path_scores(scores, penalties)

    is_span_start = np.ones(scores.shape, bool)
    is_span_start[:, 1:] = path_scores[:, :-1] < -penalty
    is_span_start[:, sequence_starts] = True
    starts_by_label = [np.flatnonzero(row) for row in is_span_start]

    starts, labels, end = [], [], num_items
    while end:
        label = path_scores[:, end - 1].argmax()
        end = starts_by_label[label][starts_by_label[label].searchsorted(end) - 1]
        starts.append(end)
        labels.append(label)
    return np.array(starts[::-1], np.int64), np.array(labels[::-1], np.int64)


def _relative_path_scores(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and item, relative to that item's maximum.

    Items are split into lanes that are processed in parallel from a guessed initial state. A lane
    is recomputed until its initial state matches the previous lane's final state, so the result is
    exact. The effect of the initial state fades quickly, so two or three passes usually suffice.
    """
    num_labels, num_items = scores.shape
    num_lanes = -(-num_items // _LANE_LENGTH)
    padding = -num_items % _LANE_LENGTH
    emissions = (
        np.pad(scores, ((0, 0), (0, padding)))
        .reshape(num_labels, num_lanes, _LANE_LENGTH)
        .transpose(2, 0, 1)
    )
    transition_scores = (
        -np.pad(penalties, (0, padding)).reshape(num_lanes, _LANE_LENGTH).T
    )
    path_scores = np.empty(emissions.shape, np.int32)
    initial_states = np.zeros((num_labels, num_lanes), np.int32)
    pending_lanes = np.arange(num_lanes)
    while len(pending_lanes):
        state = initial_states.take(pending_lanes, 1)
        lane_scores = np.ascontiguousarray(emissions.take(pending_lanes, 2))
        for step_scores, transition in zip(
            lane_scores, transition_scores.take(pending_lanes, 1)
        ):
            step_scores += np.maximum(state, transition)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, pending_lanes] = lane_scores
        boundary_states = np.maximum(path_scores[-1, :, :-1], transition_scores[0, 1:])
        pending_lanes = (
            np.flatnonzero((boundary_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = boundary_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, num_lanes * _LANE_LENGTH)[
        :, :num_items
    ]
