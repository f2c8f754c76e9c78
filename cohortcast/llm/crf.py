"""Training and decoding for semi-Markov and linear-chain conditional random fields (CRFs).

A labelling splits a token sequence into segments. Label 0 means *outside*: such a segment is one token
long and scores zero, as do transitions to and from it. This loses no generality and lets decoding skip
ordinary text at no cost. A linear chain is the special case of one token per segment.
"""

from dataclasses import dataclass

import numpy as np

from cohortcast.llm.ragged import sequence_indices, concat_ranges, run_offsets

_LOG_ZERO = -1e4
_TEXTS_PER_BATCH = 48


@dataclass(frozen=True)
class Segments:
    """Candidate segments sorted by their ``first`` token, with one row of ``features`` per feature template."""

    first: np.ndarray
    size: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Emission weights per feature and label, and label transition weights. Label ``n`` is at index ``n - 1``."""

    features: np.ndarray
    transitions: np.ndarray

    def score(self, features: np.ndarray | list[np.ndarray]) -> np.ndarray:
        total = self.features.take(features[0], axis=0)
        for row in features[1:]:
            total += self.features.take(row, axis=0)
        return total

    def hopeful(self, scores: np.ndarray) -> np.ndarray:
        """Flag labels that could outscore *outside* with best-case transitions. Optimal labellings use no others."""
        transition_gains = np.maximum(self.transitions, 0)
        return scores > -(transition_gains.max(axis=0) + transition_gains.max(axis=1))


def _log_sum_exp(values: np.ndarray) -> np.ndarray:
    max_value = values.max(axis=0)
    return max_value + np.log(np.exp(np.maximum(values - max_value, -60)).sum(axis=0))


def _backward_pass(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute backward log scores for each token, given the label that starts there or ends just before it."""
    num_tokens, max_segment_size, *state_shape = lattice.shape
    beta_start = np.empty((num_tokens, *state_shape), lattice.dtype)
    beta_end = np.full(
        (num_tokens + max_segment_size, *state_shape), _LOG_ZERO, lattice.dtype
    )
    beta_end[num_tokens] = 0
    for pos in reversed(range(num_tokens)):
        beta_start[pos] = _log_sum_exp(
            lattice[pos] + beta_end[pos + 1 : pos + 1 + max_segment_size]
        )
        beta_end[pos] = _log_sum_exp(
            beta_start[pos][:, None] + transitions.T[:, :, None]
        )
    return beta_start, beta_end


def forward_backward(
    text_ids: np.ndarray,
    first: np.ndarray,
    size: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each segment's marginal probability per label, and the expected count of each transition.

    ``first`` is relative to the start of the segment's text. All texts are padded with outside tokens at both ends.
    """
    start, end = first + 1, first + 1 + size
    num_tokens = end.max() + 1
    lattice = np.full(
        (num_tokens, size.max(), len(transitions) + 1, text_ids.max() + 1),
        _LOG_ZERO,
        scores.dtype,
    )
    lattice[:, 0, 0] = 0
    reversed_lattice = lattice.copy()
    lattice[start, size - 1, 1:, text_ids] = reversed_lattice[
        num_tokens - end, size - 1, 1:, text_ids
    ] = scores
    padded_transitions = np.pad(transitions, ((1, 0), (1, 0)))
    beta_start, beta_end = _backward_pass(lattice, padded_transitions)
    alpha_end, alpha_start = _backward_pass(reversed_lattice, padded_transitions.T)
    log_z = beta_start[0, 0]
    segment_log_probs = (
        alpha_start[num_tokens - start, 1:, text_ids]
        + scores
        + beta_end[end, 1:, text_ids]
        - log_z[text_ids, None]
    )
    transition_log_probs = (
        alpha_end[:0:-1, 1:, None]
        + transitions[:, :, None]
        + beta_start[1:, None, 1:]
        - log_z
    )
    return np.exp(np.maximum(segment_log_probs, -60)), np.exp(
        np.maximum(transition_log_probs, -60)
    ).sum(axis=(0, 3))


def fit(
    segments: Segments,
    gold: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    num_labels: int,
    epochs: int,
) -> Weights:
    """Maximise the conditional likelihood of each segment's ``gold`` label (0: not selected) with AdaGrad.

    ``offsets`` gives the first token of each text. Each text is one sequence and should be a few lines long.
    """
    seen_features = np.flatnonzero(np.bincount(segments.features.ravel()))
    compact_ids = np.zeros(num_features, np.int64)
    compact_ids[seen_features] = np.arange(len(seen_features))
    weights = Weights(
        np.zeros((len(seen_features), num_labels), np.float32),
        np.zeros((num_labels, num_labels), np.float32),
    )
    accumulators = [
        np.full_like(param, 0.5) for param in (weights.features, weights.transitions)
    ]
    segment_offsets = np.searchsorted(segments.first, offsets)
    texts = np.flatnonzero(np.diff(segment_offsets))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        rng.shuffle(texts)
        for batch in (
            texts[n : n + _TEXTS_PER_BATCH]
            for n in range(0, len(texts), _TEXTS_PER_BATCH)
        ):
            counts = segment_offsets[batch + 1] - segment_offsets[batch]
            rows = concat_ranges(segment_offsets[batch], counts)
            text_ids = sequence_indices(counts)
            first = segments.first[rows]
            size = segments.size[rows]
            feature_ids = compact_ids[segments.features[:, rows]]
            first = first - offsets[batch][text_ids]
            score_grad, transition_grad = forward_backward(
                text_ids, first, size, weights.score(feature_ids), weights.transitions
            )
            gold_idx = np.flatnonzero(gold[rows])
            label = gold[rows[gold_idx]] - 1
            score_grad[gold_idx, label] -= 1
            adjacent = ((first + size)[gold_idx[:-1]] == first[gold_idx[1:]]) & (
                np.diff(text_ids[gold_idx]) == 0
            )
            np.subtract.at(
                transition_grad, (label[:-1][adjacent], label[1:][adjacent]), 1
            )
            row, column = np.nonzero(np.abs(score_grad) > 1e-6)
            flat_idx = (feature_ids[:, row] * num_labels + column).ravel()
            grad_values = np.tile(score_grad[row, column], len(feature_ids))
            gradients = (
                np.bincount(flat_idx, grad_values, weights.features.size).reshape(
                    -1, num_labels
                ),
                transition_grad,
            )
            for param, gradient, accumulator in zip(
                (weights.features, weights.transitions), gradients, accumulators
            ):
                accumulator += np.square(gradient)
                param -= 0.6 * gradient / np.sqrt(accumulator)
    feature_weights = np.zeros((num_features, num_labels), np.float32)
    feature_weights[seen_features] = weights.features
    return Weights(feature_weights, weights.transitions)


def decode_segments(
    first: np.ndarray,
    stop: np.ndarray,
    label: np.ndarray,
    score: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the indices of the labelled segments that form the best semi-Markov labelling.

    Segments must be sorted by ``first``. Labels are zero-based here. A path is a (total score, last segment) pair.
    """
    first, label, score, transition_scores = (
        first.tolist(),
        label.tolist(),
        score.tolist(),
        transitions.tolist(),
    )
    paths_by_stop = {}
    best_nonadjacent = (0.0, -1)
    paths = []
    backpointers = []
    stop_order = np.argsort(stop, kind="stable").tolist()
    cursor = 0
    stop = stop.tolist()
    for segment, start in enumerate(first):
        while stop[stop_order[cursor]] < start:
            best_nonadjacent = max(best_nonadjacent, paths[stop_order[cursor]])
            cursor = cursor + 1
        adjacent_paths = (
            (total + transition_scores[label[last]][label[segment]], last)
            for total, last in paths_by_stop.get(start, ())
        )
        total, last = max([best_nonadjacent, *adjacent_paths])
        paths.append((total + score[segment], segment))
        backpointers.append(last)
        paths_by_stop.setdefault(stop[segment], []).append(paths[-1])
    selected, (_, last) = [], max([best_nonadjacent, *paths])
    while last >= 0:
        selected.append(last)
        last = backpointers[last]
    return np.array(selected[::-1], np.int64)


def viterbi(scores: np.ndarray, offsets: np.ndarray, weights: Weights) -> np.ndarray:
    """Return the best linear-chain label for every token of the texts that start at ``offsets``.

    Tokens with no candidate label split the sequences into short independent runs, which are decoded as a batch.
    """
    labels = np.zeros(len(scores), np.int64)
    candidates = np.flatnonzero(weights.hopeful(scores)) // scores.shape[1]
    candidates = candidates[run_offsets(candidates)[:-1]]
    runs = run_offsets(
        candidates
        - np.arange(len(candidates))
        + np.searchsorted(offsets, candidates, "right")
    )
    longest_first = np.argsort(-np.diff(runs), kind="stable")
    start = candidates[runs[longest_first]]
    sizes = np.diff(runs)[longest_first]
    transitions = np.pad(weights.transitions, ((1, 0), (1, 0)))
    best_scores = np.full((len(start), len(transitions)), -np.inf)
    best_scores[:, 0] = 0
    backpointers = []
    for step, num_active in enumerate(
        np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    ):
        path_scores = best_scores[:num_active, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        best_scores[:num_active] = path_scores.max(axis=1)
        best_scores[:num_active, 1:] += scores[start[:num_active] + step]
    current_labels = best_scores.argmax(axis=1)
    for step, prev_labels in reversed(list(enumerate(backpointers))):
        active_runs = np.arange(len(prev_labels))
        labels[start[active_runs] + step] = current_labels[active_runs]
        current_labels[active_runs] = prev_labels[
            active_runs, current_labels[active_runs]
        ]
    return labels
