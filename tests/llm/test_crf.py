"""Check the CRF dynamic programming algorithms against brute-force enumeration of all labellings."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pytest

from cohortcast.llm import crf

TOKENS, LABELS = 6, 2


def enumerate_labellings(
    segments: list[tuple[int, int]], min_start: int = 0
) -> Iterator[tuple[tuple[int, int], ...]]:
    """Yield every labelling of non-overlapping segments as (segment index, label) pairs."""
    yield ()
    for index, (start, stop) in enumerate(segments):
        if start >= min_start:
            yield from (
                ((index, label), *rest)
                for rest in enumerate_labellings(segments, stop)
                for label in range(LABELS)
            )


def score_labellings(segments, scores, transitions) -> dict[tuple, float]:
    def compute_score(labelling) -> float:
        transition_scores = (
            transitions[a[1], b[1]]
            for a, b in pairwise(labelling)
            if segments[a[0]][1] == segments[b[0]][0]
        )
        return sum(scores[segment_label] for segment_label in labelling) + sum(
            transition_scores
        )

    return {
        labelling: compute_score(labelling)
        for labelling in enumerate_labellings(segments)
    }


def random_lattice(seed: int) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    all_segments = [
        (start, stop)
        for start in range(TOKENS)
        for stop in range(start + 1, min(start + 3, TOKENS) + 1)
    ]
    segments = [segment for segment in all_segments if rng.random() < 0.7]
    return (
        segments,
        rng.normal(-1, 2, (len(segments), LABELS)),
        rng.normal(0, 1, (LABELS, LABELS)),
    )


@pytest.mark.parametrize("seed", range(3))
def test_forward_backward_matches_brute_force(seed):
    segments, scores, transitions = random_lattice(seed)
    labelling_scores = score_labellings(segments, scores, transitions)
    weights = np.exp(list(labelling_scores.values()))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for labelling, probability in zip(labelling_scores, weights / weights.sum()):
        for segment_label in labelling:
            marginals[segment_label] += probability
        for a, b in pairwise(labelling):
            transition_counts[a[1], b[1]] += probability * (
                segments[a[0]][1] == segments[b[0]][0]
            )
    starts, stops = np.array(segments).T
    actual = crf.forward_backward(
        np.zeros_like(starts), starts, stops - starts, scores, transitions
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_semi_markov_decoding_after_pruning_matches_brute_force():
    for seed in range(30):
        segments, scores, transitions = random_lattice(seed)
        labelling_scores = score_labellings(segments, scores, transitions)
        segment_ids, labels = np.nonzero(
            crf.Weights(scores, transitions).hopeful(scores)
        )
        best_path = crf.decode_segments(
            *np.array(segments)[segment_ids].T,
            labels,
            scores[segment_ids, labels],
            transitions
        )
        assert tuple(zip(segment_ids[best_path], labels[best_path])) == max(
            labelling_scores, key=labelling_scores.get
        )


def test_batched_viterbi_matches_brute_force():
    lengths = [4, 0, 1, 6]
    for seed in range(30):
        rng = np.random.default_rng(seed)
        scores_per_text = [rng.normal(-2, 3, (length, LABELS)) for length in lengths]
        transitions = rng.normal(0, 2, (2, 2))
        expected = []
        for scores in scores_per_text:
            labelling_scores = score_labellings(
                [(n, n + 1) for n in range(len(scores))], scores, transitions
            )
            best_labels = dict(max(labelling_scores, key=labelling_scores.get))
            expected += [best_labels.get(token, -1) + 1 for token in range(len(scores))]
        scores = np.concatenate(scores_per_text)
        assert (
            crf.viterbi(
                scores, np.cumsum([0, *lengths]), crf.Weights(scores, transitions)
            ).tolist()
            == expected
        )
