"""Build and traverse the part of a backoff n-gram automaton reachable from one block of texts.

Each state is a history seen in training, with an arc for each word that followed it. Any other
word takes the state's failure arc, which applies the backoff weight and drops the oldest word
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models",
2003). The root has an arc for every word, including out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from coursemill.llm.arrays import concat_ranges

# End-of-text label. It also serves as the initial history of the next text.
END_LABEL = 0

ROOT_STATE = 0
START_STATE = ROOT_STATE + 1 + END_LABEL

_LANE_TOKENS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenStream(NamedTuple):
    """Texts concatenated into one label sequence, each terminated by `END_LABEL`."""

    labels: np.ndarray
    label_hashes: np.ndarray

    def text_lengths(self) -> np.ndarray:
        """Return the token count of each text, including its end label."""
        return np.diff(np.flatnonzero(self.labels == END_LABEL), prepend=-1)

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of all n-grams for n = 1, 2, and so on."""
        position_in_text = concat_ranges(0, self.text_lengths())
        word_hashes = hashes = self.label_hashes[self.labels]
        for order in count(1):
            positions = np.flatnonzero(position_in_text >= order - 2)
            yield positions, hashes[positions]
            history = np.roll(hashes, 1) * _HASH_MULTIPLIER
            hashes = (
                history ^ (history >> np.uint64(32))
            ) * _HASH_MULTIPLIER + word_hashes


class Automaton(NamedTuple):
    """Automaton with arcs sorted by ``state * n_labels + label`` and one failure arc per state."""

    order: int
    n_labels: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state on its label, in place, and return the accumulated arc weights."""
        log_probs = np.zeros(len(states))
        pending = np.argsort(states)
        while len(pending):
            keys = states[pending] * self.n_labels + labels[pending]
            arcs = np.searchsorted(self.arc_keys, keys, side="right") - 1
            found = self.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            log_probs[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return log_probs

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Traverse a stream from left to right and return each token's log10 probability.

        The stream is split into lanes that advance in lockstep. A state encodes at most
        ``order - 1`` tokens, so that many warm-up tokens put each lane in the correct start state.
        """
        warmup_tokens = self.order - 1
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE, np.int64)
        log_probs = [
            self.step(states, labels.take(lane_starts + offset, mode="wrap"))
            for offset in range(-warmup_tokens, _LANE_TOKENS)
        ]
        return np.column_stack(log_probs[warmup_tokens:]).ravel()[: len(labels)]


def build_automaton(
    stream: TokenStream,
    counts: Sequence[np.ndarray],
    unigram_probs: np.ndarray,
    prior: float,
) -> Automaton:
    """Compile the stream's n-grams using ``P(w | h) = (c(hw) + prior P(w | h')) / (c(h) + prior)``.

    ``counts`` holds one array of training counts per order: first for the labels, then for the
    stream's distinct n-grams sorted by hash. ``unigram_probs`` are the root's arc probabilities.
    """
    n_labels = len(unigram_probs)
    word_ids = np.arange(n_labels)
    arcs = [
        (
            word_ids,
            (ROOT_STATE + 1 + word_ids).astype(np.int32),
            np.log10(unigram_probs),
        )
    ]
    failure_targets = [np.full(1 + n_labels, ROOT_STATE, np.int32)]
    ids_by_position = stream.labels
    probs = unigram_probs
    first_state = ROOT_STATE + 1
    ngrams = stream.ngrams()
    next(ngrams)
    for order, (positions, hashes) in zip(range(2, len(counts) + 1), ngrams):
        lower_order_counts = counts[order - 2]
        ngram_counts = counts[order - 1]
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        end_pos = np.empty(len(ngram_counts), np.int64)
        end_pos[ngram_ids] = positions
        history = ids_by_position[end_pos - 1]
        suffix = ids_by_position[end_pos]
        label = stream.labels[end_pos]
        probs = (ngram_counts + prior * probs[suffix]) / (
            lower_order_counts[history] + prior
        )
        if order < len(counts):
            failure_targets.append(first_state + suffix)
            targets = (
                first_state
                + len(lower_order_counts)
                + np.arange(len(ngram_counts), dtype=np.int32)
            )
        else:
            targets = first_state + suffix
        targets[label == END_LABEL] = START_STATE
        keys = (first_state + history.astype(np.int64)) * n_labels + label
        seen = np.flatnonzero(ngram_counts)
        seen = seen[np.argsort(keys[seen])]
        arcs.append((keys[seen], targets[seen], np.log10(probs[seen])))
        ids_by_position = np.zeros(len(stream.labels), np.int32)
        ids_by_position[positions] = ngram_ids
        first_state += len(lower_order_counts)
    history_counts = np.concatenate([[0], *counts[:-1]])
    return Automaton(
        len(counts),
        n_labels,
        *(np.concatenate(column) for column in zip(*arcs)),
        np.concatenate(failure_targets),
        np.log10(prior / (history_counts + prior)),
    )
