"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

A state is a history of up to `order - 1` tokens, and the root is the empty history. A state has an
arc for each token seen after its history, and a failure arc to the history without its first token.

Weights use Dirichlet smoothing (MacKay and Peto, 1995), with prior strength a:

    P(w | h) = (c(h w) + a * P(w | shorter h)) / (c(h) + a)

A failure arc therefore has weight a / (c(h) + a). The root uses add-one smoothing, with one extra
count reserved for unknown words. A weight depends only on the counts of its n-gram and that
n-gram's substrings, so each task can build just the part of the automaton its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from statmirror.llm.batches import chain_hashes

END_TOKEN = 0
_ROOT_STATE = 0
_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of a given length in a token stream, sorted by hash.

    `at` maps each stream position to the index of the n-gram ending there, or -1 if the text has
    too few tokens up to that position.
    """

    hashes: np.ndarray
    at: np.ndarray


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique hashes and inverse indices, using half the memory of `np.unique`."""
    order = np.argsort(hashes).astype(np.int32)
    sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def distinct_ngrams(stream: np.ndarray, word_hashes: np.ndarray, length: int) -> NGrams:
    """Return the distinct n-grams of the given length.

    The stream starts with `END_TOKEN`, and each text ends with it. That `END_TOKEN` also serves as
    the initial history of the next text, and no n-gram extends back past it.
    """
    if length == 1:
        hashes, inverse = _unique_with_inverse(word_hashes)
        return NGrams(hashes, inverse[stream])
    ngram_hashes = chain_hashes(word_hashes[stream[:-1]], word_hashes[stream[1:]])
    within_text = np.ones(len(ngram_hashes), bool)
    for offset in range(2, length):
        ngram_hashes = chain_hashes(ngram_hashes[:-1], word_hashes[stream[offset:]])
        within_text = within_text[:-1] & (stream[offset - 1 : -1] != END_TOKEN)
    ngram_hashes = ngram_hashes[within_text]
    ngram_ids = np.full(len(stream), -1, np.int32)
    hashes, ngram_ids[length - 1 :][within_text] = _unique_with_inverse(ngram_hashes)
    return NGrams(hashes, ngram_ids)


def _build_layers(
    stream: np.ndarray,
    word_hashes: np.ndarray,
    counts: Sequence[np.ndarray],
    root_total: int,
    prior_strength: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the arcs for each n-gram length, plus the failure arcs of the states they create."""
    next_state, prev_ngram_ids = 1, None
    for length, count in enumerate(counts, start=1):
        ngram_ids = distinct_ngrams(stream, word_hashes, length).at
        end_pos = np.empty(len(count), np.int32)
        end_pos[ngram_ids[ngram_ids >= 0]] = np.flatnonzero(ngram_ids >= 0)
        token = stream[end_pos]
        if length == 1:
            source = backoff = np.full(len(count), _ROOT_STATE, np.int32)
            prob = (count + 1) / root_total
            has_arc = np.ones(len(count), bool)
        else:
            history = prev_ngram_ids[end_pos - 1]
            suffix = prev_ngram_ids[end_pos]
            source = target[history]
            backoff = target[suffix]
            has_arc = count > 0
            prob = (count + prior_strength * prob[suffix]) / (
                counts[length - 2][history] + prior_strength
            )
        is_state = (
            (count > 0)
            & (length < len(counts))
            & ((token != END_TOKEN) | (length == 1))
        )
        target = backoff.copy()
        target[is_state] = next_state + np.arange(is_state.sum())
        next_state = next_state + is_state.sum()
        prev_ngram_ids = ngram_ids
        keys = source[has_arc].astype(np.int64) * len(word_hashes) + token[has_arc]
        # Longer histories have higher state IDs, so sorting each layer gives a global sort order.
        arcs = np.flatnonzero(has_arc).astype(np.int32)[np.argsort(keys)]
        keys.sort()
        failure_weights = np.log10(prior_strength / (count[is_state] + prior_strength))
        yield keys, target[arcs], np.log10(prob[arcs]), backoff[
            is_state
        ], failure_weights


class BackoffAutomaton(NamedTuple):
    """Arcs sorted by `arc_keys` (`state * alphabet + token`), plus one failure arc per state."""

    order: int
    alphabet: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def reachable_from(
        cls,
        stream: np.ndarray,
        word_hashes: np.ndarray,
        counts: Sequence[np.ndarray],
        root_total: int,
        prior_strength: float,
    ) -> BackoffAutomaton:
        """Build the states and arcs a stream can reach, given the corpus counts of its n-grams."""
        layers = _build_layers(stream, word_hashes, counts, root_total, prior_strength)
        *arcs, failure_targets, failure_weights = map(np.concatenate, zip(*layers))
        # The root has an arc for every token, so its own failure arc is never taken.
        failure_arcs = np.insert(failure_targets, _ROOT_STATE, _ROOT_STATE), np.insert(
            failure_weights, _ROOT_STATE, 0.0
        )
        return cls(len(counts), len(word_hashes), *arcs, *failure_arcs)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs until an arc matches.

        Returns the next states and the accumulated weights.
        """
        states, weights = states.astype(np.int64), np.zeros(len(states))
        pending = np.argsort(states * self.alphabet + tokens)
        while len(pending):
            keys = states[pending] * self.alphabet + tokens[pending]
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
            )
            has_arc = self.arc_keys[arcs] == keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token after the first, scored left to right.

        The stream is split into lanes that advance in vectorized steps. A state depends only on the
        last `order - 1` tokens, so each lane reads those first to recover the previous lane's final
        state.
        """
        lane_starts = np.arange(1, len(stream), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, step_weights = self.step(
                states, stream.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(stream) - 1]
