"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over bounded segments.

A labelling splits a passage into entities of up to `MAX_TOKENS` tokens and single non-entity
tokens. Its score is the sum of each entity's feature weights for its kind, plus a transition weight
for each pair of adjacent entities. Non-entity tokens score zero.

Scoring every segment of a corpus would be far too slow, so an entity must contain an anchor: a
digit, `@`, `[`, or a word selected during training. Anchor words are selected so that every
annotated entity has an anchor. Text without anchors therefore has only one labelling.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from halfstar.llm.segments import ANCHOR, MAX_TOKENS, N_WEIGHTS, TOKEN, Tokens

EPOCHS = 4
BATCH_PASSAGES = 32
LEARNING_RATE = 0.7
TOKENS_PER_BATCH = 8192
# Smaller gradients are not worth applying.
NEGLIGIBLE_THRESHOLD = 1e-4

# A passage, and the (kind, start, end) of each entity in it. Kinds are numbered from 0.
Example = tuple[str, Sequence[tuple[int, int, int]]]


@dataclass(frozen=True)
class Tagger:
    """An entity tagger with weights per (hashed feature, kind) and per pair of adjacent kinds."""

    weights: np.ndarray
    transitions: np.ndarray
    anchor_words: tuple[str, ...] = ()

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each segment for each entity kind."""
        return sum(self.weights.take(rows, axis=0) for rows in features)

    def tag(self, passages: Sequence[str]) -> list[tuple[int, int, int, int]]:
        """Return the entities of the highest-scoring labelling as (passage, kind, start, end)."""
        tokens = Tokens(passages, self.anchor_words)
        candidates = []
        # Prune segments that cannot beat leaving their tokens untagged, even with the best
        # transition on both sides.
        prune_threshold = -2 * max(0, self.transitions.max())
        for offset in range(0, len(tokens), TOKENS_PER_BATCH):
            segment_starts, ends, features = tokens.candidates(
                offset, offset + TOKENS_PER_BATCH
            )
            scores = self.scores(features)
            rows, kinds = np.nonzero(scores > prune_threshold)
            columns = ends[rows], segment_starts[rows], kinds, scores[rows, kinds]
            candidates += zip(*(column.tolist() for column in columns))
        passage_ids, starts, ends = (
            a.tolist() for a in (tokens.passages, tokens.starts, tokens.ends)
        )
        best_path = viterbi_decode(candidates, self.transitions.tolist())
        return [
            (passage_ids[start], kind, starts[start], ends[end - 1])
            for end, start, kind, _ in best_path
        ]


def viterbi_decode(
    candidates: list[tuple], transitions: list[list[float]]
) -> list[tuple]:
    """Return the highest-scoring sequence of non-overlapping (end, start, kind, score) segments.

    Ties go to the sequence whose final segment sorts last.
    """
    candidates = sorted(candidates)
    ends = [candidate[0] for candidate in candidates]
    # For each candidate, track the score and backpointer of the best path ending there.
    # `prefix_best[n]` is the (score, last index) of the best path among the first n candidates.
    path_scores = []
    backpointers = []
    prefix_best = [(0.0, -1)]
    for index, (_, start, kind, score) in enumerate(candidates):
        lo, hi = bisect_right(ends, start - 1), bisect_right(ends, start)
        adjacent_paths = [
            (path_scores[n] + transitions[candidates[n][2]][kind], n)
            for n in range(lo, hi)
        ]
        prev_score, prev_index = max([prefix_best[lo], *adjacent_paths])
        path_scores.append(prev_score + score)
        backpointers.append(prev_index)
        prefix_best.append(max(prefix_best[-1], (prev_score + score, index)))
    path, index = [], prefix_best[-1][1]
    while index >= 0:
        path.append(candidates[index])
        index = backpointers[index]
    return path[::-1]


def fit_tagger(examples: Sequence[Example], n_kinds: int) -> Tagger:
    """Train a tagger on short annotated passages, maximizing conditional likelihood with AdaGrad.

    Raises `ValueError` if an annotated entity is not a valid candidate segment.
    """
    weights = np.zeros((N_WEIGHTS, n_kinds), np.float32)
    anchor_words = _select_anchor_words(examples)
    tagger = Tagger(weights, np.zeros((n_kinds, n_kinds)), anchor_words)
    weight_grad_sq = np.full_like(tagger.weights, 0.01)
    transition_grad_sq = np.ones((n_kinds, n_kinds))
    batches = [
        _Batch(chunk, n_kinds, anchor_words)
        for chunk in batched(examples, BATCH_PASSAGES)
    ]
    for batch in batches * EPOCHS:
        expected_segments, expected_transitions = batch.expectations(tagger)
        errors = batch.segments - expected_segments
        active_indices = np.flatnonzero(
            np.abs(errors).max(axis=1) > NEGLIGIBLE_THRESHOLD
        )
        rows, inverse = np.unique(
            batch.features[:, active_indices], return_inverse=True
        )
        gradient = np.zeros((len(rows), n_kinds))
        np.add.at(gradient, inverse, errors[active_indices])
        weight_grad_sq[rows] += gradient**2
        tagger.weights[rows] += LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[rows])
        gradient = batch.transitions - expected_transitions
        transition_grad_sq += gradient**2
        tagger.transitions[:] += LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
    return tagger


def _select_anchor_words(examples: Sequence[Example]) -> tuple[str, ...]:
    """Select a word per unanchored entity, preferring ones common in them and rare elsewhere."""
    entities = (text[start:end] for text, spans in examples for _, start, end in spans)
    unanchored = [
        set(TOKEN.findall(entity.lower()))
        for entity in entities
        if not ANCHOR.search(entity)
    ]
    entity_counts = Counter(word for words in unanchored for word in words)
    corpus_counts = Counter(
        word for text, _ in examples for word in TOKEN.findall(text.lower())
    )

    def score_word(word: str) -> tuple:
        return (
            word.isalnum(),
            entity_counts[word] ** 2 / (1 + corpus_counts[word]),
            word,
        )

    return tuple(sorted({max(words, key=score_word) for words in unanchored if words}))


class _Batch:
    """A training mini-batch of candidate segments, with gold segment and transition counts."""

    def __init__(
        self, examples: Sequence[Example], n_kinds: int, anchor_words: Sequence[str]
    ):
        tokens = Tokens([passage for passage, _ in examples], anchor_words)
        starts, ends, self.features = tokens.candidates(0, len(tokens))
        passage_ids = tokens.passages[starts]
        offsets = np.full(len(examples), len(tokens))
        np.minimum.at(offsets, passage_ids, starts)
        self.places = (starts - offsets[passage_ids], ends - starts - 1, passage_ids)
        self.shape = (
            (ends - offsets[passage_ids]).max(initial=0),
            MAX_TOKENS,
            len(examples),
        )

        spans = zip(
            passage_ids.tolist(),
            tokens.starts[starts].tolist(),
            tokens.ends[ends - 1].tolist(),
        )
        row_by_span = {span: row for row, span in enumerate(spans)}
        self.segments = np.zeros((len(starts), n_kinds))
        for passage_id, (passage, entities) in enumerate(examples):
            for kind, start, end in entities:
                if (passage_id, start, end) not in row_by_span:
                    raise ValueError(
                        f"{passage[start:end]!r} cannot be an entity, which has up to {MAX_TOKENS}"
                        " whole tokens, from a word, '+' or '(' to a word."
                    )
                self.segments[row_by_span[passage_id, start, end], kind] = 1
        gold_rows, kinds = np.nonzero(self.segments)
        left, right = np.nonzero(ends[gold_rows][:, None] == starts[gold_rows])
        self.transitions = np.zeros((n_kinds, n_kinds))
        np.add.at(self.transitions, (kinds[left], kinds[right]), 1)

    def expectations(self, tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected segment and transition counts with the forward-backward algorithm."""
        n_tokens, _, n_passages = self.shape
        # Label 0 is for non-entity tokens. `potentials` axes: start token, length, passage, label.
        transition_potentials = np.exp(np.pad(tagger.transitions, (1, 0)))
        potentials = np.zeros((*self.shape, len(transition_potentials)))
        potentials[:, 0, :, 0] = 1
        segment_potentials = potentials[*self.places, 1:] = np.exp(
            tagger.scores(self.features), dtype=float
        )

        forward, backward = np.zeros(
            (2, n_tokens + MAX_TOKENS + 1, n_passages, len(transition_potentials))
        )
        incoming, outgoing = np.zeros(
            (2, n_tokens, n_passages, len(transition_potentials))
        )
        forward[0, :, 0] = backward[n_tokens] = 1
        for token in range(n_tokens):
            incoming[token] = forward[token] @ transition_potentials
            forward[token + 1 : token + 1 + MAX_TOKENS] += (
                incoming[token] * potentials[token]
            )
        backward[n_tokens] /= forward[n_tokens].sum(axis=1, keepdims=True)
        for token in reversed(range(n_tokens)):
            next_backward = backward[token + 1 : token + 1 + MAX_TOKENS]
            outgoing[token] = (potentials[token] * next_backward).sum(axis=0)
            backward[token] = outgoing[token] @ transition_potentials.T

        starts, length_indices, passage_ids = self.places
        context_weights = (
            incoming[starts, passage_ids]
            * backward[starts + length_indices + 1, passage_ids]
        )
        transitions = (
            np.einsum("tpa,tpb->ab", forward[:n_tokens], outgoing)
            * transition_potentials
        )
        return segment_potentials * context_weights[:, 1:], transitions[1:, 1:]
