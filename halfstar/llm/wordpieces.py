"""Count tokens with greedy longest-match WordPiece tokenization, in one pass over each word's bytes.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021), except that each
failure link stores the number of pieces it pops rather than the pieces themselves. The distinct
words in a batch of texts are processed together, one edge or failure link per vectorized step.
"""

import base64
import os
from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from halfstar.llm.batches import (
    Texts,
    to_binary_array,
    from_binary_array,
    make_text_udf,
)
from halfstar.llm.words import Words, lengths_to_bounds, find_sorted_indices

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_START = b" "
ROOT, NOWHERE = 0, -1
# One vectorized step costs about as much as this many scalar steps.
SMALL_BATCH_WORDS = 128


class PieceCounter:
    """Count word pieces using a trie with failure links. Word-initial pieces start with a space.

    When the trie has no edge for the next byte, greedy matching emits pieces from the bytes read
    since the last token boundary. `pops` holds the number of pieces emitted and `fallback` holds
    the node for the remaining bytes, so no byte is read twice.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        children, terminal_nodes = _build_trie(vocabulary)
        self.edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self.fallback = [NOWHERE] * len(children)
        self.pops = [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.fallback[node], self.pops[node] = ROOT, 1
                else:
                    self.fallback[node], pop_count = self._read(
                        self.fallback[parent], [byte]
                    )
                    self.pops[node] = self.pops[parent] + pop_count

    def _read(self, node: int, data: Iterable[int]) -> tuple[int, int]:
        """Consume `data` from `node` and return the final node and the number of pieces popped."""
        edges, pop_count = self.edges, 0
        for byte in data:
            while (child := edges.get(node << 8 | byte)) is None:
                if node == NOWHERE:
                    return NOWHERE, 0
                pop_count += self.pops[node]
                node = self.fallback[node]
            node = child
        return node, pop_count

    def _finish(self, node: int, pop_count: int, suffix: bytes) -> int:
        """Consume the `suffix` of a partially matched word and return its total piece count."""
        node, suffix_count = self._read(node, suffix)
        while node > ROOT:
            suffix_count += self.pops[node]
            node = self.fallback[node]
        return pop_count + suffix_count if node == ROOT else 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        return self._finish(ROOT, 0, WORD_START + word)

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, ...]:
        """Sorted edge keys, target nodes, `fallback` and `pops`. Index -1 maps to NOWHERE."""
        edges = sorted(self.edges)
        targets = [*map(self.edges.get, edges), NOWHERE]
        tables = edges, targets, [*self.fallback, NOWHERE], [*self.pops, 0]
        return tuple(np.array(table, np.int64) for table in tables)

    def count_all(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        scalar_threshold: int = SMALL_BATCH_WORDS,
    ) -> np.ndarray:
        """Vectorized `count` over concatenated words.

        Falls back to a scalar loop once at most `scalar_threshold` words remain unfinished.
        """
        edges, children, fallback, pops = self._arrays
        offsets, ends = bounds[:-1], bounds[1:]
        word_ids = np.arange(len(ends))
        counts = np.zeros(len(ends), np.int64)
        nodes = np.full(len(ends), self._read(ROOT, WORD_START)[0])
        while len(word_ids) > scalar_threshold:
            next_nodes = children[
                find_sorted_indices(edges, nodes << 8 | data.take(offsets, mode="clip"))
            ]
            has_edge = (offsets < ends) & (next_nodes != NOWHERE)
            counts[word_ids] += np.where(has_edge, 0, pops[nodes])
            nodes = np.where(has_edge, next_nodes, fallback[nodes])
            offsets = offsets + has_edge
            counts[word_ids[nodes == NOWHERE]] = 0
            active = np.flatnonzero((nodes > ROOT) | (nodes == ROOT) & (offsets < ends))
            word_ids = word_ids[active]
            nodes = nodes[active]
            offsets = offsets[active]
            ends = ends[active]
        for word_id, node, offset, end in zip(word_ids, nodes.tolist(), offsets, ends):
            counts[word_id] = self._finish(
                node, counts[word_id], data[offset:end].tobytes()
            )
        return counts

    def measure(self, texts: Texts) -> list[tuple[int, int, int]]:
        """Return the word, token and unknown-word counts for each text."""
        words = Words(texts)
        if not len(words.starts):
            return [(0, 0, 0)] * len(texts)
        words_and_separators = to_binary_array(
            words.data, np.column_stack([words.starts, words.ends]).ravel()
        )
        encoded_words = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        counts = self.count_all(*from_binary_array(encoded_words.dictionary))[
            encoded_words.indices.to_numpy()
        ]
        piece_counts, unknown_counts = (
            np.diff(lengths_to_bounds(values)[words.bounds])
            for values in (counts, counts == 0)
        )
        return list(
            zip(
                words.counts.tolist(),
                (piece_counts + unknown_counts).tolist(),
                unknown_counts.tolist(),
            )
        )


def _build_trie(vocabulary: Iterable[bytes]) -> tuple[list[dict[int, int]], set[int]]:
    children, terminal_nodes = [{}], set()
    for piece in vocabulary:
        node = ROOT
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        terminal_nodes.add(node)
    return children, terminal_nodes


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read pieces from a `.tiktoken` rank file or a `.txt` list with "##" continuation prefixes.

    Defaults to a byte-level vocabulary in the TOKENIZER_DIR directory.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = [line for line in file.read_bytes().splitlines() if line.strip()]
    if file.suffix == ".tiktoken":
        return [base64.b64decode(line.split(b" ")[0]) for line in lines]
    if file.suffix == ".txt":
        return [
            line[2:] if line.startswith(b"##") else WORD_START + line for line in lines
        ]
    raise ValueError(f"A vocabulary is a .tiktoken or a .txt file, not {file.name}.")


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row of `docs`.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text yields zero counts. Rows are processed
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter(vocabulary)
    )
    count_udf = make_text_udf(
        lambda texts: broadcast_counter.value.measure(texts),
        "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
    )
    return docs.select("doc_id", count_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
