"""Exact top-k BM25 search in an FP-tree (Han, Pei and Yin, 2000) of documents.

Term ids are assigned by descending document frequency, and each document is the path of its terms
in that order. Documents with the same common terms therefore share a path prefix. Non-branching
paths are compressed into one node.

Each node stores the maximum frequency of each term and the minimum length factor in its subtree.
The score increases with the former and decreases with the latter, so scoring a node like a document
gives an upper bound for its subtree. A query traverses the tree depth first and prunes subtrees
that cannot enter its top k. Queries in a block share one traversal but are pruned independently.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfstar.llm.words import lengths_to_bounds

MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class BM25:
    """BM25 scoring in integer arithmetic, with k1 in tenths and b in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent."
            )

    def saturation(self, tfs: np.ndarray, length_factor: int) -> np.ndarray:
        """Return tf / (tf + k1 * length_factor / 100) in millionths, for nonzero frequencies."""
        tfs = tfs.astype(np.int64)
        return 10**9 * tfs // (1000 * tfs + self.k1_tenths * length_factor)


class Node(NamedTuple):
    """A subtree's terms, their maximum `tfs`, and its minimum length factor `m` and id `first_id`.

    A leaf represents one document. A document without a `doc_id` is ranked as if it had `MAX_ID`.
    """

    terms: np.ndarray
    tfs: np.ndarray
    m: int
    first_id: int
    children: Sequence["Node"] = ()
    doc_id: int | None = None

    @classmethod
    def leaf(
        cls, doc_id: int | None, length_factor: int, terms: np.ndarray, tfs: np.ndarray
    ) -> "Node":
        """Create a leaf for one document. `terms` must be in ascending order."""
        return cls(
            terms, tfs, length_factor, MAX_ID if doc_id is None else doc_id, (), doc_id
        )


class Queries(NamedTuple):
    """A query batch. Query `numbers[i]` has `sizes[i]` >= 1 weighted terms at offset `starts[i]`."""

    numbers: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "Queries":
        """Return the queries selected by a boolean mask."""
        term_mask = np.repeat(mask, self.sizes)
        sizes = self.sizes[mask]
        starts = lengths_to_bounds(sizes)[:-1]
        return Queries(
            self.numbers[mask],
            sizes,
            starts,
            self.terms[term_mask],
            self.weights[term_mask],
        )


def build_tree(leaves: Sequence[Node], n_terms: int) -> Node:
    """Build a tree from one or more documents in a single pass over their sorted paths."""
    max_tfs = np.zeros(n_terms, np.int32)

    def merge_nodes(children: list[Node]) -> Node:
        if len(children) == 1:
            return children[0]
        new_terms = []
        for child in children:
            previous_tfs = max_tfs[child.terms]
            new_terms.append(child.terms[previous_tfs == 0])
            max_tfs[child.terms] = np.maximum(previous_tfs, child.tfs)
        terms = np.concatenate(new_terms)
        tfs, max_tfs[terms] = max_tfs[terms], 0
        minima = min(child.m for child in children), min(
            child.first_id for child in children
        )
        return Node(terms, tfs, *minima, children)

    sorted_leaves = sorted(leaves, key=lambda leaf: leaf.terms.astype(">u4").tobytes())
    # Stack of open branch nodes above the current leaf, as (depth, children so far).
    branches: list[tuple[int, list[Node]]] = []
    for leaf, next_leaf in zip(sorted_leaves, [*sorted_leaves[1:], None]):
        node = leaf
        depth = -1 if next_leaf is None else _common_prefix_length(leaf, next_leaf)
        while branches and branches[-1][0] > depth:
            node = merge_nodes([*branches.pop()[1], node])
        if branches and branches[-1][0] == depth:
            branches[-1][1].append(node)
        else:
            branches.append((depth, [node]))
    return node


def _common_prefix_length(left: Node, right: Node) -> int:
    depth = min(len(left.terms), len(right.terms))
    mismatches = np.flatnonzero(left.terms[:depth] != right.terms[:depth])
    return int(mismatches[0]) if len(mismatches) else depth


class TopKSearch:
    """Track the top `k` documents for each query across all traversed trees."""

    def __init__(self, queries: Queries, n_terms: int, k: int, ranking: BM25):
        self.queries = queries
        self.k = k
        self.ranking = ranking
        self.n_bounds = 0
        self._lists: list[list[tuple]] = [[] for _ in queries.numbers]
        # Pruning thresholds: the score and id of the lowest-ranked entry in each full heap.
        self._bars = np.ones(len(queries.numbers), np.int64)
        self._bar_ids = np.full(len(queries.numbers), MAX_ID)
        self._saturations = np.zeros(n_terms, np.int64)

    def walk(self, root: Node) -> None:
        """Traverse a tree and add qualifying documents to each query's top-k heap."""
        stack = [(root, self.queries)]
        while stack:
            node, queries = stack.pop()
            upper_bounds = self._bounds(node, queries)
            query_ids = queries.numbers
            is_active = (
                upper_bounds + (node.first_id <= self._bar_ids[query_ids])
                > self._bars[query_ids]
            )
            n_active = np.count_nonzero(is_active)
            if n_active and node.children:
                queries = (
                    queries if n_active == len(query_ids) else queries.where(is_active)
                )
                # Lower ids win ties, so visiting them first prunes all their duplicates.
                children = sorted(node.children, key=lambda child: -child.first_id)
                stack += [(child, queries) for child in children]
            elif n_active:
                for query_id, score in zip(
                    query_ids[is_active].tolist(), upper_bounds[is_active].tolist()
                ):
                    self._enter(query_id, score, node)

    def results(self) -> list[tuple[int, int | None, int]]:
        """Return all top-k results as unordered (query_id, doc_id, score) tuples."""
        return [
            (query_id, -negated_id if has_id else None, score)
            for query_id, heap in enumerate(self._lists)
            for score, negated_id, has_id in heap
        ]

    def _bounds(self, node: Node, queries: Queries) -> np.ndarray:
        self.n_bounds += len(queries.numbers)
        self._saturations[node.terms] = self.ranking.saturation(node.tfs, node.m)
        term_scores = self._saturations.take(queries.terms) * queries.weights
        self._saturations[node.terms] = 0
        return np.add.reduceat(term_scores, queries.starts)

    def _enter(self, query_id: int, score: int, leaf: Node) -> None:
        heap = self._lists[query_id]
        push = heapq.heappush if len(heap) < self.k else heapq.heappushpop
        push(heap, (score, -leaf.first_id, leaf.doc_id is not None))
        if len(heap) == self.k:
            self._bars[query_id], self._bar_ids[query_id] = heap[0][0], -heap[0][1]
