"""Exact dual-tree top-k inner product search over sparse, non-negative integer vectors.

Items and documents are each indexed in a tree whose nodes store the element-wise maximum of their
descendants. The inner product of two nodes is therefore an upper bound on every score between
them. If the bound is below the lowest k-th score of the node's items, all those pairs are pruned.

This module runs within a single task. ``search`` partitions the documents and merges the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

FAN_OUT = 4


@dataclass(frozen=True)
class ItemNode:
    """A tree node storing the maximum ``weights`` of ``terms`` across the ``items`` in its subtree."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: Sequence["ItemNode"] = ()
    height: int = 0


def build_item_tree(vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    """Build a tree from (terms, weights) pairs and return its root.

    Leaves are sorted by total weight so that items with similar scores are adjacent.
    """

    def build_parent(children: Sequence[ItemNode]) -> ItemNode:
        terms = np.unique(np.concatenate([child.terms for child in children]))
        weights = np.zeros(len(terms), np.int64)
        for child in children:
            np.maximum.at(weights, np.searchsorted(terms, child.terms), child.weights)
        items = np.concatenate([child.items for child in children])
        return ItemNode(items, terms, weights, children, children[0].height + 1)

    nodes = [ItemNode(np.array([item]), *vector) for item, vector in enumerate(vectors)]
    nodes.sort(key=lambda node: node.weights.sum())
    while len(nodes) > 1:
        nodes = list(map(build_parent, batched(nodes, FAN_OUT)))
    return nodes[0]


def build_document_tree(vectors: np.ndarray) -> list[np.ndarray]:
    """Build tree levels from a term-document matrix, leaves first, with one column per node."""
    levels = [vectors]
    while levels[-1].shape[1] > 1:
        maxima = levels[-1][:, ::FAN_OUT].copy()
        for child in range(1, FAN_OUT):
            siblings = levels[-1][:, child::FAN_OUT]
            maxima_view = maxima[:, : siblings.shape[1]]
            np.maximum(maxima_view, siblings, out=maxima_view)
        levels.append(maxima)
    return levels


class TopKResults:
    """The running top ``k`` documents per item, ordered by score descending, then rank ascending.

    A score of 0 marks an empty slot. ``n_scored`` counts the pairs that were not pruned.
    """

    def __init__(self, root: ItemNode, k: int) -> None:
        self._root = root
        self.scores = np.zeros((len(root.items), k), np.int64)
        self.ranks = np.zeros_like(self.scores)
        self.n_scored = 0

    def challenge(self, vectors: np.ndarray, ranks: np.ndarray) -> None:
        """Update the top k with more documents. Pruning works best if adjacent ones are similar."""
        levels = build_document_tree(vectors)
        stack = [(self._root, len(levels) - 1, np.array([0]))]
        while stack:
            node, height, doc_nodes = stack.pop()
            bounds = node.weights @ levels[height][node.terms[:, None], doc_nodes]
            # A document that ties with the k-th score can still qualify on rank.
            is_candidate = bounds >= max(self.scores[node.items, -1].min(), 1)
            self.n_scored += 0 if height or node.height else len(doc_nodes)
            if not is_candidate.any():
                continue
            doc_nodes = doc_nodes[is_candidate]
            if node.children and height <= node.height + 2:
                stack += [(child, height, doc_nodes) for child in node.children]
            elif height:
                doc_children = (
                    doc_nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
                ).ravel()
                stack.append(
                    (
                        node,
                        height - 1,
                        doc_children[doc_children < levels[height - 1].shape[1]],
                    )
                )
            else:
                self._admit(node.items[0], bounds[is_candidate], ranks[doc_nodes])

    def _admit(self, item: int, scores: np.ndarray, ranks: np.ndarray) -> None:
        scores = np.append(self.scores[item], scores)
        ranks = np.append(self.ranks[item], ranks)
        top_indices = np.lexsort((ranks, -scores))[: self.scores.shape[1]]
        self.scores[item], self.ranks[item] = scores[top_indices], ranks[top_indices]
