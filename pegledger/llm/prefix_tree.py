"""Jaccard similarity join over a bounded number of ordered sets, using a prefix tree."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set of `size` n-grams. `grams` lists, in order, only those that may occur in other sets.

    Sets with the same `label` are already known to be connected.
    """

    size: int
    label: int
    grams: list[int]


@dataclass(slots=True)
class _Node:
    """A trie node. Every set in its subtree starts with the parent's prefix followed by `edge`."""

    edge: list[int]
    # Bounds over the subtree's sets: max listed n-grams, min size and min unlisted n-grams.
    longest: int
    smallest: int
    unlisted: int
    # A label that every set in the subtree is connected to, if one is known.
    label: int | None
    ending: list[OrderedSet] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class PrefixTree:
    """A path-compressed trie that connects each new set to the similar sets already in it."""

    def __init__(self, threshold: Fraction):
        # Sets of sizes a and b that share n are similar if n * overlap_factor >= (a + b) * factor.
        self._factor = threshold.numerator
        self._overlap_factor = threshold.numerator + threshold.denominator
        self._root = _Node([], 0, 0, 0, None)
        self._parents: dict[int, int] = {}

    def component(self, label: int) -> int:
        """Return the representative (union-find root) of the label's connected component."""
        parents = self._parents
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    def add_all(self, sets: Iterable[OrderedSet]) -> None:
        """Insert each set, merging its component with those of similar sets."""
        for new_set in sets:
            for other, _ in self._similar(new_set):
                self._parents[self.component(other.label)] = self.component(
                    new_set.label
                )
            self._insert(new_set)

    def links(self, sets: Iterable[OrderedSet]) -> Iterator[tuple[int, int, float]]:
        """Insert sets without merging, yielding each similar pair's labels and similarity once."""
        for new_set in sets:
            for other, overlap in self._similar(new_set):
                yield new_set.label, other.label, overlap / (
                    new_set.size + other.size - overlap
                )
            self._insert(new_set)

    def _similar(self, probe: OrderedSet) -> Iterator[tuple[OrderedSet, int]]:
        """Yield the stored sets that are similar to the probe, with the size of their overlap.

        The overlap with a shared prefix is computed once for the whole subtree. A subtree is pruned
        if the probe is already connected to all its sets, or if the remaining n-grams on both
        sides cannot bring the overlap up to the threshold.
        """
        grams, gram_set = probe.grams, set(probe.grams)
        component_id = self.component(probe.label)
        stack = [(child, 0, 0) for child in self._root.children.values()]
        while stack:
            node, depth, overlap = stack.pop()
            if node.label is not None and self.component(node.label) == component_id:
                continue
            remaining = len(grams) - bisect_left(grams, node.edge[0])
            max_overlap = overlap + min(remaining, node.longest - depth)
            min_size = max(node.smallest, max_overlap + depth - overlap + node.unlisted)
            if not self._is_enough(max_overlap, probe.size + min_size):
                continue
            depth, overlap = depth + len(node.edge), overlap + len(
                gram_set.intersection(node.edge)
            )
            for other in node.ending:
                if self._is_enough(overlap, probe.size + other.size):
                    yield other, overlap
            stack += [(child, depth, overlap) for child in node.children.values()]

    def _insert(self, new_set: OrderedSet) -> None:
        grams = new_set.grams
        unlisted = new_set.size - len(new_set.grams)
        component_id = self.component(new_set.label)
        node, depth = self._root, 0
        while depth < len(grams):
            parent = node
            node = node.children.get(grams[depth])
            if node is None:
                node = _Node(
                    grams[depth:], len(grams), new_set.size, unlisted, component_id
                )
            elif node.edge != (segment := grams[depth : depth + len(node.edge)]):
                node = _split_edge(node, segment)
            parent.children[grams[depth]] = node
            node.longest = max(node.longest, len(grams))
            node.smallest = min(node.smallest, new_set.size)
            node.unlisted = min(node.unlisted, unlisted)
            if node.label is not None and self.component(node.label) != component_id:
                node.label = None
            depth += len(node.edge)
        node.ending.append(new_set)

    def _is_enough(self, overlap: int, total_size: int) -> bool:
        return overlap * self._overlap_factor >= total_size * self._factor


def _split_edge(node: _Node, grams: list[int]) -> _Node:
    """Split the node's edge after its common prefix with `grams` and return the new parent."""
    mismatches = (
        i for i, pair in enumerate(zip(node.edge, grams)) if pair[0] != pair[1]
    )
    prefix_len = next(mismatches, len(grams))
    parent = _Node(
        node.edge[:prefix_len], node.longest, node.smallest, node.unlisted, node.label
    )
    node.edge = node.edge[prefix_len:]
    parent.children[node.edge[0]] = node
    return parent
