"""A double-array trie (Aoe 1989) with vectorised traversal."""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

ROOT = 0
NO_NODE = -1


class DoubleArrayTrie:
    """A trie where the child of ``node`` for ``label`` is at slot ``base[node] + label`` if ``check[slot] == node``.

    ``value`` holds the value of the key that ends at each node, or ``NO_NODE``. ``nodes`` lists the nodes in
    breadth-first order. Characters are labelled from 1 in descending order of frequency, which keeps the arrays
    compact; label 0 is reserved for characters that appear in no key.
    """

    def __init__(self, values: Mapping[str, int]):
        char_to_label = {
            char: rank + 1
            for rank, (char, _) in enumerate(Counter("".join(values)).most_common())
        }
        self._labels = np.zeros(max(map(ord, char_to_label), default=0) + 2, np.int32)
        self._labels[[ord(char) for char in char_to_label]] = list(
            char_to_label.values()
        )
        children = defaultdict(set)
        for key in values:
            for depth, char in enumerate(key):
                children[key[:depth]].add(char)

        # ``occupied`` is a bitmask in which bit i is set if slot i is in use.
        occupied = 1
        bases = {}
        parents = {}
        slots = {"": ROOT}
        for prefix in sorted(children, key=len):
            labels = {char: char_to_label[char] for char in sorted(children[prefix])}
            collisions = 0
            for label in labels.values():
                collisions |= occupied >> label
            base = (collisions ^ (collisions + 1)).bit_length() - 1
            bases[slots[prefix]] = base
            for char, label in labels.items():
                occupied |= 1 << (base + label)
                slots[prefix + char] = base + label
                parents[base + label] = slots[prefix]

        size = occupied.bit_length() + len(char_to_label) + 1
        self.base = _build_dense_array(size, 0, bases)
        self.check = _build_dense_array(size, NO_NODE, parents)
        self.value = _build_dense_array(
            size, NO_NODE, {slots[key]: value for key, value in values.items()}
        )
        self.nodes = np.array(list(slots.values()), np.int32)

    def labels(self, code_points: np.ndarray) -> np.ndarray:
        return self._labels.take(code_points, mode="clip")

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding label, or ``NO_NODE`` if there is none."""
        slots = self.base.take(nodes) + labels
        return np.where(self.check.take(slots) == nodes, slots, NO_NODE)


def _build_dense_array(size: int, default: int, entries: dict[int, int]) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
