"""A double-array trie (Aoe, 1989) with vectorised prefix search from every position of a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby
from operator import or_

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which `child = base[node] + byte` exists if `check[child] == node`. `value` is -1 for non-key nodes."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie, assigning each node the lowest base at which all of its child slots are free."""
        base, check, value = {}, {}, {}
        occupied_mask, stack = 1, [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            conflict_mask = reduce(or_, (occupied_mask >> byte for byte in children), 0)
            base[node] = (~conflict_mask & (conflict_mask + 1)).bit_length() - 1
            for byte, group in children.items():
                child = base[node] + byte
                occupied_mask |= 1 << child
                check[child] = node
                stack.append((child, depth + 1, group))
        arrays = np.full((3, occupied_mask.bit_length() + 256), -1, np.int32)
        for array, entries in zip(arrays, (base, check, value)):
            array[list(entries)] = list(entries.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, starts, values) of the keys in `data` for each length from 1, up to `max_lengths[start]`."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        for length in count(1):
            children = self.base[nodes] + data[starts + (length - 1)]
            exists = self.check[children] == nodes
            starts, nodes = starts[exists], children[exists]
            values = self.value[nodes]
            yield length, starts[values >= 0], values[values >= 0]
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return
