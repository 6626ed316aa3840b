"""A double-array trie (Aoe, 1989) with vectorised matching from every position of a buffer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from creditloom.llm.texts import TextBuffer


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A byte trie rooted at node 0.

    Node `n` transitions to `base[n] + c` on byte `c` if `check[base[n] + c] == n`.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, mapping: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, giving each node the first base with free slots for all its children."""
        capacity = sum(map(len, mapping)) + 512
        used = bytearray(b"\x01") + bytearray(capacity)
        bases, checks, terminal_values = {}, {}, {}
        stack, first_free = [(0, 0, sorted(mapping))], 256
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminal_values[node], keys = mapping[keys[0]], keys[1:]
            children = {
                c: list(group) for c, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = next(iter(children))
            slot = first_free = used.index(0, first_free)
            while any(used[slot - min_byte + c] for c in children):
                slot = used.index(0, slot + 1)
            used.extend(bytes(max(slot + 1024 - len(used), 0)))
            bases[node] = slot - min_byte
            for c, child_keys in children.items():
                child = bases[node] + c
                used[child], checks[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        tables = np.full((3, max(bases.values(), default=0) + 256), -1, np.int32)
        tables[0] = 0
        for table, entries in zip(tables, (bases, checks, terminal_values)):
            table[list(entries)] = list(entries.values())
        return cls(*tables)

    def matches(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and value of every key match. Matches never span two texts."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        positions = np.arange(len(texts.data))
        nodes = np.zeros(len(positions), np.int32)
        depth = 0
        results = [(positions[:0], positions[:0], nodes[:0])]
        while len(positions):
            children = self.base.take(nodes) + texts.data.take(positions)
            valid = np.flatnonzero(self.check.take(children) == nodes)
            positions = positions.take(valid) + 1
            nodes = children.take(valid)
            depth = depth + 1
            values = self.value.take(nodes)
            terminal = np.flatnonzero(values >= 0)
            stops = positions.take(terminal)
            results.append((stops - depth, stops, values.take(terminal)))
            active = np.flatnonzero(~is_boundary.take(positions))
            positions = positions.take(active)
            nodes = nodes.take(active)
        starts, stops, values = map(np.concatenate, zip(*results))
        return starts, stops, values
