"""A compressed radix (Patricia) trie of byte strings that can spill subtrees to stay within a memory budget."""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Estimated Python overhead for a key's nodes and terminal, excluding the key's own bytes.
ENTRY_BYTES = 600


@dataclass
class Terminal:
    """Aggregated state for one key: its smallest ID, its count, and its members with the representative first."""

    smallest: int | None
    count: int
    members: list[int | None]

    def absorb(self, other: "Terminal") -> None:
        """Merge another terminal for the same key into this one. ``None`` sorts after every ID."""
        first_new = len(self.members)
        self.count += other.count
        self.members += other.members
        if other.smallest is not None and (
            self.smallest is None or other.smallest < self.smallest
        ):
            self.smallest = other.smallest
            self.members[0], self.members[first_new] = (
                self.members[first_new],
                self.members[0],
            )


@dataclass
class _Node:
    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None
    weight: int = 0
    spilled: bool = False


Entries = Iterator[tuple[bytes, Terminal]]


class RadixTrie:
    """A trie that compares keys byte by byte, so only equal keys share a terminal."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Approximate upper bound on the memory used by the stored keys, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, terminal: Terminal) -> bool:
        """Insert or merge a key's terminal. Return ``False`` without inserting if the key's subtree was spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            siblings = path[-1].children
            node = siblings.get(key[depth])
            if node is None:
                node = siblings[key[depth]] = _Node(key[depth:])
            elif node.spilled:
                return False
            elif not key.startswith(node.label, depth):
                node = siblings[key[depth]] = _split_edge(node, key, depth)
            path.append(node)
            depth += len(node.label)

        if path[-1].terminal:
            path[-1].terminal.absorb(terminal)
        else:
            path[-1].terminal = terminal
            for node in path:
                node.weight += len(key) + ENTRY_BYTES
        return True

    def entries(self) -> Entries:
        """Iterate over all stored ``(key, terminal)`` pairs."""
        return _iter_entries(b"", self._root)

    def spill_down_to(self, budget: int) -> Entries:
        """Evict the largest subtrees and yield their entries until the trie fits ``budget`` or only one key remains."""
        while self.weight > budget:
            path = [self._root]
            while path[-1].weight == self.weight and path[-1].children:
                path.append(
                    max(path[-1].children.values(), key=lambda child: child.weight)
                )
            *ancestors, largest = path
            if largest.weight in (0, self.weight):
                return
            ancestors[-1].children[largest.label[0]] = _Node(
                largest.label[:1], spilled=True
            )
            for node in ancestors:
                node.weight -= largest.weight
            yield from _iter_entries(
                b"".join(node.label for node in ancestors), largest
            )


def _split_edge(node: _Node, key: bytes, depth: int) -> _Node:
    """Split a node's edge where the key diverges or ends, and return the new parent node."""
    length = min(len(node.label), len(key) - depth)
    mismatches = np.frombuffer(node.label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent = _Node(
        node.label[:prefix_length],
        {node.label[prefix_length]: node},
        weight=node.weight,
    )
    node.label = node.label[prefix_length:]
    return parent


def _iter_entries(prefix: bytes, root: _Node) -> Entries:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.terminal:
            yield key, node.terminal
        stack += ((key, child) for child in node.children.values())
