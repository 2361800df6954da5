"""A compressed radix (Patricia) trie that maps each byte string to its canonical document id."""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np

_NODE_BYTES = 300


class TrieNode:
    """A trie node with the label of its incoming edge. It is terminal if ``rows`` is nonzero."""

    __slots__ = ("label", "children", "rows", "owner", "owner_rows")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, TrieNode] = {}
        self.rows = self.owner_rows = 0
        self.owner: int | None = None


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    length = min(len(label), len(key) - depth)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _iter_terminals(root: TrieNode) -> Iterator[tuple[bytes, TrieNode]]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.rows:
            yield key, node
        stack.extend((key, child) for child in node.children.values())


class DedupTrie:
    """Counts rows per key and tracks each key's ``owner``, the canonical id chosen by ``prefer``.

    The owner is null only if every row for the key has a null id.
    """

    def __init__(self, prefer: Callable[[int, int], int] = min):
        self.size = 0
        self._prefer = prefer
        self._root = TrieNode(b"")
        self._subtree_sizes: Counter[int] = Counter()
        self._spilled: set[int] = set()

    def insert(
        self, key: bytes, owner: int | None, rows: int = 1, owner_rows: int = 1
    ) -> None:
        """Add ``rows`` rows for ``key``, of which ``owner_rows`` have the preferred id ``owner``."""
        node = self._descend(key)
        node.rows += rows
        if owner == node.owner:
            node.owner_rows += owner_rows
        elif node.owner is None or (
            owner is not None and self._prefer(owner, node.owner) == owner
        ):
            node.owner, node.owner_rows = owner, owner_rows

    def _descend(self, key: bytes) -> TrieNode:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = TrieNode(key[depth:])
                self._grow(key, len(child.label))
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                split_node = node.children[key[depth]] = TrieNode(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
                self._grow(key, 0)
            node, depth = child, depth + len(child.label)
        return node

    def _grow(self, key: bytes, label_bytes: int) -> None:
        self.size += label_bytes + _NODE_BYTES
        self._subtree_sizes[key[0]] += label_bytes + _NODE_BYTES

    def spill(self, max_bytes: int) -> Iterator[tuple[bytes, TrieNode]]:
        """Evict the largest subtrees until the trie fits in ``max_bytes``, yielding their terminals.

        A single remaining key is never evicted, even if it exceeds the limit.
        """
        subtrees = self._root.children
        while self.size > max_bytes:
            ((first_byte, size),) = self._subtree_sizes.most_common(1)
            if len(subtrees) == 1 and not subtrees[first_byte].children:
                return
            del self._subtree_sizes[first_byte]
            self.size -= size
            self._spilled.add(first_byte)
            yield from _iter_terminals(subtrees.pop(first_byte))

    def is_whole(self, key: bytes) -> bool:
        """Return whether the counts for ``key`` are complete, meaning its subtree never spilled."""
        return not key or key[0] not in self._spilled

    def terminals(self) -> Iterator[tuple[bytes, TrieNode]]:
        """Iterate over the keys still in the trie, each with its terminal node."""
        return _iter_terminals(self._root)
