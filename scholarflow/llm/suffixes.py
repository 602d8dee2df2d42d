"""Sorting strings that share long beginnings, by deep-shallow sorting."""

from __future__ import annotations

import numpy as np

#: Bytes compared eight at a time before the tries take over.
SHALLOW = 32


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class BlindTrie:
    """A trie that keeps branching depths and bytes only.

    A string walks down by the bytes at those depths alone, is compared once
    with the leaf where it ends, and takes its place at the depth where the two
    part.  All strings must have one length.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | int = 0  # a leaf is a string's number, a branch [depth, children, equal strings]
        self.equal: dict[int, list[int]] = {}
        for i in range(1, len(strings)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        s, node = self.strings[i], self.root
        while isinstance(node, list):
            depth, children = node
            node = children.get(s[depth])
            if node is None:
                node = next(iter(children.values()))
        depth = _common(s, self.strings[node])
        if depth == len(s):
            self.equal.setdefault(node, []).append(i)
            return
        byte = self.strings[node][depth]
        parent, at, node = None, None, self.root
        while isinstance(node, list) and node[0] < depth:
            parent, at = node, s[node[0]]
            node = parent[1][at]
        if isinstance(node, list) and node[0] == depth:
            node[1][s[depth]] = i
            return
        branch = [depth, {byte: node, s[depth]: i}]
        if parent is None:
            self.root = branch
        else:
            parent[1][at] = branch

    def order(self) -> list[int]:
        """The strings' numbers in sorted order; equal ones as they came."""
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                found.append(node)
                found.extend(self.equal.get(node, ()))
        return found


def deep_shallow_order(table: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of the table's rows by group, then as strings of bytes.

    Multikey quicksort first: rows are ordered by group and eight bytes, those
    still equal by the next eight, and so on to a shallow depth.  Each run of rows
    equal so far is then put in order by a blind trie, which reads a string
    once, however long the beginning that they share.
    """
    order = np.argsort(groups, kind="stable")
    run = np.cumsum(np.append(0, groups[order][1:] != groups[order][:-1]))
    shallow = min(SHALLOW, table.shape[1] // 8 * 8)
    words = np.ascontiguousarray(table[:, :shallow]).view(">u8").astype(np.uint64) if shallow else np.zeros((len(table), 0), np.uint64)
    for k in range(words.shape[1]):
        sizes = np.bincount(run)
        tied = np.flatnonzero(sizes[run] > 1)
        if not len(tied):
            return order
        rows = order[tied]
        order[tied] = rows[np.lexsort((words[rows, k], run[tied]))]
        new = np.append(False, (run[1:] != run[:-1]) | (words[order[1:], k] != words[order[:-1], k]))
        run = np.cumsum(new)
    opens = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    ends = np.append(opens[1:], len(order))
    deep = table[:, shallow:]
    for start, end in zip(opens[ends - opens > 1].tolist(), ends[ends - opens > 1].tolist()):
        rows = order[start:end]
        order[start:end] = rows[BlindTrie([deep[r].tobytes() for r in rows.tolist()]).order()]
    return order


def shared_lengths(table: np.ndarray, order: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each place in the order, the bytes shared with the row before; -1 where
    a group begins."""
    if not len(order):
        return np.zeros(0, np.int64)
    differ = table[order[1:]] != table[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])
    shared[groups[order[1:]] != groups[order[:-1]]] = -1
    return np.append(-1, shared)
