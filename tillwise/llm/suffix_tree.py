"""How far two suffixes of a sequence agree, in constant time after linear preparation."""

from __future__ import annotations

import numpy as np


def _ukkonen(symbols: list[int]) -> tuple[list[int], list[int], list[dict[int, int]]]:
    """The suffix tree of a sequence whose last symbol is unique: where each
    node's edge begins and ends, and its children by first symbol. Node 0 is the root."""
    n = len(symbols)
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            below = children[node].get(symbols[edge])
            if below is None:
                children[node][symbols[edge]] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                children.append(None)
                link[unlinked], unlinked = node, 0
            else:
                size = end[below] - start[below]
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                middle = start[below] + length
                if symbols[middle] == symbol:
                    length += 1
                    link[unlinked] = node
                    break
                split = len(start)
                start += (start[below], i)
                end += (middle, n)
                link += (0, 0)
                children += ({symbols[middle]: below, symbol: split + 1}, None)
                start[below] = middle
                children[node][symbols[edge]] = split
                link[unlinked], unlinked = split, split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
        link[0] = 0
    return start, end, children


class CommonPrefixes:
    """Longest common prefixes of the suffixes of a sequence of positive integers.

    An Euler tour of the suffix tree lists the leaves in sorted order, which
    gives ``rank``, the place of each suffix, and the shallowest node between
    each two of them. The lowest common ancestor of two leaves is the
    shallowest node of the stretch between them, found with two look-ups.
    """

    def __init__(self, sequence: np.ndarray):
        symbols = [*sequence.tolist(), 0]
        start, end, children = _ukkonen(symbols)
        leaves, between, low = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            depth = above + end[node] - start[node]
            own = children[node]
            if own is None:
                leaves.append(len(symbols) - depth)
                between.append(low)
                low = depth
            else:
                stack += [(own[x], depth) for x in sorted(own, reverse=True)]
        self.rank = np.empty(len(symbols), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.lowest = [np.array(between, np.int32)]
        width = 1
        while 2 * width <= len(between):
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and at ``b`` share, for pairs of different positions."""
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.zeros(len(first), np.int64)
        for i in np.unique(level):
            at = level == i
            out[at] = np.minimum(self.lowest[i][first[at]], self.lowest[i][last[at] + 1 - (1 << int(i))])
        return out
