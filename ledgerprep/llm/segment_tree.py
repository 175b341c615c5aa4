"""A segment tree that sums character and token counts over the segments of a text."""

import numpy as np

CHARS, TOKENS = 0, 1
_NODE_DTYPE = np.dtype("<i4")


class SegmentTree:
    """A complete binary tree in an array: node ``n`` sums nodes ``2 * n`` and ``2 * n + 1``.

    The second half of the array holds the leaves in text order. Any leaf may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from leaves given as (character count, token count) pairs."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _NODE_DTYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _NODE_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def totals(self) -> list[int]:
        """The character and token counts of the whole text."""
        return self._nodes[1].tolist()

    @property
    def leaves(self) -> np.ndarray:
        return self._nodes[self._first_leaf :]

    def find(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf at a character position, clamped to the text."""
        position = max(min(position, self.totals[CHARS] - 1), 0)
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= (middle := start + self._nodes.item(node, CHARS)):
                node, start = node + 1, middle
        return node - self._first_leaf, start, start + self._nodes.item(node, CHARS)

    def update(self, start_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors' sums."""
        low = self._first_leaf + start_leaf
        high = low + len(leaves)
        self._nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self._nodes[2 * low : 2 * high]
            self._nodes[low:high] = children[::2] + children[1::2]
