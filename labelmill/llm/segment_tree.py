"""A sum segment tree, represented as a flat list so it can be stored in a table.

Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. The second half of the list
holds the leaves, zero-padded to a power of two.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import add


def build(values: Sequence[int]) -> list[int]:
    """Build a segment tree with ``values`` as its leaves."""
    num_leaves = 1 << max(len(values) - 1, 0).bit_length()
    tree = level = [*values, *[0] * (num_leaves - len(values))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


def total(tree: Sequence[int]) -> int:
    """Return the sum of all leaves."""
    return tree[1]


def find_leaf(tree: Sequence[int], offset: int) -> tuple[int, int, int]:
    """Return the leaf index at a cumulative offset, with its exclusive and inclusive prefix sums.

    Out-of-range offsets are clamped to the first or last valid offset.
    """
    offset = min(max(offset, 0), total(tree) - 1)
    num_leaves = len(tree) // 2
    node = 1
    prefix_sum = 0
    while node < num_leaves:
        node *= 2
        if prefix_sum + tree[node] <= offset:
            prefix_sum += tree[node]
            node += 1
    return node - num_leaves, prefix_sum, prefix_sum + tree[node]


def replace(tree: list[int], first: int, last: int, values: Sequence[int]) -> None:
    """Replace leaves ``first`` through ``last`` (inclusive) with ``values``, in place.

    If the values fit in that range, only ancestor sums are updated. Otherwise the tree is rebuilt.
    """
    num_leaves = len(tree) // 2
    low, high = num_leaves + first, num_leaves + last
    padding = last - first + 1 - len(values)
    if padding < 0:
        leaves = [*tree[num_leaves:low], *values, *tree[high + 1 :]]
        tree[:] = build([value for value in leaves if value])
        return
    tree[low : high + 1] = [*values, *[0] * padding]
    while low > 1:
        low, high = low // 2, high // 2
        for node in range(low, high + 1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
