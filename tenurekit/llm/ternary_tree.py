"""A ternary search tree (Bentley and Sedgewick, 1997) over the conversations of one shard, as sequences of turn ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

# Node 0 is the root. Nothing links to it, so 0 also serves as the null link.
ROOT = 0


class TernaryTree:
    """A ternary search tree in which each node represents a prefix and stores its last turn.

    `equal` points to one of the prefix's continuations, whose `lower` and `higher` links lead to the others.
    """

    def __init__(self) -> None:
        self.turn = [-1]
        self.lower = [ROOT]
        self.equal = [ROOT]
        self.higher = [ROOT]

    def insert(self, path: Sequence[int]) -> list[int]:
        """Insert a path, creating any missing nodes, and return the node for each prefix, starting with the root."""
        turns, nodes, node = self.turn, [ROOT], ROOT
        for turn in path:
            links, parent = self.equal, node
            while (node := links[parent]) and turns[node] != turn:
                links = self.lower if turn < turns[node] else self.higher
                parent = node
            if not node:
                node = links[parent] = len(turns)
                turns.append(turn)
                for branch in (self.lower, self.equal, self.higher):
                    branch.append(ROOT)
            nodes.append(node)
        return nodes

    def insert_sorted(self, paths: Sequence[Sequence[int]]) -> list[int]:
        """Insert sorted paths median-first to keep the tree balanced, and return each path's terminal node."""
        terminal_nodes = [ROOT] * len(paths)
        ranges = [(0, len(paths))]
        while ranges:
            start, stop = ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                terminal_nodes[median] = self.insert(paths[median])[-1]
                ranges += (start, median), (median + 1, stop)
        return terminal_nodes

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield (node, parent prefix node, depth) for every non-root node, using an iterative pre-order traversal."""
        stack = [(self.equal[ROOT], ROOT, 1)]
        while stack:
            node, parent, depth = entry = stack.pop()
            if node:
                yield entry
                stack.append((self.equal[node], node, depth + 1))
                stack += (
                    (branch[node], parent, depth)
                    for branch in (self.lower, self.higher)
                    if branch[node]
                )
