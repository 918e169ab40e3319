"""Deep-shallow ordering of byte strings.

Multikey quicksort orders the strings up to a shallow depth.  Those still equal
there share a long prefix; a blind trie orders them, which keeps only the depths
at which strings part and the bytes there, so that an insertion compares one
whole string however many it passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

SHALLOW = 8


class Node:
    """Strings that agree up to ``depth``: by next byte, and those that end here."""

    __slots__ = ("depth", "children", "ended", "any")

    def __init__(self, depth: int, any_member: int):
        self.depth, self.any = depth, any_member
        self.children: dict[int, Node] = {}
        self.ended: list[int] = []


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def shallow_groups(strings: Sequence[bytes], depth: int = SHALLOW) -> Iterator[list[int]]:
    """Runs of strings equal in their first ``depth`` bytes, in order, by multikey quicksort."""
    todo = [(list(range(len(strings))), 0)]
    while todo:
        group, at = todo.pop()
        if len(group) < 2 or at == depth:
            if group:
                yield group
            continue
        pivot = strings[group[len(group) // 2]][at : at + 1]
        less, same, more = [], [], []
        for i in group:
            byte = strings[i][at : at + 1]
            (same if byte == pivot else less if byte < pivot else more).append(i)
        todo += [(more, at), (same, at + 1 if pivot else depth), (less, at)]


def blind_trie(strings: Sequence[bytes], group: list[int]) -> Node:
    """The trie of a group's strings."""
    first = group[0]
    root = Node(len(strings[first]), first)
    root.ended.append(first)
    for i in group[1:]:
        s = strings[i]
        node = root
        while node.depth < len(s) and (child := node.children.get(s[node.depth])) is not None:
            node = child
        common = common_prefix(s, strings[node.any])
        node, above = root, None
        while node.depth < common:
            above, node = node, node.children[s[node.depth]]
        if node.depth > common:
            parent = Node(common, i)
            parent.children[strings[node.any][common]] = node
            if above is None:
                root = parent
            else:
                above.children[s[above.depth]] = parent
            node = parent
        if len(s) == common:
            node.ended.append(i)
        else:
            leaf = Node(len(s), i)
            leaf.ended.append(i)
            node.children[s[common]] = leaf
    return root


def bottom_up(root: Node) -> Iterator[Node]:
    """Every node after those below it, in the order of the strings."""
    todo = [(root, False)]
    while todo:
        node, ready = todo.pop()
        if ready or not node.children:
            yield node
            continue
        todo.append((node, True))
        todo += [(node.children[k], False) for k in sorted(node.children, reverse=True)]


def in_order(strings: Sequence[bytes], depth: int = SHALLOW) -> list[int]:
    """Indices of the strings in ascending order, equal ones as they come."""
    out: list[int] = []
    for group in shallow_groups(strings, depth):
        todo = [blind_trie(strings, group)]
        while todo:
            node = todo.pop()
            out += node.ended
            todo += [node.children[k] for k in sorted(node.children, reverse=True)]
    return out
