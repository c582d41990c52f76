"""An adaptive radix tree over byte strings.

Nodes grow through four layouts as children are added, and path compression collapses non-branching
paths into a single edge (Leis, Kemper and Neumann, "The adaptive radix tree", ICDE 2013).
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field


class Node4:
    """Up to 4 children, stored in a list parallel to their sorted key bytes."""

    __slots__ = ("_bytes", "_children")
    capacity = 4

    def __init__(self):
        self._bytes, self._children = bytearray(), []

    def __len__(self) -> int:
        return len(self._children)

    def __getitem__(self, byte: int) -> "Branch | None":
        slot = self._bytes.find(byte)
        return self._children[slot] if slot >= 0 else None

    def add(self, byte: int, child: "Branch") -> None:
        """Add a child for ``byte``, which must not already have one."""
        slot = bisect_left(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._children.insert(slot, child)

    def items(self) -> Iterable[tuple[int, "Branch"]]:
        """Return ``(byte, child)`` pairs in ascending byte order."""
        return zip(self._bytes, self._children)


class Node16(Node4):
    """Up to 16 children, looked up by binary search."""

    __slots__ = ()
    capacity = 16

    def __getitem__(self, byte: int) -> "Branch | None":
        slot = bisect_left(self._bytes, byte)
        return (
            self._children[slot]
            if slot < len(self) and self._bytes[slot] == byte
            else None
        )


class Node48:
    """Up to 48 children, looked up in a table of one-byte slot indices. Slot 0 means no child."""

    __slots__ = ("_children", "_slots")
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children = [None]

    def __len__(self) -> int:
        return len(self._children) - 1

    def __getitem__(self, byte: int) -> "Branch | None":
        return self._children[self._slots[byte]]

    def add(self, byte: int, child: "Branch") -> None:
        """Add a child for ``byte``, which must not already have one."""
        self._slots[byte] = len(self._children)
        self._children.append(child)

    def items(self) -> Iterable[tuple[int, "Branch"]]:
        """Return ``(byte, child)`` pairs in ascending byte order."""
        return (
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        )


class Node256:
    """Up to 256 children, indexed directly by key byte."""

    __slots__ = ("_children",)

    def __init__(self):
        self._children = [None] * 256

    def __getitem__(self, byte: int) -> "Branch | None":
        return self._children[byte]

    def add(self, byte: int, child: "Branch") -> None:
        """Add a child for ``byte``, which must not already have one."""
        self._children[byte] = child

    def items(self) -> Iterable[tuple[int, "Branch"]]:
        """Return ``(byte, child)`` pairs in ascending byte order."""
        return ((byte, child) for byte, child in enumerate(self._children) if child)


_NEXT_NODE_TYPE = {Node4: Node16, Node16: Node48, Node48: Node256}


def _find_first_mismatch(key: bytes, other_key: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` where the keys differ, or ``end`` if they match."""
    diff_bits = int.from_bytes(key[start:end]) ^ int.from_bytes(other_key[start:end])
    return end - (diff_bits.bit_length() + 7) // 8


@dataclass(slots=True, eq=False)
class Branch:
    """The subtree of keys with the prefix ``key[:depth]``. ``Branch()`` is an empty tree.

    The bytes between the parent's depth and ``depth`` form the compressed path. ``values`` holds
    the values of the key that terminates here, which may be a prefix of other keys.
    """

    key: bytes = b""
    depth: int = 0
    values: list = field(default_factory=list)
    layout: Node4 | Node48 | Node256 | None = None

    def children(self) -> list["Branch"]:
        """Return the child subtrees in key order."""
        return (
            [] if self.layout is None else [child for _, child in self.layout.items()]
        )

    def insert(self, key: bytes, value: object) -> None:
        """Append ``value`` to the values stored under ``key``. Must be called on the root."""
        branch = self
        while (start := branch.depth) < len(key):
            child = None if branch.layout is None else branch.layout[key[start]]
            if child is None:
                branch._adopt(child := Branch(key, len(key)))
            else:
                prefix_len = _find_first_mismatch(
                    key, child.key, start, min(child.depth, len(key))
                )
                if prefix_len < child.depth:
                    child._split(prefix_len)
            branch = child
        branch.values.append(value)

    def _split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving the values and children to a new child."""
        child = Branch(self.key, self.depth, self.values, self.layout)
        self.depth, self.values, self.layout = depth, [], None
        self._adopt(child)

    def _adopt(self, child: "Branch") -> None:
        layout = self.layout
        if layout is None:
            self.layout = Node4()
        elif type(layout) in _NEXT_NODE_TYPE and len(layout) == layout.capacity:
            self.layout = _NEXT_NODE_TYPE[type(layout)]()
            for byte, sibling in layout.items():
                self.layout.add(byte, sibling)
        self.layout.add(child.key[self.depth], child)
