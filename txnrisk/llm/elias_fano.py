"""Sorted whole numbers in little more room than their entropy, searched a block at a time."""

from __future__ import annotations

import numpy as np

#: Numbers of a block. Each block has its own base and number of low bits.
BLOCK = 4096

HEADER = np.dtype([("base", "u8"), ("last", "u8"), ("at", "u8"), ("count", "u4"), ("low", "u4")])


def pack(values: np.ndarray) -> bytes:
    """Non-decreasing unsigned 64-bit ``values`` as Elias-Fano blocks behind a directory.

    Of each number less its block's base, the low bits are stored as they are and the high bits as
    the gaps between ones.
    """
    heads, bodies, at = [], [], 0
    for start in range(0, len(values), BLOCK):
        part = values[start : start + BLOCK]
        rest = part - part[0]
        low = max(0, int(rest[-1]) // len(part)).bit_length()
        bits = (rest[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (rest >> np.uint64(low)).astype(np.int64) + np.arange(len(part))
        high = np.zeros(ones[-1] + 1, np.uint8)
        high[ones] = 1
        bodies.append(np.packbits(bits).tobytes() + np.packbits(high).tobytes())
        heads.append((part[0], part[-1], at, len(part), low))
        at += len(bodies[-1])
    return np.int64(len(heads)).tobytes() + np.array(heads, HEADER).tobytes() + b"".join(bodies)


class Packed:
    """Numbers from ``pack`` in a buffer, which may be a memory-mapped file.

    Blocks stay unpacked once a search has opened them.
    """

    def __init__(self, data: np.ndarray) -> None:
        blocks = int(data[:8].view(np.int64)[0])
        self.heads = data[8 : 8 + blocks * HEADER.itemsize].view(HEADER)
        self.body = data[8 + blocks * HEADER.itemsize :]
        self.starts = np.append(0, np.cumsum(self.heads["count"], dtype=np.int64))
        self.opened: dict[int, np.ndarray] = {}

    def block(self, number: int) -> np.ndarray:
        head = self.heads[number]
        count, low, at = int(head["count"]), int(head["low"]), int(head["at"])
        end = int(self.heads["at"][number + 1]) if number + 1 < len(self.heads) else len(self.body)
        middle = at + (count * low + 7) // 8
        bits = np.unpackbits(self.body[at:middle], count=count * low).reshape(count, low)
        lows = np.zeros(count, np.uint64)
        for i in range(low):
            lows |= bits[:, i].astype(np.uint64) << np.uint64(i)
        highs = np.flatnonzero(np.unpackbits(self.body[middle:end]))[:count] - np.arange(count)
        return head["base"] + (highs.astype(np.uint64) << np.uint64(low)) + lows

    def all(self) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *map(self.block, range(len(self.heads)))])

    def successors(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that isn't below each of the sorted ``sought`` ones, and whether it is equal."""
        place, equal = np.full(len(sought), self.starts[-1]), np.zeros(len(sought), bool)
        blocks, first = np.unique(np.searchsorted(self.heads["last"], sought), return_index=True)
        for number, start, end in zip(blocks.tolist(), first, np.append(first[1:], len(sought))):
            if number < len(self.heads):
                if number not in self.opened:
                    self.opened[number] = self.block(number)
                numbers = self.opened[number]
                found = np.searchsorted(numbers, sought[start:end])
                place[start:end], equal[start:end] = found + self.starts[number], numbers[found] == sought[start:end]
        return place, equal
